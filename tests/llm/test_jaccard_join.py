import random
import re
from itertools import combinations

import numpy as np
import pytest

from riskledger.llm import jaccard_join
from riskledger.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
    similarity_classes,
)
from riskledger.llm.shingle_profiles import JoinRules, optimal_match_count
from tests.llm.support import (
    documents,
    apply_random_edits,
    preserves_clashing_columns,
    generate_text,
    read_stored_texts,
    with_clashing_columns,
)


def reference_shingles(text, size):
    words = [word.encode().lower() for word in re.findall("[^\x20\x09-\x0d]+", text)]
    return {
        tuple(words[pos : pos + size])
        for pos in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_jaccard_join(texts, rules=JoinRules()):
    """Compare all pairs; return the edges and each document's shingle count and component ID."""
    shingles = {
        doc_id: reference_shingles(text, rules.shingle_words)
        for doc_id, text in sorted(texts.items())
    }
    edges = {}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        intersection = len(shingles_a & shingles_b)
        union = len(shingles_a) + len(shingles_b) - intersection
        if intersection and 100 * intersection >= rules.percent * union:
            edges[a, b] = intersection / union
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return edges, {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    }


def collect_components(df):
    return {row.doc_id: (row.n_shingles, row.component_id) for row in df.collect()}


def generate_near_duplicate_texts(seed):
    """Generate star and chain clusters, excerpts and short texts, many near the Jaccard threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(25):
        variants = [
            generate_text(f"{seed} {cluster_id}", rng.choice([1, 3, 6, 9, 14, 40, 150]))
        ]
        for n in range(rng.randint(1, 20)):
            words = apply_random_edits(
                rng.choice(variants), n, rng.randint(0, 1)
            ).split(" ")
            variants.append(
                " ".join(
                    words[rng.randint(0, 2) :]
                    + generate_text(n, rng.randint(0, 2)).split()
                )
            )
        texts += variants
    chain_words = generate_text(seed, 200).split()
    texts += [" ".join(chain_words[pos : pos + 49]) for pos in range(0, 150, 5)]
    texts += [
        texts[0].upper(),
        texts[-1].replace(" ", "\t\n"),
        texts[-1].replace(" ", "\xa0"),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    "rules", [JoinRules(), JoinRules(2, percent=55, max_matches=6)]
)
def test_components_match_brute_force(spark, rules):
    texts = generate_near_duplicate_texts(rules.percent)
    _, expected = brute_force_jaccard_join(texts, rules)
    assert (
        collect_components(similarity_classes(documents(spark, texts.items()), rules))
        == expected
    )


def test_similar_pairs_and_exact_duplicates_cover_all_edges(spark):
    texts = generate_near_duplicate_texts(3)
    expected, _ = brute_force_jaccard_join(texts)
    edges, duplicates = similar_pairs(documents(spark, texts.items()))
    canonical_ids = {row.a: row.b for row in duplicates.collect()}
    assert all(
        expected[canonical, duplicate] == 1
        for duplicate, canonical in canonical_ids.items()
    )
    assert {(row.a, row.b): row.similarity for row in edges.collect()} == {
        pair: similarity
        for pair, similarity in expected.items()
        if canonical_ids.keys().isdisjoint(pair)
    }
    assert 0.8 in expected.values()


def test_prefix_extends_only_over_low_frequency_shingles():
    rules = JoinRules()
    assert optimal_match_count(np.full(100, 3), 100, rules) == rules.max_matches
    assert optimal_match_count(np.array([3] * 22 + [9000] * 78), 100, rules) == 2
    assert optimal_match_count(np.array([3] * 21 + [9000] * 79), 100, rules) == 1


def test_verified_pair_count_is_linear_for_large_duplicate_clusters(spark, monkeypatch):
    original_verify = jaccard_join._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    original = generate_text(0, 200)
    excerpts = [" ".join(original.split()[pos : pos + 60]) for pos in range(0, 160, 20)]
    texts = [
        *(apply_random_edits(original, n, 2) for n in range(1000)),
        *[generate_text(1, 50)] * 1000,
        *excerpts,
    ]
    components = collect_components(
        similarity_classes(documents(spark, enumerate(texts)))
    )
    expected = [0] * 1000 + [1000] * 1000 + list(range(2000, len(texts)))
    assert [components[doc_id][1] for doc_id in range(len(texts))] == expected
    assert sum(pair_counts) < 1500


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 60_000)
    short_text = generate_text(1, 30)
    expected = [
        (None, "alone"),
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, long_text),
        (7, short_text),
    ]
    expected += [(8, "one id"), (8, "two texts")]
    duplicates = [
        (6, apply_random_edits(long_text, 0, 100)),
        (7, short_text),
        (None, short_text),
        (1, None),
    ]
    result = drop_near_duplicates(
        with_clashing_columns(documents(spark, duplicates + expected))
    )
    rows = result.orderBy("doc_id", "text").collect()
    assert [
        (row.doc_id, row.text) for row in rows
    ] == expected and preserves_clashing_columns(rows)
    assert similarity_classes(documents(spark, [])).collect() == []


def test_stored_document_components_match_brute_force(spark, sample_dir):
    _, expected = brute_force_jaccard_join(read_stored_texts(sample_dir))
    assert collect_components(near_duplicate_classes(spark, sample_dir)) == expected
