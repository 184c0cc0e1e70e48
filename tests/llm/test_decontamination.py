import random

import numpy as np
import pyarrow as pa

from riskledger.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_leaks,
    local_alignment,
    mark_contaminated,
)
from tests.llm.support import (
    documents,
    create_df,
    preserves_clashing_columns,
    generate_text,
    read_stored_rows,
    read_stored_texts,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text("item", 40)


def create_benchmark_df(spark, rows):
    return create_df(spark, rows, item_id=pa.int64(), text=pa.string())


def compute_reference_score(item, passage):
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i][j] + (2 if item_word == passage_word else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


def test_local_alignment_matches_smith_waterman_reference():
    rng = random.Random(0)
    for _ in range(300):
        item, passage = (
            np.array(rng.choices(range(5), k=rng.randint(0, n))) for n in (15, 40)
        )
        score, start, end = local_alignment(item, passage)
        assert (
            score
            == compute_reference_score(item, passage)
            == compute_reference_score(item, passage[start:end])
        )


def test_detects_verbatim_and_edited_copies_but_not_incidental_overlaps(spark):
    words = BENCHMARK_ITEM.split()
    copies = [
        BENCHMARK_ITEM,
        ", ".join(words).upper(),
        " ".join("other" if pos % 4 == 2 else word for pos, word in enumerate(words)),
        " ".join(
            f"{word} added words" if pos % 6 == 4 else word
            for pos, word in enumerate(words)
        ),
        " ".join(word for pos, word in enumerate(words) if pos % 5 != 2),
    ]
    non_matches = [" ".join(words[:9]), " ".join(reversed(words)), generate_text(9, 40)]
    texts = [
        f"😀 {generate_text(n, 500)} {passage} {generate_text(-n, 500)}"
        for n, passage in enumerate(copies + non_matches)
    ]
    benchmark = create_benchmark_df(
        spark, [(7, BENCHMARK_ITEM), (8, generate_text("unused", 30))]
    )
    leaks = sorted(find_leaks(documents(spark, enumerate(texts)), benchmark).collect())
    assert [texts[leak.doc_id][leak.start : leak.end] for leak in leaks] == copies
    assert {leak.item_id for leak in leaks} == {7}
    assert [leak.similarity == 1 for leak in leaks] == [True, True, False, False, False]


def test_detects_edited_item_with_high_document_frequency(spark):
    edited_item = " ".join(
        "other" if pos % 8 == 4 else word
        for pos, word in enumerate(BENCHMARK_ITEM.split())
    )
    docs = documents(
        spark,
        (
            (n, f"{generate_text(n, 30)} {edited_item * (n % 3 == 0)}")
            for n in range(600)
        ),
    )
    rows = mark_contaminated(
        docs, create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    ).collect()
    assert len(rows) == 600 and all(
        row.contaminated == (row.doc_id % 3 == 0) for row in rows
    )


def test_detects_13_gram_overlap_regardless_of_item_length(spark):
    # Each case is (item length, passage offset, passage length), in words.
    cases = [
        (59, 10, 29),
        (300, 80, 140),
        (300, 0, 13),
        (300, 99, 13),
        (300, 287, 13),
        (99, 5, 12),
    ]
    items = [
        generate_text(f"item {n}", length) for n, (length, _, _) in enumerate(cases)
    ]
    passages = [
        " ".join(item.split()[pos : pos + size])
        for item, (_, pos, size) in zip(items, cases)
    ]
    texts = [
        f"{generate_text(n, 50)} one {passage} two {generate_text(-n, 50)}"
        for n, passage in enumerate(passages)
    ]
    benchmark = create_benchmark_df(spark, list(enumerate(items)))
    leaks = sorted(find_leaks(documents(spark, enumerate(texts)), benchmark).collect())
    actual = [
        (leak.item_id, texts[leak.doc_id][leak.start : leak.end]) for leak in leaks
    ]
    assert actual == list(enumerate(passages[:-1]))


def test_detects_most_frequently_copied_passage_of_item(spark):
    item = generate_text("long item", 200)
    passage = " ".join(item.split()[60:73])
    docs = documents(
        spark,
        enumerate([item, *(f"{generate_text(n, 30)} {passage}" for n in range(30))]),
    )
    assert (
        drop_contaminated(docs, create_benchmark_df(spark, [(1, item)])).collect() == []
    )


def test_handles_edge_case_rows(spark):
    null_id_item = generate_text("nameless", 20)
    benchmark = create_benchmark_df(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, null_id_item),
            (2, None),
            (3, ""),
            (4, "two words"),
        ],
    )
    clean = [
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, "two words"),
        (3, "two words"),
        (5, "same id"),
    ]
    contaminated = [
        (None, BENCHMARK_ITEM),
        (4, f"{generate_text(4, 100_000)} {BENCHMARK_ITEM}"),
        (5, null_id_item),
        (6, f"{BENCHMARK_ITEM} " * 200),
    ]
    docs = with_clashing_columns(documents(spark, clean + contaminated))
    rows = drop_contaminated(docs, benchmark).orderBy("doc_id").collect()
    assert [
        (row.doc_id, row.text) for row in rows
    ] == clean and preserves_clashing_columns(rows)
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == len(
        clean + contaminated
    )
    assert mark_contaminated(documents(spark, []), benchmark).collect() == []


def test_flags_only_stored_documents_containing_benchmark_items(spark, sample_dir):
    items = [row["text"] for row in read_stored_rows(sample_dir, "benchmark")]
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_stored_texts(sample_dir).items()
    }
    rows = benchmark_contamination(spark, sample_dir).collect()
    assert any(expected.values())
    assert {row.doc_id: row.contaminated for row in rows} == expected
