"""Tests for secret scanning. All keys, tokens and passwords in this file are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import regex

from riskledger.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    SecretRules,
    document_secrets,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    generate_sentences,
    read_stored_texts,
    with_clashing_columns,
)
from tests.support import get_physical_plan

HEX, BASE64 = (char_class.alphabet for char_class in CHARACTER_CLASSES)
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def generate_random_key(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_pattern_spans(text):
    patterns = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def find_entropy_spans(text):
    """Find high-entropy spans by computing each sliding window's entropy from scratch."""
    spans = []
    for char_class in CHARACTER_CLASSES:
        for match in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text
        ):
            if any(regex.search(pattern, match[0]) for pattern in ALLOW_LIST):
                continue
            for start in range(match.start(), match.end() - char_class.window + 1):
                end = start + char_class.window
                probs = [
                    count / char_class.window
                    for count in Counter(text[start:end]).values()
                ]
                if -sum(p * math.log2(p) for p in probs) >= char_class.min_bits - 1e-9:
                    should_merge = (
                        spans
                        and spans[-1][0] == char_class.kind
                        and start <= spans[-1][2]
                    )
                    spans.append(
                        (
                            char_class.kind,
                            spans.pop()[1] if should_merge else start,
                            end,
                        )
                    )
    return spans


def sort_by_start(spans):
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts, rules=SecretRules()):
    rows = (
        find_secrets(documents(spark, enumerate(texts)), rules)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(span) for span in row.secrets] for row in rows]


def test_spans_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "😀",
        "é ",
        " ",
        "\n",
        "Token = '",
        "API_KEY:",
        'passwd"=',
        "secret=short ",
        "AKIA",
        "a" * 25,
    ]
    texts = [
        "".join(
            rng.choice(
                [
                    *fragments,
                    generate_random_key(rng.random(), alphabet, rng.randint(5, 60)),
                ]
            )
            for alphabet in rng.choices([HEX[:16], HEX, BASE64, "ABCD2345"], k=40)
        )
        for _ in range(150)
    ]
    expected = [
        sort_by_start(find_pattern_spans(text) + find_entropy_spans(text))
        for text in texts
    ]
    assert len({kind for spans in expected for kind, _, _ in spans}) == 5
    assert collect_secret_spans(spark, texts) == expected


def test_detects_unlabelled_random_keys_by_entropy(spark):
    keys = [
        generate_random_key(n, alphabet, 32)
        for n in range(300)
        for alphabet in (BASE64, "0123456789ABCDEF")
    ]
    spans = collect_secret_spans(
        spark, [f"use {key} here" for key in keys], SecretRules(patterns=())
    )
    assert sum(map(bool, spans)) > 0.99 * len(keys)


def test_detects_high_entropy_substring_in_low_entropy_candidate(spark):
    ((span,),) = collect_secret_spans(
        spark, ["x" * 200 + generate_random_key(4, BASE64, 40) + "x" * 200]
    )
    assert (
        span[0] == "entropy_base64" and 190 <= span[1] <= 205 and 235 <= span[2] <= 250
    )


def test_allow_list_suppresses_only_entropy_spans(spark):
    benign_texts = [
        "id 3f9a1c7e-b2d4-4e68-a05f-91c3d7e2b846",
        "QuickBrownFoxJumpsOverTheLazyDog",
        "sha384-" + generate_random_key(1, BASE64, 40),
        generate_sentences(1, 30),
    ]
    assert collect_secret_spans(spark, benign_texts) == [[], [], [], []]
    assert all(
        collect_secret_spans(spark, benign_texts[:3], SecretRules(allow_list=()))
    )
    assert collect_secret_spans(spark, ["password=ExampleExample"]) == [
        [("assign", 0, 23)]
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key = generate_random_key(2, HEX[:16], 40)
    texts = [f"😀 token = {key} and {key}", key, f"{key} x", "plain", "", None]
    redacted_df = redact_secrets(
        documents(spark, enumerate(texts)), marker="#"
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        "😀 # and #",
        "#",
        "# x",
        "plain",
        "",
        None,
    ]


def test_handles_edge_case_rows(spark):
    long_text = "".join(
        f"{'word ' * 40}{generate_random_key(n, HEX[:16], 16)} " for n in range(5000)
    )
    rows = [(None, None), (1, ""), (2, long_text), (3, "0" * 16), (3, "0" * 16)]
    docs_df = with_clashing_columns(documents(spark, rows))
    result = find_secrets(docs_df).orderBy("doc_id").collect()
    assert [len(row.secrets) for row in result] == [0, 0, 5000, 1, 1]
    assert result[2].secrets[-1].end == len(long_text) - 1
    assert preserves_clashing_columns(result) and preserves_clashing_columns(
        redact_secrets(docs_df).collect()
    )
    assert collect_secret_spans(spark, []) == []


def test_stored_documents_are_scanned_without_python_udfs_or_shuffle(spark, sample_dir):
    report_df = document_secrets(spark, sample_dir)
    plan = get_physical_plan(report_df)
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("regexp_extract_all") == 5

    texts = read_stored_texts(sample_dir)
    rows = report_df.collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = sort_by_start(find_pattern_spans(texts[row.doc_id]))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, _, _ in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
