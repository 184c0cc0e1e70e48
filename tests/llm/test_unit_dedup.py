import random
import re
import textwrap
from collections import Counter

from pyspark.sql.functions import col

from riskledger.llm.unit_dedup import (
    PARAGRAPH_BREAK,
    UnitRules,
    deduplicated_texts,
    remove_duplicate_units,
)
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    generate_text,
    generate_sentences,
    read_stored_texts,
    with_clashing_columns,
)


def run_unit_dedup(spark, texts, **options):
    docs_df = documents(spark, enumerate(texts))
    return sorted(remove_duplicate_units(docs_df, **options).collect())


def test_line_dedup_matches_reference_implementation(spark):
    rng = random.Random(0)
    lines = [generate_text(n, rng.randint(0, 12)) for n in range(150)]
    formatters = [
        str,
        str.upper,
        "  😀 {}!".format,
        lambda line: line.replace(" ", ",\t"),
    ]
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(lines, k=rng.randint(1, 9))
        )
        for _ in range(80)
    ]
    first_seen = {}
    for row, text in zip(
        run_unit_dedup(spark, texts, rules=UnitRules(run_words=None)), texts
    ):
        expected_text, expected_removed = "", []
        for line in re.finditer(".*\n|.+", text):
            words = tuple(re.findall(r"\w+", line[0].lower()))
            position = (row.doc_id, line.start())
            if words and first_seen.setdefault(words, position) != position:
                expected_removed.append((*line.span(), *first_seen[words]))
            else:
                expected_text += line[0]
        assert (row.text, list(map(tuple, row.removed))) == (
            expected_text,
            expected_removed,
        )


def test_deduplicates_short_lines_and_preserves_lines_without_words(spark):
    # The boilerplate notices are synthetic test data.
    texts = [
        f"Home\n{generate_text(n, 9)}\n\n---\nAll rights reserved." for n in range(4)
    ]
    deduplicated = [f"{generate_text(n, 9)}\n\n---\n" for n in range(1, 4)]
    assert [row.text for row in run_unit_dedup(spark, texts)] == [
        texts[0],
        *deduplicated,
    ]


def test_removes_entire_duplicate_passage_within_line(spark):
    passage = generate_sentences("shared", 7)
    prefix = generate_text(1, 20)
    suffix = generate_sentences(2, 3)
    texts = [
        f"{generate_sentences(3, 2)} {passage} {generate_sentences(4, 2)}",
        f"{prefix} {passage} {suffix}",
    ]
    first, second = run_unit_dedup(spark, texts)
    assert first.text == texts[0] and first.removed == []
    assert second.text == f"{prefix} {suffix}"
    assert [(span.kept_doc_id, span.kept_start) for span in second.removed] == [
        (0, texts[0].index(passage))
    ]


def test_removes_exact_span_of_duplicates_of_at_least_fifty_words_regardless_of_formatting(
    spark,
):
    rng = random.Random(0)
    passages = [
        generate_text(f"passage {n}", rng.choice([50, 50, 51, 75, 400]))
        for n in range(120)
    ]
    formatters = [
        str,
        str.upper,
        lambda passage: textwrap.fill(passage, 20),
        lambda passage: passage.replace(" ", ", 😀 "),
    ]
    originals = [
        f"{generate_text(n, n % 40)} one {passage} two"
        for n, passage in enumerate(passages)
    ]
    contexts = [
        (
            f"{generate_text(f'a{n}', n % 30)} three ",
            f"four {generate_text(f'b{n}', n)}",
        )
        for n in range(120)
    ]
    duplicates = [
        f"{prefix}{rng.choice(formatters)(passage)}. {suffix}"
        for passage, (prefix, suffix) in zip(passages, contexts)
    ]
    rows = run_unit_dedup(spark, originals + duplicates)
    assert [row.text for row in rows] == originals + list(map("".join, contexts))


def test_preserves_short_quotations_and_unique_lines_of_ngram_length(spark):
    quotation = generate_text("quotation", 25)
    quoting_texts = [
        f"{generate_text(n, 60)} x{n} {quotation} y{n} {generate_text(n + 50, 60)}"
        for n in range(9)
    ]
    indented_text = "\n".join(f"  {generate_text(f'line {n}', 26)}" for n in range(200))
    assert not any(
        row.removed for row in run_unit_dedup(spark, [*quoting_texts, indented_text])
    )


def test_deduplicates_frequent_passage_with_null_ids_and_duplicate_rows(spark):
    passage = generate_text("shared", 60)
    null_id_row = (None, f"{passage} middle {passage} end")
    other_rows = [(n, f"x{n} {f'{passage} ' * (n % 3 == 0)}y{n}") for n in range(900)]
    result = remove_duplicate_units(
        documents(spark, [null_id_row, null_id_row, *other_rows, other_rows[0]])
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [
            *[(None, f"{passage} middle end")] * 2,
            *((n, f"x{n} y{n}") for n in [0, *range(900)]),
        ]
    )


def test_dedup_recall_against_exhaustive_fifty_word_window_search(spark, sample_dir):
    removed = {
        row.doc_id: row.removed
        for row in deduplicated_texts(spark, sample_dir).collect()
    }
    seen = set()
    total_duplicates = 0
    total_removed = 0
    for doc_id, text in sorted(read_stored_texts(sample_dir).items()):
        matches = list(re.finditer(r"[^\W_]+", text))
        words, duplicate_offsets = [match[0].lower() for match in matches], set()
        for start in range(len(words) - 49):
            window_hash = hash(tuple(words[start : start + 50]))
            if window_hash in seen:
                duplicate_offsets.update(
                    match.start() for match in matches[start : start + 50]
                )
            seen.add(window_hash)
        num_removed = sum(
            any(span.start <= pos < span.end for span in removed[doc_id])
            for pos in duplicate_offsets
        )
        assert num_removed or not duplicate_offsets
        total_duplicates = total_duplicates + len(duplicate_offsets)
        total_removed = total_removed + num_removed
    assert total_removed / total_duplicates > 0.995


def test_deduplicates_paragraphs_with_custom_rank(spark):
    paragraph = f"{generate_text(1, 4)}\n{generate_text(2, 4)}"
    texts = [f"{paragraph}\n \nown", f"other\n\n{paragraph.replace('\n', ' ')}"]
    rows = run_unit_dedup(
        spark, texts, rank=-col("doc_id"), rules=UnitRules(PARAGRAPH_BREAK)
    )
    assert [row.text for row in rows] == ["own", texts[1]]


def test_handles_edge_case_rows(spark):
    line = f"{generate_text(1, 10)}\n"
    other_line = generate_text(2, 10)
    rows = [
        (None, None),
        (None, line),
        (1, ""),
        (2, line * 30_000 + "end"),
        (3, other_line),
        (3, other_line),
    ]
    result = remove_duplicate_units(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [
            (None, None),
            (None, line),
            (1, ""),
            (2, "end"),
            (3, other_line),
            (3, other_line),
        ]
    )
    assert preserves_clashing_columns(result)
    assert run_unit_dedup(spark, []) == []
    assert [row.text for row in run_unit_dedup(spark, [None, ""])] == [None, ""]


def test_removed_span_offsets_reproduce_deduplicated_text(spark, sample_dir):
    texts = read_stored_texts(sample_dir)
    rows = deduplicated_texts(spark, sample_dir).collect()
    assert (
        len(rows) == len(texts)
        and 0.05 < sum(bool(row.removed) for row in rows) / len(rows) < 0.6
    )
    for row in rows:
        text = texts[row.doc_id]
        for span in reversed(row.removed):
            assert (span.kept_doc_id, span.kept_start) < (row.doc_id, span.start)
            text = text[: span.start] + text[span.end :]
        assert (row.text, row.removed_chars) == (
            text,
            len(texts[row.doc_id]) - len(text),
        )
