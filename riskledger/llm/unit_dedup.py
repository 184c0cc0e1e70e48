"""Deduplicate lines or paragraphs across a corpus, keeping the first occurrence of each.

Line-level matching misses passages pasted into the middle of a line, so selected word n-grams are
also used as deduplication units. Selection is content-based (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003), so every copy of a passage yields the same n-grams regardless of position. The
first and last n-grams of a duplicate span are then extended word by word for as long as they match
the retained occurrence.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from riskledger.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from riskledger.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    read_corpus_table,
    join_on_document_key,
)
from riskledger.llm.ngrams import Words, folded_words, split_words, winnowed_ngrams
from riskledger.operators.skew import skew_join, union_by_name
from riskledger.sources.scratch import materialize

LINE_BREAK = r"\n"
PARAGRAPH_BREAK = r"\n(?:[ \t\r]*+\n)+"

# Trailing punctuation and whitespace removed along with the last word of a passage.
_TRAILING_PUNCTUATION = re.compile(r"[^\w\s]*[ \t]*")

_DIGEST_COLUMNS = ("upper", "lower")
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kept_doc_id": pa.int64(),
        "kept_start": pa.int64(),
    }
)
_EDIT_TYPE = pa.struct({"text": pa.string(), "removed": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class UnitRules:
    """Deduplication settings. Units are compared by their words, ignoring case and punctuation.

    Attributes:
        separator: Regex that ends a unit, such as ``LINE_BREAK`` or ``PARAGRAPH_BREAK``.
        min_words: Minimum number of words for a line or paragraph to count as a unit.
        run_words: N-gram length in words. Shorter duplicates are kept unless they are a whole line
            or paragraph. If None, only whole lines or paragraphs are compared.
        passage_words: Duplicates of at least this many words always contain a selected n-gram, so
            they are guaranteed to be detected.
    """

    separator: str = LINE_BREAK
    min_words: int = 1
    run_words: int | None = 26
    passage_words: int = 50

    def __post_init__(self) -> None:
        if (
            self.run_words
            and not self.run_words <= self.passage_words < 2 * self.run_words
        ):
            raise ValueError(
                "a run must be over half of a passage, and no longer than one"
            )


def _hash_spans(words: Words, starts: np.ndarray, ends: np.ndarray, seed: int) -> dict:
    """Return the 128-bit digest of each word span as two 64-bit columns."""
    hashes = memoryview(words.hashes)
    bounds = zip(starts.tolist(), ends.tolist())
    digests = b"".join(
        xxh3_128_digest(hashes[start:end], seed) for start, end in bounds
    )
    return dict(zip(_DIGEST_COLUMNS, np.frombuffer(digests, np.int64).reshape(-1, 2).T))


def _lines(texts: list[str], words: Words, rules: UnitRules) -> tuple[np.ndarray, dict]:
    """Return the row index, span and digest of each line or paragraph.

    Spans include the trailing separator.
    """
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    separator_matches = zip(
        text_offsets.tolist(), map(re.compile(rules.separator).finditer, texts)
    )
    line_ends = [
        offset + match.end()
        for offset, matches in separator_matches
        for match in matches
    ]
    boundaries = np.union1d(text_offsets, np.array(line_ends, np.int64))
    word_offsets = np.searchsorted(text_offsets[words.rows] + words.starts, boundaries)
    line_indices = np.flatnonzero(np.diff(word_offsets) >= max(rules.min_words, 1))
    row_indices = words.rows[word_offsets[line_indices]]
    return row_indices, {
        "start": boundaries[line_indices] - text_offsets[row_indices],
        "end": boundaries[line_indices + 1] - text_offsets[row_indices],
        "is_run": np.zeros(len(row_indices), bool),
        **_hash_spans(
            words, word_offsets[line_indices], word_offsets[line_indices + 1], seed=0
        ),
    }


def _hash_ngrams(words: Words, rules: UnitRules) -> tuple[np.ndarray, dict]:
    """Return the row index, span and digest of each winnowed n-gram.

    N-grams use a different hash seed so that a line cannot be a duplicate of its own n-gram.
    """
    ngram_starts = winnowed_ngrams(words, rules.run_words, rules.passage_words)
    ngram_ends = ngram_starts + rules.run_words
    return words.rows[ngram_starts], {
        "start": words.starts[ngram_starts],
        "end": words.starts[ngram_ends - 1] + words.lengths[ngram_ends - 1],
        "is_run": np.ones(len(ngram_starts), bool),
        **_hash_spans(words, ngram_starts, ngram_ends, seed=1),
    }


def find_duplicate_units(
    docs_df: DataFrame, rank: Column | str = "doc_id", rules: UnitRules = UnitRules()
) -> DataFrame:
    """Return each duplicate unit, with the key and ``start`` of its first occurrence in ``kept``.

    ``start`` and the exclusive ``end`` are code point offsets into the original text. The first
    occurrence is found by partial aggregation, which tolerates skew from very frequent units.
    """

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            texts = batch["text"].fill_null("").to_pylist()
            words = split_words(texts, folded_words())
            unit_groups = [_lines(texts, words, rules)]
            if rules.run_words:
                unit_groups.append(_hash_ngrams(words, rules))
            for row_indices, unit_columns in unit_groups:
                doc_columns = {
                    name: batch[name].take(row_indices)
                    for name in ("rank", *DOCUMENT_KEY)
                }
                yield pa.record_batch(doc_columns | unit_columns)

    rank = col(rank) if isinstance(rank, str) else rank
    ranked_df = select_keyed_texts(docs_df, rank.alias("rank"))
    units_df = ranked_df.mapInArrow(
        hash_units,
        f"rank {ranked_df.schema['rank'].dataType.simpleString()}, doc_id BIGINT, text_hash BIGINT, "
        "start BIGINT, end BIGINT, is_run BOOLEAN, upper BIGINT, lower BIGINT",
    )
    # Most units are unique, and counting by half of the digest is enough to filter them out.
    candidates_df = (
        units_df.groupBy("upper").count().where(col("count") > 1).select("upper")
    )
    units_df = materialize(
        units_df.join(materialize(candidates_df, "recurring"), "upper", "semi"), "units"
    )
    occurrence = struct("rank", struct(*DOCUMENT_KEY, "start").alias("kept"))
    first_occurrences_df = units_df.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(occurrence).alias("first")
    )
    return (
        skew_join(units_df, first_occurrences_df, _DIGEST_COLUMNS)
        .where(occurrence > col("first"))
        .select(*DOCUMENT_KEY, "start", "end", "is_run", "first.kept")
    )


def _extract_context(
    docs_df: DataFrame, boundaries_df: DataFrame, rules: UnitRules
) -> DataFrame:
    """Return the context ``before`` and ``after`` each ``kept`` n-gram that winnowing may miss.

    Start offsets are grouped by retained document, so its text is transferred only once regardless
    of how many documents duplicate it.
    """

    def slice_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            texts = batch["text"].to_pylist()
            words = split_words(texts, folded_words())
            starts, offsets = from_list_array(batch["starts"])
            row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            ngram_starts = np.searchsorted(
                words.rows << 32 | words.starts, row_indices << 32 | starts
            )
            ngram_ends = ngram_starts + rules.run_words
            context_starts = np.maximum(
                ngram_ends - rules.passage_words, words.offsets[row_indices]
            )
            context_ends = np.minimum(
                ngram_starts + rules.passage_words, words.offsets[row_indices + 1]
            )
            word_ends = words.starts + words.lengths
            spans = {
                "before": zip(row_indices, words.starts[context_starts], starts),
                "after": zip(
                    row_indices, word_ends[ngram_ends - 1], word_ends[context_ends - 1]
                ),
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
                | {"start": starts}
                | {
                    side: [texts[row][start:end] for row, start, end in spans[side]]
                    for side in spans
                }
            )

    kept_starts = boundaries_df.select("kept.*").groupBy(*DOCUMENT_KEY)
    kept_starts = materialize(
        kept_starts.agg(collect_set("start").alias("starts")), "originals"
    )
    kept_docs_df = join_on_document_key(
        docs_df.select("doc_id", "text"), kept_starts, "inner"
    )
    return (
        select_keyed_texts(kept_docs_df, col("starts"))
        .mapInArrow(
            slice_context,
            "doc_id BIGINT, text_hash BIGINT, start BIGINT, before STRING, after STRING",
        )
        .select(struct(*DOCUMENT_KEY, "start").alias("kept"), "before", "after")
        .distinct()
    )


def _find_lines_and_boundaries(
    repeats: DataFrame, docs_df: DataFrame, rules: UnitRules
) -> DataFrame:
    """Return duplicate lines, plus the first and last n-gram of each overlapping sequence.

    Boundary n-grams are joined with their context from ``_extract_context``. The last one has
    ``continues`` set to link it to the first.
    """
    window = Window.partitionBy(*DOCUMENT_KEY, "is_run").orderBy("start")
    overlaps_prev = lag("end", default=0).over(window) > col("start")
    overlaps_next = coalesce(lead("start").over(window) < col("end"), lit(False))
    flagged_df = repeats.withColumns(
        {"continues": overlaps_prev, "is_inner": overlaps_prev & overlaps_next}
    )
    outer_df = materialize(flagged_df.where("NOT is_inner").drop("is_inner"), "repeats")
    boundaries_df = outer_df.where("is_run")
    return union_by_name(
        [
            outer_df.where("NOT is_run"),
            skew_join(
                boundaries_df, _extract_context(docs_df, boundaries_df, rules), "kept"
            ),
        ]
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] == right[:size], False).argmin())


def _extend_boundaries(text: str, spans: list[dict]) -> None:
    """Extend sorted boundary spans in place over the words that match their context.

    The first span of each overlapping sequence is also extended to the end of the last one.
    """
    contexts = [span[side] for span in spans for side in ("before", "after")]
    words = split_words([text, *contexts], folded_words())
    doc_hashes, *context_hashes = np.split(words.hashes, words.offsets[1:-1])
    starts, *context_starts = np.split(words.starts, words.offsets[1:-1])
    for span, before, before_starts, after in zip(
        spans, context_hashes[::2], context_starts[::2], context_hashes[1::2]
    ):
        start_word, end_word = np.searchsorted(starts, [span["start"], span["end"]])
        if num_matched := _common_prefix_length(
            doc_hashes[:start_word][::-1], before[::-1]
        ):
            span["start"] = int(starts[start_word - num_matched])
            span["kept_start"] -= len(span["before"]) - int(before_starts[-num_matched])
        end_word += _common_prefix_length(doc_hashes[end_word:], after)
        span["end"] = _TRAILING_PUNCTUATION.match(
            text, starts[end_word - 1] + words.lengths[end_word - 1]
        ).end()
    for span, next_span in pairwise(spans):
        if next_span["continues"]:
            span["end"] = max(span["end"], next_span["end"])


def _remove_spans(text: str, repeats: list[dict]) -> dict:
    """Return the deduplicated text and the removed spans, with overlapping spans merged."""
    if boundary_spans := [
        duplicate for duplicate in repeats if duplicate["before"] is not None
    ]:
        _extend_boundaries(text, boundary_spans)
    removed: list[dict] = []
    for duplicate in sorted(repeats, key=lambda span: (span["start"], -span["end"])):
        if removed and duplicate["start"] < removed[-1]["end"]:
            removed[-1]["end"] = max(removed[-1]["end"], duplicate["end"])
        else:
            removed.append(duplicate)
    starts = [0, *(span["end"] for span in removed)]
    ends = [*(span["start"] for span in removed), len(text)]
    return {
        "text": "".join(text[start:end] for start, end in zip(starts, ends)),
        "removed": removed,
    }


def _remove_spans_batch(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    def deduplicate_slice(batch: pa.RecordBatch) -> pa.Array:
        pairs = zip(batch["text"].to_pylist(), batch["repeats"].to_pylist())
        return pa.array(
            [_remove_spans(text, spans) if spans else None for text, spans in pairs],
            _EDIT_TYPE,
        )

    slices = split_text_batches([pa.record_batch({"text": texts, "repeats": repeats})])
    return pa.concat_arrays(list(map(deduplicate_slice, slices)))


def remove_duplicate_units(
    docs_df: DataFrame, rank: Column | str = "doc_id", rules: UnitRules = UnitRules()
) -> DataFrame:
    """Remove duplicate spans from each row's ``text`` and record their offsets in ``removed``.

    The retained occurrence is the first when ordered by ``rank``, document ID (nulls first for
    both), text hash and offset, so duplicates within a document are also removed. A passage is
    removed from its first word to its last. The only exception is when an even earlier text
    contains just part of it, which can leave fewer than ``run_words`` words at its ends.

    Null and empty texts are unchanged, and long texts are compared in full. Duplicate rows are
    treated as one document and get the same result. Empty input produces empty output. Other
    columns pass through, but an existing ``removed`` column is overwritten.
    """
    duplicates_df = _find_lines_and_boundaries(
        find_duplicate_units(docs_df, rank, rules), docs_df, rules
    ).withColumns({"kept_doc_id": col("kept.doc_id"), "kept_start": col("kept.start")})
    spans = sort_array(
        collect_set(struct(*_SPAN_TYPE.names, "continues", "before", "after"))
    )
    spans_df = materialize(
        duplicates_df.groupBy(*DOCUMENT_KEY).agg(spans.alias("removed")), "spans"
    )
    text, removed = col("text"), col("removed")
    remove_spans_udf = arrow_udf(_remove_spans_batch, from_arrow_type(_EDIT_TYPE))
    return (
        join_on_document_key(docs_df, spans_df)
        .withColumn(
            "removed", remove_spans_udf(when(removed.isNotNull(), text), removed)
        )
        .withColumns(
            {
                "text": coalesce(removed["text"], text),
                "removed": coalesce(removed["removed"], array()),
            }
        )
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages from each document and report the removed spans."""
    deduplicated_df = remove_duplicate_units(
        read_corpus_table(spark, data_dir, "documents")
    )
    removed_chars = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated_df.select(
        "doc_id", "text", removed_chars.alias("removed_chars"), "removed"
    )
