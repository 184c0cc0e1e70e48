"""Detect benchmark items in training documents, including edited or reworded copies.

Rare word n-grams from the items serve as seeds. Passages around each seed are joined to the items
containing it, then verified with word-level Smith-Waterman alignment. The corpus is scanned twice,
to count seeds and to extract passages, and only the passages are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    collect_set,
    cume_dist,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from riskledger.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
    to_list_array,
)
from riskledger.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    read_corpus_table,
    join_on_document_key,
    exclude_documents,
)
from riskledger.llm.ngrams import Words, folded_words, ngrams, split_words
from riskledger.operators.skew import skew_join
from riskledger.sources.scratch import materialize, materialize_counting

# The seed Bloom filter uses one byte per cell. Hitting its size cap only adds false positives.
_CELLS_PER_SEED = 256
_MAX_FILTER_BITS = 24


@dataclass(frozen=True)
class AlignmentRules:
    """Scores and thresholds for matching a passage to an item. Case and punctuation are ignored.

    Attributes:
        seed_words: The seed length in words. Shorter items have no seeds and are never detected.
        common_share: The fraction of an item's n-grams excluded as seeds, starting with the most
            frequent in the corpus. A copy with more than this fraction intact is always aligned,
            regardless of how often the item was copied.
        match: The score for a matching word.
        mismatch: The penalty for a substituted word.
        gap: The penalty for an inserted or deleted word.
        min_similarity: The minimum score, as a fraction of the score of a verbatim copy.
        min_words: The score must also reach that of this many matching words, or of the whole item
            if it is shorter.
        passage_words: The score of this many matching words is sufficient for any item length.
            Every window of this length keeps its rarest n-gram as a seed, even if it is common,
            so a verbatim passage of this length is always detected.
    """

    seed_words: int = 3
    common_share: float = 0.2
    match: int = 2
    mismatch: int = 1
    gap: int = 1
    min_similarity: float = 0.5
    min_words: int = 8
    passage_words: int = 13

    def __post_init__(self) -> None:
        if self.passage_words < self.seed_words:
            raise ValueError("a passage must be at least as long as a seed")


def local_alignment(
    item: np.ndarray, passage: np.ndarray, rules: AlignmentRules = AlignmentRules()
) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score and its word range ``[start, end)`` in the passage.

    Only one row of the scoring matrix is kept in memory. Each cell packs its score into the upper
    32 bits and its alignment's start index into the lower 32, so no traceback is needed.
    """
    match, mismatch, gap = (
        weight << 32 for weight in (rules.match, rules.mismatch, rules.gap)
    )
    zero_score_row = np.arange(len(passage) + 1)
    gap_costs = zero_score_row * gap
    row, best_cell, end = zero_score_row, 0, 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, match, -mismatch)
        row = np.maximum(zero_score_row, row - gap)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        max_index = int(row.argmax())
        if row[max_index] >> 32 > best_cell >> 32:
            best_cell, end = int(row[max_index]), max_index
    score, start = divmod(best_cell, 1 << 32)
    return score, start, end


def _read_items(benchmark: DataFrame, rules: AlignmentRules) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"], folded_words())
            seeds, positions = ngrams(words, rules.seed_words)
            yield pa.record_batch(
                {
                    "item": batch["item"],
                    "item_id": batch["item_id"],
                    "item_words": to_list_array(
                        words.hashes.view(np.int64), words.offsets
                    ),
                    "seeds": to_list_array(
                        seeds.view(np.int64), np.searchsorted(positions, words.offsets)
                    ),
                }
            )

    return (
        benchmark.select(col("item_id").cast("long"), "text")
        .distinct()
        .withColumn("item", xxhash64("item_id", "text"))
        .mapInArrow(
            tokenize_batches,
            "item BIGINT, item_id BIGINT, item_words ARRAY<BIGINT>, seeds ARRAY<BIGINT>",
        )
    )


def _build_seed_bloom_filter(
    seeds: DataFrame, seed_count: int
) -> Broadcast[np.ndarray]:
    """Broadcast a Bloom filter whose cells hold the bit length of their seeds' max item length."""
    cell_count = 1 << min((seed_count * _CELLS_PER_SEED).bit_length(), _MAX_FILTER_BITS)
    hash_halves = array("seed", shiftrightunsigned("seed", 32))
    occupied_cells = (
        seeds.select(explode(hash_halves).alias("half"), "length")
        .groupBy(col("half").bitwiseAND(cell_count - 1).cast("int"))
        .agg(F.length(F.bin(F.max("length"))).cast("byte"))
        .toArrow()
    )
    bloom_filter = np.zeros(cell_count, np.int8)
    bloom_filter[occupied_cells[0].to_numpy()] = occupied_cells[1].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bloom_filter)


def _probe_bloom_filter(
    words: Words, bloom_filter: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate seed hashes, their start positions and upper bounds on item length."""
    hashes, positions = ngrams(words, ngram_size)
    hashes = hashes.view(np.int64)
    mask = len(bloom_filter) - 1
    candidate_indices = np.flatnonzero(bloom_filter[hashes & mask])
    hashes = hashes[candidate_indices]
    positions = positions[candidate_indices]
    bit_lengths = np.minimum(
        bloom_filter[hashes & mask], bloom_filter[hashes >> 32 & mask]
    ).astype(np.int64)
    return (
        hashes[bit_lengths > 0],
        positions[bit_lengths > 0],
        1 << bit_lengths[bit_lengths > 0],
    )


def _select_rare_seeds(
    docs: DataFrame, items: DataFrame, rules: AlignmentRules
) -> DataFrame:
    """Return ``item``, ``length`` and ``seed`` for seeds that are rare in their item or passage."""
    seeds = items.select(
        "item",
        size("item_words").alias("length"),
        posexplode("seeds").alias("place", "seed"),
    )
    bloom_filter = _build_seed_bloom_filter(seeds, seeds.count())

    def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"], folded_words())
            seed_hashes, _, _ = _probe_bloom_filter(
                words, bloom_filter.value, rules.seed_words
            )
            yield pa.record_batch(
                list(np.unique(seed_hashes, return_counts=True)), ["seed", "times"]
            )

    seed_counts = docs.select("text").mapInArrow(
        count_seeds, "seed BIGINT, times BIGINT"
    )
    seed_counts = seed_counts.groupBy("seed").agg(F.sum("times").alias("times"))
    passage_window = Window.partitionBy("item").orderBy("place")
    passage_window = passage_window.rowsBetween(
        0, rules.passage_words - rules.seed_words
    )
    rarest = F.min(when(col("times").isNotNull(), struct("times", "seed"))).over(
        passage_window
    )
    is_full_window = col("place") + rules.passage_words <= col("length")
    rarest_seeds = collect_set("rarest").over(Window.partitionBy("item"))
    frequency_window = Window.partitionBy("item").orderBy(desc("times"), "seed")
    return (
        skew_join(seeds, seed_counts, "seed", "left")
        .withColumn("rarest", when(is_full_window, rarest["seed"]))
        .withColumn("is_rarest", array_contains(rarest_seeds, col("seed")))
        .drop("place", "rarest")
        .distinct()
        .withColumn("share", cume_dist().over(frequency_window))
        .filter((col("share") > rules.common_share) | col("is_rarest"))
        .filter(col("times").isNotNull())
        .select("item", "length", "seed")
    )


def _extract_passages(
    docs: DataFrame, bloom_filter: Broadcast[np.ndarray], rules: AlignmentRules
) -> DataFrame:
    """Extract the word spans around seed hits, with the seeds' relative positions in ``places``."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"], folded_words())
            seeds, positions, item_lengths = _probe_bloom_filter(
                words, bloom_filter.value, rules.seed_words
            )
            if not len(seeds):
                continue
            row_indices = words.rows[positions]
            radius = item_lengths * _stretch(rules)
            lower_bounds = np.maximum(positions - radius, words.offsets[row_indices])
            lower_bounds = np.minimum.accumulate(lower_bounds[::-1])[::-1]
            upper_bounds = np.maximum.accumulate(
                np.minimum(positions + radius, words.offsets[row_indices + 1])
            )
            seed_offsets = np.flatnonzero(
                np.concatenate([[True], lower_bounds[1:] >= upper_bounds[:-1], [True]])
            )
            passage_starts = lower_bounds[seed_offsets[:-1]]
            lengths = upper_bounds[seed_offsets[1:] - 1] - passage_starts
            word_indices = concat_ranges(passage_starts, lengths)
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    name: batch[name].take(words.rows[passage_starts])
                    for name in DOCUMENT_KEY
                }
                | {
                    "passage": words.starts[passage_starts],
                    "words": to_list_array(
                        words.hashes[word_indices].view(np.int64), offsets
                    ),
                    "starts": to_list_array(words.starts[word_indices], offsets),
                    "lengths": to_list_array(words.lengths[word_indices], offsets),
                    "seeds": to_list_array(seeds, seed_offsets),
                    "places": to_list_array(
                        positions - np.repeat(passage_starts, np.diff(seed_offsets)),
                        seed_offsets,
                    ),
                }
            )

    array_fields = (
        f"{name} ARRAY<BIGINT>"
        for name in ("words", "starts", "lengths", "seeds", "places")
    )
    return select_keyed_texts(docs).mapInArrow(
        extract_from_batches,
        f"doc_id BIGINT, text_hash BIGINT, passage BIGINT, {', '.join(array_fields)}",
    )


def _stretch(rules: AlignmentRules) -> int:
    """Return the maximum span of a qualifying alignment as a multiple of the item length."""
    return 1 + int(np.ceil(rules.match / rules.gap))


def _find_candidates(
    passages: DataFrame, seeds: DataFrame, rules: AlignmentRules
) -> DataFrame:
    """Return passage slices around each item's seeds, bounded by a small multiple of its length."""
    passages = passages.withColumn("passage", struct(*DOCUMENT_KEY, "passage"))
    hits = passages.select(
        "passage", inline(arrays_zip("seeds", "places")).alias("seed", "place")
    )
    radius = col("length") * _stretch(rules)
    windows = (
        skew_join(hits, seeds, "seed")
        .groupBy("passage", "item", "length", floor(col("place") / (2 * radius)))
        .agg(
            greatest(F.min("place") - radius, lit(0)).alias("low"),
            (F.max("place") + radius).alias("high"),
        )
    )
    start = (col("low") + 1).cast("int")
    length = (col("high") - col("low")).cast("int")
    return skew_join(windows, passages, "passage").select(
        *DOCUMENT_KEY,
        "item",
        *(
            F.slice(name, start, length).alias(name)
            for name in ("words", "starts", "lengths")
        ),
    )


def _align_candidates(candidates: DataFrame, rules: AlignmentRules) -> DataFrame:
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_words, item_offsets = from_list_array(batch["item_words"])
            words, offsets = from_list_array(batch["words"])
            pairs = zip(
                np.split(item_words, item_offsets[1:-1]), np.split(words, offsets[1:-1])
            )
            scores, match_starts, match_ends = np.array(
                [local_alignment(*pair, rules) for pair in pairs]
            ).T

            item_lengths = np.diff(item_offsets)
            required_words = np.maximum(
                rules.min_similarity * item_lengths,
                np.minimum(item_lengths, rules.min_words),
            )
            matched_rows = np.flatnonzero(
                scores >= np.minimum(required_words, rules.passage_words) * rules.match
            )
            starts, lengths = (
                from_list_array(batch[name])[0] for name in ("starts", "lengths")
            )
            yield pa.record_batch(
                {
                    name: batch[name].take(matched_rows)
                    for name in (*DOCUMENT_KEY, "item_id")
                }
                | {
                    "similarity": scores[matched_rows]
                    / (item_lengths[matched_rows] * rules.match),
                    "start": starts[offsets[matched_rows] + match_starts[matched_rows]],
                    "end": (starts + lengths)[
                        offsets[matched_rows] + match_ends[matched_rows] - 1
                    ],
                }
            )

    return candidates.mapInArrow(
        align_batches,
        "doc_id BIGINT, text_hash BIGINT, item_id BIGINT, "
        "similarity DOUBLE, start BIGINT, end BIGINT",
    )


def _select_best_matches(matches: DataFrame, *keys: str) -> DataFrame:
    """Return the most similar match per key, breaking ties by lowest item ID, then position."""
    value_cols = matches.drop(*keys).columns
    sort_key = struct(-col("similarity"), "item_id", "start", "end")
    best_df = matches.groupBy(*keys).agg(
        min_by(struct(*value_cols), sort_key).alias("best")
    )
    return best_df.select(*keys, "best.*")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: AlignmentRules = AlignmentRules()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    Each row has ``DOCUMENT_KEY``, ``item_id``, ``similarity`` (1 for a verbatim copy of the whole
    item), and the best match's code point offsets, ``start`` (inclusive) and ``end`` (exclusive).
    Partial copies also match, with a similarity of at most the fraction of the item they cover.

    Null and empty texts never match on either side, and long texts are searched in full. Ties go to
    the earliest match. Null IDs are preserved, duplicate rows count once, and the result is empty
    if either input is empty. Other columns are not read.
    """
    items = materialize(_read_items(benchmark, rules), "items")
    seeds, seed_count = materialize_counting(
        _select_rare_seeds(docs, items, rules), lit(True), "seeds"
    )
    passages = materialize(
        _extract_passages(docs, _build_seed_bloom_filter(seeds, seed_count), rules),
        "passages",
    )
    candidates = skew_join(
        _find_candidates(passages, seeds, rules), items.drop("seeds"), "item"
    )
    return _select_best_matches(
        _align_candidates(candidates, rules), *DOCUMENT_KEY, "item_id"
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: AlignmentRules = AlignmentRules()
) -> DataFrame:
    """Add a ``contaminated`` flag and the best match's columns (null if unmatched) to each row."""
    best_matches = materialize(
        _select_best_matches(find_leaks(docs, benchmark, rules), *DOCUMENT_KEY), "leaks"
    )
    return join_on_document_key(docs, best_matches).withColumn(
        "contaminated", col("similarity").isNotNull()
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: AlignmentRules = AlignmentRules()
) -> DataFrame:
    """Drop the rows that contain a benchmark item, preserving all columns."""
    contaminated_keys = (
        find_leaks(docs, benchmark, rules).select(*DOCUMENT_KEY).distinct()
    )
    return exclude_documents(docs, materialize(contaminated_keys, "leaks"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, best-matching benchmark item and match span."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = mark_contaminated(docs, items)
    return flagged_df.select(
        "doc_id", "contaminated", "item_id", "similarity", "start", "end"
    )
