"""Select high-quality documents by importance resampling.

The target text and the raw corpus are each modeled as a bag of hashed n-grams. A document's
importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the
log weights and taking the top k samples k documents without replacement, in proportion to their
weights. See Xie, Santurkar, Ma and Liang, "Data selection for language models via importance
resampling" (2023).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from riskledger.llm.arrays import lengths_to_offsets, run_start_mask, split_text_batches
from riskledger.llm.corpus import (
    DOCUMENT_KEY,
    bounded_sample,
    key_columns,
    select_keyed_texts,
    read_corpus_table,
)
from riskledger.llm.ngrams import ngrams, split_words, words_and_signs
from riskledger.llm.ordering import number_rows
from riskledger.operators.skew import skew_join
from riskledger.sources.scratch import materialize

# Replaces a token equal to the previous one, so that all consecutive repeats map to one feature.
_REPEAT_MARKER = np.uint64(1)

# Lower than any log weight, but small enough in magnitude that the noise still spreads empty texts
# across tasks.
_NULL_WEIGHT_SENTINEL = -1e9


@dataclass(frozen=True)
class ResamplingRules:
    """Settings for the n-gram models and for sampling.

    Attributes:
        buckets: Number of hash buckets for unigram and bigram features, i.e. the model size.
        prior: Smoothing pseudocount. A feature with this expected count in the target has its
            ratio shrunk halfway toward 1.
        passage_ngrams: Log weights are normalized to a passage of this many n-grams, so that
            document length does not dominate sampling.
        max_target_rows: Maximum number of labeled documents, sampled by hash, used to fit the
            target model. The raw model is always fitted on the whole corpus.
    """

    buckets: int = 1 << 18
    prior: float = 20.0
    passage_ngrams: int = 256
    max_target_rows: int = 200_000
    seed: int = 0


def _hash_features(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every unigram and bigram."""
    tokens = split_words(texts, words_and_signs())
    is_run_start = run_start_mask(tokens.hashes) | run_start_mask(tokens.rows)
    tokens = tokens._replace(
        hashes=np.where(is_run_start, tokens.hashes, _REPEAT_MARKER)
    )
    hashes, starts = map(np.concatenate, zip(ngrams(tokens, 1), ngrams(tokens, 2)))
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64), tokens.rows[starts]


def fit_log_ratios(
    docs: DataFrame, target_ids: DataFrame, rules: ResamplingRules = ResamplingRules()
) -> np.ndarray:
    """Estimate each bucket's log ratio of target probability to whole-corpus probability.

    If there is no target text, all ratios are 1 (a log ratio of 0).
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, rules.buckets), np.int64)
        for batch in split_text_batches(batches):
            features, row_indices = _hash_features(batch["text"], rules.buckets)
            np.add.at(raw_counts, features, 1)
            np.add.at(
                target_counts,
                features[np.asarray(batch["is_target"].is_valid())[row_indices]],
                1,
            )
        nonzero = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": raw_counts[nonzero],
                "target": target_counts[nonzero],
            }
        )

    targets = target_ids.select("doc_id").distinct().withColumn("is_target", lit(True))
    target_sample = bounded_sample(targets, "doc_id", rules.max_target_rows, rules.seed)
    totals = (
        docs.select("doc_id", "text")
        .join(broadcast(target_sample), "doc_id", "left")
        .mapInArrow(count_features, "bucket BIGINT, raw BIGINT, target BIGINT")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    bucket_ids, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    log_ratios = np.zeros(rules.buckets)
    if target_counts.any():
        expected = raw_counts * (target_counts.sum() / raw_counts.sum())
        log_ratios[bucket_ids] = np.log(
            (target_counts + rules.prior) / (expected + rules.prior)
        )
    return log_ratios


def _compute_log_weights(
    texts: pa.Array, log_ratios: np.ndarray, rules: ResamplingRules
) -> pa.Array:
    features, row_indices = _hash_features(texts, len(log_ratios))
    counts = np.bincount(row_indices, minlength=len(texts))
    means = np.bincount(row_indices, log_ratios[features], len(texts)) / np.maximum(
        counts, 1
    )
    return pa.array(means * rules.passage_ngrams, mask=counts == 0)


def compute_importance_weights(
    docs: DataFrame,
    model: Broadcast[np.ndarray],
    rules: ResamplingRules = ResamplingRules(),
) -> DataFrame:
    """Return ``DOCUMENT_KEY`` and ``log_weight`` per row; texts with no tokens get a null weight."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            weights = _compute_log_weights(batch["text"], model.value, rules)
            yield batch.select(DOCUMENT_KEY).append_column("log_weight", weights)

    return select_keyed_texts(docs).mapInArrow(
        score_batches, "doc_id BIGINT, text_hash BIGINT, log_weight DOUBLE"
    )


def estimate_high_quality_count(weights: DataFrame, labels: DataFrame) -> int:
    """Count documents above the weight threshold that best separates positive and negative labels.

    If either class has no labels, count all documents with a non-null weight.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # Log ratios are bounded by the log of the corpus size, so there are at most a few thousand bins.
    histogram = (
        skew_join(
            weights.filter(col("log_weight").isNotNull()), doc_labels, "doc_id", "left"
        )
        .groupBy(floor("log_weight").alias("level"))
        .agg(count("*"), count_if(col("quality") == 1), count_if(col("quality") == 0))
        .toArrow()
        .sort_by("level")
    )
    bins, doc_counts, positives, negatives = (
        column.to_numpy() for column in histogram.columns
    )
    if not (positives.any() and negatives.any()):
        return int(doc_counts.sum())
    errors = (lengths_to_offsets(positives) - lengths_to_offsets(negatives))[:-1]
    best_splits = np.flatnonzero(errors == errors.min())
    lower_bin = bins[best_splits[0] - 1] if best_splits[0] else bins[0] - 1
    return int(doc_counts[bins > (lower_bin + bins[best_splits[-1]]) / 2].sum())


def _gumbel_noise(seed: int, key_cols: Iterable[Column | str]) -> Column:
    """Derive Gumbel noise from a hash of the document key so that task retries are deterministic."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 12)
    return -log(-log((bits + 0.5) / 2.0**52))


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``draw`` rank and a ``keep`` flag for the top ``k`` rows with a weight."""
    sort_key = -(
        coalesce("log_weight", lit(_NULL_WEIGHT_SENTINEL))
        + _gumbel_noise(seed, DOCUMENT_KEY)
    )
    ranked = number_rows(weights, sort_key, list(map(col, DOCUMENT_KEY)), "draw").rows
    return ranked.withColumn("keep", (col("draw") < k) & col("log_weight").isNotNull())


def _resample(
    docs: DataFrame, labels: DataFrame, k: int | None, rules: ResamplingRules
) -> tuple[Broadcast[np.ndarray], DataFrame]:
    labels = labels.select("doc_id", col("quality").cast("int"))
    log_ratios = fit_log_ratios(docs, labels.filter(col("quality") == 1), rules)
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)
    weights = materialize(compute_importance_weights(docs, model, rules), "weights")
    if k is None:
        k = estimate_high_quality_count(weights, labels)
    return model, gumbel_top_k(weights, k, rules.seed)


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    rules: ResamplingRules = ResamplingRules(),
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``log_weight``, the ``draw`` rank and a ``keep`` flag for each row.

    The target set contains the documents whose ``doc_id`` has a ``quality`` of 1 in ``labels``.
    ``k`` defaults to the estimated number of high-quality documents in the whole corpus.

    Null, empty and blank texts get a null weight and are never kept. Null labels are ignored, and
    if there are no labels, all non-blank texts are kept. Rows with null IDs are scored normally,
    and duplicate rows get consecutive ranks. Long texts are not truncated, and the noise breaks
    ties between equal weights. Empty input produces empty output. Other columns are not read.
    """
    return _resample(docs, labels, k, rules)[1]


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rules: ResamplingRules = ResamplingRules()
) -> DataFrame:
    """Return all rows and columns of the documents selected by ``resample_by_quality``.

    Each text is rescored and compared with the lowest selected score, which is cheaper than
    shuffling the corpus to join it with the sampling results.
    """
    model, ranked = _resample(docs, labels, None, rules)
    noisy_score = col("log_weight") + _gumbel_noise(rules.seed, DOCUMENT_KEY)
    (min_score,) = ranked.filter("keep").agg(F.min(noisy_score)).first()

    @arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _compute_log_weights(batch["text"], model.value, rules)
                for batch in batches
            ]
        )

    return docs.filter(
        log_weight("text") + _gumbel_noise(rules.seed, key_columns()) >= lit(min_score)
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it was sampled."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_quality(docs, labels).select(
        "doc_id", "keep", "log_weight", "draw"
    )
