"""Approximate nearest neighbour search by inner product, using multi-index hashing.

A rotation learned by iterative quantization (Gong and Lazebnik, 2011) maps each vector to a
64-bit code. Codes are split into substrings, each with its own hash table. A code within Hamming
radius r of a query is within r / substrings of it in at least one table, so probing finds all such
codes (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
Candidates are re-ranked using the original vectors.

The index is sharded by a hash of the id, so duplicate vectors cannot make a bucket too large for
one task. Every query block is searched against every shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from riskledger.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from riskledger.llm.corpus import bounded_sample, read_corpus_table
from riskledger.sources.scratch import materialize

CODE_BITS = 64

_DISTANCES = np.arange(CODE_BITS + 1)
_CODES_AT_DISTANCE = np.array([math.comb(CODE_BITS, d) for d in _DISTANCES], float)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CodeIndex:
    """The learned rotation and the indexed rows (``vec_id``, ``embedding``, ``code``, ``shard``)."""

    rotation: np.ndarray
    rows: DataFrame
    shards: int


class SubstringTables:
    """Multi-index hash tables for one shard, mapping each substring value to its rows."""

    def __init__(self, codes: np.ndarray):
        # Substrings of log2(rows) bits give about one row per bucket.
        num_tables = math.ceil(CODE_BITS / min(max(len(codes).bit_length(), 4), 22))
        bounds = np.linspace(0, CODE_BITS, num_tables + 1).astype(np.int64)
        sizes = 1 << np.diff(bounds)
        self._shifts = bounds[:-1]
        self._masks = sizes - 1
        self._bases = lengths_to_offsets(sizes)

        buckets = self._buckets(codes[:, None]).ravel()
        self._rows = (np.argsort(buckets, kind="stable") // num_tables).astype(np.int32)
        self._codes = codes[self._rows]
        self._sizes = np.bincount(buckets, minlength=self._bases[-1])
        self._starts = lengths_to_offsets(self._sizes)

        # A probe that flips f bits in table t is first needed at radius f * num_tables + t.
        table_ids = np.repeat(np.arange(num_tables), sizes)
        flip_masks = concat_ranges(0, sizes)
        probe_radii = (
            np.bitwise_count(flip_masks).astype(np.int64) * num_tables + table_ids
        )
        order = np.argsort(probe_radii, kind="stable")
        self._probe_tables = table_ids[order]
        self._probe_flips = flip_masks[order]
        self._probes_within = np.searchsorted(
            probe_radii[order], _DISTANCES, side="right"
        )

    def __len__(self) -> int:
        return len(self._shifts)

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        return self._bases[:-1] + (codes >> self._shifts & self._masks)

    def within(self, code: np.int64, radius: int, inner_radius: int = -1) -> np.ndarray:
        """Return the rows whose Hamming distance from ``code`` is in ``(inner_radius, radius]``."""
        probes = slice(self._probes_within[radius])
        table_ids = self._probe_tables[probes]
        substrings = code >> self._shifts & self._masks
        buckets = self._bases[table_ids] + (
            substrings[table_ids] ^ self._probe_flips[probes]
        )
        entries = concat_ranges(self._starts[buckets], self._sizes[buckets])
        distances = np.bitwise_count((self._codes[entries] ^ code).view(np.uint64))
        rows = np.sort(
            self._rows[entries[(distances <= radius) & (distances > inner_radius)]]
        )
        return rows[run_start_mask(rows)]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        from_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), dimensions)
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=-1, initial=0.0)


def _encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotation > 0, axis=1).view(np.int64).ravel()


def learn_rotation(
    sample: np.ndarray, seed: int = 0, iterations: int = 20
) -> np.ndarray:
    """Learn an orthogonal map to ``CODE_BITS`` dimensions that reduces quantization error."""
    unit_vectors = sample / _norms(sample)[:, None]
    # The random initialization keeps a small weight to fix axes the sample leaves unconstrained.
    initial = np.random.default_rng(seed).standard_normal((sample.shape[1], CODE_BITS))
    rotation = initial
    for _ in range(iterations):
        quantized = np.sign(unit_vectors @ rotation)
        u, _, vt = np.linalg.svd(
            unit_vectors.T @ quantized + initial, full_matrices=False
        )
        rotation = u @ vt
    return rotation


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with an id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _deduplicate_vectors(valid_df: DataFrame, dimensions: int) -> DataFrame:
    matching_df = valid_df.filter(size("embedding") == dimensions)
    return matching_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def build_index(
    vectors: DataFrame,
    sample_rows: int = 10_000,
    shard_rows: int = 32_768,
    seed: int = 0,
) -> CodeIndex:
    """Index all valid vectors of the most common dimension, preferring the smallest on ties.

    The rotation is learned from a hash-based sample of at most ``sample_rows`` vectors. Each task
    holds one shard, so set ``shard_rows`` as high as memory allows: fewer shards mean less query
    fan-out.
    """
    valid_df = filter_valid_vectors(vectors)
    length_counts = valid_df.groupBy(size("embedding").alias("length")).count()
    dimensions, row_count = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = materialize(_deduplicate_vectors(valid_df, dimensions), "vectors")

    sample = bounded_sample(valid_df, "vec_id", sample_rows, seed).toArrow()[
        "embedding"
    ]
    rotation = learn_rotation(_to_matrix(sample, dimensions), seed)

    @arrow_udf("long")
    def encode_embeddings(embeddings: pa.Array) -> pa.Array:
        return pa.array(_encode(_to_matrix(embeddings, dimensions), rotation))

    num_shards = max(1, math.ceil(row_count / shard_rows))
    shard_id = pmod(xxhash64("vec_id"), lit(num_shards))
    indexed_df = valid_df.withColumns(
        {"code": encode_embeddings("embedding"), "shard": shard_id}
    )
    return CodeIndex(rotation, indexed_df, num_shards)


def _hamming_radius(cosine: float, miss_prob: float) -> int:
    """Return the radius that covers a vector at ``cosine`` with probability ``1 - miss_prob``.

    Each bit differs with probability angle / pi.
    """
    flip_prob = math.acos(min(max(cosine, -1.0), 1.0)) / math.pi
    pmf = (
        _CODES_AT_DISTANCE * flip_prob**_DISTANCES * (1 - flip_prob) ** _DISTANCES[::-1]
    )
    return int(np.count_nonzero(np.cumsum(pmf[:0:-1]) >= miss_prob))


def _search_shard(
    shard: pa.Table, queries: pa.Table, rotation: np.ndarray, k: int, miss_prob: float
) -> pa.Table:
    """Find each query's top ``k`` in a shard, growing the radius until better hits are unlikely."""
    if not len(shard) or not len(queries):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"], len(rotation))
    tables = SubstringTables(shard["code"].to_numpy())
    norms = _norms(vectors)
    min_norm, max_norm = norms.min(), norms.max()
    query_vecs = _to_matrix(queries["embedding"], len(rotation))

    results = []
    for qid, query, code in zip(
        queries["vec_id"].to_numpy(), query_vecs, _encode(query_vecs, rotation)
    ):
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        radius, target_radius = -1, CODE_BITS
        while radius < target_radius:
            prev_radius = radius
            radius = min(radius + len(tables), target_radius)
            candidates = tables.within(code, radius, prev_radius)
            candidates = candidates[ids[candidates] != qid]
            top_ids = np.append(top_ids, ids[candidates])
            scores = np.append(scores, np.einsum("ij,j->i", vectors[candidates], query))
            top_ids, scores = _top(top_ids, scores, k)
            if len(top_ids) == k:
                norm_bound = max_norm if scores[-1] > 0 else min_norm
                target_radius = _hamming_radius(
                    scores[-1] / norm_bound / _norms(query), miss_prob
                )
        results.append((np.full(len(top_ids), qid), top_ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), schema=_SEARCH_RESULT_SCHEMA
    )


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        top_mask = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[top_mask], scores[top_mask]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search(
    index: CodeIndex,
    queries: DataFrame,
    k: int,
    miss_prob: float = 0.1,
    block_rows: int = 65_536,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``, the double-precision
    inner product. Ties go to the smaller id, and the row with the query's own id is excluded. The
    true k-th neighbour is missed with probability of about ``miss_prob``, and closer neighbours
    less often; 0 makes the search exact.

    Indexed rows and queries are skipped if the id is null, or if the vector is null, zero,
    non-finite, contains a null or does not match the index dimension. Duplicate ids keep the
    lexicographically smallest vector. The result is empty if either input is empty. Other columns
    are ignored.
    """
    rotation = index.rotation
    queries = _deduplicate_vectors(filter_valid_vectors(queries), len(rotation))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    replicated_queries = queries.withColumn(
        "shard", explode_range(index.shards)
    ).withColumn("block", pmod(xxhash64("vec_id"), lit(num_blocks)))
    candidates_df = (
        index.rows.withColumn("block", explode_range(num_blocks))
        .groupBy("shard", "block")
        .cogroup(replicated_queries.groupBy("shard", "block"))
        .applyInArrow(
            lambda shard, query_block: _search_shard(
                shard, query_block, rotation, k, miss_prob
            ),
            "query_id BIGINT, vec_id BIGINT, score DOUBLE",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return candidates_df.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(
    index: CodeIndex, queries: DataFrame, k: int, miss_prob: float = 0.1
) -> float:
    """Return the recall@k of ``search``, or 1 if there are no true neighbours.

    The ground truth requires an exhaustive search, so keep the query set small.
    """
    approx_df, exact_df = (search(index, queries, k, prob) for prob in (miss_prob, 0))
    joined_df = exact_df.drop("rank").join(approx_df, ["query_id", "vec_id"], "left")
    hits, total = joined_df.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each id divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20)
