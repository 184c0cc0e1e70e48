"""Per-document shingle sets, sorted by ascending frequency, for adaptive prefix filtering.

Two sets with a Jaccard similarity of t share at least m of their first ``n - ceil(t * n) + m``
shingles, for every m. A larger m scans more index entries but leaves fewer candidate pairs to
verify, so each document uses the m with the lowest estimated cost. See Wang, Li and Feng, "Can we
beat the prefix filtering?" (2012).

Sorting requires the document frequency of every shingle. Documents are hash-partitioned into
blocks, per-block counts are summed by shingle bucket, and totals above one are joined back to the
blocks. Each shingle is therefore shuffled as a four-byte key, once per block, regardless of how
many documents contain it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, size, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from riskledger.llm.arrays import (
    from_list_array,
    run_start_mask,
    split_text_batches,
    to_list_array,
)
from riskledger.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    estimate_partition_count,
    shuffle_partitions,
)
from riskledger.llm.ngrams import spaced_words, split_words, window_hashes

# Per-shingle cost of verifying a candidate pair, relative to joining one index entry.
_VERIFY_COST = 0.05

_COUNTS_SCHEMA = "block BIGINT, bucket BIGINT, keys ARRAY<INT>, counts ARRAY<INT>"
_PROFILE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "prefix": pa.int32(),
        "matches": pa.int32(),
        "commonness": pa.float32(),
    }
)


@dataclass(frozen=True)
class JoinRules:
    """Matching thresholds and task sizing for the similarity join.

    Attributes:
        shingle_words: Number of words per shingle. Text is split on ASCII whitespace and A-Z is
            lowercased. A shorter text yields one shingle, and a text with no words yields none.
        percent: Minimum Jaccard similarity for two sets to match, as a percentage.
        max_matches: Maximum number of shared prefix shingles that a document can require.
        block_bytes: Approximate bytes of text per task. A task needs about six times this much
            working memory. There is at least one block per shuffle partition.
    """

    shingle_words: int = 5
    percent: int = 80
    max_matches: int = 3
    block_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.max_matches) < 1:
            raise ValueError("percent must be from 1 to 100, and the counts at least 1")


def shingle_sets(texts: pa.Table, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    hash_sets = []
    for batch in split_text_batches(texts.to_batches()):
        words = split_words(batch["text"], spaced_words())
        shingles = window_hashes(words.hashes, shingle_size)
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if 0 < end - start < shingle_size:
                hash_sets.append(window_hashes(words.hashes[start:end], end - start))
            else:
                doc_shingles = np.sort(
                    shingles[start : max(start, end - shingle_size + 1)]
                )
                hash_sets.append(doc_shingles[run_start_mask(doc_shingles)])
    return hash_sets


def optimal_match_count(
    frequencies: np.ndarray, set_size: int, rules: JoinRules
) -> int:
    """Return the required prefix overlap m with the lowest estimated cost.

    ``frequencies`` holds the document frequencies of the shared shingles in ascending order. They
    give the number of index entries a prefix joins with. Each candidate document must match m
    times, so there is at most one candidate per m entries.
    """
    min_overlap = -(-set_size * rules.percent // 100)
    match_counts = np.arange(1, min(rules.max_matches, min_overlap) + 1)
    entry_counts = np.cumsum(frequencies - 1)[
        len(frequencies) - min_overlap + match_counts - 1
    ]
    return int(
        match_counts[
            (entry_counts * (1 + _VERIFY_COST * set_size / match_counts)).argmin()
        ]
    )


def _to_counter_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map shingles to counter keys, with the bucket in the upper 32 bits and a hash in the lower.

    Collisions overestimate a shingle's frequency equally for all documents. This can add an
    unnecessary index entry but never causes a missed match.
    """
    return ((shingles >> 32) * num_buckets >> 32 << 32 | shingles & 0xFFFFFFFF).view(
        np.int64
    )


def _count_block_shingles(
    docs: pa.Table, num_buckets: int, rules: JoinRules
) -> pa.Table:
    counter_keys = np.concatenate(
        [
            _to_counter_keys(shingles, num_buckets)
            for shingles in shingle_sets(docs, rules.shingle_words)
        ]
    )
    counter_keys.sort()
    group_starts = np.flatnonzero(run_start_mask(counter_keys))
    counts = np.diff(group_starts, append=len(counter_keys)).astype(np.int32)
    counter_keys = counter_keys[group_starts]
    offsets = np.append(
        np.flatnonzero(run_start_mask(counter_keys >> 32)), len(counter_keys)
    )
    return pa.table(
        {
            "block": pa.repeat(docs["block"][0], len(offsets) - 1),
            "bucket": counter_keys[offsets[:-1]] >> 32,
            "keys": to_list_array(counter_keys.astype(np.int32), offsets),
            "counts": to_list_array(counts, offsets),
        }
    )


def _sum_bucket_counts(counted: pa.Table) -> pa.Table:
    """Replace per-block counts with global totals and drop keys that occur only once."""
    (keys, offsets), (counts, _) = from_list_array(counted["keys"]), from_list_array(
        counted["counts"]
    )
    order = np.argsort(keys)
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    sums = np.add.reduceat(counts[order], group_starts, dtype=np.int64).clip(
        max=np.iinfo(np.int32).max
    )
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        sums.astype(np.int32), np.diff(group_starts, append=len(keys))
    )
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    return (
        counted.select(["block", "bucket"])
        .append_column("keys", to_list_array(keys[shared_indices], offsets))
        .append_column("counts", to_list_array(totals[shared_indices], offsets))
    )


def _build_profile(
    shingles: np.ndarray, frequencies: np.ndarray, rules: JoinRules
) -> dict:
    set_size = len(shingles)
    min_overlap = -(-len(shingles) * rules.percent // 100)
    shared_indices = np.flatnonzero(frequencies > 1)
    if len(shared_indices) < max(min_overlap, 1):
        return {"size": set_size}
    shared_indices = shared_indices[
        np.argsort(frequencies[shared_indices], kind="stable")
    ]
    match_count = optimal_match_count(frequencies[shared_indices], set_size, rules)
    return {
        "size": set_size,
        "digest": xxh3_128_digest(shingles),
        "shared": shingles[shared_indices].view(np.int64),
        "prefix": len(shared_indices) - min_overlap + match_count,
        "matches": match_count,
        "commonness": np.log(frequencies).mean(),
    }


def _profile_block(
    docs: pa.Table, totals: pa.Table, num_buckets: int, rules: JoinRules
) -> pa.Table:
    (keys, offsets), (counts, _) = from_list_array(totals["keys"]), from_list_array(
        totals["counts"]
    )
    shared_keys = np.repeat(
        totals["bucket"].to_numpy(), np.diff(offsets)
    ) << 32 | keys.view(np.uint32)
    order = np.argsort(shared_keys)
    shared_keys = np.append(shared_keys[order], np.iinfo(np.int64).max)
    counts = np.append(counts[order], 1)

    profiles = docs.select(DOCUMENT_KEY).to_pylist()
    base_node_id = docs["block"][0].as_py() << 32
    for row, shingles in enumerate(shingle_sets(docs, rules.shingle_words)):
        counter_keys = _to_counter_keys(shingles, num_buckets)
        indices = np.searchsorted(shared_keys, counter_keys)
        frequencies = np.where(shared_keys[indices] == counter_keys, counts[indices], 1)
        profiles[row] |= {"node": base_node_id + row} | _build_profile(
            shingles, frequencies, rules
        )
    return pa.Table.from_pylist(profiles, _PROFILE_SCHEMA)


def profile_documents(docs_df: DataFrame, rules: JoinRules) -> DataFrame:
    """Return one profile per row, with a unique ``node``, ``DOCUMENT_KEY`` and set ``size``.

    The remaining columns are null for documents with too few shared shingles to match any other:
    the shingle set's ``digest``, its shared shingles in frequency order (``shared``), the
    ``prefix`` length, the required prefix overlap (``matches``), and the mean log frequency
    (``commonness``). Materialize the result before using it, because node IDs depend on row order.
    """
    num_blocks = max(
        shuffle_partitions(docs_df),
        estimate_partition_count(docs_df, rules.block_bytes),
    )
    texts_df = select_keyed_texts(docs_df).withColumn(
        "block", pmod(xxhash64(*DOCUMENT_KEY), lit(num_blocks))
    )
    docs_by_block = texts_df.repartition(num_blocks, "block").groupBy("block")
    totals_df = (
        docs_by_block.applyInArrow(
            lambda block: _count_block_shingles(block, num_blocks, rules),
            _COUNTS_SCHEMA,
        )
        .repartition(num_blocks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
        .where(size("keys") > 0)
        .repartition(num_blocks, "block")
    )
    return docs_by_block.cogroup(totals_df.groupBy("block")).applyInArrow(
        lambda block, totals: _profile_block(block, totals, num_blocks, rules),
        from_arrow_schema(_PROFILE_SCHEMA),
    )
