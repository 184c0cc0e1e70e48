"""Extract the main text of web pages by removing per-host boilerplate.

Each page is tokenized into one token per word, plus one for the markup preceding each block (its
slot). A suffix array finds long substrings shared by distinct pages of a host. Blocks covered by
these substrings are removed as part of the site template, and the unique content is kept.

Repetition alone is not enough: a host may have only one page, reader comments are unique, and
articles quote each other. Markup that identifies a block as boilerplate is therefore also used,
and a stricter repetition threshold applies inside a declared article.

Pages are parsed once and stored in compressed groups within their input partitions, with one
suffix array per group. N-gram and slot counts are aggregated per host before blocks are classified,
so grouping does not affect the output. Most n-grams occur in only one group. Short fingerprints
filter those out, so only the remaining n-grams are shuffled as full hashes.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from riskledger.llm.arrays import (
    SLICE_BYTES,
    from_list_array,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    run_start_mask,
    to_list_array,
)
from riskledger.llm.corpus import read_corpus_table
from riskledger.llm.markup import Zone, extract_text_blocks
from riskledger.llm.ngrams import spaced_words, split_words, window_hashes
from riskledger.llm.suffix_array import (
    max_covering_counts,
    max_owner_counts,
    sorted_ngrams,
)
from riskledger.operators.skew import skew_join
from riskledger.sources.scratch import (
    materialize,
    materialize_briefly,
    materialize_counting,
)

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

# Bytes added to each page's HTML size so that empty pages also count toward the group size limit.
_PAGE_OVERHEAD = 256

# Each group shuffles one row to every bucket. Above this many groups, group size and group count
# both scale with the square root of the input size, which avoids many small shuffle rows.
_MANY_GROUPS = 1024
_FINGERPRINT_BYTES = 3

_TEXTS_SCHEMA = "page_id BIGINT, url STRING, text STRING"


class TemplateThreshold(NamedTuple):
    """Minimum number and fraction of a host's distinct pages that must contain a template block."""

    pages: int
    share: float


@dataclass(frozen=True)
class TemplateRules:
    """Settings for classifying repeated blocks as part of the site template.

    A block is a template block if its text appears on enough pages, or if its markup slot contains
    only repeated text on enough pages, as with rotating ads.

    Attributes:
        min_tokens: Minimum length of a repeated sequence, in tokens.
        min_cover: Minimum fraction of a block's words that repeated sequences must cover.
        unmarked: Threshold for pages that do not declare an article.
        declared: Threshold for blocks inside ``<article>`` or ``<main>``.
        group_bytes: Approximate HTML bytes per suffix array. Scaled up if the input would exceed
            about a thousand groups. Thresholds always apply to counts over the whole host.
    """

    min_tokens: int = 6
    min_cover: float = 0.8
    unmarked: TemplateThreshold = TemplateThreshold(pages=2, share=0.6)
    declared: TemplateThreshold = TemplateThreshold(pages=5, share=0.8)
    group_bytes: int = 2 << 20


class _Blocks:
    """The text blocks of a batch of pages, flattened into parallel arrays."""

    def __init__(self, pages: pa.Table | pa.RecordBatch, rules: TemplateRules):
        self.rules = rules
        self.texts = pc.list_flatten(pages["texts"]).to_pylist()
        self.zones, self.bounds = from_list_array(pages["zones"])
        self.slots = from_list_array(pages["slots"])[0]
        self.host_hashes = pages["host_hash"].to_numpy().view(np.uint64)
        self.pages = np.repeat(np.arange(len(pages)), np.diff(self.bounds))
        self.declared = self.zones > Zone.UNMARKED

        # Only blocks in a page's highest-ranked zone are eligible as main text.
        best_zones = np.full(len(pages), Zone.UNMARKED, self.zones.dtype)
        np.maximum.at(best_zones, self.pages, self.zones)
        self.eligible = self.zones == best_zones[self.pages]

    @cached_property
    def versions(self) -> np.ndarray:
        """A non-zero hash of each page's eligible text, used to count duplicate pages once."""
        hashes = [
            xxh3_64_intdigest(text.encode()) or 1 for text in self.join(self.eligible)
        ]
        return np.array(hashes, np.uint64).view(np.int64)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, and each block's offset into that array."""
        hashes = [np.empty(0, np.uint64)]
        counts = [np.empty(0, np.int64)]
        for chunk in chunk_slices(
            np.fromiter(map(len, self.texts), np.int64), SLICE_BYTES
        ):
            words = split_words(self.texts[chunk], spaced_words())
            hashes.append(words.hashes)
            counts.append(np.diff(words.offsets))
        return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot and word tokens of all blocks, and the page index of each token.

        Tokens are XORed with the host hash so that n-grams do not match across hosts.
        """
        hashes, offsets = self.words
        token_pages = np.repeat(self.pages, np.diff(offsets) + 1)
        return (
            np.insert(hashes, offsets[:-1], self.slots) ^ self.host_hashes[token_pages],
            token_pages,
        )

    def join(self, mask: np.ndarray) -> list[str]:
        return [
            "\n\n".join(compress(self.texts[start:end], mask[start:end]))
            for start, end in pairwise(self.bounds.tolist())
        ]

    def needed(self, pages: np.ndarray | int) -> np.ndarray:
        """Return each block's template threshold as a page count, out of ``pages`` distinct pages."""
        thresholds = self.rules.declared, self.rules.unmarked
        min_pages = (
            np.maximum(threshold.pages, threshold.share * pages)
            for threshold in thresholds
        )
        return np.where(self.declared, *min_pages)

    def cover(
        self, page_counts: np.ndarray, host_pages: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute each block's word count (``words``) and its ``repeated`` and ``fixed`` flags.

        A block is ``repeated`` if it is covered by n-grams found on at least two distinct pages,
        and ``fixed`` if it is covered by n-grams that meet the template threshold.

        Args:
            page_counts: Per token, the number of distinct host pages sharing an n-gram covering it.
            host_pages: Per page, the number of distinct pages on its host.
        """
        offsets = self.words[1]
        page_counts = np.delete(page_counts, offsets[:-1] + np.arange(len(self.texts)))
        word_counts = np.diff(offsets)
        block_ids = np.repeat(np.arange(len(word_counts)), word_counts)

        def is_covered(pages: np.ndarray | int) -> np.ndarray:
            shared_counts = np.bincount(
                block_ids[page_counts >= pages], minlength=len(word_counts)
            )
            return shared_counts >= self.rules.min_cover * word_counts

        is_fixed = is_covered(self.needed(host_pages[self.pages])[block_ids])
        return {"words": word_counts, "repeated": is_covered(2), "fixed": is_fixed}

    def main_texts(self, stats: dict[str, np.ndarray]) -> list[str]:
        """Return the text of each page with template blocks removed.

        ``stats`` holds the output of ``cover`` plus two counts of distinct host pages per block:
        ``using`` (pages with the block's slot) and ``varying`` (pages with unique text in it).
        """
        is_rotating = stats["using"] - stats["varying"] >= self.needed(stats["using"])
        is_template = stats["fixed"] | stats["repeated"] & is_rotating
        # A declared article that is almost entirely repeated is a near-duplicate, so keep it intact.
        word_counts = stats["words"] * self.eligible
        removed = np.bincount(self.pages, word_counts * is_template)
        total = np.bincount(self.pages, word_counts)
        is_near_duplicate = (
            self.declared & (removed >= self.rules.min_cover * total)[self.pages]
        )
        return self.join(self.eligible & (is_near_duplicate | ~is_template))


def _serialize_pages(pages: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
    with pa.ipc.new_stream(sink, pages.schema, options=options) as writer:
        writer.write_batch(pages)
    return sink.getvalue().to_pybytes()


def _deserialize_pages(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(payload.as_py()).read_all()


def _parse_pages(pages: DataFrame, rules: TemplateRules) -> DataFrame:
    """Parse pages into one row per ``group``, with their hosts, versions and serialized blocks."""
    page_bytes = coalesce(octet_length("html"), lit(0)).cast("long") + _PAGE_OVERHEAD
    total_bytes = pages.select(F.sum(page_bytes)).first()[0] or 0
    max_bytes = max(
        rules.group_bytes, math.isqrt(total_bytes * rules.group_bytes // _MANY_GROUPS)
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field_types = {"texts": pa.string(), "zones": pa.int8(), "slots": pa.int64()}
        for batch in batches:
            for row_slice in chunk_slices(batch["size"].to_numpy(), max_bytes):
                chunk = batch[row_slice]
                parsed = [extract_text_blocks(html.as_py()) for html in chunk["html"]]
                for field_index, (name, dtype) in enumerate(field_types.items()):
                    values = [
                        [block[field_index] for block in blocks] for blocks in parsed
                    ]
                    chunk = chunk.append_column(name, pa.array(values, pa.list_(dtype)))
                chunk = chunk.append_column(
                    "version", pa.array(_Blocks(chunk, rules).versions)
                )
                members = chunk.select(["host", "version"]).to_struct_array()
                yield pa.record_batch(
                    {
                        "group": chunk["row"][:1],
                        "members": to_list_array(
                            members, lengths_to_offsets([len(chunk)])
                        ),
                        "packed": [
                            _serialize_pages(
                                chunk.drop_columns(["html", "size", "row"])
                            )
                        ],
                    }
                )

    return (
        pages.withColumns({"host_hash": xxhash64("host"), "size": page_bytes})
        .sortWithinPartitions("host_hash")
        .withColumn("row", monotonically_increasing_id())
        .mapInArrow(
            parse_batches,
            "group BIGINT, members ARRAY<STRUCT<host: STRING, version: BIGINT>>, packed BINARY",
        )
    )


def _compute_page_stats(groups: DataFrame) -> DataFrame:
    """Compute the ``host_pages`` and ``copy_of`` arrays for each group, in page order.

    ``host_pages`` is the number of distinct pages on the page's host. ``copy_of`` is the page's
    version if it has duplicates in any group, and 0 otherwise.
    """
    pages = groups.select("group", posexplode("members")).select(
        "group", "pos", "col.*"
    )
    version_counts = materialize(pages.groupBy("host", "version").count(), "versions")
    host_counts = version_counts.groupBy("host").agg(count("*").alias("host_pages"))
    pages = skew_join(
        skew_join(pages, host_counts, "host"), version_counts, ["host", "version"]
    )
    copy_of = when(col("count") > 1, col("version")).otherwise(0).alias("copy_of")
    sorted_pages = sort_array(collect_list(struct("pos", "host_pages", copy_of)))
    stats = pages.groupBy("group").agg(sorted_pages.alias("pages"))
    return materialize(
        stats.select("group", "pages.host_pages", "pages.copy_of"), "copies"
    )


def _count_distinct_owners(
    keys: np.ndarray, owners: np.ndarray, num_keys: int
) -> np.ndarray:
    """Count the distinct owners of each key in ``range(num_keys)``."""
    owner_ids = np.unique(owners, return_inverse=True)[1]
    num_owners = owner_ids.max(initial=0) + 1
    pairs = np.sort(keys * num_owners + owner_ids)
    return np.bincount(pairs[run_start_mask(pairs)] // num_owners, minlength=num_keys)


def _hash_ngrams(
    tokens: np.ndarray, token_pages: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start offset of every n-gram that lies within a single page."""
    hashes = window_hashes(tokens, ngram_size).view(np.int64)
    starts = np.flatnonzero(token_pages[: len(hashes)] == token_pages[ngram_size - 1 :])
    return hashes[starts], starts


def _buckets(hashes: np.ndarray, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted hashes into equal-width ranges; return the non-empty bucket IDs and offsets."""
    bucket_ids = (hashes >> 32) * num_buckets >> 32
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    return bucket_ids[starts], np.append(starts, len(hashes))


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffer = values.tobytes()
    return pa.array(
        [buffer[start:end] for start, end in pairwise(offsets.tolist())], pa.binary()
    )


def _from_binary_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    buffer = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    return buffer, lengths_to_offsets(pc.binary_length(column).to_numpy())


def _flag_duplicate_fingerprints(bucket: pa.Table) -> pa.Table:
    """Return each group's fingerprint count and a bitmap of those duplicated in the bucket."""
    buffer, offsets = _from_binary_array(bucket["fingerprints"])
    fingerprints = buffer.reshape(-1, _FINGERPRINT_BYTES) @ 256 ** np.arange(
        _FINGERPRINT_BYTES
    )
    _, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    lengths = np.diff(offsets) // _FINGERPRINT_BYTES
    offsets = lengths_to_offsets((lengths + 7) // 8)
    bits = np.zeros(8 * offsets[-1], bool)
    bits[concat_ranges(8 * offsets[:-1], lengths)] = counts[inverse] > 1
    return pa.table(
        {name: bucket[name] for name in ("group", "bucket")}
        | {"sent": lengths, "flags": _to_binary_array(np.packbits(bits), offsets)}
    )


def _flag_candidate_ngrams(
    groups: DataFrame, num_buckets: int, rules: TemplateRules
) -> DataFrame:
    """Flag each group's distinct n-grams that may occur in another group, in ascending hash order.

    There are no false negatives, but fingerprint collisions cause a few false positives.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_id, payload in zip(batch["group"], batch["packed"]):
                tokens, token_pages = _Blocks(
                    _deserialize_pages(payload), rules
                ).tokens()
                hashes = np.sort(_hash_ngrams(tokens, token_pages, rules.min_tokens)[0])
                hashes = hashes[run_start_mask(hashes)]
                bucket_ids, offsets = _buckets(hashes, num_buckets)
                low_bytes = (
                    hashes.astype("<i8")
                    .view(np.uint8)
                    .reshape(-1, 8)[:, :_FINGERPRINT_BYTES]
                )
                yield pa.record_batch(
                    {
                        "group": pa.repeat(group_id, len(bucket_ids)),
                        "bucket": bucket_ids,
                    }
                    | {
                        "fingerprints": _to_binary_array(
                            low_bytes, offsets * _FINGERPRINT_BYTES
                        )
                    }
                )

    fingerprints = groups.mapInArrow(
        compute_fingerprints, "group BIGINT, bucket BIGINT, fingerprints BINARY"
    )
    return fingerprints.groupBy("bucket").applyInArrow(
        _flag_duplicate_fingerprints,
        "group BIGINT, bucket BIGINT, sent BIGINT, flags BINARY",
    )


def _count_group_ngrams(
    group: pa.Table, flags: np.ndarray, rules: TemplateRules
) -> dict[str, np.ndarray]:
    """Count the ``pages`` in a group that contain each flagged n-gram.

    ``runs`` holds the n-gram hashes in ascending order, and ``numbers`` their indices in ``flags``.
    Pages with duplicates are counted separately under their ``copy_of`` value.
    """
    pages = _deserialize_pages(group["packed"][0])
    tokens, token_pages = _Blocks(pages, rules).tokens()
    starts, matches_previous = sorted_ngrams(tokens, token_pages, rules.min_tokens)
    hashes = window_hashes(tokens, rules.min_tokens).view(np.int64)[
        starts[~matches_previous]
    ]
    hashes, inverse = np.unique(hashes, return_inverse=True)
    ngram_ids = inverse[np.cumsum(~matches_previous) - 1]
    flagged = np.flatnonzero(flags[ngram_ids])
    pairs = np.sort(ngram_ids[flagged] * len(pages) + token_pages[starts[flagged]])
    ngram_ids, page_indices = np.divmod(pairs[run_start_mask(pairs)], len(pages))
    copy_of = from_list_array(group["copy_of"])[0][page_indices]
    entry_starts = np.flatnonzero(run_start_mask(ngram_ids) | run_start_mask(copy_of))
    return {
        "numbers": ngram_ids[entry_starts],
        "runs": hashes[ngram_ids[entry_starts]],
        "copy_of": copy_of[entry_starts],
        "pages": np.diff(entry_starts, append=len(ngram_ids)).astype(np.int32),
    }


def _sum_ngram_counts(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's distinct page counts and return each group's n-grams with a total above 1."""
    hashes, offsets = from_list_array(bucket["runs"])
    copy_of, page_counts = (
        from_list_array(bucket[name])[0] for name in ("copy_of", "pages")
    )
    unique_hashes, ngram_ids = np.unique(hashes, return_inverse=True)
    is_duplicate = copy_of != 0
    totals = np.bincount(ngram_ids, page_counts * ~is_duplicate).astype(np.int64)
    totals += _count_distinct_owners(
        ngram_ids[is_duplicate], copy_of[is_duplicate], len(unique_hashes)
    )
    shared_indices = np.flatnonzero(totals[ngram_ids] > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    columns = {
        "runs": hashes[shared_indices],
        "pages": totals[ngram_ids[shared_indices]],
    }
    return pa.table(
        {"group": bucket["group"]}
        | {name: to_list_array(values, offsets) for name, values in columns.items()}
    ).filter(np.diff(offsets) > 0)


def _count_ngrams_by_bucket(
    groups: DataFrame, recurring: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Count the n-grams flagged in ``recurring``, per group and bucket."""

    def count_ngrams(group: pa.Table, bucket_flags: pa.Table) -> pa.Table:
        bucket_flags = bucket_flags.sort_by("bucket")
        bits, offsets = _from_binary_array(bucket_flags["flags"])
        fingerprint_counts = bucket_flags["sent"].to_numpy()
        flags = np.unpackbits(bits)[concat_ranges(8 * offsets[:-1], fingerprint_counts)]
        entries = _count_group_ngrams(group, flags, rules)
        offsets = np.searchsorted(
            entries.pop("numbers"), lengths_to_offsets(fingerprint_counts)
        )
        return pa.table(
            {name: bucket_flags[name] for name in ("group", "bucket")}
            | {name: to_list_array(values, offsets) for name, values in entries.items()}
        ).filter(np.diff(offsets) > 0)

    cogrouped = groups.groupBy("group").cogroup(recurring.groupBy("group"))
    return cogrouped.applyInArrow(
        count_ngrams,
        "group BIGINT, bucket BIGINT, runs ARRAY<BIGINT>, copy_of ARRAY<BIGINT>, pages ARRAY<INT>",
    )


@contextmanager
def _find_shared_ngrams(
    groups: DataFrame, recurring: DataFrame, rules: TemplateRules
) -> Iterator[DataFrame]:
    """Materialize and yield each group's confirmed shared n-grams with their per-host counts."""
    with ExitStack() as stack:
        with (
            materialize_briefly(recurring, "recurring") as flags,
            materialize_briefly(
                _count_ngrams_by_bucket(groups, flags, rules), "counts"
            ) as counts,
        ):
            totals = counts.groupBy("bucket").applyInArrow(
                _sum_ngram_counts,
                "group BIGINT, runs ARRAY<BIGINT>, pages ARRAY<BIGINT>",
            )
            shared_ngrams = stack.enter_context(materialize_briefly(totals, "runs"))
        yield shared_ngrams


def _compute_block_stats(
    groups: DataFrame, shared_ngrams: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Compute the host-wide statistics that ``_Blocks.main_texts`` needs for each block."""

    def compute_coverage(group: pa.Table, group_ngrams: pa.Table) -> pa.Table:
        pages = _deserialize_pages(group["packed"][0])
        ngram_size = rules.min_tokens
        blocks = _Blocks(pages, rules)
        tokens, token_pages = blocks.tokens()
        version_ids = np.unique(pages["version"].to_numpy(), return_inverse=True)[1]
        local_counts = max_owner_counts(
            tokens, version_ids[token_pages], ngram_size, token_pages
        )

        shared_hashes, counts = (
            from_list_array(group_ngrams[name])[0] for name in ("runs", "pages")
        )
        hashes, starts = _hash_ngrams(tokens, token_pages, ngram_size)
        indices = (
            pc.index_in(hashes, pa.array(shared_hashes, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        global_counts = max_covering_counts(
            len(tokens), starts[indices >= 0], counts[indices[indices >= 0]], ngram_size
        )
        return pa.table(
            {"group": pa.repeat(group["group"][0], len(blocks.slots))}
            | {name: pages[name].take(blocks.pages) for name in ("host", "version")}
            | {"block": np.arange(len(blocks.slots)), "slot": blocks.slots}
            | blocks.cover(
                np.maximum(local_counts, global_counts),
                from_list_array(group["host_pages"])[0],
            )
        )

    cogrouped = groups.groupBy("group").cogroup(shared_ngrams.groupBy("group"))
    coverage = cogrouped.applyInArrow(
        compute_coverage,
        "group BIGINT, host STRING, version BIGINT, block BIGINT, slot BIGINT, "
        "words BIGINT, repeated BOOLEAN, fixed BOOLEAN",
    )
    coverage = materialize(coverage, "blocks")
    slot_stats = (
        coverage.groupBy("host", "slot", "version")
        .agg(bool_and("repeated").alias("repeated"))
        .groupBy("host", "slot")
        .agg(count("*").alias("using"), count_if(~col("repeated")).alias("varying"))
    )
    return skew_join(
        coverage.drop("version"), materialize(slot_stats, "slots"), ["host", "slot"]
    )


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` per row, with blank lines between blocks.

    The text is empty if ``html`` is null or has no main text. Pages whose ``url`` has no host are
    treated as a single host. Null IDs are preserved, duplicate pages do not cause each other to be
    classified as boilerplate, and long pages are not truncated. Empty input produces empty output.
    Other columns are not read.
    """

    def extract_group_texts(group: pa.Table, blocks: pa.Table) -> pa.Table:
        parsed, blocks = _deserialize_pages(group["packed"][0]), blocks.sort_by("block")
        stats = {name: blocks[name].to_numpy() for name in blocks.column_names}
        texts = pa.array(_Blocks(parsed, rules).main_texts(stats), pa.string())
        return parsed.select(["page_id", "url"]).append_column("text", texts)

    host = coalesce(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    pages = pages.select(col("page_id").cast("long"), "url", "html", host.alias("host"))
    parsed_groups, num_groups = materialize_counting(
        _parse_pages(pages, rules), lit(True), "pages"
    )
    payloads = parsed_groups.select("group", "packed")
    groups = payloads.join(_compute_page_stats(parsed_groups), "group")
    # Use as many hash buckets as groups so that a bucket is roughly the size of a group.
    with _find_shared_ngrams(
        groups, _flag_candidate_ngrams(payloads, num_groups, rules), rules
    ) as shared_ngrams:
        block_stats = _compute_block_stats(groups, shared_ngrams, rules).drop(
            "host", "slot"
        )
    return (
        payloads.groupBy("group")
        .cogroup(block_stats.groupBy("group"))
        .applyInArrow(extract_group_texts, _TEXTS_SCHEMA)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))
