"""Pack documents into training sequences using online sum-of-squares bin packing.

See Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin
packing" (2006). A document is split only if it exceeds the sequence length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskledger.llm.arrays import concat_ranges, split_text_batches
from riskledger.llm.corpus import read_corpus_table, unique_column_name
from riskledger.llm.tokenizing import (
    ENCODING_BYTES,
    ID_TYPE,
    ids_to_binary,
    broadcast_tokenizer,
    worker_encoder,
)
from riskledger.sources.scratch import materialize

SEQUENCE_LENGTH = 2048

# Each stream ends with a few hundred open bins, whose padding is negligible at this stream size.
DOCUMENTS_PER_STREAM = 50_000

# A sequence id holds the stream id in its high bits and the bin id in this many low bits.
_WINDOW_BITS = 32


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared open-bin counts per fill level.

    This keeps bins open at many different levels, so most items find one they fill exactly.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.windows = 0
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece of {length} tokens does not fit {self.capacity}")
        level = self._best_level(length)
        if level:
            bin_id = self._open[level].pop()
            self._counts[level] -= 1
        else:
            bin_id = self.windows
            self.windows += 1
        if level + length < self.capacity:
            self._open[level + length].append(bin_id)
            self._counts[level + length] += 1
        return bin_id, level

    def _best_level(self, length: int) -> int:
        """Return the fill level that adds least to the sum (fullest on ties); 0 opens a new bin."""
        src_counts = self._counts[: self.capacity - length + 1]
        dst_counts = self._counts[length:]
        delta = 2 * dst_counts + 1
        delta[-1] = 0  # full bins are not counted
        delta[1:] = np.where(
            src_counts[1:], delta[1:] + 1 - 2 * src_counts[1:], np.iinfo(np.int64).max
        )
        return len(delta) - 1 - int(delta[::-1].argmin())


def chunk_documents(
    docs: DataFrame,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into full-length chunks and a remainder.

    Each chunk has a ``doc_id``, a ``start`` token offset, a ``length``, its token ``ids`` and the
    document's token count ``doc_tokens``. Null or empty text produces one chunk containing only
    ``end_id``. Null ids are preserved, rows are not deduplicated, and other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, ENCODING_BYTES):
            ids, offsets = worker_encoder(tokenizer.value).encode(batch["text"], end_id)
            token_counts = np.diff(offsets)
            chunk_counts = -(-token_counts // sequence_length)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = concat_ranges(0, chunk_counts) * sequence_length
            bounds = np.append(offsets[row_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": np.diff(bounds),
                    "ids": ids_to_binary(ids, bounds),
                    "doc_tokens": token_counts[row_indices],
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        chunk_batches,
        "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT",
    )


def assign_sequences(
    chunks: DataFrame,
    num_streams: int,
    sequence_length: int = SEQUENCE_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, keeping other columns.

    Chunks are hash-partitioned into ``num_streams`` streams to avoid skew from large sources or
    duplicate documents. Each stream is packed in a fixed order, so the result is deterministic
    across task retries and input partitionings. Packing longer chunks first needs at most a third
    of the padding of a random order. A task only keeps the ids of its open bins in memory.
    Sequence ids are unique but not consecutive.
    """
    chunks = chunks.drop("sequence_id", "offset")
    stream_col = unique_column_name(chunks, "stream")
    chunk_hash = xxhash64(lit(seed), "doc_id", "start", "length")

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream_id, packer = None, None
        for batch in batches:
            positions = np.empty((2, len(batch)), np.int64)
            items = zip(batch[stream_col].to_pylist(), batch["length"].to_pylist())
            for row, (stream_id, length) in enumerate(items):
                if stream_id != current_stream_id:
                    current_stream_id = stream_id
                    packer = SumOfSquaresPacker(sequence_length)
                bin_id, offset = packer.place(length)
                positions[:, row] = (stream_id << _WINDOW_BITS) + bin_id, offset
            output = batch.drop_columns(stream_col).append_column(
                "sequence_id", pa.array(positions[0])
            )
            yield output.append_column("offset", pa.array(positions[1]))

    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        chunks.withColumn(stream_col, pmod(chunk_hash, lit(num_streams)).cast("int"))
        .repartitionById(num_streams, stream_col)
        .sortWithinPartitions(stream_col, desc("length"), chunk_hash, *chunks.columns)
        .mapInArrow(pack_batches, schema)
    )


def stream_count(
    docs: DataFrame, documents_per_stream: int = DOCUMENTS_PER_STREAM
) -> int:
    return max(1, math.ceil(docs.count() / documents_per_stream))


def pack_documents(
    docs: DataFrame,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    documents_per_stream: int = DOCUMENTS_PER_STREAM,
) -> DataFrame:
    """Assign the chunks from ``chunk_documents`` to sequences. Empty input gives an empty result.

    The chunks are materialized and packed by length alone. Token ids take hundreds of megabytes
    per stream, so they are added back afterwards in an evenly distributed join.
    """
    chunks = chunk_documents(docs, end_id, sequence_length, tokenizer_path)
    key_columns = {"checksum": crc32("ids"), "piece": monotonically_increasing_id()}
    materialized_df = materialize(chunks.withColumns(key_columns), "pieces")
    num_streams = stream_count(docs, documents_per_stream)
    assignments_df = assign_sequences(
        materialized_df.drop("ids"), num_streams, sequence_length
    )
    packed_df = assignments_df.join(materialized_df.select("piece", "ids"), "piece")
    return packed_df.select(*chunks.columns, "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build one row per sequence with padded ``ids`` and per-chunk ``doc_ids`` and ``lengths``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, sequence_length * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's sequence assignment, with a checksum replacing its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = chunk_documents(docs, end_id=1).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_sequences(chunks, stream_count(docs))
