"""Read and write a tokenized corpus as flat binary files that can be memory-mapped for training.

Documents are sorted by ascending ID and split into parts. Each part consists of three headerless
files of little-endian integers:

- ``.bin``: unsigned token IDs, 16-bit if the vocabulary fits and 32-bit otherwise;
- ``.idx``: unsigned 64-bit offsets; document i is ``tokens[offsets[i]:offsets[i + 1]]``;
- ``.ids``: signed 64-bit document IDs, with the minimum value as the null sentinel.

The ``manifest`` Parquet table lists each part with its global document and token offsets. Every
task attempt writes to unique file names, and the manifest is written last and references only the
attempts that Spark accepted. Failed or speculative tasks can therefore leave orphaned files, but
never a corrupt or partial corpus.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import groupby
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from riskledger.llm.arrays import chunk_slices, split_text_batches
from riskledger.llm.corpus import (
    estimate_partition_count,
    read_corpus_table,
    shuffle_partitions,
)
from riskledger.llm.ordering import range_partition_id
from riskledger.llm.tokenizing import (
    ENCODING_BYTES,
    Encoder,
    ids_to_binary,
    broadcast_tokenizer,
    worker_encoder,
)
from riskledger.sources import filesystem
from riskledger.sources.scratch import create_scratch_folder

NULL_DOC_ID = np.iinfo(np.int64).min

_OFFSET_TYPE = np.dtype("<u8")
_DOC_ID_TYPE = np.dtype("<i8")
_TOKENS_PER_BATCH = 1 << 20


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Spark location, which is not percent-encoded."""
    if not urlsplit(location).scheme:
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(quote(location, safe=":/@"))


class TokenPart:
    """Reader for one part. Local files are memory-mapped and remote files are read into memory."""

    def __init__(self, folder: str, name: str, token_bytes: int):
        self.tokens = self._load(f"{folder}/{name}.bin", np.dtype(f"<u{token_bytes}"))
        self.offsets = self._load(f"{folder}/{name}.idx", _OFFSET_TYPE)
        self.doc_ids = self._load(f"{folder}/{name}.ids", _DOC_ID_TYPE)
        if len(self.offsets) != len(self.doc_ids) + 1 or self.offsets[-1] != len(
            self.tokens
        ):
            raise ValueError(f"the files of {name} do not agree in length")

    @staticmethod
    def _load(uri: str, dtype: np.dtype) -> np.ndarray:
        arrow_fs, path = _resolve_filesystem(uri)
        open_file = (
            pa.memory_map if arrow_fs.type_name == "local" else arrow_fs.open_input_file
        )
        with open_file(path) as source:
            return np.frombuffer(source.read_buffer(), dtype)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.offsets[:-1][index] : self.offsets[1:][index]]


def _write_part(
    folder: str,
    part_id: int,
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
) -> dict:
    """Write a part's three files and return its manifest entry."""
    token_bytes = 2 if max(encoder.max_id, end_id) < 1 << 16 else 4
    name = f"tokens-{part_id:06d}-{uuid.uuid4().hex}"
    arrow_fs, path = _resolve_filesystem(folder)
    arrow_fs.create_dir(path)
    num_docs = num_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, id_file = (
            stack.enter_context(arrow_fs.open_output_stream(f"{path}/{name}.{suffix}"))
            for suffix in ("bin", "idx", "ids")
        )
        offset_file.write(np.zeros(1, _OFFSET_TYPE))
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            token_file.write(token_ids.astype(f"<u{token_bytes}"))
            offset_file.write((num_tokens + offsets[1:]).astype(_OFFSET_TYPE))
            id_file.write(
                np.asarray(batch["doc_id"].fill_null(NULL_DOC_ID), _DOC_ID_TYPE)
            )
            num_docs, num_tokens = num_docs + len(batch), num_tokens + len(token_ids)
    return dict(
        part=part_id,
        name=name,
        token_bytes=token_bytes,
        documents=num_docs,
        tokens=num_tokens,
    )


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    part_bytes: int = 256 << 20,
) -> None:
    """Tokenize every row and write the corpus to a new folder shared by all executors.

    One part is written per shuffle partition, or more if a part would exceed ``part_bytes`` of
    text. Tasks stream their output, so memory usage does not depend on the part size.

    Null or empty text is encoded as just ``end_id``, and long text is not truncated. Null IDs sort
    first, ties are broken by text hash, and duplicate rows are preserved. Empty input produces an
    empty manifest. Only the ``doc_id`` and ``text`` columns are read.
    """
    spark = docs_df.sparkSession
    filesystem.require_absent(spark, folder)
    folder = filesystem.qualify_path(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_text_batches(batches, ENCODING_BYTES)
        for part_id, part_batches in groupby(
            slices, lambda batch: batch["part"][0].as_py()
        ):
            entry = _write_part(
                folder, part_id, part_batches, worker_encoder(tokenizer.value), end_id
            )
            yield pa.RecordBatch.from_pylist([entry])

    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    num_parts = max(
        shuffle_partitions(texts_df), estimate_partition_count(texts_df, part_bytes)
    )
    manifest_df = (
        texts_df.withColumn(
            "part",
            range_partition_id(texts_df, col("doc_id"), [xxhash64("text")], num_parts),
        )
        .repartitionById(num_parts, "part")
        .sortWithinPartitions("doc_id", xxhash64("text"))
        .mapInArrow(
            write_partition,
            "part BIGINT, name STRING, token_bytes BIGINT, documents BIGINT, tokens BIGINT",
        )
    )
    # An unpartitioned window is safe here because there is only one row per part.
    cumulative_window = Window.orderBy("part")
    base_offsets = {
        "document_base": F.sum("documents").over(cumulative_window) - col("documents"),
        "token_base": F.sum("tokens").over(cumulative_window) - col("tokens"),
    }
    manifest_df.withColumns(base_offsets).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    folder = filesystem.qualify_path(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            part = TokenPart(folder, entry["name"], entry["token_bytes"])
            offsets = part.offsets.astype(np.int64)
            for chunk in chunk_slices(np.diff(offsets), _TOKENS_PER_BATCH):
                bounds = offsets[chunk.start : chunk.stop + 1]
                doc_ids = part.doc_ids[chunk]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_DOC_ID),
                        "start": entry["token_base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": ids_to_binary(
                            part.tokens[bounds[0] : bounds[-1]], bounds - bounds[0]
                        ),
                    }
                )

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    partitioned_df = manifest_df.repartitionById(
        shuffle_partitions(manifest_df), col("part").cast("int")
    )
    return partitioned_df.mapInArrow(
        read_parts, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through temporary token files and return their token checksums."""
    folder = f"{create_scratch_folder(spark, 'tokens')}/corpus"
    write_token_files(read_corpus_table(spark, data_dir, "documents"), folder, end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
