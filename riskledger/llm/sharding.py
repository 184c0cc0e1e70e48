"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

The permutation follows Black and Rogaway, "Ciphers with arbitrary finite domains" (2002). The seed
and row count are enough to map a row number to its shard and slot, and back, without reading the
data. Only built-in Spark functions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    coalesce,
    col,
    crc32,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskledger.llm.corpus import read_corpus_table, row_hash, unique_column_name
from riskledger.llm.ordering import number_rows


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of the integers in ``[0, size)``, determined by ``seed``.

    The Feistel rounds permute a domain rounded up to the nearest perfect square. Results outside
    ``[0, size)`` are permuted again until they are in range (cycle walking).
    """

    size: int
    seed: int = 0
    rounds: int = 8

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def apply(self, number: Column) -> Column:
        return self._walk(number, backwards=False)

    def invert(self, position: Column) -> Column:
        return self._walk(position, backwards=True)

    def _walk(self, number: Column, backwards: bool) -> Column:
        # Cycle walking visits each out-of-range value at most once, which bounds the step count.
        # There are fewer than 2 * sqrt(size) such values, and at most that many rows need a walk.
        max_steps = self._side**2 - self.size
        initial = self._permute_square(number.cast("long"), backwards)
        cycle_walked = aggregate(
            array_repeat(lit(0), max_steps),
            initial,
            lambda acc, _: when(acc < self.size, acc).otherwise(
                self._permute_square(acc, backwards)
            ),
        )
        return when(initial < self.size, initial).otherwise(cycle_walked)

    def _permute_square(self, number: Column, backwards: bool) -> Column:
        modulus = lit(self._side).cast("long")
        seed = lit(self.seed).cast("long")

        def make_pair(left: Column, right: Column) -> Column:
            return struct(left.alias("left"), right.alias("right"))

        def apply_round(pair: Column, round_no: Column) -> Column:
            left, right = pair["left"], pair["right"]
            if backwards:
                return make_pair(
                    pmod(right - xxhash64(seed, round_no, left) % modulus, modulus),
                    left,
                )
            return make_pair(
                right, pmod(left + xxhash64(seed, round_no, right) % modulus, modulus)
            )

        round_bounds = (self.rounds, 1) if backwards else (1, self.rounds)
        return aggregate(
            sequence(*map(lit, round_bounds)),
            make_pair(call_function("div", number, modulus), number % modulus),
            apply_round,
            lambda pair: pair["left"] * modulus + pair["right"],
        )


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both contiguous and zero-based.

    Rows are numbered in order of the numeric ``key``. The permuted row number modulo ``shards`` is
    the shard and the quotient is the slot, so shard sizes differ by at most one row. The result
    does not depend on the input partitioning.

    Null keys sort first, ties are broken by a hash of all columns, and duplicate rows each get
    their own slot. Empty input produces empty output. Text content is not inspected, and existing
    ``shard`` or ``slot`` columns are overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    index_col = unique_column_name(df, "place")
    numbered_df, row_count = number_rows(df, col(key), [row_hash(df)], index_col)
    permuted_df = numbered_df.withColumn(
        index_col, FeistelPermutation(row_count, seed).apply(col(index_col))
    )
    return permuted_df.withColumns(
        {
            "shard": (col(index_col) % shards).cast("int"),
            "slot": call_function("div", col(index_col), lit(shards)),
        }
    ).drop(index_col)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write ``shard=S/stretch=N`` partitions of up to ``rows_per_file`` rows in slot order."""
    chunk_col = unique_column_name(sharded_df, "stretch")
    (
        sharded_df.withColumn(
            chunk_col, call_function("div", col("slot"), lit(rows_per_file))
        )
        .repartition("shard", chunk_col)
        .sortWithinPartitions("shard", chunk_col, "slot")
        .write.partitionBy("shard", chunk_col)
        .parquet(path)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards and report its text size and checksum."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(metadata_df, shards=8).select(
        *metadata_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
