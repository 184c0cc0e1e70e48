"""Helpers for reading corpus tables and joining per-document results back to the input rows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from riskledger.session import add_package_to_worker_path
from riskledger.sources.tables import table_path

DOCUMENT_KEY = ("doc_id", "text_hash")


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    add_package_to_worker_path(spark)
    return spark.read.parquet(table_path(data_dir, table))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(docs: DataFrame, partition_bytes: int) -> int:
    """Return the number of partitions needed to average ``partition_bytes`` of text each."""
    total_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(total_bytes / partition_bytes))


def bounded_sample(df: DataFrame, key_col: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, taking those with the lowest hash of the unique ``key_col``.

    Rows very unlikely to be selected are filtered out first. Otherwise every task would send its
    own ``max_rows`` rows to the single task that applies the global limit.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key_col), 1)
    candidates = df.filter(key_hash / 2.0**63 * df.count() < 2 * max_rows + 100)
    return candidates.orderBy(key_hash).limit(max_rows)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, for use as a tiebreaker when ordering rows."""
    quoted_names = (f"`{name.replace('`', '``')}`" for name in df.columns)
    return xxhash64(*(col(name).cast("string") for name in quoted_names))


def key_columns() -> list[Column]:
    """Return the expressions that derive ``DOCUMENT_KEY`` from ``doc_id`` and ``text``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, ``text`` and any ``extra_cols``."""
    return docs.select(*key_columns(), "text", *extra_cols)


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``results`` onto ``docs``, with nulls for unmatched rows.

    ``results`` must have at most one row per ``DOCUMENT_KEY``. If it is materialized and small,
    Spark broadcasts it and avoids shuffling the texts. An ``inner`` join drops unmatched rows.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    value_cols = results.drop(*DOCUMENT_KEY).columns
    lookup_df = results.select(
        struct(*DOCUMENT_KEY).alias(key_col), struct(*value_cols).alias(result_col)
    )
    joined_df = docs.join(lookup_df, struct(*key_columns()) == col(key_col), how)
    return joined_df.withColumns(
        {name: col(result_col)[name] for name in value_cols}
    ).drop(key_col, result_col)


def exclude_documents(
    docs: DataFrame, excluded_df: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return the rows whose ``DOCUMENT_KEY`` is not in ``excluded_df``.

    Args:
        distinct: Deduplicate to one row per document, chosen by the hash of all its columns.
            Deduplication and the join share one shuffle.
    """
    key_col, row_num_col, matched_col = (
        unique_column_name(docs, name) for name in ("key", "copy", "found")
    )
    keyed_df = docs.withColumn(key_col, concat_ws(" ", *key_columns()))
    if distinct:
        row_num = row_number().over(Window.partitionBy(key_col).orderBy(row_hash(docs)))
        keyed_df = keyed_df.withColumn(row_num_col, row_num).filter(
            col(row_num_col) == 1
        )
    # A struct join key or an anti join would trigger an extra shuffle.
    excluded_keys = excluded_df.select(
        concat_ws(" ", *DOCUMENT_KEY).alias(key_col)
    ).distinct()
    joined_df = keyed_df.join(
        excluded_keys.withColumn(matched_col, lit(True)), key_col, "left"
    )
    return joined_df.filter(col(matched_col).isNull()).drop(
        key_col, row_num_col, matched_col
    )
