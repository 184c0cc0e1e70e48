"""Joins and row replication that preserve parallelism on skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from riskledger.sources.scratch import materialize

_COPIES_PER_BLOCK = 1024


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys.

    AQE only splits a skewed partition if both sides come directly from a shuffle and no downstream
    operator relies on its partitioning. That rules out joins against per-key aggregates and joins
    followed by a groupBy on the join key, leaving each hot key in a single task. Adding the key's
    hash as an extra join key forces dedicated shuffles without changing the result.

    Inner joins can be split on either side. Other joins are split on the left, so reduce ``right``
    to one row per key first. Spark still broadcasts a side that it measures to be small.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*join_keys).alias("_route")
    joined = left.select("*", key_hash).join(
        right.select("*", key_hash), [*join_keys, "_route"], how
    )
    return joined.drop("_route")


def find_duplicate_candidates(df: DataFrame, *columns: str) -> DataFrame:
    """Return all rows duplicated on ``columns``, plus rare false positives from hash collisions.

    When most values are unique, counting their 8-byte hashes filters them out cheaply, so only the
    remaining candidates need a full comparison.
    """
    hashed = df.withColumn("_digest", xxhash64(*columns))
    duplicate_hashes = hashed.groupBy("_digest").count().filter(col("count") > 1)
    digests = materialize(duplicate_hashes.select("_digest"), "recurring")
    return skew_join(hashed, digests, "_digest", "left_semi").drop("_digest")


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    Counts are split into blocks and rebalanced before exploding, to spread large ones across tasks.
    """
    count = col(count_col)
    blocks = df.withColumn(
        "_first", explode(sequence(lit(0), count - 1, lit(_COPIES_PER_BLOCK)))
    )
    block_size = least(count - col("_first"), lit(_COPIES_PER_BLOCK)).cast("int")
    return (
        blocks.hint("rebalance", *blocks.columns)
        .withColumn("_copy", explode(array_repeat(lit(0), block_size)))
        .drop(count_col, "_first", "_copy")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating the union replaces a full outer join of per-key totals with a single shuffle, and
    map-side partial aggregation reduces hot keys before that shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
