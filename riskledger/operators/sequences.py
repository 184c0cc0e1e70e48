"""Skew-tolerant running totals, lag and lead for keys that may be too large for one task.

A window partitioned by key sorts all rows of a key in one task. This module splits each hot key
into ranges of its sort order and evaluates the window within each range. One summary row per range
then carries totals and boundary values over to adjacent ranges. Range boundaries are sampled, but
they only affect partitioning: the result is exact for any choice of boundaries.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    rand,
    struct,
    when,
)

from riskledger.functions.literals import array_literal

RANGES_PER_PARTITION = 20

# Caps the boundaries embedded in the query plan, and therefore the summary rows to broadcast.
MAX_RANGE_BOUNDARIES = 50_000

_RANGE_COLUMN = "_stretch"
_TARGET_RANGE_COLUMN = "_receiving_stretch"


class KeyedSequence:
    """Window operations partitioned by ``key`` and sorted ascending by ``order_cols``.

    Args:
        sample_from: DataFrame to sample range boundaries from. Pass the cheapest one whose key and
            order columns have the same distribution as the data to be scanned.
        key: Non-null partition key column.
        order_cols: Non-null string, integer or date columns. Rows with equal key and order values
            are considered duplicates.
    """

    def __init__(
        self, sample_from: DataFrame, key: str, order_cols: Sequence[str]
    ) -> None:
        self._key = key
        self._order = list(order_cols)
        sort_keys = sample_from.select(key, *order_cols)
        self._position_type = sort_keys.schema.toNullable()
        self._cuts = _sample_range_boundaries(sort_keys)

    def scan(
        self,
        df: DataFrame,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
        merge_copies: bool = False,
    ) -> DataFrame:
        """Add running total, lag and lead columns. Each mapping is keyed by output column name.

        Args:
            totals: Non-null expressions to sum per key, up to and including the current row.
            previous: Columns to lag by one row; null for the first row of a key.
            following: Columns to lead by one row; null for the last row of a key.
            merge_copies: Deduplicate on the key and order columns. ``df`` may then have at most one
                other column, whose maximum is kept. If false, ``df`` must have no duplicates.
        """
        totals, previous, following = totals or {}, previous or {}, following or {}
        if merge_copies:
            ranged_df, hot_df = self._without_copies(df)
        else:
            ranged_df = self.with_stretch(df)
            hot_df = ranged_df.filter(self._is_cut())
        carryovers = broadcast(self._handovers(hot_df, totals, previous, following))
        window = Window.partitionBy(self._key, _RANGE_COLUMN).orderBy(*self._order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        # Wrap lag/lead values in a struct to distinguish a missing row from a null value.
        windowed_df = ranged_df.select(
            "*",
            *[
                F.sum(expr).over(running_window).alias(f"_{name}")
                for name, expr in totals.items()
            ],
            *[
                lag(_wrap_in_struct(col)).over(window).alias(f"_{name}")
                for name, col in previous.items()
            ],
            *[
                lead(_wrap_in_struct(col)).over(window).alias(f"_{name}")
                for name, col in following.items()
            ],
        )
        # Use null-safe equality: with plain equality, Spark infers filters that block shuffle reuse.
        join_condition = [
            F.col(name).eqNullSafe(F.col(_TARGET_RANGE_COLUMN)[name])
            for name in (self._key, _RANGE_COLUMN)
        ]
        return windowed_df.join(carryovers, join_condition, "left").select(
            *df.columns,
            *[
                (F.col(f"_{name}") + coalesce(name, lit(0))).alias(name)
                for name in totals
            ],
            *[
                coalesce(f"_{name}", name).value.alias(name)
                for name in (*previous, *following)
            ],
        )

    def with_stretch(self, df: DataFrame) -> DataFrame:
        """Add each row's range index. Keys that are not split use range 0."""
        sort_key = when(self._is_cut(), struct(self._key, *self._order))
        sort_key = sort_key.try_cast(self._position_type)
        df = df.withColumns({"_position": sort_key, _RANGE_COLUMN: lit(0)})
        # Binary search over the boundaries; each step determines one bit of the range index.
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots = [
                boundary.asDict()
                for boundary in self._cuts[2**bit - 1 :: 2 ** (bit + 1)]
            ]
            pivot = get(array_literal(pivots, self._position_type), _RANGE_COLUMN)
            bit_value = when(F.col("_position") >= pivot, 1).otherwise(0)
            df = df.withColumn(_RANGE_COLUMN, F.col(_RANGE_COLUMN) * 2 + bit_value)
        return df.drop("_position")

    def _is_cut(self) -> Column:
        return F.col(self._key).isin(
            sorted({boundary[self._key] for boundary in self._cuts})
        )

    def _without_copies(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Deduplicate and add range indexes, returning all rows and the hot-key subset.

        Only hot keys can have many duplicates, so only they are deduplicated before the shuffle.
        Other keys are deduplicated using the sort that the window already requires.
        """
        value_cols = df.drop(self._key, *self._order).columns
        if len(value_cols) > 1:
            raise ValueError(
                f"copies can differ in one column at most, not in {value_cols}"
            )
        hot_df = df.filter(self._is_cut())
        if value_cols:
            hot_df = hot_df.groupBy(self._key, *self._order).agg(
                F.max(*value_cols).alias(*value_cols)
            )
        else:
            hot_df = hot_df.distinct()
        hot_df = self.with_stretch(hot_df)
        cold_df = df.filter(~self._is_cut()).withColumn(_RANGE_COLUMN, lit(0))

        window = Window.partitionBy(self._key, _RANGE_COLUMN)
        dedup_window = window.orderBy(*self._order, *map(desc, value_cols))
        matches_previous = [
            lag(name).over(dedup_window).eqNullSafe(F.col(name)) for name in self._order
        ]
        flagged_df = cold_df.unionByName(hot_df).withColumn(
            "_copy", reduce(and_, matches_previous)
        )
        return flagged_df.filter(~F.col("_copy")).drop("_copy"), hot_df

    def _handovers(
        self,
        hot_df: DataFrame,
        totals: Mapping[str, Column],
        previous: Mapping[str, str],
        following: Mapping[str, str],
    ) -> DataFrame:
        """Return each hot-key range's preceding totals and lag/lead values from adjacent ranges."""
        sort_key = struct(*self._order)
        summaries = hot_df.groupBy(self._key, _RANGE_COLUMN).agg(
            *[F.sum(expr).alias(name) for name, expr in totals.items()],
            *[
                max_by(_wrap_in_struct(col), sort_key).alias(name)
                for name, col in previous.items()
            ],
            *[
                min_by(_wrap_in_struct(col), sort_key).alias(name)
                for name, col in following.items()
            ],
        )
        window = Window.partitionBy(self._key).orderBy(_RANGE_COLUMN)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return summaries.select(
            struct(self._key, _RANGE_COLUMN).alias(_TARGET_RANGE_COLUMN),
            *[F.sum(name).over(preceding_window).alias(name) for name in totals],
            *[lag(name).over(window).alias(name) for name in previous],
            *[lead(name).over(window).alias(name) for name in following],
        )


def preaggregate_hot_keys(
    df: DataFrame, key: str, sum_cols: Sequence[str], sample_from: DataFrame
) -> DataFrame:
    """Sum ``sum_cols`` for hot keys, grouping by all other columns. Other rows are unchanged.

    Use this before a running total to shrink hot keys while limiting the extra shuffle to their
    rows. The input is read twice. Hot keys are detected from a sample, which only affects how the
    work is distributed: totals are always exact.

    Args:
        key: Non-null key column.
        sample_from: The cheapest DataFrame with the same key distribution as ``df``.
    """
    is_hot_key = F.col(key).isin(
        [
            boundary[key]
            for boundary in _sample_range_boundaries(sample_from.select(key))
        ]
    )
    aggregated_df = (
        df.filter(is_hot_key)
        .groupBy(*df.drop(*sum_cols).columns)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    return df.filter(~is_hot_key).unionByName(aggregated_df)


def _wrap_in_struct(column: str) -> Column:
    return struct(F.col(column).alias("value"))


def _sample_range_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Return sorted range boundaries for hot keys, meaning keys sampled more than once.

    Each row gets a random value that is hashed into a fixed number of buckets, and the row with the
    lowest value in each bucket is kept. This gives a bounded sample in one pass without a prior
    count. Rows whose value is high relative to the number of rows their task has already seen are
    unlikely to be selected, so they are filtered out early.
    """
    num_partitions = int(
        sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = min(RANGES_PER_PARTITION * num_partitions, MAX_RANGE_BOUNDARIES)
    partition_row_index = monotonically_increasing_id() % 2**33
    sampled_df = (
        sort_keys.select(
            struct("*").alias("position"),
            rand(0).alias("draw"),
            partition_row_index.alias("seen"),
        )
        .filter(F.col("draw") * F.col("seen") < 4 * num_buckets)
        .groupBy(pmod(F.hash("draw"), lit(num_buckets)))
        .agg(min_by("position", "draw").alias("position"))
    )
    sample = (
        sampled_df.select("position.*").orderBy(*sort_keys.columns).take(num_buckets)
    )
    key_counts = Counter(row[0] for row in sample)
    return [row for row in dict.fromkeys(sample) if key_counts[row[0]] > 1]
