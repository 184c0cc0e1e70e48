"""Range partitioning and global row numbering without a single-partition shuffle."""

from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import aggregate, get, lit, row_number, struct, when
from pyspark.sql.types import IntegerType, LongType

from riskledger.functions.literals import array_literal
from riskledger.llm.corpus import shuffle_partitions, unique_column_name

# At this sample size, partition row counts vary by about 10%.
_SAMPLES_PER_RANGE = 100


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def _cuts(
    df: DataFrame, sort_key: Column, num_ranges: int, row_count: int
) -> list[dict]:
    """Return ascending ``sort_key`` struct boundaries that split a sample into equal ranges."""
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sample = df.sample(sample_size / max(row_count, sample_size), seed=0).select(
        sort_key.alias("order")
    )
    keys = sample.select("order.*").toArrow()
    sort_order = [(name, "ascending") for name in keys.column_names]
    ranked = keys.sort_by(sort_order, null_placement="at_start")
    indices = [
        (len(ranked) * i - 1) // num_ranges for i in range(1, num_ranges) if len(ranked)
    ]
    return ranked.take(indices).to_pylist() if indices else []


def _sort_key(*columns: Column) -> Column:
    return struct(*(column.alias(f"by_{i}") for i, column in enumerate(columns)))


def range_partition_id(
    df: DataFrame, key: Column, tiebreakers: list[Column], num_ranges: int
) -> Column:
    """Assign each row to one of at most ``num_ranges`` ascending ranges of roughly equal size.

    The key must be a finite number or null; nulls sort first. A skewed key that fills more than
    one range is split by ``tiebreakers``, which are not evaluated otherwise. Boundaries are sampled
    and fixed at call time, so a retried task partitions its rows the same way.
    """
    row_count, sort_key = df.count(), _sort_key(key)
    bounds = _cuts(df, sort_key, num_ranges, row_count)
    if any(bound == next_bound for bound, next_bound in pairwise(bounds)):
        sort_key = _sort_key(key, *tiebreakers)
        bounds = _cuts(df, sort_key, num_ranges, row_count)
    bounds_array = array_literal(bounds, df.select(sort_key).schema[0].dataType)

    # Binary search for the number of boundaries below the key.
    strides = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    return aggregate(
        array_literal(strides, IntegerType()),
        lit(0),
        lambda acc, stride: (
            acc
            + when(get(bounds_array, acc + stride - 1) < sort_key, stride).otherwise(0)
        ),
    )


def number_rows(
    df: DataFrame, key: Column, tiebreakers: list[Column], name: str
) -> NumberedRows:
    """Add a zero-based global row number, ordered by ``key`` (nulls first), then ``tiebreakers``.

    Each range partition is numbered by its own task and offset by the total row count of the
    preceding partitions. Only rows with the same key and tiebreakers must share a partition.
    """
    num_ranges = shuffle_partitions(df)
    range_col = unique_column_name(df, f"{name}_range")
    ranged_df = df.withColumn(
        range_col, range_partition_id(df, key, tiebreakers, num_ranges)
    )
    counts = dict(ranged_df.groupBy(range_col).count().collect())
    offsets = list(
        accumulate((counts.get(index, 0) for index in range(num_ranges)), initial=0)
    )
    local_index = (
        row_number().over(Window.partitionBy(range_col).orderBy(key, *tiebreakers)) - 1
    )
    numbered_df = ranged_df.repartitionById(num_ranges, range_col).withColumn(
        name, get(array_literal(offsets, LongType()), range_col) + local_index
    )
    return NumberedRows(numbered_df.drop(range_col), offsets[-1])
