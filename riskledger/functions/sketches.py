"""Fixed-size mergeable sketches for approximate distinct counts and quantiles."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, kll_sketch_agg_bigint, when, xxhash64

# 2 ** 14 registers take 16 KB and give a standard error of 0.8%.
_LOG2_REGISTERS = 14

# Keeps the rank error of a quantile below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG2_REGISTERS)


def quantile_sketch(amount: Column) -> Column:
    """Aggregate amounts into a KLL sketch whose quantiles are actual 64-bit input values."""
    return kll_sketch_agg_bigint(amount, _QUANTILE_SKETCH_SIZE)
