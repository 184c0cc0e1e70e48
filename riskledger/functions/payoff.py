"""Compound growth of a policy's insured value, and the resulting risk score.

The value is truncated to an integer each year, so growth must be computed iteratively: a power of
the growth factor gives different amounts. The integer arithmetic is exact within the 64-bit range.
"""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    call_function,
    coalesce,
    concat,
    lit,
    raise_error,
    size,
    struct,
    transform,
    try_add,
    try_element_at,
    try_multiply,
    when,
)

LOW_RISK = 1
HIGH_RISK = -1


def growth_factor(rate: float) -> Fraction:
    """Return ``1 + rate`` as a fraction, removing floating-point error (0.1 is read as 1/10)."""
    return 1 + Fraction(rate).limit_denominator(1_000_000)


def _apply_growth(amount: Column, factor: Fraction) -> Column:
    """``amount * factor`` cut toward zero, or null beyond 64 bits."""
    numerator = lit(factor.numerator)
    denominator = lit(factor.denominator)

    def divide(value: Column) -> Column:
        return call_function("div", value, denominator)

    # Dividing first is several times slower, and is needed only where the product overflows.
    fallback = try_add(
        try_multiply(divide(amount), numerator),
        divide(amount % denominator * numerator),
    )
    return coalesce(divide(try_multiply(amount, numerator)), fallback)


def _max_growth_years(factor: Fraction) -> int:
    """Return an upper bound on the years until any amount converges or overflows 64 bits.

    An amount that changes at all does so by at least half the rate, even after truncation.
    """
    return 0 if factor == 1 else math.ceil(64 / abs(math.log2((1 + factor) / 2)))


def try_amount_after(amount: Column, years: Column, rate: float) -> Column:
    """Return the amount compounded over ``years``, or null on 64-bit overflow."""
    factor = growth_factor(rate)
    max_years = _max_growth_years(factor)
    steps = (
        when(years > max_years, max_years)
        .when(years < 0, 0)
        .otherwise(years)
        .cast("int")
    )
    return aggregate(
        array_repeat(lit(0), steps),
        amount.cast("long"),
        lambda acc, _: _apply_growth(acc, factor),
    )


def raise_on_overflow(amount: Column) -> Column:
    return coalesce(amount, raise_error("an insured value grew beyond 64 bits"))


def yearly_amounts(amount: Column, tenure: Column, rate: float) -> Column:
    """Return the insured values for policy years 1 to ``tenure``; empty if ``tenure < 1``."""
    factor = growth_factor(rate)

    def add_year(amounts: Column, _: Column) -> Column:
        previous = coalesce(try_element_at(amounts, lit(-1)), amount)
        return array_append(amounts, raise_on_overflow(_apply_growth(previous, factor)))

    def forward_fill(amounts: Column) -> Column:
        last = coalesce(try_element_at(amounts, lit(-1)), amount)
        return concat(amounts, array_repeat(last, tenure - size(amounts)))

    # Appending copies the array, so iterate only over years in which the amount can change.
    max_years = _max_growth_years(factor)
    steps = when(
        amount.isNotNull(), when(tenure > max_years, max_years).otherwise(tenure)
    )
    years = array_repeat(lit(0), steps)
    return aggregate(years, array().cast("array<bigint>"), add_year, forward_fill)


def payoff_schedule(
    amount: Column, tenure: Column, start_year: Column, rate: float
) -> Column:
    """Build an ``ARRAY<STRUCT<year, amount>>`` from ``start_year + 1``; null for any null input."""

    def build_entry(value: Column, index: Column) -> Column:
        return struct((start_year + index + 1).alias("year"), value.alias("amount"))

    return when(
        start_year.isNotNull(),
        transform(yearly_amounts(amount, tenure, rate), build_entry),
    )


def risk_score(
    current_value: Column, maturity_value: Column, rate: Column | float
) -> Column:
    """Return low risk if remaining growth exceeds ``rate * current_value``, otherwise high risk.

    Equality counts as high risk; null amounts return null.
    """
    is_low_risk = maturity_value - current_value > current_value * rate
    return when(is_low_risk, LOW_RISK).when(~is_low_risk, HIGH_RISK)
