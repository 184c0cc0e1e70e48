"""Premium collection analytics: missed instalments, arrears, lapses and paying policy counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    dayofyear,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_entries,
    month,
    product,
    size,
    struct,
    trunc,
    when,
)

from riskledger.functions.payments import is_invalid_payment, is_unfair
from riskledger.functions.sketches import distinct_sketch
from riskledger.operators.claims import anniversary
from riskledger.operators.risk import compute_policy_outlooks
from riskledger.operators.sequences import KeyedSequence
from riskledger.operators.skew import skew_join
from riskledger.operators.transactions import LINK_KEY, count_payments
from riskledger.rules import RiskRules
from riskledger.sources.scratch import materialize


def _filter_dated_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(col("policyid").isNotNull() & col("datetime").isNotNull())


def _filter_valid_payments(payments: DataFrame) -> DataFrame:
    return _filter_dated_payments(payments).filter(~is_invalid_payment(col("status")))


def find_missed_streaks(payments: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive invalid payments on a policy.

    The first scan keeps only the payments that start or end a streak. Starts and ends alternate,
    so a second scan of that smaller set numbers the streaks and pairs each end with its start.
    """
    instalments = _filter_dated_payments(payments).select(
        "policyid",
        "datetime",
        "paymentid",
        is_invalid_payment(col("status")).alias("invalid"),
    )
    sequence = KeyedSequence(instalments, "policyid", ["datetime", "paymentid"])
    prev_invalid = col("before").eqNullSafe(True)
    next_invalid = col("after").eqNullSafe(True)
    boundaries = sequence.scan(
        instalments,
        totals={"payment_no": lit(1)},
        previous={"before": "invalid"},
        following={"after": "invalid"},
        merge_copies=True,
    ).filter(col("invalid") & (prev_invalid != next_invalid))
    streaks = sequence.scan(
        materialize(boundaries, "streak-edges"),
        totals={"streak_no": next_invalid.cast("int")},
        previous={"first_date": "datetime", "first_no": "payment_no"},
    )
    return streaks.filter(prev_invalid).select(
        "policyid",
        "streak_no",
        "first_date",
        col("datetime").alias("last_date"),
        (col("payment_no") - col("first_no") + 1).alias("streak_length"),
        col("after").isNull().alias("ongoing"),
    )


def find_unmarked_defaulters(
    customers: DataFrame, policies: DataFrame, payments: DataFrame, rules: RiskRules
) -> DataFrame:
    """Find known policies that have too many invalid payments to be flagged as unfair.

    These are scored like policies with no invalid payments. ``risk_if_marked`` is the score they
    would receive if flagged.
    """
    total = col("total_payments")
    invalid = col("invalid_payments")
    unmarked = count_payments(payments).filter(
        (invalid > 0) & ~is_unfair(total, invalid, rules.payment_threshold)
    )
    scored = unmarked.join(
        compute_policy_outlooks(customers, policies, rules), "policyid"
    )
    return scored.withColumnsRenamed(
        {"fair_risk": "risk", "unfair_risk": "risk_if_marked"}
    )


def find_arrears(
    policies: DataFrame, payments: DataFrame, as_of_year: int
) -> DataFrame:
    """Find distinct policy terms with completed policy years that have no valid payment.

    A policy year spans the end of one calendar year and the start of the next, so payments can be
    reduced to the first and last payment date of each calendar year.
    """
    payment_date_ranges = (
        _filter_valid_payments(payments)
        .groupBy("policyid", F.year("datetime").alias("year"))
        .agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
        .groupBy("policyid")
        .agg(collect_list(struct("year", struct("first", "last"))).alias("years"))
        .select("policyid", map_from_entries("years").alias("paid_in"))
    )
    start = col("startdate")
    completed_years = as_of_year - F.year(start) + (dayofyear(start) == 1).cast("int")
    terms = (
        policies.filter(start.isNotNull() & col("tenure").isNotNull())
        .select("policyid", "startdate", "tenure", "premium")
        .distinct()
        .withColumn("due_years", least("tenure", completed_years))
        .filter(col("due_years") >= 1)
    )

    def is_unpaid(policy_year: Column) -> Column:
        year = F.year(start) + policy_year
        paid_in_start_year = col("paid_in")[year - 1].last >= anniversary(
            start, policy_year - 1
        )
        paid_in_end_year = col("paid_in")[year].first < anniversary(start, policy_year)
        return ~coalesce(paid_in_start_year | paid_in_end_year, lit(False))

    return (
        skew_join(terms, payment_date_ranges, "policyid", "left")
        .withColumn("unpaid", F.filter(F.sequence(lit(1), "due_years"), is_unpaid))
        .filter(size("unpaid") > 0)
        .select(
            *terms.columns,
            size("unpaid").alias("unpaid_years"),
            array_min("unpaid").alias("first_unpaid_year"),
            (size("unpaid") * col("premium")).alias("arrears"),
        )
    )


def build_policy_lifetimes(
    policies: DataFrame, payments: DataFrame, as_of_year: int
) -> DataFrame:
    """Return the ``start_year``, ``tenure`` and ``last_paid`` year per policy ID that can lapse."""
    terms = policies.groupBy("policyid").agg(
        F.year(F.min("startdate")).alias("start_year"), F.max("tenure").alias("tenure")
    )
    last_payment_years = (
        _filter_valid_payments(payments)
        .filter(F.year("datetime") <= as_of_year)
        .groupBy("policyid")
        .agg(F.year(F.max("datetime")).alias("last_paid"))
    )
    can_lapse = col("start_year").isNotNull() & (col("tenure") > 1)
    return terms.filter(can_lapse).join(last_payment_years, "policyid")


def estimate_retention(lifetimes: DataFrame, as_of_year: int) -> DataFrame:
    """Compute Kaplan-Meier retention per cohort from the output of ``build_policy_lifetimes``.

    A policy lapses in the year after its last valid payment. It is right-censored if its term ends
    first or if it is still paying in the as-of year.
    """
    lapse_year = col("last_paid") - col("start_year") + 1
    duration = least(lapse_year, col("tenure") - 1, as_of_year - col("start_year"))
    is_lapse_year = col("lapse_year") == col("years_since_start")
    window = Window.partitionBy("start_year").orderBy("years_since_start")
    return (
        lifetimes.groupBy(
            "start_year", lapse_year.alias("lapse_year"), duration.alias("observed")
        )
        .count()
        .filter(col("observed") >= 1)
        .withColumn("years_since_start", explode(F.sequence(lit(1), "observed")))
        .groupBy("start_year", "years_since_start")
        .agg(
            F.sum("count").alias("at_risk"),
            F.sum(when(is_lapse_year, col("count")).otherwise(0)).alias("lapsed"),
        )
        .withColumn(
            "retention", product(1 - col("lapsed") / col("at_risk")).over(window)
        )
    )


def estimate_future_premium(
    customers: DataFrame, policies: DataFrame, payments: DataFrame, as_of_year: int
) -> DataFrame:
    """Estimate each known customer's future premium on policies that paid in the as-of year.

    ``expected_premium`` applies the portfolio's historical lapse rate to each remaining year.
    """
    lifetimes = materialize(
        build_policy_lifetimes(policies, payments, as_of_year), "lives"
    )
    lapse_rate = F.sum("lapsed") / F.sum("at_risk")
    retention = 1 - (
        estimate_retention(lifetimes, as_of_year).agg(lapse_rate).first()[0] or 0.0
    )

    years_left = col("start_year") + col("tenure").cast("long") - 1 - as_of_year
    expected_years = (
        years_left
        if retention == 1
        else retention * (1 - F.pow(retention, years_left)) / (1 - retention)
    )
    active_policies = lifetimes.filter(
        (col("last_paid") == as_of_year) & (years_left > 0)
    )
    policy_premiums = (
        policies.filter(col("premium") > 0)
        .groupBy(*LINK_KEY)
        .agg(F.max("premium").alias("premium"))
    )
    return (
        skew_join(policy_premiums, active_policies, "policyid")
        .groupBy("customerid")
        .agg(
            count("*").alias("running_policies"),
            F.sum(col("premium") * years_left).alias("contracted_premium"),
            F.sum(col("premium") * expected_years.cast("double")).alias(
                "expected_premium"
            ),
        )
        .join(customers.select("customerid").distinct(), "customerid")
    )


def estimate_paying_policies(payments: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative counts of distinct paying policies.

    All three counts are derived from one HyperLogLog sketch per month.
    """
    month_window = Window.orderBy(F.year("month_start") * 12 + month("month_start"))

    def estimate_distinct_since(month_offset: int) -> Column:
        range_window = month_window.rangeBetween(month_offset, Window.currentRow)
        return hll_sketch_estimate(hll_union_agg("sketch").over(range_window))

    return (
        _filter_valid_payments(payments)
        .groupBy(trunc("datetime", "month").alias("month_start"))
        .agg(
            count("*").alias("valid_payments"),
            distinct_sketch(col("policyid")).alias("sketch"),
        )
        .select(
            "month_start",
            "valid_payments",
            hll_sketch_estimate("sketch").alias("month_policies"),
            estimate_distinct_since(-11).alias("year_policies"),
            estimate_distinct_since(Window.unboundedPreceding).alias("total_policies"),
        )
    )
