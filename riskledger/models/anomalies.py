"""Rank claims for fraud review by anomaly score.

The score is a histogram-based outlier score (Goldstein and Dengel, 2012). Each claim feature is
bucketed into a few categories, and a category with relative frequency p among the feature's
non-null values adds -log2(p) bits. Missing values add nothing and are reported separately.
The method is unsupervised, takes two passes, and reports the top contributor to every score.
"""

import math
from collections import Counter
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    datediff,
    desc,
    explode,
    lag,
    lit,
    map_from_arrays,
    transform,
    try_divide,
    when,
)

from riskledger.functions.literals import array_literal
from riskledger.functions.text import normalize_ascii
from riskledger.operators.claims import with_coverage_verdict
from riskledger.operators.customers import AGE_RANGE, profiles
from riskledger.operators.risk import payments_so_far
from riskledger.operators.skew import skew_join
from riskledger.sources.schemas import BIGINT, TEXT
from riskledger.sources.scratch import materialize
from riskledger.sources.tables import read_tables

# Sum scores as integer millionths of a bit so that claims with identical features tie exactly.
_UNITS_PER_BIT = 1_000_000

# Policies with at least this many claim dates are group policies, where frequent claims are normal.
GROUP_POLICY_CLAIM_DAYS = 30


def _bucket_label(value: Column, *boundaries: float) -> Column:
    """Return the label of the value's bucket, given ascending boundaries. Nulls stay null."""
    label = when(value < boundaries[0], f"under {boundaries[0]}")
    for low, high in pairwise(boundaries):
        label = label.when(value < high, f"{low} to under {high}")
    return label.when(value.isNotNull(), f"{boundaries[-1]} or more")


def _null_unless_in(column: Column, *allowed_values: str) -> Column:
    return when(column.isin(*allowed_values), column)


def _type_and_report_category() -> Column:
    claim_type = _null_unless_in(normalize_ascii(col("claimtype")), "theft", "accident")
    return concat(
        claim_type,
        lit(", "),
        _null_unless_in(normalize_ascii(col("policyfir")), "yes", "no"),
    )


def _categorical_features() -> dict[str, Column]:
    """Return categorical feature expressions by name; each is null if unknown or not applicable."""
    days_since_start = datediff("datetime", "startdate")
    has_started = days_since_start >= 0
    is_individual = col("claim_days") < GROUP_POLICY_CLAIM_DAYS
    return {
        "cover": _null_unless_in(col("verdict"), "covered", "before_start", "expired"),
        "days since policy start": _bucket_label(
            when(has_started, days_since_start), 14, 60
        ),
        "days since previous claim": _bucket_label(
            when(is_individual, col("gap_days")), 7, 30, 90
        ),
        "claims that day": _bucket_label(
            when(is_individual, col("claims_that_day")), 2, 4
        ),
        "type and police report": _type_and_report_category(),
        "insured value per premium": _bucket_label(col("leverage"), 250),
        "holder age": _bucket_label(col("age"), 18),
        "payments before the claim": _bucket_label(
            when(has_started, col("payments_so_far")), 1
        ),
        "invalid share of payments": _bucket_label(
            try_divide("invalid_so_far", "payments_so_far"), 0.25, 0.75
        ),
    }


def _data_quality_issues() -> Column:
    """Return an array of a claim's data quality issues. These do not indicate fraud."""
    has_policy = col("verdict") != "no_policy"
    return array_compact(
        array(
            when(col("datetime").isNull(), "undated"),
            _null_unless_in(col("verdict"), "no_policy", "no_term"),
            when(_type_and_report_category().isNull(), "unreadable_code"),
            when(has_policy & col("leverage").isNull(), "unusable_amounts"),
            when(has_policy & col("age").isNull(), "unknown_holder_age"),
        )
    )


def build_claim_features(
    customers: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each claim row with its ``circumstances`` (``name: category``) and ``data_faults``."""
    amount = col("avgclaimamount")
    premium = col("premium")
    age = col("age")
    policy_features = (
        skew_join(policies, profiles(customers), "customerid", "left")
        .groupBy("policyid")
        .agg(
            F.min("startdate").alias("startdate"),
            F.max(when((amount > 0) & (premium > 0), amount / premium)).alias(
                "leverage"
            ),
            F.max(when(age.between(*AGE_RANGE), age)).alias("age"),
        )
    )
    policy_window = Window.partitionBy("policyid")
    gap_days = datediff("period", lag("period").over(policy_window.orderBy("period")))
    claim_dates = claims.select(
        "policyid", col("datetime").alias("period"), "claimid"
    ).distinct()
    daily_claim_count = F.count("claimid").alias("claims_that_day")
    daily_features = (
        payments_so_far(payments, claim_dates, col("datetime"), daily_claim_count)
        .withColumn("gap_days", coalesce(gap_days, lit(math.inf)))
        .withColumn("claim_days", F.count("*").over(policy_window))
        .withColumnRenamed("period", "datetime")
    )
    enriched = skew_join(
        with_coverage_verdict(claims, policies), policy_features, "policyid", "left"
    )
    enriched = skew_join(enriched, daily_features, ["policyid", "datetime"], "left")
    categories = [
        concat(lit(f"{name}: "), value)
        for name, value in _categorical_features().items()
    ]
    return enriched.select(
        "claimid",
        "policyid",
        col("datetime").alias("claim_date"),
        array_compact(array(*categories)).alias("circumstances"),
        _data_quality_issues().alias("data_faults"),
    )


def rank_anomalies(claim_features: DataFrame) -> DataFrame:
    """Replace ``circumstances`` with ``anomaly_score``, ``anomaly_rank`` and ``main_reason``.

    Rank 1 is the most anomalous; rows with equal scores share a rank.
    """
    claim_features = materialize(claim_features, "circumstances")
    category_counts = (
        claim_features.select(explode("circumstances")).groupBy("col").count().collect()
    )
    feature_totals = Counter()
    for category, count in category_counts:
        feature_totals[category.partition(":")[0]] += count
    surprisal = {
        category: int(
            math.log2(feature_totals[category.partition(":")[0]] / count)
            * _UNITS_PER_BIT
        )
        for category, count in category_counts
    }
    surprisal_map = map_from_arrays(
        array_literal(list(surprisal), TEXT),
        array_literal(list(surprisal.values()), BIGINT),
    )
    feature_scores = transform(
        "circumstances", lambda category: surprisal_map[category]
    )
    scored = claim_features.withColumn("units", feature_scores).select(
        *claim_features.drop("circumstances").columns,
        aggregate("units", lit(0).cast("long"), lambda acc, x: acc + x).alias("units"),
        array_max(arrays_zip("units", "circumstances")).circumstances.alias(
            "main_reason"
        ),
    )

    # The unpartitioned window is safe: distinct scores are bounded by the category combinations.
    cumulative_count = F.sum("count").over(Window.orderBy(desc("units")))
    score_counts = scored.groupBy("units").count()
    ranks = score_counts.select(
        "units", (cumulative_count - col("count") + 1).alias("anomaly_rank")
    )
    return skew_join(scored, materialize(ranks, "ranks"), "units").select(
        *claim_features.drop("circumstances").columns,
        (col("units") / _UNITS_PER_BIT).alias("anomaly_score"),
        "anomaly_rank",
        "main_reason",
    )


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every claim by how anomalous its timing, policy, holder and payment history are."""
    tables = read_tables(spark, data_dir, "customers", "policies", "claims", "payments")
    return rank_anomalies(build_claim_features(*tables))
