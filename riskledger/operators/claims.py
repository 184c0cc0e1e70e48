"""Claim checks and reports: coverage, repeat claims, development, routing and audit sampling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    exists,
    explode,
    lit,
    map_from_arrays,
    product,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from riskledger.functions.draws import random_fraction
from riskledger.functions.payoff import HIGH_RISK, LOW_RISK
from riskledger.operators.sequences import KeyedSequence
from riskledger.operators.skew import skew_join, union_by_name
from riskledger.sources.scratch import materialize

# Exceeds the supported date range, but is small enough to avoid overflow in date arithmetic.
_TENURE_CAP_YEARS = 20_000

# Sample weight per stratum: one in N claims is audited.
AUDIT_WEIGHTS = {"high": 5, "low": 50, "unscored": 2}


def anniversary(start: Column, years: Column) -> Column:
    """Add ``years`` to a date; 29 February becomes the 28th in non-leap years."""
    capped_years = when(years > _TENURE_CAP_YEARS, _TENURE_CAP_YEARS).otherwise(years)
    return add_months(start, capped_years * 12)


def with_coverage_verdict(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Add the ``verdict``: whether the policy exists and was in force on the claim date.

    A term lasts at least a year, so terms starting in the same calendar year merge into one
    continuous interval. A policy thus has at most one interval per year, regardless of row count.
    """
    term_start = when(col("tenure") >= 1, col("startdate"))
    coverage = (
        policies.groupBy("policyid", year(term_start))
        .agg(
            F.min(term_start).alias("start"),
            F.max(anniversary(term_start, col("tenure"))).alias("end"),
        )
        .groupBy("policyid")
        .agg(
            F.min("start").alias("first_start"),
            collect_list(struct("start", "end")).alias("spans"),
        )
    )
    claim_date = col("datetime")
    verdict = (
        when(col("spans").isNull(), "no_policy")
        .when(claim_date.isNull(), "undated")
        .when(col("first_start").isNull(), "no_term")
        .when(
            exists(
                "spans",
                lambda span: (span.start <= claim_date) & (claim_date < span.end),
            ),
            "covered",
        )
        .when(claim_date < col("first_start"), "before_start")
        .otherwise("expired")
    )
    joined = skew_join(claims, coverage, "policyid", "left")
    return joined.select(*claims.columns, verdict.alias("verdict"))


def distinct_claims(claims: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate by ``claimid``, keeping the earliest date, then lowest policy id, nulls last."""
    claim_date = col("datetime")
    policy_id = col("policyid")
    sort_key = struct(
        claim_date.isNull(), claim_date, policy_id.isNull(), policy_id, *extra_cols
    )
    output_cols = (
        col("row")[name].alias(name) for name in ("policyid", "datetime", *extra_cols)
    )
    return (
        claims.groupBy("claimid")
        .agg(F.min(sort_key).alias("row"))
        .select("claimid", *output_cols)
    )


def get_first_filings(claims: DataFrame) -> DataFrame:
    """Return the earliest date per ``policyid`` and ``claimid`` as ``claim_date``."""
    return (
        claims.dropna(subset=["policyid", "datetime"])
        .groupBy("policyid", "claimid")
        .agg(F.min("datetime").alias("claim_date"))
    )


def find_repeat_claims(claims: DataFrame, within_days: int = 90) -> DataFrame:
    """Find claims filed within ``within_days`` of the previous claim on the same policy.

    The count for the lookback window is all prior claims minus those before the window. The latter
    is a running total of daily counts, which avoids a pairwise self-join of claims.
    """
    filings = materialize(get_first_filings(claims), "filings")
    ordered = KeyedSequence(filings, "policyid", ["claim_date", "claimid"]).scan(
        filings,
        totals={"claim_no": lit(1)},
        previous={"previous_claimid": "claimid", "previous_date": "claim_date"},
    )
    repeat_claims = ordered.withColumn(
        "gap_days", datediff("claim_date", "previous_date")
    ).filter(col("gap_days") <= within_days)
    before_lookback_window = (
        Window.partitionBy("policyid")
        .orderBy(unix_date("claim_date"))
        .rangeBetween(Window.unboundedPreceding, -within_days - 1)
    )
    daily_counts = (
        filings.groupBy("policyid", "claim_date")
        .count()
        .withColumn(
            "older", coalesce(F.sum("count").over(before_lookback_window), lit(0))
        )
    )
    return skew_join(repeat_claims, daily_counts, ["policyid", "claim_date"]).select(
        "policyid",
        "claimid",
        "claim_date",
        "previous_claimid",
        "gap_days",
        (col("claim_no") - 1 - col("older")).alias(f"claims_in_{within_days}_days"),
    )


def build_development_triangle(
    policies: DataFrame, claims: DataFrame, as_of_year: int
) -> DataFrame:
    """Count incremental and cumulative claims by start-year cohort and development year."""
    start_years = (
        policies.filter(year("startdate") <= as_of_year)
        .groupBy("policyid")
        .agg(year(F.min("startdate")).alias("start_year"))
    )
    max_development_year = as_of_year - col("start_year")
    cells = (
        start_years.groupBy("start_year")
        .agg(count("*").alias("policy_count"))
        .withColumn("development_year", explode(sequence(lit(0), max_development_year)))
    )
    yearly_counts = (
        get_first_filings(claims)
        .groupBy("policyid", year("claim_date").alias("claim_year"))
        .agg(count("*").alias("claims"))
        .join(start_years, "policyid")
        .withColumn("development_year", col("claim_year") - col("start_year"))
        .filter(col("development_year").between(0, max_development_year))
    )
    cumulative_window = Window.partitionBy("start_year").orderBy("development_year")
    return (
        union_by_name([cells, yearly_counts])
        .groupBy("start_year", "development_year")
        .agg(
            F.max("policy_count").alias("policy_count"),
            coalesce(F.sum("claims"), lit(0)).alias("claim_count"),
        )
        .withColumn("cumulative_claims", F.sum("claim_count").over(cumulative_window))
        .withColumn("claims_per_policy", col("cumulative_claims") / col("policy_count"))
    )


def project_outstanding_claims(triangle: DataFrame, as_of_year: int) -> DataFrame:
    """Project outstanding claims per cohort of a development triangle by the chain-ladder method.

    Each cohort is assumed to develop by the pooled age-to-age factors of all older cohorts.
    Nothing is projected beyond the age of the oldest cohort (no tail factor).
    """
    triangle = materialize(triangle, "triangle")
    previous_cumulative = col("cumulative_claims") - col("claim_count")
    later_years_window = Window.orderBy("development_year").rowsBetween(
        1, Window.unboundedFollowing
    )
    development_factors = (
        triangle.groupBy("development_year")
        .agg(
            try_divide(F.sum("cumulative_claims"), F.sum(previous_cumulative)).alias(
                "step"
            )
        )
        .withColumn(
            "development_factor",
            coalesce(product("step").over(later_years_window), lit(1.0)),
        )
    )
    latest_diagonal = triangle.filter(
        col("start_year") + col("development_year") == as_of_year
    )
    return latest_diagonal.join(development_factors, "development_year").select(
        "start_year",
        "policy_count",
        col("cumulative_claims").alias("claims_so_far"),
        "development_factor",
        (col("cumulative_claims") * (col("development_factor") - 1)).alias(
            "claims_to_come"
        ),
    )


def route_claims(claims: DataFrame, policy_risks: DataFrame) -> DataFrame:
    """Assign each claim a ``route`` based on its policy's ``risk``."""
    route = (
        when(col("risk") == HIGH_RISK, "early_intervention")
        .when(col("risk") == LOW_RISK, "auto_adjudication")
        .otherwise("manual_review")
    )
    return skew_join(claims, policy_risks, "policyid", "left").select(
        "claimid",
        "policyid",
        col("datetime").alias("claim_date"),
        "risk",
        route.alias("route"),
    )


def draw_audit_sample(
    claims: DataFrame,
    policy_risks: DataFrame,
    seed: int = 0,
    weights: Mapping[str, int] = AUDIT_WEIGHTS,
) -> DataFrame:
    """Draw a deterministic stratified sample; each claim id represents ``sample_weight`` claims."""
    min_risk = F.min("risk")
    stratum = when(min_risk == HIGH_RISK, "high").when(min_risk == LOW_RISK, "low")
    weight_by_stratum = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    return (
        skew_join(claims, policy_risks, "policyid", "left")
        .groupBy("claimid")
        .agg(stratum.otherwise("unscored").alias("stratum"))
        .withColumn("sample_weight", weight_by_stratum[col("stratum")])
        .filter(random_fraction(seed, "audit", "claimid") * col("sample_weight") < 1)
    )
