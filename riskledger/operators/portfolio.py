"""Portfolio-level aggregations of projected insured value and risk.

Partial aggregation reduces each task's output to a few rows per year, band or scenario, so the
downstream window functions only process small inputs.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from riskledger.functions.payments import is_unfair
from riskledger.functions.payoff import (
    HIGH_RISK,
    payoff_schedule,
    risk_score,
    yearly_amounts,
)
from riskledger.functions.sketches import quantile_sketch
from riskledger.operators import risk
from riskledger.operators.customers import get_demographics
from riskledger.operators.skew import skew_join, union_by_name
from riskledger.operators.transactions import count_payments
from riskledger.rules import RiskRules
from riskledger.sources.scratch import materialize_with_metric


def attach_schedules(policies: DataFrame, growth_rate: float) -> DataFrame:
    """Return each policy row's ID and ``schedule`` of yearly insured values until maturity."""
    schedule = payoff_schedule(
        col("avgclaimamount"), col("tenure"), F.year("startdate"), growth_rate
    )
    return policies.select("policyid", schedule.alias("schedule"))


def explode_schedules(policies: DataFrame, growth_rate: float) -> DataFrame:
    """Explode each policy row into one row per policy year."""
    amounts = yearly_amounts(col("avgclaimamount"), col("tenure"), growth_rate)
    policy_year = col("index") + 1
    return (
        policies.filter(col("startdate").isNotNull())
        .select(
            "policyid",
            "startdate",
            "tenure",
            posexplode(amounts).alias("index", "amount"),
        )
        .select(
            "policyid",
            policy_year.alias("policy_year"),
            (F.year("startdate") + policy_year).alias("payoff_year"),
            "amount",
            (policy_year == col("tenure")).alias("is_final"),
        )
    )


def compute_yearly_exposure(policies: DataFrame, growth_rate: float) -> DataFrame:
    """Compute the insured, maturing and cumulative matured amounts per calendar year."""
    maturing_amount = when(col("is_final"), col("amount")).otherwise(0)
    return (
        explode_schedules(policies, growth_rate)
        .groupBy("payoff_year")
        .agg(
            count("*").alias("policy_rows"),
            F.sum("amount").alias("insured_amount"),
            count_if("is_final").alias("maturing_rows"),
            F.sum(maturing_amount).alias("maturing_amount"),
        )
        .withColumn(
            "matured_to_date",
            F.sum("maturing_amount").over(Window.orderBy("payoff_year")),
        )
    )


def estimate_yearly_quantiles(
    policies: DataFrame,
    growth_rate: float,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of insured value per calendar year using KLL sketches."""
    amounts = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    return (
        explode_schedules(policies, growth_rate)
        .groupBy("payoff_year")
        .agg(
            count("*").alias("policy_rows"),
            quantile_sketch(col("amount")).alias("sketch"),
        )
        .select(
            "payoff_year", "policy_rows", posexplode(amounts).alias("index", "amount")
        )
        .select(
            "payoff_year",
            get(lit(list(percentiles)), "index").alias("pct"),
            "policy_rows",
            "amount",
        )
    )


def project_risk_migration(
    customers: DataFrame,
    policies: DataFrame,
    payments: DataFrame,
    rules: RiskRules,
    years_ahead: int = 10,
) -> DataFrame:
    """Aggregate policy rows by year-over-year risk transition for each projected year.

    Assumes that each policy's payment status remains unchanged.
    """
    base_year = lit(rules.as_of_year)
    end_year = lit(rules.as_of_year + years_ahead)
    amounts = transform(
        sequence(base_year, end_year),
        lambda year: risk.scheduled_amount(year - col("start_year"), rules.growth_rate),
    )
    years = sequence(base_year + 1, end_year)
    year = col("as_of_year")
    matured = col("matured_amount")
    rate = when(col("unfair"), rules.unfair_rate).otherwise(rules.fair_rate)

    def get_amount(calendar_year: Column) -> Column:
        return get("amounts", calendar_year - base_year)

    return (
        risk.score_policies(customers, policies, payments, rules)
        .filter(risk.is_scorable())
        .select("matured_amount", "unfair", amounts.alias("amounts"))
        .withColumn("as_of_year", explode(years))
        .groupBy(
            "as_of_year",
            risk_score(get_amount(year - 1), matured, rate).alias("from_risk"),
            risk_score(get_amount(year), matured, rate).alias("to_risk"),
        )
        .agg(
            count("*").alias("policy_rows"),
            F.sum(get_amount(year)).alias("insured_amount"),
        )
    )


class ScenarioGrid(NamedTuple):
    """Parameter grid for three risk rules; each combination of values is one scenario."""

    growth_pct: Sequence[int] = (10, 25, 40)
    payment_threshold: Sequence[int] = (1, 2, 3, 5)
    unfair_rate_pct: Sequence[int] = (50, 100, 200)


def _aggregate_equivalence_classes(
    terms_with_counts: DataFrame, rules: RiskRules, scenarios: ScenarioGrid
) -> DataFrame:
    """Compute the row count and total amount per growth rate and equivalence class.

    Rows in a class have identical outcomes for the other scenario parameters: ``unfair_at`` holds
    one flag per payment threshold, and ``unfair_risks`` holds one risk score per unfair rate.
    """
    current = col("current_amount")
    matured = col("matured_amount")
    unfair_risks = [
        risk_score(current, matured, pct / 100) for pct in scenarios.unfair_rate_pct
    ]
    df = terms_with_counts
    for pct in scenarios.growth_pct:
        outlook = struct(
            lit(pct).alias("growth_pct"),
            current,
            "fair_risk",
            array(*unfair_risks).alias("unfair_risks"),
        )
        df = risk.with_outlook(df, replace(rules, growth_rate=pct / 100)).select(
            *df.columns, outlook.alias(f"growth_{pct}")
        )

    total = col("total_payments")
    invalid = col("invalid_payments")
    unfair_flags = [
        is_unfair(total, invalid, threshold)
        for threshold in scenarios.payment_threshold
    ]
    outlooks = array(*[f"growth_{pct}" for pct in scenarios.growth_pct])
    return (
        df.select(array(*unfair_flags).alias("unfair_at"), inline(outlooks))
        .groupBy("growth_pct", "unfair_at", "fair_risk", "unfair_risks")
        .agg(count("*").alias("policy_rows"), F.sum(current).alias("amount"))
    )


def analyze_rule_sensitivity(
    customers: DataFrame,
    policies: DataFrame,
    payments: DataFrame,
    rules: RiskRules,
    scenarios: ScenarioGrid = ScenarioGrid(),
) -> DataFrame:
    """Count unfair and high-risk policy rows and sum the high-risk amount for each scenario.

    Rows with identical outcomes are pre-aggregated into a few equivalence classes, so only those
    classes are exploded across the scenario grid.
    """
    payment_counts = count_payments(payments).join(
        risk.get_linked_policy_ids(customers, policies), "policyid"
    )
    terms = risk.with_start_year(policies).filter(risk.is_scorable())
    unfair_by_threshold = map_from_arrays(
        lit(list(scenarios.payment_threshold)), "unfair_at"
    )
    risk_by_rate = map_from_arrays(lit(list(scenarios.unfair_rate_pct)), "unfair_risks")
    outcomes = (
        _aggregate_equivalence_classes(
            skew_join(terms, payment_counts, "policyid", "left"), rules, scenarios
        )
        .select("*", explode(unfair_by_threshold).alias("payment_threshold", "unfair"))
        .select("*", explode(risk_by_rate).alias("unfair_rate_pct", "unfair_risk"))
    )
    all_scenarios = policies.sparkSession.tvf.inline(
        array(*[struct(*map(lit, scenario)) for scenario in product(*scenarios)])
    ).toDF(*scenarios._fields)
    is_high_risk = risk.choose_risk(col("unfair")) == HIGH_RISK

    def sum_where(condition: Column, metric: str) -> Column:
        return F.sum(when(condition, col(metric)).otherwise(0))

    return (
        union_by_name([outcomes, all_scenarios])
        .groupBy(*scenarios._fields)
        .agg(
            sum_where(col("unfair"), "policy_rows").alias("unfair_rows"),
            sum_where(is_high_risk, "policy_rows").alias("high_risk_rows"),
            sum_where(is_high_risk, "amount").alias("high_risk_amount"),
        )
    )


def cube_by_demographics(
    customers: DataFrame, policies: DataFrame, payments: DataFrame, rules: RiskRules
) -> DataFrame:
    """Aggregate risk and insured value by gender, age band and start year, with all subtotals."""
    dimensions = ("gender", "age_band", "cohort")
    metrics = ("policy_rows", "high_risk_rows", "insured_amount")
    base_aggregates = (
        risk.score_held_policies(get_demographics(customers), policies, payments, rules)
        .filter(risk.is_scorable())
        .groupBy("gender", "age_band", col("start_year").cast("string").alias("cohort"))
        .agg(
            count("*").alias("policy_rows"),
            count_if(col("risk") == HIGH_RISK).alias("high_risk_rows"),
            F.sum("current_amount").alias("insured_amount"),
        )
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .fillna("all", dimensions)
        .select(
            *dimensions,
            "policy_rows",
            "high_risk_rows",
            (col("high_risk_rows") / col("policy_rows")).alias("high_risk_share"),
            "insured_amount",
        )
    )


def rank_exposure(
    customers: DataFrame,
    policies: DataFrame,
    payments: DataFrame,
    rules: RiskRules,
    top_n: int = 100,
) -> DataFrame:
    """Return the ``top_n`` customers by high-risk insured value, with their share of the total."""
    policyholders = customers.select("customerid").distinct()
    exposure = (
        risk.score_held_policies(policyholders, policies, payments, rules)
        .filter((col("risk") == HIGH_RISK) & (col("current_amount") > 0))
        .groupBy("customerid", "policyid")
        .agg(F.max("current_amount").alias("amount"))
        .groupBy("customerid")
        .agg(
            count("*").alias("high_risk_policies"),
            F.sum("amount").alias("high_risk_amount"),
        )
    )
    total_expr = F.sum(col("high_risk_amount").cast("double"))
    exposure, total_exposure = materialize_with_metric(exposure, total_expr, "exposure")
    sort_keys = [desc("high_risk_amount"), "customerid"]
    return (
        exposure.orderBy(*sort_keys)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_keys)).alias("exposure_rank"),
            "*",
            (col("high_risk_amount") / total_exposure).alias("amount_share"),
        )
    )
