"""Claim risk queries: current scores, history, projections and sensitivity analysis."""

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators import portfolio, risk
from riskledger.plans.payoff import SCORABLE_POLICIES_SQL, amount_sql
from riskledger.plans.transactions import (
    CUSTOMER_POLICY_LINKS_SQL,
    INVALID_PAYMENT_SQL,
    PAYMENT_FAIRNESS_SQL,
    POLICY_TRANSACTIONS_SQL,
)
from riskledger.rules import REPORTING_RULES, RiskRules
from riskledger.sources.tables import read_book, read_tables

SCORE_INPUT_TABLES = ("customers", "policies", "payments")

LINKED_SQL = f"(policyid IN (SELECT policyid FROM ({CUSTOMER_POLICY_LINKS_SQL})))"


def risk_sql(
    year: str, unfair: str, unfair_rate: str = "2", growth_pct: str = "25"
) -> str:
    """Build the SQL expression for a scorable policy row's risk in the given year."""
    current_amount = amount_sql(f"({year} - start_year)", growth_pct)
    rate = f"(CASE WHEN {unfair} THEN {unfair_rate} ELSE 0.1 END)::DOUBLE"
    remaining_growth = f"{amount_sql('tenure', growth_pct)} - {current_amount}"
    return (
        f"(CASE WHEN {remaining_growth} > {current_amount} * {rate} THEN 1 ELSE -1 END)"
    )


def customer_policies(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Every policy with its transactions and its risk, in one plan that stores nothing."""
    return risk.score_book(read_book(spark, data_dir), rules)


CUSTOMER_POLICIES_SQL = f"""
SELECT policyid, t.customerid, claims_count, complaints_count, payment_status,
    CASE WHEN avgclaimamount + tenure + start_year IS NOT NULL
        THEN {risk_sql("2024", "payment_status = 'unfair'")} END AS risk
FROM (SELECT *, year(startdate) AS start_year FROM policies)
LEFT JOIN ({POLICY_TRANSACTIONS_SQL}) t USING (policyid)
"""


def policy_risk_scores(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Return each policy row's risk (1 low, -1 high), insured amounts and unfair flag."""
    scores = risk.score_policies(
        *read_tables(spark, data_dir, *SCORE_INPUT_TABLES), rules
    )
    return scores.select(
        "policyid",
        "customerid",
        "start_year",
        "current_amount",
        "matured_amount",
        "unfair",
        "risk",
    )


POLICY_RISK_SCORES_SQL = f"""
SELECT policyid, customerid, start_year,
    CASE WHEN scorable THEN {amount_sql("(2024 - start_year)")} END AS current_amount,
    CASE WHEN scorable THEN {amount_sql("tenure")} END AS matured_amount,
    unfair,
    CASE WHEN scorable THEN {risk_sql("2024", "unfair")} END AS risk
FROM (
    SELECT *, year(startdate)::INT AS start_year,
        avgclaimamount + tenure + year(startdate) IS NOT NULL AS scorable,
        payment_status IS NOT NULL AND {LINKED_SQL} AS unfair
    FROM policies LEFT JOIN ({PAYMENT_FAIRNESS_SQL}) USING (policyid)
)
"""

LOWEST_POLICY_RISK_SQL = f"""
SELECT policyid, min(risk) AS risk FROM ({POLICY_RISK_SCORES_SQL}) GROUP BY policyid
"""


def claim_risk_at_claim_date(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Compute each claim's point-in-time risk from payments dated on or before the claim."""
    tables = read_tables(spark, data_dir, "customers", "policies", "claims", "payments")
    return risk.score_claims_when_filed(*tables, rules)


CLAIM_RISK_AT_CLAIM_DATE_SQL = f"""
WITH dated AS (
    SELECT claimid, policyid, datetime AS claim_date FROM claims
    WHERE policyid IS NOT NULL AND datetime IS NOT NULL
), paid AS (
    SELECT d.policyid, claim_date, count(paymentid) AS payments_so_far,
        count(*) FILTER ({INVALID_PAYMENT_SQL}) AS invalid_so_far
    FROM (SELECT DISTINCT policyid, claim_date FROM dated) d
    LEFT JOIN payments p ON p.policyid = d.policyid AND p.datetime <= claim_date
    GROUP BY ALL
), scored AS (
    SELECT policyid, claim_date, min({risk_sql("year(claim_date)", "unfair")}) AS risk
    FROM (
        SELECT *, payments_so_far // nullif(invalid_so_far, 0) >= 2 AND {LINKED_SQL} AS unfair
        FROM paid JOIN ({SCORABLE_POLICIES_SQL}) USING (policyid)
    ) GROUP BY ALL
)
SELECT claimid, policyid, claim_date, payments_so_far, invalid_so_far, risk
FROM dated JOIN paid USING (policyid, claim_date) LEFT JOIN scored USING (policyid, claim_date)
"""


def risk_history(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Backfill each policy's point-in-time risk, merging consecutive years with the same score."""
    return risk.backfill_risk(*read_tables(spark, data_dir, *SCORE_INPUT_TABLES), rules)


RISK_HISTORY_SQL = f"""
WITH years AS (
    SELECT policyid, unnest(range(min(start_year), 2025)) AS y
    FROM ({SCORABLE_POLICIES_SQL}) GROUP BY policyid
), paid AS (
    SELECT years.policyid, y, count(paymentid) AS total,
        count(*) FILTER ({INVALID_PAYMENT_SQL}) AS invalid
    FROM years LEFT JOIN payments p ON p.policyid = years.policyid AND year(p.datetime) <= y
    GROUP BY ALL
), yearly AS (
    SELECT policyid, y, min({risk_sql("y", "unfair")}) AS risk
    FROM (
        SELECT *, total // nullif(invalid, 0) >= 2 AND {LINKED_SQL} AS unfair
        FROM paid JOIN ({SCORABLE_POLICIES_SQL}) USING (policyid)
    ) GROUP BY ALL
)
SELECT policyid, min(y)::INT AS from_year, max(y)::INT AS to_year, risk
FROM (SELECT *, y - row_number() OVER (PARTITION BY policyid, risk ORDER BY y) AS run FROM yearly)
GROUP BY policyid, risk, run
"""


def risk_migration(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Count policy transitions between low and high risk for each of the next ten years."""
    return portfolio.project_risk_migration(
        *read_tables(spark, data_dir, *SCORE_INPUT_TABLES), rules
    )


RISK_MIGRATION_SQL = f"""
SELECT y::INT AS as_of_year,
    {risk_sql("y - 1", "unfair")} AS from_risk,
    {risk_sql("y", "unfair")} AS to_risk,
    count(*) AS policy_rows,
    sum({amount_sql("(y - start_year)")})::BIGINT AS insured_amount
FROM (
    SELECT *, payment_status IS NOT NULL AND {LINKED_SQL} AS unfair, unnest(range(2025, 2035)) AS y
    FROM ({SCORABLE_POLICIES_SQL}) LEFT JOIN ({PAYMENT_FAIRNESS_SQL}) USING (policyid)
)
GROUP BY 1, 2, 3
"""


def risk_rule_sensitivity(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Count high-risk policies for 36 combinations of growth, payment threshold and unfair rate."""
    return portfolio.analyze_rule_sensitivity(
        *read_tables(spark, data_dir, *SCORE_INPUT_TABLES), rules
    )


RISK_RULE_SENSITIVITY_SQL = f"""
WITH scenarios AS (
    SELECT [10, 25, 40][scenario // 12 + 1] AS growth_pct,
        [1, 2, 3, 5][scenario // 3 % 4 + 1] AS payment_threshold,
        [50, 100, 200][scenario % 3 + 1] AS unfair_rate_pct,
        scenario
    FROM range(36) numbers(scenario)
), each_way AS (
    SELECT *, {LINKED_SQL} AS linked, unnest(range(36)) AS scenario
    FROM ({SCORABLE_POLICIES_SQL}) LEFT JOIN ({PAYMENT_FAIRNESS_SQL}) USING (policyid)
), scored AS (
    SELECT scenario,
        linked AND total_payments // nullif(invalid_payments, 0) >= payment_threshold AS unfair,
        {amount_sql("(2024 - start_year)", "growth_pct")} AS amount,
        {risk_sql("2024", "unfair", "unfair_rate_pct / 100", "growth_pct")} AS risk
    FROM each_way JOIN scenarios USING (scenario)
)
SELECT growth_pct, payment_threshold, unfair_rate_pct,
    count(*) FILTER (unfair) AS unfair_rows,
    count(*) FILTER (risk = -1) AS high_risk_rows,
    coalesce(sum(amount) FILTER (risk = -1), 0)::BIGINT AS high_risk_amount
FROM scenarios LEFT JOIN scored USING (scenario) GROUP BY ALL
"""


def risk_by_demographics(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Cube high-risk counts and insured value by policyholder gender, age band and start year."""
    return portfolio.cube_by_demographics(
        *read_tables(spark, data_dir, *SCORE_INPUT_TABLES), rules
    )


RISK_BY_DEMOGRAPHICS_SQL = f"""
WITH holders AS (
    SELECT customerid,
        coalesce(max(gender) FILTER (gender IN ('F', 'M')), 'unknown') AS sex,
        max(age) FILTER (age BETWEEN 10 AND 59) // 10 AS tens,
        coalesce(tens || '0-' || tens || '9', 'unknown') AS band
    FROM customers GROUP BY customerid
)
SELECT coalesce(sex, 'all') AS gender, coalesce(band, 'all') AS age_band,
    coalesce(start_year::VARCHAR, 'all') AS cohort,
    count(*) AS policy_rows,
    count(*) FILTER (risk = -1) AS high_risk_rows,
    high_risk_rows / policy_rows AS high_risk_share,
    sum(current_amount)::BIGINT AS insured_amount
FROM ({POLICY_RISK_SCORES_SQL}) JOIN holders USING (customerid)
WHERE risk IS NOT NULL
GROUP BY CUBE (sex, band, start_year) HAVING count(*) > 0
"""


def top_exposure_customers(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Return the top 100 customers by insured value in high-risk policies."""
    return portfolio.rank_exposure(
        *read_tables(spark, data_dir, *SCORE_INPUT_TABLES), rules
    )


TOP_EXPOSURE_CUSTOMERS_SQL = f"""
WITH holdings AS (
    SELECT customerid, policyid, max(current_amount) AS amount FROM ({POLICY_RISK_SCORES_SQL})
    WHERE risk = -1 AND current_amount > 0 AND customerid IN (SELECT customerid FROM customers)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY sum(amount) DESC, customerid)::INT AS exposure_rank,
    customerid, count(*) AS high_risk_policies, sum(amount)::BIGINT AS high_risk_amount,
    sum(amount) / sum(sum(amount)) OVER () AS amount_share
FROM holdings GROUP BY customerid QUALIFY exposure_rank <= 100
"""
