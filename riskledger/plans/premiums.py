"""Reports on premium collection."""

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators import premiums
from riskledger.plans.risk import LINKED_SQL, POLICY_RISK_SCORES_SQL, SCORE_INPUT_TABLES
from riskledger.plans.transactions import INVALID_PAYMENT_SQL, PAYMENT_FAIRNESS_SQL
from riskledger.rules import REPORTING_RULES, RiskRules
from riskledger.sources.tables import read_table, read_tables


def missed_payment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive invalid payments per policy and flag those still ongoing."""
    return premiums.find_missed_streaks(read_table(spark, data_dir, "payments"))


MISSED_PAYMENT_STREAKS_SQL = f"""
WITH instalments AS (
    SELECT policyid, datetime, paymentid, bool_or({INVALID_PAYMENT_SQL}) AS invalid FROM payments
    WHERE policyid IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT *,
        sum((NOT invalid)::INT) OVER (PARTITION BY policyid ORDER BY datetime, paymentid) AS run,
        sum((NOT invalid)::INT) OVER (PARTITION BY policyid) AS last_run
    FROM instalments
)
SELECT policyid, row_number() OVER (PARTITION BY policyid ORDER BY run) AS streak_no,
    min(datetime) AS first_date, max(datetime) AS last_date, count(*) AS streak_length,
    run = last_run AS ongoing
FROM counted WHERE invalid GROUP BY policyid, run, last_run HAVING count(*) >= 2
"""


def unmarked_defaulters(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Find policies that have mostly invalid payments but are not flagged as unfair."""
    return premiums.find_unmarked_defaulters(
        *read_tables(spark, data_dir, *SCORE_INPUT_TABLES), rules
    )


UNMARKED_DEFAULTERS_SQL = f"""
SELECT policyid, total_payments, invalid_payments, min(risk) AS risk,
    min(CASE WHEN risk IS NULL OR NOT {LINKED_SQL} THEN risk
        WHEN matured_amount > 3 * current_amount THEN 1 ELSE -1 END) AS risk_if_marked
FROM ({PAYMENT_FAIRNESS_SQL}) JOIN ({POLICY_RISK_SCORES_SQL}) USING (policyid)
WHERE invalid_payments / total_payments > 0.5 GROUP BY ALL
"""


def premium_arrears(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Find policies with no valid payment in a completed policy year and compute their arrears."""
    tables = read_tables(spark, data_dir, "policies", "payments")
    return premiums.find_arrears(*tables, rules.as_of_year)


PREMIUM_ARREARS_SQL = f"""
WITH years AS (
    SELECT *, unnest(range(1, tenure + 1))::INT AS k
    FROM (SELECT DISTINCT policyid, startdate, tenure, premium FROM policies)
), due AS (
    SELECT *, NOT EXISTS (
        FROM payments p
        WHERE p.policyid = y.policyid AND NOT {INVALID_PAYMENT_SQL}
            AND datetime >= startdate + to_years(k - 1) AND datetime < startdate + to_years(k)
    ) AS unpaid
    FROM years y WHERE startdate + to_years(k) <= DATE '2025-01-01'
)
SELECT policyid, startdate, tenure, premium, count(*)::INT AS due_years,
    count(*) FILTER (unpaid)::INT AS unpaid_years, min(k) FILTER (unpaid) AS first_unpaid_year,
    unpaid_years * premium AS arrears
FROM due GROUP BY policyid, startdate, tenure, premium HAVING unpaid_years > 0
"""


def policy_retention_curve(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Estimate the share of each start-year cohort still paying after each year."""
    tables = read_tables(spark, data_dir, "policies", "payments")
    lifetimes = premiums.build_policy_lifetimes(*tables, rules.as_of_year)
    return premiums.estimate_retention(lifetimes, rules.as_of_year)


POLICY_RETENTION_CURVE_SQL = f"""
WITH terms AS (
    SELECT policyid, year(min(startdate))::INT AS start_year, max(tenure) AS longest
    FROM policies GROUP BY policyid HAVING start_year IS NOT NULL AND longest IS NOT NULL
), paid AS (
    SELECT policyid, max(year(datetime)) AS last_paid FROM payments
    WHERE NOT {INVALID_PAYMENT_SQL} AND year(datetime) <= 2024 GROUP BY policyid
), years AS (
    SELECT start_year, last_paid - start_year AS p,
        unnest(range(1, least(longest - 1, 2024 - start_year) + 1))::INT AS t
    FROM terms JOIN paid USING (policyid)
)
SELECT *, product(1 - lapsed / at_risk) OVER (PARTITION BY start_year ORDER BY years_since_start)
    AS retention
FROM (
    SELECT start_year, t AS years_since_start, count(*) AS at_risk,
        count(*) FILTER (p = t - 1) AS lapsed
    FROM years WHERE p >= t - 1 GROUP BY ALL
)
"""


def customer_future_premium(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Project contracted and lapse-adjusted future premium from each customer's active policies."""
    tables = read_tables(spark, data_dir, "customers", "policies", "payments")
    return premiums.estimate_future_premium(*tables, rules.as_of_year)


CUSTOMER_FUTURE_PREMIUM_SQL = f"""
WITH ahead AS (
    SELECT policyid, unnest(range(1, year(min(startdate)) + max(tenure) - 2024)) AS years_ahead
    FROM policies WHERE policyid IN (
        SELECT policyid FROM payments WHERE NOT {INVALID_PAYMENT_SQL} AND year(datetime) = 2024
    )
    GROUP BY policyid HAVING max(tenure) > 1
), holdings AS (
    SELECT customerid, policyid, max(premium) AS yearly FROM policies
    WHERE premium > 0 AND customerid IN (SELECT customerid FROM customers) GROUP BY ALL
), book AS (
    SELECT 1 - coalesce(sum(lapsed) / sum(at_risk), 0) AS stays FROM ({POLICY_RETENTION_CURVE_SQL})
)
SELECT customerid, count(DISTINCT policyid) AS running_policies,
    sum(yearly)::BIGINT AS contracted_premium,
    sum(yearly * pow((SELECT stays FROM book), years_ahead)) AS expected_premium
FROM holdings JOIN ahead USING (policyid) GROUP BY customerid
"""


def approx_paying_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing-year and cumulative distinct counts of paying policies."""
    return premiums.estimate_paying_policies(read_table(spark, data_dir, "payments"))
