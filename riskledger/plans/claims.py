"""Checks and reports on claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskledger.operators import claims
from riskledger.operators.risk import policy_risks
from riskledger.plans.risk import SCORE_INPUT_TABLES
from riskledger.rules import REPORTING_RULES, RiskRules
from riskledger.sources.tables import read_table, read_tables


def claim_cover_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each claim's policy exists and was in force on the claim date."""
    checked_claims = claims.with_coverage_verdict(
        *read_tables(spark, data_dir, "claims", "policies")
    )
    return checked_claims.select(
        "claimid", "policyid", col("datetime").alias("claim_date"), "verdict"
    )


CLAIM_COVER_CHECK_SQL = """
WITH terms AS (
    SELECT policyid, startdate, (startdate + to_years(tenure))::DATE AS enddate
    FROM policies WHERE startdate IS NOT NULL AND tenure >= 1
)
SELECT claimid, policyid, datetime AS claim_date, CASE
    WHEN NOT EXISTS (FROM policies p WHERE p.policyid = c.policyid) THEN 'no_policy'
    WHEN datetime IS NULL THEN 'undated'
    WHEN NOT EXISTS (FROM terms t WHERE t.policyid = c.policyid) THEN 'no_term'
    WHEN EXISTS (
        FROM terms t WHERE t.policyid = c.policyid AND startdate <= datetime AND datetime < enddate
    ) THEN 'covered'
    WHEN datetime < (SELECT min(startdate) FROM terms t WHERE t.policyid = c.policyid)
        THEN 'before_start'
    ELSE 'expired' END AS verdict
FROM claims c
"""


def repeat_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims filed within 90 days of a previous claim on the same policy."""
    return claims.find_repeat_claims(read_table(spark, data_dir, "claims"))


FIRST_FILINGS_SQL = """
SELECT policyid, claimid, min(datetime) AS claim_date FROM claims
WHERE policyid IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
"""

REPEAT_CLAIMS_SQL = f"""
WITH filed AS ({FIRST_FILINGS_SQL})
SELECT *, lag(claimid) OVER journey AS previous_claimid,
    (claim_date - lag(claim_date) OVER journey)::INT AS gap_days,
    (
        SELECT count(*) FROM filed e
        WHERE e.policyid = c.policyid AND e.claim_date >= c.claim_date - 90
            AND (e.claim_date, e.claimid) < (c.claim_date, c.claimid)
    ) AS claims_in_90_days
FROM filed c
WINDOW journey AS (PARTITION BY policyid ORDER BY claim_date, claimid)
QUALIFY gap_days <= 90
"""


def claim_development_triangle(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Compute cumulative claims per policy by start-year cohort and development year."""
    tables = read_tables(spark, data_dir, "policies", "claims")
    return claims.build_development_triangle(*tables, rules.as_of_year)


CLAIM_DEVELOPMENT_TRIANGLE_SQL = f"""
WITH starts AS (
    SELECT policyid, year(min(startdate))::INT AS start_year FROM policies GROUP BY policyid
), cells AS (
    SELECT start_year, unnest(range(2025 - start_year))::INT AS development_year,
        count(*) AS policy_count
    FROM starts GROUP BY start_year
), filed AS (
    SELECT claimid, start_year, year(claim_date) - start_year AS development_year
    FROM ({FIRST_FILINGS_SQL}) JOIN starts USING (policyid)
)
SELECT start_year, development_year, policy_count, count(claimid) AS claim_count,
    sum(count(claimid)) OVER (PARTITION BY start_year ORDER BY development_year)::BIGINT
        AS cumulative_claims,
    cumulative_claims / policy_count AS claims_per_policy
FROM cells LEFT JOIN filed USING (start_year, development_year)
GROUP BY start_year, development_year, policy_count
"""


def outstanding_claims(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Project future claim counts per start-year cohort for reserving (chain-ladder method)."""
    triangle = claim_development_triangle(spark, data_dir, rules)
    return claims.project_outstanding_claims(triangle, rules.as_of_year)


OUTSTANDING_CLAIMS_SQL = f"""
WITH triangle AS ({CLAIM_DEVELOPMENT_TRIANGLE_SQL}), steps AS (
    SELECT old.development_year AS from_year,
        sum(new.cumulative_claims) / nullif(sum(old.cumulative_claims), 0) AS step
    FROM triangle old JOIN triangle new
        ON new.start_year = old.start_year AND new.development_year = old.development_year + 1
    GROUP BY from_year
)
SELECT start_year, policy_count, cumulative_claims AS claims_so_far,
    coalesce(product(step), 1) AS development_factor,
    cumulative_claims * (development_factor - 1) AS claims_to_come
FROM triangle LEFT JOIN steps ON from_year >= development_year
WHERE start_year + development_year = 2024 GROUP BY start_year, policy_count, cumulative_claims
"""


def claim_audit_sample(
    spark: SparkSession,
    data_dir: str,
    rules: RiskRules = REPORTING_RULES,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible audit sample that oversamples high-risk claims, with sampling weights."""
    risks = policy_risks(*read_tables(spark, data_dir, *SCORE_INPUT_TABLES), rules)
    return claims.draw_audit_sample(read_table(spark, data_dir, "claims"), risks, seed)
