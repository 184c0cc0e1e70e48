"""Reports on claims, complaints and payments over time."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators import activity
from riskledger.sources.tables import read_events, read_table

EVENTS_SQL = """
SELECT 'claim' AS kind, claimid AS event_id, policyid, transactionref, datetime FROM claims
UNION ALL SELECT 'complaint', compliantid, policyid, transactionref, datetime FROM complaints
UNION ALL SELECT 'payment', paymentid, policyid, transactionref, datetime FROM payments
"""


def normalize_text_sql(expr: str) -> str:
    """Build a SQL expression that trims surrounding spaces and lowercases ASCII letters."""
    return f"translate(trim({expr}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def policy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine claims, complaints and payments into one ordered timeline per policy."""
    return activity.build_timeline(
        activity.dated_events(**read_events(spark, data_dir))
    )


POLICY_TIMELINE_SQL = f"""
SELECT policyid, row_number() OVER journey AS event_no, event_date, kind, event_id,
    lag(kind) OVER journey AS previous_kind,
    (event_date - lag(event_date) OVER journey)::INT AS gap_days,
    count(*) FILTER (kind = 'claim') OVER journey AS claims_so_far
FROM (
    SELECT DISTINCT policyid, datetime AS event_date, kind, event_id FROM ({EVENTS_SQL})
    WHERE policyid IS NOT NULL AND datetime IS NOT NULL
)
WINDOW journey AS (PARTITION BY policyid ORDER BY event_date, kind, event_id)
"""


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per month, with a rolling 12-month total and a year-over-year ratio."""
    return activity.count_monthly(activity.dated_events(**read_events(spark, data_dir)))


MONTHLY_ACTIVITY_SQL = f"""
WITH dated AS (
    SELECT *, date_trunc('month', datetime)::DATE AS month_start FROM ({EVENTS_SQL})
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM dated
), volumes AS (
    SELECT kind, month_start, count(event_id) AS event_count,
        count(DISTINCT policyid) AS policy_count
    FROM (SELECT unnest(['claim', 'complaint', 'payment']) AS kind, month_start FROM months)
    LEFT JOIN dated USING (kind, month_start)
    GROUP BY ALL
)
SELECT *, sum(event_count) OVER (series ROWS 11 PRECEDING)::BIGINT AS rolling_year_count,
    event_count / nullif(lag(event_count, 12) OVER series, 0) AS year_ratio
FROM volumes WINDOW series AS (PARTITION BY kind ORDER BY month_start)
"""


def complaint_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complaint counts and rejection rates by subject and year."""
    return activity.count_complaint_outcomes(read_table(spark, data_dir, "complaints"))


COMPLAINT_OUTCOMES_SQL = f"""
SELECT {normalize_text_sql("regexp_split_to_array(coalesce(description, ''), '[.]| - ')[1]")} AS subject,
    year(datetime)::INT AS complaint_year,
    count(*) AS complaint_count, count(DISTINCT policyid) AS policy_count,
    count(*) FILTER ({normalize_text_sql("status")} = 'resolved') AS resolved_count,
    count(*) FILTER ({normalize_text_sql("status")} = 'rejected') AS rejected_count,
    rejected_count / nullif(resolved_count + rejected_count, 0) AS rejection_rate
FROM complaints WHERE datetime IS NOT NULL GROUP BY 1, 2
"""
