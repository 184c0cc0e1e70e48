"""Data quality reports on the stored book of business."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskledger.operators import quality
from riskledger.plans.activity import EVENTS_SQL
from riskledger.plans.risk import LINKED_SQL
from riskledger.rules import REPORTING_RULES, RiskRules
from riskledger.sources.descriptions import description_from_table
from riskledger.sources.schemas import BOOK_TABLES, id_column
from riskledger.sources.tables import read_book, read_events, read_table


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policies and events that the transactions silently leave out, and why."""
    return quality.find_orphans(read_book(spark, data_dir))


ORPHAN_RECORDS_SQL = f"""
SELECT * FROM (
    SELECT 'policies' AS table_name, policyid AS record_id, customerid AS parent_id, CASE
        WHEN customerid IS NULL THEN 'missing_key'
        WHEN customerid NOT IN (SELECT customerid FROM customers) THEN 'unknown_parent'
    END AS problem FROM policies
    UNION ALL
    SELECT kind || 's', event_id, policyid, CASE
        WHEN policyid IS NULL THEN 'missing_key'
        WHEN policyid NOT IN (SELECT policyid FROM policies) THEN 'unknown_parent'
        WHEN NOT {LINKED_SQL} THEN 'unlinked_policy'
    END FROM ({EVENTS_SQL})
) WHERE problem IS NOT NULL
"""


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs, distinguishing exact duplicates from conflicting versions."""
    return quality.find_duplicate_ids(read_book(spark, data_dir))


REPEATED_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {id_column(table)} AS record_id, count(*) AS row_count,
        count(DISTINCT stored) AS version_count
    FROM {table} stored GROUP BY record_id HAVING row_count > 1
    """ for table in BOOK_TABLES)


def reused_transaction_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction references shared by distinct records, a sign of duplicate posting."""
    return quality.find_reused_transaction_refs(**read_events(spark, data_dir))


REUSED_TRANSACTION_REFS_SQL = f"""
SELECT kind || 's' AS table_name, transactionref, count(DISTINCT event_id) AS record_count,
    count(DISTINCT policyid) AS policy_count,
    min(datetime) AS first_date, max(datetime) AS last_date
FROM ({EVENTS_SQL}) WHERE transactionref <> '' GROUP BY ALL HAVING record_count > 1
"""


def field_rule_violations(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Count violations of the ranges, allowed values and formats specified for each column."""
    specs = read_table(spark, data_dir, "dataset_specs").filter(
        col("dataset").isin(*BOOK_TABLES)
    )
    book = read_book(spark, data_dir)
    return quality.count_rule_violations(
        book, description_from_table(specs), rules.as_of_year
    )


STORED_VALUES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS dataset, field_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
    """ for table in BOOK_TABLES)

FIELD_RULE_VIOLATIONS_SQL = f"""
WITH rules AS (
    SELECT *, try_cast(split_part(value_range, '-', 1) AS BIGINT) AS lo,
        try_cast(replace(split_part(value_range, '-', 2), 'NOW', '2024') AS BIGINT) AS hi
    FROM (SELECT dataset, unnest(field_rules, recursive := true) FROM dataset_specs)
)
SELECT dataset, field_name, count(*) - count(cell) AS null_count, count(cell) FILTER (
    CASE field_type
        WHEN 'number' THEN try_cast(cell AS BIGINT) NOT BETWEEN lo AND greatest(lo, hi - 1)
        WHEN 'date' THEN year(try_cast(cell AS DATE)) NOT BETWEEN lo AND hi
        WHEN 'string'
            THEN NOT list_contains(string_split(choices, ','), cell) OR length(cell) > max_length
        WHEN 'phone' THEN NOT regexp_full_match(cell, '[0-9]{{3}}-[0-9]{{3}}-[0-9]{{4}}')
        WHEN 'email' THEN cell LIKE '% %' OR cell LIKE '%@%@%' OR cell NOT LIKE '_%@%_'
    END
) AS violation_count
FROM rules JOIN ({STORED_VALUES_SQL}) USING (dataset, field_name)
GROUP BY dataset, field_name
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each book column: nulls, empty strings, min/max and approximate distinct count."""
    return quality.profile_columns(read_book(spark, data_dir))
