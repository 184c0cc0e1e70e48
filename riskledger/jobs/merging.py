"""Merge delivered exports into the policies table and the payment history.

Each merge is one atomic commit labeled with the delivery name. An interrupted merge leaves either
the old or the new table, and merging the same delivery again is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskledger.operators.deliveries import find_new_rows, upsert
from riskledger.operators.parsing import accepted, parse_table
from riskledger.plans.deliveries import parsed_table_sql
from riskledger.sources import filesystem
from riskledger.sources.commits import CommitTable
from riskledger.sources.exports import filter_data_lines
from riskledger.sources.quarantine import Quarantine
from riskledger.sources.scratch import create_scratch_folder
from riskledger.sources.tables import (
    current_paths,
    read_table,
    read_tables,
    table_path,
    build_rewrite_label,
)


def _has_plain_files(spark: SparkSession, folder: str, table: str) -> bool:
    return filesystem.exists(spark, table_path(folder, table))


def _get_or_create_table(initial_df: DataFrame, folder: str, table: str) -> CommitTable:
    """Return the merge target, initializing it from ``initial_df`` if it does not exist."""
    spark = initial_df.sparkSession
    target = CommitTable(spark, f"{folder}/{table}", initial_df.schema)
    if not target.folders() and not _has_plain_files(spark, folder, table):
        target.replace(initial_df)
    return target


def _parse_and_quarantine(
    lines: DataFrame, folder: str, table: str, label: str
) -> DataFrame:
    """Parse a table's file, quarantine malformed lines and return the valid rows."""
    parsed_df = parse_table(filter_data_lines(lines, table), table)
    quarantine = Quarantine(lines.sparkSession, folder, table)
    quarantine.append(quarantine.rejects_of(parsed_df), label)
    return accepted(parsed_df)


def run_policy_upsert(
    initial_df: DataFrame, lines: DataFrame, folder: str, delivery: str
) -> DataFrame:
    """Upsert a delivered policies file into ``<folder>/policies``, keeping the last line per ID.

    Args:
        initial_df: The initial policies, read only if the table does not exist yet.
        lines: The numbered lines of the export.

    Returns:
        The merged table, with the ``action`` that the last merge took on each row.
    """
    spark = lines.sparkSession
    label = f"merge-{delivery}"
    target = _get_or_create_table(
        initial_df.withColumn("action", lit("kept")), folder, "policies"
    )
    if _has_plain_files(spark, folder, "policies"):
        existing_df = read_table(spark, folder, "policies").withColumn(
            "action", lit("kept")
        )
        target.replace(existing_df, build_rewrite_label(spark, folder, "policies"))
    if not target.has_commit(label):
        incoming_df = _parse_and_quarantine(lines, folder, "policies", label)
        target.replace(
            upsert(target.read().drop("action"), incoming_df, "policies"), label
        )
    return target.read()


def run_payment_merge(
    initial_df: DataFrame, lines: DataFrame, folder: str, delivery: str
) -> DataFrame:
    """Append a delivery's payments to ``<folder>/payments``, skipping duplicate payment IDs.

    The merge is insert-only: only new rows are written, and existing rows never change.

    Args:
        initial_df: The initial payments, read only if the table does not exist yet.
        lines: The numbered lines of the export.

    Returns:
        The merged table, with an ``inserted`` flag marking the rows added by a merge.
    """
    spark = lines.sparkSession
    label = f"merge-{delivery}"
    target = _get_or_create_table(
        initial_df.withColumn("inserted", lit(False)), folder, "payments"
    )
    if not target.has_commit(label):
        incoming_df = _parse_and_quarantine(lines, folder, "payments", label)
        new_payments = find_new_rows(
            read_table(spark, folder, "payments"), incoming_df, "payments"
        )
        target.append(new_payments.withColumn("inserted", lit(True)), label)
    merged_df = spark.read.schema(target.schema).parquet(
        *current_paths(spark, folder, "payments")
    )
    return merged_df.fillna(False, "inserted")


def upsert_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered policies into a scratch copy of the policies table and return it."""
    policies, lines = read_tables(spark, data_dir, "policies", "csv_lines")
    return run_policy_upsert(
        policies, lines, create_scratch_folder(spark, "merge"), "export"
    )


UPSERTED_POLICIES_SQL = f"""
WITH winners AS (
    SELECT * EXCLUDE (line_id, reject_reason) FROM ({parsed_table_sql("policies")})
    WHERE reject_reason IS NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY policyid)
)
SELECT *, CASE WHEN policyid IN (SELECT policyid FROM policies) THEN 'replaced' ELSE 'inserted' END
    AS action
FROM winners
UNION ALL
SELECT *, 'kept' FROM policies WHERE policyid NOT IN (SELECT policyid FROM winners)
"""


def merge_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered payments into a scratch copy of the payment history and return it."""
    payments, lines = read_tables(spark, data_dir, "payments", "csv_lines")
    return run_payment_merge(
        payments, lines, create_scratch_folder(spark, "merge"), "export"
    )


MERGED_PAYMENTS_SQL = f"""
SELECT *, false AS inserted FROM payments
UNION ALL
SELECT * EXCLUDE (line_id, reject_reason), true FROM ({parsed_table_sql("payments")})
WHERE reject_reason IS NULL AND paymentid NOT IN (SELECT paymentid FROM payments)
QUALIFY line_id = min(line_id) OVER (PARTITION BY paymentid)
"""
