"""Load delivered exports into typed tables."""

from collections.abc import Mapping, Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField, StructType

from riskledger.concurrency import run_concurrently
from riskledger.operators.parsing import accepted, parse_table
from riskledger.operators.skew import union_by_name
from riskledger.plans.deliveries import parsed_table_sql
from riskledger.sources.commits import CommitTable
from riskledger.sources.exports import filter_data_lines, file_name
from riskledger.sources.quarantine import Quarantine
from riskledger.sources.schemas import BIGINT, EVENT_KINDS, SCHEMAS, id_column
from riskledger.sources.scratch import create_scratch_folder
from riskledger.sources.tables import read_table

ParsedTables = Mapping[str, DataFrame]


class RejectedLinesError(ValueError):
    """Raised when a strict load encounters a malformed line."""


def loaded_table(spark: SparkSession, folder: str, table: str) -> CommitTable:
    """Return the typed target table, which records each row's source ``line_id`` for lineage."""
    schema = StructType([StructField("line_id", BIGINT), *SCHEMAS[table]])
    return CommitTable(spark, f"{folder}/{table}", schema)


def load_quarantine(spark: SparkSession, folder: str) -> Quarantine:
    return Quarantine(spark, folder, "load")


def _append_valid_rows(
    parsed: DataFrame, folder: str, table: str, delivery: str
) -> None:
    loaded_table(parsed.sparkSession, folder, table).append(accepted(parsed), delivery)


def _quarantine_rejected_lines(
    spark: SparkSession, parsed: ParsedTables, folder: str, delivery: str
) -> None:
    quarantine = load_quarantine(spark, folder)
    for table, df in parsed.items():
        quarantine.append(quarantine.rejects_of(df), f"{delivery}-{table}")


def _fail_on_rejected_lines(
    spark: SparkSession, parsed: ParsedTables, folder: str, delivery: str
) -> None:
    """Raise on malformed lines, quarantining them separately from those of successful loads."""
    quarantine = Quarantine(spark, folder, "refused")
    rejected_df = quarantine.rejects_of(*parsed.values())
    if not rejected_df.isEmpty():
        quarantine.replace(rejected_df)
        raise RejectedLinesError(
            f"{delivery} has unreadable lines; see {quarantine.path}"
        )


def run_load(
    lines: DataFrame,
    tables: Sequence[str],
    folder: str,
    delivery: str,
    strict: bool = False,
) -> None:
    """Append valid lines to the given tables and quarantine malformed lines.

    Args:
        lines: The numbered lines of the export.
        delivery: The export's name. Loads are idempotent per table and delivery,
            so an interrupted load is safe to rerun.
        strict: Load nothing and raise ``RejectedLinesError`` if any line is malformed. The
            delivery can then be corrected and loaded under the same name.
    """
    spark = lines.sparkSession

    def parse(table: str) -> DataFrame:
        return parse_table(filter_data_lines(lines, table), table)

    parsed = dict(zip(tables, run_concurrently(spark, parse, tables)))
    write_tasks = [
        partial(_append_valid_rows, df, folder, table, delivery)
        for table, df in parsed.items()
    ]
    if strict:
        _fail_on_rejected_lines(spark, parsed, folder, delivery)
    else:
        write_tasks.append(
            partial(_quarantine_rejected_lines, spark, parsed, folder, delivery)
        )
    run_concurrently(spark, call, write_tasks)


def _load_with_rejects(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Load the export into a scratch folder and return each table's valid and rejected rows."""
    folder = create_scratch_folder(spark, "load")
    run_load(read_table(spark, data_dir, "csv_lines"), tables, folder, "export")
    rejected_df = load_quarantine(spark, folder).read()

    def read_with_rejects(table: str) -> DataFrame:
        table_rejects = rejected_df.filter(col("file_name") == file_name(table))
        return union_by_name(
            [
                loaded_table(spark, folder, table).read(),
                table_rejects.drop("file_name", "line"),
            ]
        )

    return [read_with_rejects(table) for table in tables]


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers file and return a typed row or a reject reason for each data line."""
    return _load_with_rejects(spark, data_dir, "customers")[0]


LOADED_CUSTOMERS_SQL = parsed_table_sql("customers")


def load_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the policies file and return a typed row or a reject reason for each data line."""
    return _load_with_rejects(spark, data_dir, "policies")[0]


LOADED_POLICIES_SQL = parsed_table_sql("policies")


def load_policy_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every data line of the claims, complaints and payments files into a common schema."""
    events = union_by_name(
        df.withColumnRenamed(id_column(table), "event_id").withColumn("kind", lit(kind))
        for (table, kind), df in zip(
            EVENT_KINDS.items(), _load_with_rejects(spark, data_dir, *EVENT_KINDS)
        )
    )
    return events.select(
        "line_id",
        "kind",
        "event_id",
        "policyid",
        "transactionref",
        col("datetime").alias("event_date"),
        coalesce("claimtype", "description").alias("detail"),
        coalesce("policyfir", "status").alias("status"),
        "reject_reason",
    )


LOADED_POLICY_ACTIVITY_SQL = f"""
SELECT line_id, 'claim' AS kind, claimid AS event_id, policyid, transactionref,
    datetime AS event_date, claimtype AS detail, policyfir AS status, reject_reason
FROM ({parsed_table_sql("claims")})
UNION ALL
SELECT line_id, 'complaint', compliantid, policyid, transactionref,
    datetime, description, status, reject_reason
FROM ({parsed_table_sql("complaints")})
UNION ALL
SELECT line_id, 'payment', paymentid, policyid, transactionref,
    datetime, NULL, status, reject_reason
FROM ({parsed_table_sql("payments")})
"""
