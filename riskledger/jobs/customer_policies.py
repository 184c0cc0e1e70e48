"""Resumable two-stage job that builds and scores transactions, then publishes a catalog table."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskledger.concurrency import run_concurrently
from riskledger.operators.risk import score_transactions, with_start_year
from riskledger.operators.transactions import build_transactions
from riskledger.rules import REPORTING_RULES, RiskRules
from riskledger.sources import filesystem
from riskledger.sources.commits import CommitTable
from riskledger.sources.outputs import publish_table
from riskledger.sources.schemas import BOOK_TABLES
from riskledger.sources.scratch import create_scratch_folder
from riskledger.sources.tables import check_schema, current_paths, read_book

TABLE_NAME = "customer_policies"


def _fingerprint(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:32]


def _checkpoint_stage(df: DataFrame, path: str, label: str) -> CommitTable:
    """Checkpoint a stage's output unless an earlier run already committed it."""
    table = CommitTable(df.sparkSession, path, df.schema)
    table.replace(df, label)
    return table


def run_customer_policies(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    rules: RiskRules | None = None,
    table_name: str = TABLE_NAME,
) -> DataFrame:
    """Store the transactions, score them, and publish the result under ``table_name``.

    Each stage is committed in ``work_dir`` under a fingerprint of the input files and of the rules
    it uses. A rerun skips the stages it finds there and redoes a half-written one; changed input
    or rules never meet a stale stage.

    Returns:
        The published table.

    Raises:
        SchemaMismatchError: An input table lacks a column or has it with another type.
    """
    rules = rules or RiskRules()
    run_concurrently(spark, partial(check_schema, spark, data_dir), BOOK_TABLES)
    book = read_book(spark, data_dir)
    paths = [
        path for table in BOOK_TABLES for path in current_paths(spark, data_dir, table)
    ]
    input_fingerprint = _fingerprint(
        [sorted(df.inputFiles()) for df in book],
        [filesystem.get_size_and_mtime(spark, path) for path in paths],
    )

    build_label = _fingerprint(input_fingerprint, rules.payment_threshold)
    transactions = build_transactions(book, rules.payment_threshold)
    checkpoint_df = _checkpoint_stage(
        transactions, f"{work_dir}/transactions", build_label
    ).read_commit(build_label)

    score_label = _fingerprint(input_fingerprint, rules)
    scored_df = score_transactions(with_start_year(book.policies), checkpoint_df, rules)
    result = _checkpoint_stage(scored_df, f"{work_dir}/{TABLE_NAME}", score_label)
    return publish_table(
        spark, table_name, result.folder_of(score_label), result.schema
    )


def customer_policies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stages for the reporting year in a scratch folder and return the published table."""
    return run_customer_policies(
        spark, data_dir, create_scratch_folder(spark, "stages"), REPORTING_RULES
    )
