"""First stage on raw input: build and write transaction records from the five export files."""

from pyspark.sql import DataFrame, SparkSession

from riskledger.concurrency import run_concurrently
from riskledger.operators.packing import pack_transactions
from riskledger.operators.parsing import accepted, select_raw_fields, materialize_parsed
from riskledger.operators.transactions import build_transactions
from riskledger.rules import RiskRules
from riskledger.sources import filesystem
from riskledger.sources.exports import read_data_lines
from riskledger.sources.quarantine import Quarantine
from riskledger.sources.records import (
    PARQUET,
    TRANSACTIONS_FOLDER,
    read_records,
    write_records,
)
from riskledger.sources.schemas import BOOK_TABLES
from riskledger.sources.tables import Book

# A line is accepted if it is long enough to contain these fields, even if otherwise malformed.
REQUIRED_FIELDS = {
    "customers": ("customerid",),
    "policies": ("policyid", "customerid"),
    "claims": ("policyid",),
    "complaints": ("policyid", "status"),
    "payments": ("policyid", "status"),
}


def run_transactions(
    spark: SparkSession,
    data_dir: str,
    payment_threshold: int = RiskRules.payment_threshold,
    record_format: str = PARQUET,
) -> DataFrame:
    """Store one packed record per customer policy in ``<data_dir>/transactions``.

    Ids are matched as raw text. Lines too short to count go to quarantine.

    Returns:
        The stored records.

    Raises:
        FileExistsError: The transactions folder is there already.
    """
    output_path = f"{data_dir}/{TRANSACTIONS_FOLDER}"
    filesystem.require_absent(spark, output_path)

    def parse(table: str) -> DataFrame:
        lines = read_data_lines(spark, data_dir, table)
        return materialize_parsed(
            select_raw_fields(lines, table, REQUIRED_FIELDS[table])
        )

    parsed_dfs = run_concurrently(spark, parse, BOOK_TABLES)
    quarantine = Quarantine(spark, data_dir, TRANSACTIONS_FOLDER)
    quarantine.replace(quarantine.rejects_of(*parsed_dfs))

    book = Book(*map(accepted, parsed_dfs))
    records = pack_transactions(build_transactions(book, payment_threshold))
    write_records(records, output_path, record_format)
    return read_records(spark, output_path, record_format)
