"""Exchanging transactions with older jobs, as sequence files of packed records."""

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators.packing import pack_transactions, unpack_transactions
from riskledger.operators.parsing import accepted
from riskledger.plans.transactions import POLICY_TRANSACTIONS_SQL, policy_transactions
from riskledger.sources import filesystem
from riskledger.sources.quarantine import Quarantine
from riskledger.sources.records import (
    SEQUENCE,
    TRANSACTIONS_FOLDER,
    with_quarantine_columns,
    read_records,
    write_records,
)
from riskledger.sources.scratch import materialize, create_scratch_folder


def _quarantine_records(records: DataFrame, folder: str, job_name: str) -> None:
    quarantine = Quarantine(records.sparkSession, folder, job_name)
    quarantine.replace(quarantine.rejects_of(with_quarantine_columns(records)))


def export_transactions(transactions: DataFrame, folder: str) -> None:
    """Write sequence files to ``<folder>/transactions``.

    A row with a semicolon in an id could not be read back, and goes to quarantine instead.
    """
    output_path = f"{folder}/{TRANSACTIONS_FOLDER}"
    filesystem.require_absent(transactions.sparkSession, output_path)
    packed_df = materialize(pack_transactions(transactions), "packed")
    _quarantine_records(packed_df, folder, "export")
    write_records(accepted(packed_df), output_path, SEQUENCE)


def import_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each record in ``<folder>/transactions`` with its typed fields.

    Unreadable records go to quarantine.
    """
    records = read_records(spark, f"{folder}/{TRANSACTIONS_FOLDER}", SEQUENCE)
    unpacked_df = materialize(unpack_transactions(records), "unpacked")
    _quarantine_records(unpacked_df, folder, "import")
    return accepted(unpacked_df)


def exchange_packed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book's transactions as the other side gets them: written packed, and read back."""
    folder = create_scratch_folder(spark, "exchange")
    export_transactions(policy_transactions(spark, data_dir), folder)
    return import_transactions(spark, folder)


PACKED_RECORD_SQL = """
concat_ws(';', policyid, customerid, claims_count,
    coalesce(complaints_count::VARCHAR, 'None'), coalesce(payment_status, 'None'))
"""

PACKED_TRANSACTIONS_SQL = f"""
SELECT {PACKED_RECORD_SQL} AS record, * FROM ({POLICY_TRANSACTIONS_SQL})
WHERE policyid NOT LIKE '%;%' AND customerid NOT LIKE '%;%'
"""
