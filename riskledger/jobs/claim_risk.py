"""Second stage of the raw-file pipeline: score customer policies using transaction records."""

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators.packing import unpack_transactions
from riskledger.operators.parsing import accepted, parse_terms, materialize_parsed
from riskledger.operators.risk import score_transactions
from riskledger.rules import RiskRules
from riskledger.sources import filesystem
from riskledger.sources.exports import read_data_lines
from riskledger.sources.outputs import read_csv, write_csv
from riskledger.sources.quarantine import Quarantine
from riskledger.sources.records import (
    PARQUET,
    TRANSACTIONS_FOLDER,
    with_quarantine_columns,
    read_records,
)

CUSTOMER_POLICIES_FOLDER = "customer_policies"


def run_claim_risk(
    spark: SparkSession,
    data_dir: str,
    rules: RiskRules | None = None,
    record_format: str = PARQUET,
    output: str | None = None,
) -> DataFrame:
    """Export every policy with its transaction and risk to ``<data_dir>/customer_policies``.

    Reads ``policies.csv`` and the records that ``run_transactions`` stored. Unreadable lines and
    records go to quarantine.

    Args:
        rules: The growth, fair and unfair rates and the as-of year, by default the current one.
        output: Another folder for the export, as for scoring the same records under other rules.

    Returns:
        The exported rows.

    Raises:
        FileExistsError: The export folder is there already.
    """
    output_path = output or f"{data_dir}/{CUSTOMER_POLICIES_FOLDER}"
    filesystem.require_absent(spark, output_path)
    terms = materialize_parsed(
        parse_terms(read_data_lines(spark, data_dir, "policies"))
    )
    records = read_records(spark, f"{data_dir}/{TRANSACTIONS_FOLDER}", record_format)
    transactions = unpack_transactions(records)

    quarantine = Quarantine(spark, data_dir, CUSTOMER_POLICIES_FOLDER)
    quarantine.replace(
        quarantine.rejects_of(terms, with_quarantine_columns(transactions))
    )

    scored = score_transactions(
        accepted(terms), accepted(transactions), rules or RiskRules()
    )
    write_csv(scored, output_path)
    return read_csv(spark, output_path, scored.schema)
