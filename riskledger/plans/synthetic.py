"""Synthetic tables for tests and demos, sized from the stored tables' row counts."""

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators.synthesis import Synthesizer, load_lookup_list
from riskledger.rules import REPORTING_YEAR
from riskledger.sources.descriptions import Dataset
from riskledger.sources.schemas import SCHEMAS
from riskledger.sources.standard_book import (
    CLAIMS,
    COMPLAINTS,
    CUSTOMERS,
    PAYMENTS,
    POLICIES,
)
from riskledger.sources.tables import read_table


def _stored_sizes(
    spark: SparkSession, data_dir: str, *datasets: Dataset
) -> dict[Dataset, int]:
    return {
        dataset: read_table(spark, data_dir, dataset.name).count()
        for dataset in datasets
    }


def _as_stored(synthesizer: Synthesizer, dataset: Dataset) -> DataFrame:
    return synthesizer.table(dataset).to(SCHEMAS[dataset.name])


def _events(
    spark: SparkSession, data_dir: str, dataset: Dataset, seed: int
) -> DataFrame:
    row_counts = _stored_sizes(spark, data_dir, POLICIES)
    row_counts[dataset] = dataset.row_count(row_counts[POLICIES])
    return _as_stored(Synthesizer(spark, row_counts, seed, REPORTING_YEAR), dataset)


def synthetic_customers(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate customers to match the stored row count, using the name and domain lookups."""
    lookups = read_table(spark, data_dir, "lookup_lines")
    names = load_lookup_list(lookups, "names")
    domains = load_lookup_list(lookups, "domains")
    row_counts = _stored_sizes(spark, data_dir, CUSTOMERS)
    return _as_stored(
        Synthesizer(spark, row_counts, seed, REPORTING_YEAR, names, domains), CUSTOMERS
    )


def synthetic_policies(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate policies to match the stored row count, each referencing a synthetic customer."""
    row_counts = _stored_sizes(spark, data_dir, CUSTOMERS, POLICIES)
    return _as_stored(Synthesizer(spark, row_counts, seed, REPORTING_YEAR), POLICIES)


def synthetic_claims(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate one claim per two synthetic policies."""
    return _events(spark, data_dir, CLAIMS, seed)


def synthetic_complaints(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Generate one complaint per ten synthetic policies; one in fifteen is rejected."""
    return _events(spark, data_dir, COMPLAINTS, seed)


def synthetic_payments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate about three payments per synthetic policy; one in eleven is not received."""
    return _events(spark, data_dir, PAYMENTS, seed)
