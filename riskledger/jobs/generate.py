"""Generate a synthetic raw export of any size from a field description."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskledger.concurrency import run_concurrently
from riskledger.operators.skew import union_by_name
from riskledger.operators.synthesis import LookupList, Synthesizer, load_lookup_list
from riskledger.rules import REPORTING_YEAR, current_year
from riskledger.sources.descriptions import (
    BASE_CUSTOMERS,
    Dataset,
    validate_description,
    description_from_table,
)
from riskledger.sources.exports import append_export
from riskledger.sources.scratch import create_scratch_folder
from riskledger.sources.tables import read_tables

logger = logging.getLogger(__name__)

_LINES_SCHEMA = (
    "dataset STRING, row_no BIGINT, record_id STRING, parent_id STRING, line STRING"
)


def run_generate(
    spark: SparkSession,
    datasets: Sequence[Dataset],
    names: LookupList,
    domains: LookupList,
    output: str,
    customers: int = BASE_CUSTOMERS,
    seed: int = 0,
    as_of_year: int | None = None,
) -> DataFrame:
    """Write each dataset to ``<output>/<dataset>.csv``, appending to any existing output.

    Args:
        customers: The number of customers, used to scale all record counts.
        as_of_year: The year that ``NOW`` resolves to. Defaults to the current year.

    Returns:
        The lines generated by this run, each with its dataset, row number, ID and parent ID.

    Raises:
        DescriptionError: The description is invalid. Raised before anything is written.
    """
    validate_description(datasets)
    row_counts = {dataset: dataset.row_count(customers) for dataset in datasets}
    year = as_of_year or current_year()
    synthesizer = Synthesizer(spark, row_counts, seed, year, names, domains)
    generated = {dataset: synthesizer.lines(dataset) for dataset in datasets}

    def write_dataset(dataset: Dataset) -> None:
        logger.info("writing %d rows of %s", row_counts[dataset], dataset.name)
        field_names = [rule.field_name for rule in dataset.fields]
        append_export(generated[dataset], output, dataset.name, field_names)

    run_concurrently(spark, write_dataset, datasets)
    return (
        union_by_name(generated.values())
        if generated
        else spark.createDataFrame([], _LINES_SCHEMA)
    )


def generate_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the described datasets in a scratch folder, scaled to the stored customer count."""
    specs, lookups, customers = read_tables(
        spark, data_dir, "dataset_specs", "lookup_lines", "customers"
    )
    return run_generate(
        spark,
        description_from_table(specs),
        load_lookup_list(lookups, "names"),
        load_lookup_list(lookups, "domains"),
        create_scratch_folder(spark, "export"),
        customers=customers.count(),
        as_of_year=REPORTING_YEAR,
    )
