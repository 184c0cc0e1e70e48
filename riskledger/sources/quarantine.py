"""Quarantine tables that store malformed input lines with their rejection reasons."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskledger.sources.commits import CommitTable

QUARANTINE_SCHEMA = (
    "file_name STRING, line_id BIGINT, line STRING, reject_reason STRING"
)


class Quarantine(CommitTable):
    """A table of one job's rejected lines, stored in ``<folder>/quarantine/<job>``."""

    def __init__(self, spark: SparkSession, folder: str, job: str) -> None:
        super().__init__(spark, f"{folder}/quarantine/{job}", QUARANTINE_SCHEMA)

    def rejects_of(self, *parsed_dfs: DataFrame) -> DataFrame:
        """Union the rows that have a ``reject_reason``; ``line_id`` is null for unnumbered lines."""
        rejected_dfs = [
            df.filter(df.reject_reason.isNotNull()).to(self.schema) for df in parsed_dfs
        ]
        return reduce(DataFrame.union, rejected_dfs)
