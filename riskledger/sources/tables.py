"""Batch and streaming readers for the tables in a data folder.

A table consists of its base Parquet file or folder, ``<table>.parquet``, plus the loads and merges
committed to the sibling folder ``<table>``. Batch and streaming reads include both. Only an upsert,
which rewrites the table, supersedes the base files; they must not change afterwards.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskledger.sources import filesystem
from riskledger.sources.commits import APPENDED_PATTERN, CommitTable
from riskledger.sources.schemas import BOOK_TABLES, EVENT_KINDS, SCHEMAS

_REWRITE_LABEL_PREFIX = "plain-files-of-bytes-"


class SchemaMismatchError(ValueError):
    """A stored table is missing a column or has a column of the wrong type."""


class RewrittenTableError(RuntimeError):
    """A read would miss rows because an upsert has superseded the table's base files."""


class Book(NamedTuple):
    """An insurer's book of business."""

    customers: DataFrame
    policies: DataFrame
    claims: DataFrame
    complaints: DataFrame
    payments: DataFrame

    @property
    def events(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.claims, self.complaints, self.payments


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def build_rewrite_label(spark: SparkSession, data_dir: str, table: str) -> str:
    """Build the commit label for a table rewrite from the current size of the base files."""
    size, _ = filesystem.get_size_and_mtime(spark, table_path(data_dir, table))
    return f"{_REWRITE_LABEL_PREFIX}{size}"


def _is_rewritten(commit_table: CommitTable) -> bool:
    return any(
        label.startswith(_REWRITE_LABEL_PREFIX) for label in commit_table.labels()
    )


def current_paths(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """Return the paths that make up the table's current snapshot."""
    commit_table = CommitTable(spark, f"{data_dir}/{table}", SCHEMAS[table])
    base_path = table_path(data_dir, table)
    commit_paths = commit_table.folders()
    if commit_paths and not filesystem.exists(spark, base_path):
        return commit_paths
    if not commit_paths or not _is_rewritten(commit_table):
        return [base_path, *commit_paths]
    if not commit_table.has_commit(build_rewrite_label(spark, data_dir, table)):
        raise RewrittenTableError(
            f"{base_path} changed after an upsert; deliver rows by load or upsert"
        )
    return commit_paths


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(
        *current_paths(spark, data_dir, table)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_events(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read claims, complaints and payments, keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in EVENT_KINDS}


def read_book(spark: SparkSession, data_dir: str) -> Book:
    return Book(*read_tables(spark, data_dir, *BOOK_TABLES))


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader with effectively no file age limit.

    By default, Spark ignores files more than a week older than the newest file.
    """
    return spark.readStream.option("maxFileAge", "1000000d")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing rows, followed by each new file, load and merge."""
    if _is_rewritten(CommitTable(spark, f"{data_dir}/{table}", SCHEMAS[table])):
        raise RewrittenTableError(
            f"{table} is changed by upserts, which a stream cannot follow"
        )
    if not any(
        filesystem.exists(spark, path) for path in current_paths(spark, data_dir, table)
    ):
        raise FileNotFoundError(f"{data_dir} has no table {table}")
    reader = create_file_stream_reader(spark).schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir}/{{{table}.parquet,{table}/{APPENDED_PATTERN}}}")


def check_schema(spark: SparkSession, data_dir: str, table: str) -> None:
    """Validate the stored table's column names and types. Extra columns are allowed."""
    actual = dict(spark.read.parquet(*current_paths(spark, data_dir, table)).dtypes)
    expected = {field.name: field.dataType.simpleString() for field in SCHEMAS[table]}
    mismatches = [
        f"{name} should be {data_type} but is {actual.get(name, 'missing')}"
        for name, data_type in expected.items()
        if actual.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: " + "; ".join(mismatches))
