"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from riskledger.sources import filesystem
from riskledger.sources.schemas import SCHEMAS


def create_arrow_table(table, rows):
    """Build an Arrow table from dicts or tuples in column order. Omitted fields are null."""
    columns = SCHEMAS[table].names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table]))


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_tables(folder, **tables):
    """Append one Parquet part file to each given table in the data directory."""
    for table, rows in tables.items():
        table_dir = Path(folder, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        pq.write_table(
            create_arrow_table(table, rows),
            table_dir / f"part-{part_index:04d}.parquet",
        )
    return str(folder)


def write_export(folder, **files):
    """Write each table's header and raw lines to ``<table>.csv``."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table, lines in files.items():
        text = "\n".join([header(table), *lines, ""])
        Path(folder, f"{table}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def create_numbered_lines_dfs(spark, **files):
    """Build a DataFrame of numbered CSV lines from each table's header and raw lines."""
    lines = [
        (f"{table}.csv", line)
        for table in files
        for line in (header(table), *files[table])
    ]
    return create_df(
        spark, "csv_lines", [(number, *line) for number, line in enumerate(lines, 1)]
    )


def header(table):
    return ",".join(SCHEMAS[table].names)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def sort_rows(rows):
    """Sort rows by repr to support unorderable values, skipping floats to avoid rounding noise."""
    return sorted(
        rows,
        key=lambda row: repr([cell for cell in row if not isinstance(cell, float)]),
    )


def _to_sorted_tuples(table):
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df, *columns):
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def fetch_sql_rows(sql, data_dir):
    return _to_sorted_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df, sql, data_dir):
    """Assert that columns and rows, including duplicates, match the SQL result on ``data_dir``."""
    expected_table = run_sql(sql, data_dir)
    assert df.columns == expected_table.column_names
    actual = collect_rows(df)
    expected = _to_sorted_tuples(expected_table)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(actual, expected):
        assert got == want or all(
            map(_values_match, got, want)
        ), f"{got} instead of {want}"


def _values_match(got, want):
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9)
    return got == want


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_at_commit(table_path, label="", after_commit=False):
    """Fail the enclosed job after it stages a commit's rows but before it publishes them.

    If ``after_commit`` is set, inject the failure immediately after the commit instead.
    """
    original_publish = filesystem.publish

    def failing_publish(spark, staging_path, target):
        (name,) = filesystem.list_names(spark, staging_path)
        is_target = target.startswith(f"{table_path}/") and label in name
        if after_commit or not is_target:
            original_publish(spark, staging_path, target)
        if is_target:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(filesystem, "publish", failing_publish):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
