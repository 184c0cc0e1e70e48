"""Read and write raw exports: one CSV file per table, named ``<table>.csv``.

An export is either a directory of these files, each of which may be a directory of part files, or
a table of numbered lines (``line_id``, ``file_name``, ``line``). A file's first line is its header.
Reruns append the header again, so duplicate headers can appear anywhere.
"""

from collections.abc import Iterable
from functools import reduce
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from riskledger.functions.fields import FIELD_SEPARATOR, is_data_line
from riskledger.sources.scratch import materialize


def file_name(table: str) -> str:
    return f"{table}.csv"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a directory of text files into a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_header(spark: SparkSession, path: str) -> str:
    """Return the first line of the first non-empty part file, or an empty string if none exists."""
    for part_file in sorted(spark.read.text(path).inputFiles()):
        first_row = spark.read.text(unquote(part_file)).first()
        if first_row is not None:
            return first_row.value
    return ""


def read_data_lines(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    """Read a table's export as ``file_name`` and ``line``, skipping headers and empty lines."""
    path = f"{export_dir}/{file_name(table)}"
    lines = read_lines(spark, path).filter(
        is_data_line(col("line"), read_header(spark, path))
    )
    return lines.select(lit(file_name(table)).alias("file_name"), "line")


def filter_data_lines(lines: DataFrame, table: str) -> DataFrame:
    """Filter numbered lines to one table's file, dropping headers and empty lines."""
    table_lines = lines.filter(col("file_name") == file_name(table))
    header = table_lines.orderBy("line_id").first()
    return (
        table_lines
        if header is None
        else table_lines.filter(is_data_line(col("line"), header.line))
    )


def read_numbered_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read text files and assign sequential line IDs, ordering part files by name.

    Lines are counted per input split, and a cumulative sum of those counts gives each split's
    offset. This avoids a global sort of the lines.
    """
    scans = [
        spark.read.text(path).select(
            lit(PurePosixPath(path).name).alias("file_name"),
            col("_metadata.file_path").alias("part"),
            col("_metadata.file_block_start").alias("split"),
            col("value").alias("line"),
        )
        for path in paths
    ]
    indexed = reduce(DataFrame.union, scans).withColumn(
        "position", monotonically_increasing_id()
    )
    lines = materialize(indexed, "lines")
    split_keys = ["file_name", "part", "split"]
    cumulative_count = F.sum("lines").over(Window.orderBy(*split_keys))
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .select(*split_keys, (cumulative_count - col("last")).alias("offset"))
    )
    return lines.join(materialize(offsets, "offsets"), split_keys).select(
        (col("position") + col("offset")).alias("line_id"), "file_name", "line"
    )


def append_export(
    lines: DataFrame, export_dir: str, table: str, field_names: Iterable[str]
) -> None:
    """Append preformatted lines to a table's export as new part files, each with a header."""
    # Write each line as a single field, with a delimiter that does not occur in the text, so it
    # stays unquoted while the CSV writer still adds the header to each part file.
    lines.select(col("line").alias(FIELD_SEPARATOR.join(field_names))).write.options(
        header=True,
        sep="\x1f",
        comment="\x1e",
        quote="",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(f"{export_dir}/{file_name(table)}", mode="append")
