"""Auditing, deduplication, upserts and change detection for delivered exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    octet_length,
    replace,
    struct,
    substring_index,
    when,
)

from riskledger.functions.fields import FIELD_SEPARATOR, empty_to_null, is_data_line
from riskledger.operators.sequences import KeyedSequence
from riskledger.operators.skew import skew_join, union_by_name
from riskledger.sources.schemas import SCHEMAS, TEXT, id_column
from riskledger.sources.scratch import materialize


def _with_headers(lines: DataFrame) -> DataFrame:
    """Add the file's ``header`` and its line id, ``header_id``, to each line."""
    header_ids = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    headers = lines.join(
        materialize(header_ids, "first-lines"), ["file_name", "line_id"]
    ).select(
        "file_name", col("line_id").alias("header_id"), col("line").alias("header")
    )
    return skew_join(lines, materialize(headers, "headers"), "file_name")


def _count_separators(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(FIELD_SEPARATOR)))


def audit_lines(lines: DataFrame) -> DataFrame:
    """Classify lines and return the line count and first line id per file and ``kind``."""
    line, header = col("line"), col("header")
    field_count_diff = _count_separators(line) - _count_separators(header)
    kind = (
        when(col("line_id") == col("header_id"), "header")
        .when(line == "", "empty")
        .when(line == header, "repeated_header")
        .when(~is_data_line(line, header), "header_fragment")
        .when(field_count_diff == 0, "complete")
        .when(field_count_diff < 0, "short")
        .otherwise("long")
    )
    return (
        _with_headers(lines)
        .groupBy("file_name", kind.alias("kind"))
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def compare_runs(lines: DataFrame) -> DataFrame:
    """Count the new, repeated and changed lines in each run appended to a file.

    A line is repeated if its text appears in an earlier run, and new if its id does not. Counting
    each text and each id in the run where it first appears therefore gives all three metrics,
    without a self-join to earlier lines.
    """
    line, header = col("line"), col("header")
    flagged_lines = (
        _with_headers(lines)
        .filter((line == header) | is_data_line(line, header))
        .select("file_name", "line_id", "line", (line == header).alias("starts_run"))
    )
    run_lines = KeyedSequence(lines, "file_name", ["line_id"]).scan(
        flagged_lines, totals={"run_no": col("starts_run").cast("int")}
    )
    run_lines = materialize(run_lines, "runs")
    run_key = ["file_name", "run_no"]
    data_lines = run_lines.filter(~col("starts_run"))

    def count_in_first_run(key: Column, col_name: str) -> DataFrame:
        return (
            data_lines.groupBy(*run_key, key.alias("key"))
            .count()
            .groupBy("file_name", "key")
            .agg(
                F.min("run_no").alias("run_no"),
                min_by("count", "run_no").alias(col_name),
            )
        )

    def sum_or_zero(col_name: str) -> Column:
        return coalesce(F.sum(col_name), lit(0))

    metrics = [
        run_lines.filter("starts_run").select(*run_key, "line_id"),
        data_lines.select(*run_key, lit(1).alias("lines")),
        count_in_first_run(line, "unseen_texts"),
        count_in_first_run(substring_index(line, FIELD_SEPARATOR, 1), "unseen_ids"),
    ]
    return (
        union_by_name(metrics)
        .groupBy(*run_key)
        .agg(
            F.min("line_id").alias("first_line_id"),
            sum_or_zero("unseen_ids").alias("new_lines"),
            (sum_or_zero("lines") - sum_or_zero("unseen_texts")).alias(
                "repeated_lines"
            ),
            (sum_or_zero("unseen_texts") - sum_or_zero("unseen_ids")).alias(
                "changed_lines"
            ),
        )
    )


def deduplicate_by_id(
    incoming: DataFrame, table: str, latest: bool = True
) -> DataFrame:
    """Keep the last row per id in ``line_id`` order, or the first if ``latest`` is false."""
    agg_func = max_by if latest else min_by
    row = agg_func(struct(*SCHEMAS[table].names), "line_id")
    return incoming.groupBy(id_column(table)).agg(row.alias("row")).select("row.*")


def upsert(existing: DataFrame, incoming: DataFrame, table: str) -> DataFrame:
    """Upsert the latest incoming row per id, replacing all existing rows with that id.

    The ``action`` column marks each returned row as ``inserted``, ``replaced`` or ``kept``.
    """
    key = id_column(table)
    latest_rows = materialize(deduplicate_by_id(incoming, table), "winners")
    unmatched_rows = skew_join(existing, latest_rows.select(key), key, "left_anti")
    matched_ids = skew_join(
        existing.select(key), latest_rows.select(key), key, "left_semi"
    ).distinct()
    merged = latest_rows.join(
        matched_ids.withColumn("action", lit("replaced")), key, "left"
    )
    return union_by_name(
        [
            merged.fillna("inserted", "action"),
            unmatched_rows.withColumn("action", lit("kept")),
        ]
    )


def find_new_rows(existing: DataFrame, incoming: DataFrame, table: str) -> DataFrame:
    """Return the first incoming row for each id that is not in the existing table.

    Existing ids are semi-joined to the incoming ids first, so a small delivery only scans them.
    """
    key = id_column(table)
    first_rows = materialize(deduplicate_by_id(incoming, table, latest=False), "firsts")
    matched_ids = skew_join(
        existing.select(key), first_rows.select(key), key, "left_semi"
    ).distinct()
    return first_rows.join(matched_ids, key, "left_anti")


def build_change_log(existing: DataFrame, incoming: DataFrame, table: str) -> DataFrame:
    """For each existing id, list the fields whose latest incoming value is in none of its rows."""
    key, *columns = SCHEMAS[table].names
    latest_rows = deduplicate_by_id(incoming, table).select(
        key, struct(*columns).alias("new")
    )

    def diff_column(column: str) -> Column:
        is_text = SCHEMAS[table][column].dataType == TEXT
        old_value = empty_to_null(col(column)) if is_text else col(column)
        new_value = col("new")[column]
        return struct(
            lit(column).alias("column_name"),
            F.max(old_value).cast("string").alias("old_value"),
            new_value.cast("string").alias("new_value"),
            bool_or(old_value.eqNullSafe(new_value)).alias("unchanged"),
        )

    return (
        skew_join(existing, latest_rows, key)
        .groupBy(key, "new")
        .agg(array(*map(diff_column, columns)).alias("fields"))
        .select(key, inline("fields"))
        .filter(~col("unchanged"))
        .drop("unchanged")
    )
