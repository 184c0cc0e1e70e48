"""Parse raw data lines into typed rows.

Every parser keeps the input columns and adds a ``reject_reason``, which is null for valid lines.
No line fails a job or is silently dropped: each is either accepted or quarantined.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, inline, lit, size, struct, when
from pyspark.sql.types import DateType, IntegralType

from riskledger.functions.fields import (
    has_min_fields,
    parse_value,
    split_fields,
    extract_year_text,
)
from riskledger.sources.schemas import BIGINT, SCHEMAS, id_column
from riskledger.sources.scratch import materialize


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def materialize_parsed(parsed: DataFrame) -> DataFrame:
    """Materialize once for both output and quarantine; only rejected rows keep the raw ``line``."""
    pruned = parsed.withColumn(
        "line", when(F.col("reject_reason").isNotNull(), F.col("line"))
    )
    return materialize(pruned, "parsed")


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With a plain projection, the optimizer would inline them into every downstream filter predicate.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_columns_computed_once(lines, fields=split_fields(F.col("line")))


def _get_field(table: str, column: str) -> Column:
    return get("fields", SCHEMAS[table].names.index(column))


def parse_table(lines: DataFrame, table: str) -> DataFrame:
    """Parse lines using the table's schema. Empty fields become null; extra fields are ignored.

    ``reject_reason`` is the first match among ``short``, ``no_id``, ``bad_number``, ``bad_date``.
    """
    schema = SCHEMAS[table]

    def has_parse_error(data_type: type) -> Column:
        columns = [
            column.name for column in schema if isinstance(column.dataType, data_type)
        ]
        parse_errors = [
            (_get_field(table, name) != "") & F.col(name).isNull() for name in columns
        ]
        return reduce(or_, parse_errors, lit(False))

    reject_reason = (
        when(size("fields") < len(schema), "short")
        .when(F.col(id_column(table)).isNull(), "no_id")
        .when(has_parse_error(IntegralType), "bad_number")
        .when(has_parse_error(DateType), "bad_date")
    )
    values = {
        col.name: parse_value(_get_field(table, col.name), col.dataType)
        for col in schema
    }
    parsed = with_columns_computed_once(_with_fields(lines), **values)
    return parsed.withColumn("reject_reason", reject_reason).drop("fields")


def select_raw_fields(
    lines: DataFrame, table: str, columns: Sequence[str]
) -> DataFrame:
    """Extract columns as raw text, keeping empty strings; reject as ``short`` if one is missing."""
    min_fields = 1 + max(SCHEMAS[table].names.index(column) for column in columns)
    validated = lines.withColumn(
        "reject_reason", when(~has_min_fields(F.col("line"), min_fields), "short")
    )
    values = {column: _get_field(table, column) for column in columns}
    return _with_fields(validated).withColumns(values).drop("fields")


def parse_terms(lines: DataFrame) -> DataFrame:
    """Extract the raw policy id and parse the three numeric fields needed for risk scoring."""
    numeric_fields = {
        "avgclaimamount": _get_field("policies", "avgclaimamount"),
        "tenure": _get_field("policies", "tenure"),
        "start_year": extract_year_text(_get_field("policies", "startdate")),
    }
    reject_reason = when(size("fields") < len(SCHEMAS["policies"]), "short").when(
        reduce(or_, [F.col(name).isNull() for name in numeric_fields]), "bad_number"
    )
    values = {name: parse_value(text, BIGINT) for name, text in numeric_fields.items()}
    return (
        with_columns_computed_once(
            _with_fields(lines), policyid=_get_field("policies", "policyid"), **values
        )
        .withColumn("reject_reason", reject_reason)
        .drop("fields")
    )
