"""Field parsing for raw comma-separated lines with no quoting or escaping."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, split, substring_index, when
from pyspark.sql.types import DataType, DateType, IntegralType

FIELD_SEPARATOR = ","

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: Column) -> Column:
    """Split a line on commas, keeping empty fields."""
    return split(line, FIELD_SEPARATOR)


def has_min_fields(line: Column, min_fields: int) -> Column:
    """Check whether a line has at least ``min_fields`` fields, without splitting it."""
    if min_fields <= 1:
        return lit(True)
    return substring_index(line, FIELD_SEPARATOR, min_fields - 1) != line


def is_data_line(line: Column, header: Column | str) -> Column:
    """Return false for headers (including repeats), header substrings and empty lines."""
    return ~lit(header).contains(line)


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or malformed.

    Stricter than a cast, which would also accept ``2019-3-7`` or ``2022`` as a date.
    """
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return when(text.rlike(_ISO_DATE), text.try_cast(data_type))
    return empty_to_null(text)


def extract_year_text(date_text: Column) -> Column:
    """Return the text before the first hyphen; the rest of the date need not be valid."""
    return substring_index(date_text, "-", 1)
