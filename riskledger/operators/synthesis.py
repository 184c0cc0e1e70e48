"""Generate synthetic data from field descriptions.

Each field is an expression of the seed and row number, and parent ids are computed from the row
number. Any number of rows can therefore be generated without a shuffle or an id lookup, and the
output is deterministic for a given seed regardless of partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    datediff,
    get,
    greatest,
    last_day,
    least,
    lit,
    lpad,
    make_date,
    replace,
    rint,
    substring,
    trim,
    when,
)

from riskledger.functions.draws import random_int_below
from riskledger.functions.fields import FIELD_SEPARATOR
from riskledger.functions.literals import array_literal
from riskledger.operators.sequences import KeyedSequence
from riskledger.operators.skew import skew_join
from riskledger.sources.descriptions import Dataset, DescriptionError, FieldRule
from riskledger.sources.schemas import TEXT
from riskledger.sources.scratch import materialize

ROWS_PER_TASK = 2_000_000

# Lookup lists up to this size are inlined in the query plan; larger ones are joined.
MAX_INLINE_ENTRIES = 20_000

# (minimum, maximum, digit count) for each of the three groups in a phone number.
PHONE_GROUPS = ((100, 999, 3), (1, 888, 3), (1, 9998, 4))
DOMAINS_IN_USE = 5
NAME_PARTS = 3
DEFAULT_NAME_LENGTH = 100


class LookupList:
    """Lookup entries from (``line_id``, ``line``) rows, trimmed and zero-indexed in line order."""

    def __init__(self, lines: DataFrame) -> None:
        self._entries = lines.select("line_id", trim("line").alias("entry"))

    @cached_property
    def _inline(self) -> list[str] | None:
        rows = self._entries.take(MAX_INLINE_ENTRIES + 1)
        return (
            [row.entry for row in sorted(rows)]
            if len(rows) <= MAX_INLINE_ENTRIES
            else None
        )

    @cached_property
    def _indexed(self) -> DataFrame:
        entries = self._entries.withColumn("list", lit(0))
        numbered = KeyedSequence(entries, "list", ["line_id"]).scan(
            entries, {"number": lit(1)}
        )
        return materialize(
            numbered.select((col("number") - 1).alias("index"), "entry"), "list"
        )

    @cached_property
    def size(self) -> int:
        return self._indexed.count() if self._inline is None else len(self._inline)

    def with_entry(self, df: DataFrame, name: str, index: Column) -> DataFrame:
        """Look up the entry at ``index`` and add it as column ``name``."""
        if self._inline is None:
            entries = self._indexed.toDF("_index", name)
            return skew_join(df.withColumn("_index", index), entries, "_index").drop(
                "_index"
            )
        return df.withColumn(
            name, get(array_literal(self._inline, TEXT), index.cast("int"))
        )


def load_lookup_list(lookup_lines: DataFrame, list_name: str) -> LookupList:
    """Load the named list from a ``lookup_lines`` table."""
    return LookupList(lookup_lines.filter(col("list_name") == list_name))


def create_literal_list(spark: SparkSession, entries: Sequence[str]) -> LookupList:
    return LookupList(spark.tvf.posexplode(lit(list(entries))).toDF("line_id", "line"))


@dataclass(frozen=True)
class Synthesizer:
    """Generates synthetic rows for datasets with parent-child relationships.

    Attributes:
        row_counts: Row count for each dataset, including parent datasets.
        as_of_year: The year that ``NOW`` resolves to.
        names: Lookup list required only for name fields.
        domains: Lookup list required only for email fields.
    """

    spark: SparkSession
    row_counts: Mapping[Dataset, int]
    seed: int
    as_of_year: int
    names: LookupList | None = None
    domains: LookupList | None = None

    def table(self, dataset: Dataset) -> DataFrame:
        """Generate the dataset with one typed column per field."""
        columns = [
            self._value(dataset, rule).alias(rule.field_name) for rule in dataset.fields
        ]
        return self._rows(dataset).select(*columns)

    def lines(self, dataset: Dataset) -> DataFrame:
        """Generate a comma-separated ``line`` per row, with its row number, id and parent id."""
        string_cols = [
            coalesce(self._value(dataset, rule).cast("string"), lit(""))
            for rule in dataset.fields
        ]
        parent = dataset.parent_field
        parent_id = (
            self._parent_id(dataset, parent) if parent else lit(None).cast("string")
        )
        return self._rows(dataset).select(
            lit(dataset.name).alias("dataset"),
            "row_no",
            _record_id(dataset.fields[0], col("row_no")).alias("record_id"),
            parent_id.alias("parent_id"),
            concat_ws(FIELD_SEPARATOR, *string_cols).alias("line"),
        )

    def _rows(self, dataset: Dataset) -> DataFrame:
        """Generate row numbers and add the lookup entries required by the dataset's fields."""
        row_count = self.row_counts[dataset]
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, row_count // ROWS_PER_TASK
        )
        df = self.spark.range(1, row_count + 1, numPartitions=num_partitions).toDF(
            "row_no"
        )
        for rule in dataset.fields:
            if rule.is_name:
                size = _require_entries(self.names, NAME_PARTS, rule)
                for part in range(NAME_PARTS):
                    index = self._name_index(dataset, rule, part, size)
                    df = self.names.with_entry(
                        df, _entry_column_name(dataset, rule, part), index
                    )
            elif rule.field_type == "email":
                size = _require_entries(self.domains, 1, rule)
                index = self._draw(dataset, rule, 0, min(size, DOMAINS_IN_USE) - 1)
                df = self.domains.with_entry(
                    df, _entry_column_name(dataset, rule), index
                )
        return df

    def _name_index(
        self, dataset: Dataset, rule: FieldRule, part: int, size: int
    ) -> Column:
        # Use one entry per row until the list is exhausted, then combine three adjacent entries.
        random_index = self._draw(dataset, rule, NAME_PARTS - 1, size - 1)
        return when(col("row_no") < size, col("row_no")).otherwise(random_index - part)

    def _value(self, dataset: Dataset, rule: FieldRule) -> Column:
        match rule.field_type:
            case "identity" if rule.parent:
                return self._parent_id(dataset, rule)
            case "identity":
                return _record_id(rule, col("row_no"))
            case "number" if rule.value_range:
                return self._draw(dataset, rule, *rule.bounds(self.as_of_year))
            case "number":
                return lit(None).cast("long")
            case "date":
                return self._day(dataset, rule)
            case "string" if rule.choices:
                index = self._draw(dataset, rule, 0, len(rule.options) - 1)
                return get(lit(rule.options), index.cast("int"))
            case "string" if rule.seq:
                return concat(
                    lit(f"{rule.prefix or ''}-"), col("row_no").cast("string")
                )
            case "string":
                length = (
                    DEFAULT_NAME_LENGTH if rule.max_length is None else rule.max_length
                )
                return substring(_full_name(dataset, rule), 1, length)
            case "email":
                return _email_address(dataset, rule)
            case "phone":
                return self._phone(dataset, rule)
        raise DescriptionError(
            f"{rule.field_name} has the unknown type {rule.field_type!r}"
        )

    def _draw(
        self,
        dataset: Dataset,
        rule: FieldRule,
        low: int,
        high: Column | int,
        part: str = "",
    ) -> Column:
        salt = f"{dataset.name}/{rule.field_name}/{part}"
        return low + random_int_below(high - low + 1, self.seed, salt, "row_no")

    def _parent_id(self, dataset: Dataset, rule: FieldRule) -> Column:
        """Derive the parent id, rounding half to even and clamping extra rows to the last parent."""
        parent = next(
            candidate for candidate in self.row_counts if candidate.name == rule.parent
        )
        rounded = rint(col("row_no") / dataset.repeat).cast("long")
        parent_no = greatest(least(rounded, lit(self.row_counts[parent])), lit(1))
        return _record_id(parent.fields[0], parent_no)

    def _day(self, dataset: Dataset, rule: FieldRule) -> Column:
        first_year, last_year = rule.bounds(self.as_of_year)
        year = self._draw(dataset, rule, first_year, last_year, "year")
        month = self._draw(dataset, rule, 1, 12, "month")
        month_start = make_date(year.cast("int"), month.cast("int"), lit(1))
        month_end = last_day(month_start)
        day_offset = self._draw(
            dataset, rule, 0, datediff(month_end, month_start), "day"
        )
        return date_add(month_start, day_offset.cast("int"))

    def _phone(self, dataset: Dataset, rule: FieldRule) -> Column:
        groups = [
            lpad(
                self._draw(dataset, rule, low, high, str(index)).cast("string"),
                digits,
                "0",
            )
            for index, (low, high, digits) in enumerate(PHONE_GROUPS)
        ]
        return concat_ws("-", *groups)


def _record_id(rule: FieldRule, row_no: Column) -> Column:
    return concat(lit(rule.prefix or ""), row_no.cast("string"))


def _entry_column_name(dataset: Dataset, rule: FieldRule, part: int = 0) -> str:
    """Return the name of the column that holds a field's lookup entry."""
    return f"_entry_{dataset.fields.index(rule)}_{part}"


def _full_name(dataset: Dataset, rule: FieldRule) -> Column:
    parts = [_entry_column_name(dataset, rule, part) for part in range(NAME_PARTS)]
    return concat_ws(rule.joiner or "", *parts) if rule.is_name else lit("")


def _email_address(dataset: Dataset, rule: FieldRule) -> Column:
    """Build an email address from the nearest preceding name field, falling back to the next one."""
    field_index = dataset.fields.index(rule)
    candidates = (
        *reversed(dataset.fields[:field_index]),
        *dataset.fields[field_index:],
    )
    name = next(
        (_full_name(dataset, field) for field in candidates if field.is_name), lit("")
    )
    return concat(replace(name, lit(" ")), lit("@"), _entry_column_name(dataset, rule))


def _require_entries(entries: LookupList | None, min_size: int, rule: FieldRule) -> int:
    if entries is None or entries.size < min_size:
        raise DescriptionError(
            f"{rule.field_name} needs a lookup list of {min_size} or more entries"
        )
    return entries.size
