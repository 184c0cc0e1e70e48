"""Dataset and field descriptions used for data generation and validation."""

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

FIELD_TYPES = ("identity", "number", "date", "string", "email", "phone")

# Record counts in a description are relative to this baseline customer count.
BASE_CUSTOMERS = 1_000_000

# Descriptions are configuration, so a table with more rows than this is treated as an error.
MAX_DATASETS = 1_000

# Maps the field keys in a JSON description to FieldRule attributes.
_JSON_KEY_MAPPING = {
    "name": "field_name",
    "type": "field_type",
    "prefix": "prefix",
    "seq": "seq",
    "ref": "parent_ref",
    "range": "value_range",
    "options": "choices",
    "delimiter": "joiner",
    "length": "max_length",
}


class DescriptionError(ValueError):
    """Raised when a description is invalid and cannot be used to generate rows."""


@dataclass(frozen=True)
class FieldRule:
    """Specification of a single field. The field type determines which settings apply.

    * ``identity``: ``prefix`` plus the row number; with ``parent_ref`` (``dataset/repeat``), a
      foreign key to that earlier dataset, with each key used about ``repeat`` times.
    * ``number``: ``value_range`` ``lo-hi``, a value in [lo, hi), or lo if the bounds are equal.
    * ``date``: ``value_range`` ``lo-hi``, a date within those years; ``NOW`` is the as-of year.
    * ``string``: one of the comma-separated ``choices``, weighted by repetition; with ``seq``,
      ``prefix``, a hyphen and the row number; otherwise three names joined by ``joiner`` and
      truncated to ``max_length``. The name is empty unless ``store`` is enabled (1 in JSON).
    * ``email``: the row's untruncated name without spaces, at one of the lookup domains.
    * ``phone``: three groups of digits.
    """

    field_name: str
    field_type: str
    prefix: str | None = None
    seq: bool | None = None
    parent_ref: str | None = None
    value_range: str | None = None
    choices: str | None = None
    joiner: str | None = None
    max_length: int | None = None
    store: bool = True

    @property
    def parent(self) -> str | None:
        return self.parent_ref.partition("/")[0] if self.parent_ref else None

    @property
    def options(self) -> list[str]:
        return self.choices.split(",")

    @property
    def is_name(self) -> bool:
        return (
            self.field_type == "string"
            and self.store
            and not self.choices
            and not self.seq
        )

    def bounds(self, as_of_year: int) -> tuple[int, int]:
        """Return the inclusive lower and upper bounds of the number or year range."""
        match = re.fullmatch(r"(-?\d+)-(-?\d+)", self._range_text(as_of_year))
        if not match or int(match[1]) > int(match[2]):
            raise DescriptionError(
                f"{self.field_name}: {self.value_range!r} is no range lo-hi"
            )
        low, high = int(match[1]), int(match[2])
        return low, high if self.field_type == "date" else max(low, high - 1)

    def _range_text(self, as_of_year: int) -> str:
        return (
            (self.value_range or "")
            .upper()
            .replace("NOW", str(as_of_year))
            .replace(" ", "")
        )


@dataclass(frozen=True)
class Dataset:
    """A dataset with ``records`` records per million customers and ``repeat`` rows per record."""

    name: str
    records: int
    fields: tuple[FieldRule, ...]

    @property
    def parent_field(self) -> FieldRule | None:
        """The last foreign key field, if any."""
        return next((rule for rule in reversed(self.fields) if rule.parent), None)

    @property
    def repeat(self) -> int:
        if self.parent_field is None:
            return 1
        repeat = self.parent_field.parent_ref.partition("/")[2]
        if not repeat.isdecimal() or int(repeat) < 1:
            raise DescriptionError(f"{self.name}: a parent is written dataset/repeat")
        return int(repeat)

    def row_count(self, customer_count: int) -> int:
        return (
            math.ceil(Fraction(self.records * customer_count, BASE_CUSTOMERS))
            * self.repeat
        )


def validate_description(datasets: Sequence[Dataset]) -> None:
    """Reject empty field lists, unknown field types, and missing or forward parent references."""
    seen_names = set()
    for dataset in datasets:
        if not dataset.fields:
            raise DescriptionError(f"{dataset.name} has no fields")
        for rule in dataset.fields:
            field_path = f"{dataset.name}.{rule.field_name}"
            if rule.field_type not in FIELD_TYPES:
                raise DescriptionError(
                    f"{field_path} has the unknown type {rule.field_type!r}"
                )
            if rule.parent and rule.parent not in seen_names:
                raise DescriptionError(
                    f"{field_path} needs {rule.parent!r} to be made before it"
                )
        seen_names.add(dataset.name)


def description_from_table(specs: DataFrame) -> list[Dataset]:
    """Load dataset definitions from a ``dataset_specs`` table, in generation order."""
    rows = specs.orderBy("dataset_no", "dataset").take(MAX_DATASETS + 1)
    if len(rows) > MAX_DATASETS:
        raise DescriptionError(f"a description holds at most {MAX_DATASETS} datasets")
    return [
        Dataset(
            row.dataset,
            row.records,
            tuple(
                FieldRule(**rule.asDict())
                for rule in row.field_rules
                if rule is not None
            ),
        )
        for row in rows
    ]


def read_description(spark: SparkSession, path: str) -> list[Dataset]:
    """Parse JSON ``{dataset: {"records": n, "fields": [...]}}`` into datasets, in file order."""

    def parse_rule(settings: dict[str, object]) -> FieldRule:
        kwargs = {attr: settings.get(key) for key, attr in _JSON_KEY_MAPPING.items()}
        return FieldRule(**kwargs, store=settings.get("store") == 1)

    document = json.loads(spark.read.text(path, wholetext=True).first().value)
    return [
        Dataset(name, entry["records"], tuple(map(parse_rule, entry["fields"])))
        for name, entry in document.items()
    ]
