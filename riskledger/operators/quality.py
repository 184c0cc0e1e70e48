"""Faults in the stored book that silently distort the transactions."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    when,
    year,
)

from riskledger.functions.sketches import distinct_sketch
from riskledger.operators.skew import (
    find_duplicate_candidates,
    skew_join,
    union_by_name,
)
from riskledger.operators.transactions import LINK_KEY, with_known_holder
from riskledger.sources.descriptions import Dataset, FieldRule
from riskledger.sources.schemas import EVENT_KINDS, id_column
from riskledger.sources.tables import Book

_PHONE_PATTERN = r"\A[0-9]{3}-[0-9]{3}-[0-9]{4}\z"
_EMAIL_PATTERN = r"\A[^ @]+@[^ @]+\z"


def find_orphans(book: Book) -> DataFrame:
    """Find policies and events that join to no transaction, with the reason in ``problem``."""
    policyholders = with_known_holder(book.policies.select(*LINK_KEY), book.customers)
    policy_links = policyholders.groupBy("policyid").agg(
        bool_or("known_holder").alias("linked")
    )

    def label_problems(
        table: str, df: DataFrame, foreign_key: str, problem: Column
    ) -> DataFrame:
        return df.select(
            lit(table).alias("table_name"),
            col(id_column(table)).alias("record_id"),
            col(foreign_key).alias("parent_id"),
            when(col(foreign_key).isNull(), "missing_key")
            .otherwise(problem)
            .alias("problem"),
        )

    events = union_by_name(
        label_problems(table, df, "policyid", lit(None))
        for table, df in zip(EVENT_KINDS, book.events)
    )
    is_linked = col("linked")
    link_problem = when(is_linked.isNull(), "unknown_parent").when(
        ~is_linked, "unlinked_policy"
    )
    checked_events = (
        skew_join(events, policy_links.toDF("parent_id", "linked"), "parent_id", "left")
        .withColumn("problem", coalesce("problem", link_problem))
        .drop("linked")
    )
    holder_problem = when(~col("known_holder"), "unknown_parent")
    checked_policies = label_problems(
        "policies", policyholders, "customerid", holder_problem
    )
    return union_by_name([checked_policies, checked_events]).filter(
        col("problem").isNotNull()
    )


def find_duplicate_ids(book: Book) -> DataFrame:
    """Find duplicate IDs in each table and count their rows and distinct record versions."""
    records = union_by_name(
        df.select(
            lit(table).alias("table_name"),
            col(id_column(table)).alias("record_id"),
            array(*[col(name).cast("string") for name in df.columns]).alias("version"),
        )
        for table, df in book._asdict().items()
    )
    return (
        find_duplicate_candidates(records, "table_name", "record_id")
        .groupBy("table_name", "record_id", "version")
        .agg(count("*").alias("copies"))
        .groupBy("table_name", "record_id")
        .agg(F.sum("copies").alias("row_count"), count("*").alias("version_count"))
        .filter(col("row_count") > 1)
    )


def find_reused_transaction_refs(
    claims: DataFrame, complaints: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find ``transactionref`` values shared by two or more distinct records in the same table."""
    transaction_refs = union_by_name(
        df.filter(col("transactionref") != "").select(
            lit(table).alias("table_name"),
            "transactionref",
            col(id_column(table)).alias("record_id"),
            "policyid",
            "datetime",
        )
        for table, df in zip(EVENT_KINDS, (claims, complaints, payments))
    )
    return (
        find_duplicate_candidates(transaction_refs, "table_name", "transactionref")
        .groupBy("table_name", "transactionref")
        .agg(
            count_distinct("record_id").alias("record_count"),
            count_distinct("policyid").alias("policy_count"),
            F.min("datetime").alias("first_date"),
            F.max("datetime").alias("last_date"),
        )
        .filter(col("record_count") > 1)
    )


def _build_violation_conditions(rule: FieldRule, as_of_year: int) -> Iterable[Column]:
    """Yield the violation conditions for a rule; each evaluates to null for a null value."""
    value = col(rule.field_name)
    text = value.cast("string")

    def is_out_of_range(number: Column) -> Column:
        in_range = number.between(*rule.bounds(as_of_year))
        return when(value.isNotNull(), ~coalesce(in_range, lit(False)))

    if rule.field_type == "number" and rule.value_range is not None:
        yield is_out_of_range(text.try_cast("long"))
    if rule.field_type == "date" and rule.value_range is not None:
        yield is_out_of_range(year(text.try_cast("date")))
    if rule.field_type == "string" and rule.choices is not None:
        yield ~text.isin(rule.options)
    if rule.field_type == "string" and rule.max_length is not None:
        yield length(text) > rule.max_length
    if rule.field_type == "phone":
        yield ~text.rlike(_PHONE_PATTERN)
    if rule.field_type == "email":
        yield ~text.rlike(_EMAIL_PATTERN)


def count_rule_violations(
    book: Book, datasets: Iterable[Dataset], as_of_year: int
) -> DataFrame:
    """Count nulls and violations for every column that has a rule, scanning each table once."""
    schema = (
        "dataset STRING, field_name STRING, null_count BIGINT, violation_count BIGINT"
    )
    reports = [book.customers.sparkSession.createDataFrame([], schema).limit(0)]
    rules_by_table = {dataset.name: dataset.fields for dataset in datasets}
    for table, df in book._asdict().items():
        column_metrics = []
        for column in df.columns:
            rules = [
                rule
                for rule in rules_by_table.get(table, ())
                if rule.field_name == column
            ]
            violations = [
                cond
                for rule in rules
                for cond in _build_violation_conditions(rule, as_of_year)
            ]
            if rules:
                column_metrics.append(
                    struct(
                        lit(table).alias("dataset"),
                        lit(column).alias("field_name"),
                        count_if(col(column).isNull()).alias("null_count"),
                        count_if(reduce(or_, violations, lit(False))).alias(
                            "violation_count"
                        ),
                    )
                )
        if column_metrics:
            reports.append(_aggregate_and_unpivot(df, column_metrics))
    return union_by_name(reports)


def profile_columns(book: Book) -> DataFrame:
    """Profile every column, scanning each table once.

    Reports row, null and empty string counts, min and max values, and approximate distinct counts.
    """

    def profile_column(table: str, column: str, dtype: str) -> Column:
        value = col(column)
        return struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(value == "" if dtype == "string" else lit(False)).alias(
                "empty_count"
            ),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
            hll_sketch_estimate(distinct_sketch(value)).alias("distinct_values"),
        )

    return union_by_name(
        _aggregate_and_unpivot(
            df, [profile_column(table, column, dtype) for column, dtype in df.dtypes]
        )
        for table, df in book._asdict().items()
    )


def _aggregate_and_unpivot(df: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Compute all aggregate structs in a single pass and return one row per struct."""
    return df.agg(array(*aggregates).alias("findings")).select(inline("findings"))
