"""Tests for jobs that modify stored tables: reruns, failure recovery, and duplicate deliveries."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from riskledger.jobs.customer_policies import run_customer_policies
from riskledger.jobs.loading import (
    RejectedLinesError,
    load_quarantine,
    loaded_table,
    run_load,
)
from riskledger.jobs.merging import run_payment_merge, run_policy_upsert
from riskledger.jobs.refresh import TransactionStore
from riskledger.sources.quarantine import Quarantine
from riskledger.sources.tables import (
    RewrittenTableError,
    SchemaMismatchError,
    read_book,
    read_table,
)
from tests.support import (
    create_df,
    sort_rows,
    create_numbered_lines_dfs,
    collect_rows,
    stopped_at_commit,
    write_tables,
)
from tests.worked_example import CUSTOMER_POLICIES, RULES, TABLES, TRANSACTIONS


def list_attempts(folder):
    return sorted(path.name for path in Path(folder).glob("*/*"))


def test_interrupted_run_resumes_after_last_completed_stage(spark, folder):
    input_dir = write_tables(f"{folder}/data", **TABLES)
    work_dir = f"{folder}/work"
    for stage in ("transactions", "customer_policies"):
        with stopped_at_commit(f"{work_dir}/{stage}"):
            run_customer_policies(spark, input_dir, work_dir, RULES, "resumed")
    assert not spark.catalog.tableExists("resumed")
    first_stage_attempts = list_attempts(f"{work_dir}/transactions")
    assert len(first_stage_attempts) == 2

    for _ in range(2):
        run_customer_policies(spark, input_dir, work_dir, RULES, "resumed")
        assert collect_rows(spark.table("resumed")) == sort_rows(CUSTOMER_POLICIES)
    assert list_attempts(f"{work_dir}/transactions") == first_stage_attempts
    assert len(list_attempts(f"{work_dir}/customer_policies")) == 2


def test_changed_rules_or_input_invalidate_stale_stages(spark, folder):
    input_dir = write_tables(f"{folder}/data", **TABLES)
    work_dir = f"{folder}/it's work"
    run_customer_policies(spark, input_dir, work_dir, RULES, "changing")
    rescored_df = run_customer_policies(
        spark, input_dir, work_dir, replace(RULES, as_of_year=2040), "changing"
    )
    assert collect_rows(rescored_df.filter("risk = -1"), "policyid") == [("P6",)]
    assert len(list_attempts(f"{work_dir}/transactions")) == 1

    write_tables(input_dir, customers=[("C9",)])
    refreshed_df = run_customer_policies(spark, input_dir, work_dir, RULES, "changing")
    assert collect_rows(refreshed_df.filter("policyid = 'P7'"), "customerid") == [
        ("C9",)
    ]


def test_input_schema_mismatch_is_rejected(spark, folder):
    write_tables(
        folder, **{table: rows for table, rows in TABLES.items() if table != "claims"}
    )
    spark.range(1).toDF("claimid").write.parquet(f"{folder}/claims.parquet")
    with pytest.raises(
        SchemaMismatchError, match="claimid should be string but is bigint"
    ):
        run_customer_policies(spark, folder, f"{folder}/work", RULES)


def test_unrelated_table_with_same_name_is_not_overwritten(spark, folder):
    spark.range(2).write.saveAsTable("foreign_table")
    with pytest.raises(ValueError, match="foreign_table"):
        run_customer_policies(
            spark, write_tables(folder, **TABLES), folder, RULES, "foreign_table"
        )
    assert spark.table("foreign_table").count() == 2


def test_incremental_update_is_idempotent_and_needs_no_event_history(spark, folder):
    store = TransactionStore(spark, f"{folder}/store")
    increment = {
        "claims": create_df(spark, "claims", [("new", "P3"), ("new", "P2")]),
        "complaints": create_df(spark, "complaints", []),
        "payments": create_df(
            spark, "payments", [("new", "P5", "", "no"), ("new", "P4", "", "no")]
        ),
    }
    with pytest.raises(FileNotFoundError):
        store.apply("march", **increment)
    store.create(read_book(spark, write_tables(f"{folder}/data", **TABLES)))

    reopened = TransactionStore(spark, f"{folder}/store")
    assert reopened.apply("march", **increment)
    assert not reopened.apply("march", **increment)
    assert reopened.read().count() == len(TRANSACTIONS)
    assert collect_rows(reopened.read().filter("changed").drop("changed")) == [
        ("P2", "C1", 2, None, None),
        ("P4", "C2", 1, None, "unfair"),
        ("P5", "C3", 1, None, None),
    ]


def test_incremental_update_writes_only_affected_rows_and_resets_changed_flags(
    spark, folder
):
    store = TransactionStore(spark, f"{folder}/store")
    store.create(read_book(spark, write_tables(f"{folder}/data", **TABLES)))
    assert collect_rows(store.read(), "changed") == [(False,)] * len(TRANSACTIONS)

    def apply_increment(label, claims=(), payments=()):
        events = {"claims": claims, "complaints": (), "payments": payments}
        store.apply(
            label, *(create_df(spark, table, rows) for table, rows in events.items())
        )
        (commit_dir,) = Path(folder).glob(f"store/[0-9]*/*/*-{label}")
        changed_rows = collect_rows(store.read().filter("changed").drop("changed"))
        return spark.read.parquet(str(commit_dir)).count(), changed_rows

    assert apply_increment("march", claims=[("new", "P2")]) == (
        1,
        [("P2", "C1", 2, None, None)],
    )
    assert apply_increment("april", payments=[("new", "P4", "", "no")]) == (
        1,
        [("P4", "C2", 1, None, "unfair")],
    )
    assert apply_increment("may", claims=[("newer", "P2")]) == (
        1,
        [("P2", "C1", 3, None, None)],
    )
    assert apply_increment("june") == (0, [])
    assert store.read().count() == len(TRANSACTIONS)


def test_load_quarantines_invalid_lines_and_is_idempotent(spark, folder):
    lines = create_numbered_lines_dfs(
        spark, policies=["P1,C1,1,2,3,2020-01-01", "P2,C1,1,2,3,someday"]
    )
    with pytest.raises(RejectedLinesError):
        run_load(lines, ["policies"], folder, "monday", strict=True)
    assert loaded_table(spark, folder, "policies").read().isEmpty()

    for _ in range(2):
        run_load(lines, ["policies"], folder, "monday")
    loaded_df = read_table(spark, folder, "policies")
    assert collect_rows(loaded_df) == [("P1", "C1", 1, 2, 3, date(2020, 1, 1))]
    assert collect_rows(load_quarantine(spark, folder).read()) == [
        ("policies.csv", 3, "P2,C1,1,2,3,someday", "bad_date")
    ]


def test_load_appends_to_existing_plain_parquet_table(spark, folder):
    write_tables(folder, policies=[("P1",)])
    for delivery, line in (("monday", "P2,,,,,"), ("tuesday", "P3,,,,,")):
        run_load(
            create_numbered_lines_dfs(spark, policies=[line]),
            ["policies"],
            folder,
            delivery,
        )
    assert collect_rows(read_table(spark, folder, "policies"), "policyid") == [
        ("P1",),
        ("P2",),
        ("P3",),
    ]


def test_failed_strict_load_can_be_retried_with_corrected_data(spark, folder):
    invalid_lines, corrected_lines = (
        create_numbered_lines_dfs(spark, policies=[line]) for line in ("P1", "P1,,,,,")
    )
    with pytest.raises(RejectedLinesError):
        run_load(invalid_lines, ["policies"], folder, "monday", strict=True)
    run_load(corrected_lines, ["policies"], folder, "monday", strict=True)
    assert collect_rows(read_table(spark, folder, "policies"), "policyid") == [("P1",)]


def test_upsert_is_atomic_and_idempotent(spark, folder):
    initial_rows = [
        ("P1", "C1", 10),
        ("P1", "C2", 11),
        ("P2", "C1", 12),
        ("P2", "C1", 12),
    ]
    initial_df = create_df(spark, "policies", initial_rows)
    lines = create_numbered_lines_dfs(
        spark, policies=["P1,C3,20,,,", "P1,C4,,,,", "P3,C1,30,,,", "P2,short"]
    )

    def read_policies():
        return collect_rows(
            read_table(spark, folder, "policies"), "policyid", "customerid", "premium"
        )

    with stopped_at_commit(f"{folder}/policies", "merge-monday"):
        run_policy_upsert(initial_df, lines, folder, "monday")
    assert read_policies() == initial_rows
    for delivery in ("monday", "monday", "tuesday"):
        run_policy_upsert(initial_df, lines, folder, delivery)
        assert read_policies() == [
            ("P1", "C4", None),
            *initial_rows[2:],
            ("P3", "C1", 30),
        ]
    assert (
        collect_rows(Quarantine(spark, folder, "policies").read(), "line")
        == [("P2,short",)] * 2
    )


def test_payment_is_inserted_once_across_failures_and_redeliveries(spark, folder):
    initial_df = create_df(spark, "payments", [("PAY-1", "P1"), ("PAY-1", "P1")])
    lines = create_numbered_lines_dfs(
        spark, payments=["PAY-1,P9,,,", "PAY-2,P2,,,", "PAY-2,P3,,,"]
    )
    with stopped_at_commit(f"{folder}/payments", "merge-monday"):
        run_payment_merge(initial_df, lines, folder, "monday")
    for delivery in ("monday", "monday", "tuesday"):
        merged_df = run_payment_merge(initial_df, lines, folder, delivery)
        assert collect_rows(merged_df, "paymentid", "policyid", "inserted") == [
            ("PAY-1", "P1", False),
            ("PAY-1", "P1", False),
            ("PAY-2", "P2", True),
        ]


def test_read_raises_when_files_are_added_after_upsert(spark, folder):
    write_tables(folder, policies=[("P1", "C1")])
    run_load(
        create_numbered_lines_dfs(spark, policies=["P2,C1,,,,"]),
        ["policies"],
        folder,
        "sunday",
    )
    for delivery, line in (("monday", "P1,C2,,,,"), ("tuesday", "P3,C3,,,,")):
        existing_df = read_table(spark, folder, "policies")
        run_policy_upsert(
            existing_df,
            create_numbered_lines_dfs(spark, policies=[line]),
            folder,
            delivery,
        )
    policyholders = collect_rows(
        read_table(spark, folder, "policies"), "policyid", "customerid"
    )
    assert policyholders == [("P1", "C2"), ("P2", "C1"), ("P3", "C3")]

    write_tables(folder, policies=[("P4", "C4")])
    with pytest.raises(RewrittenTableError):
        read_table(spark, folder, "policies")
