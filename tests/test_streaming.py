"""Tests for streaming jobs with incremental input, mid-batch failures, and restarts."""

import os
import random
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

import pytest
from pyspark.sql.functions import concat, lit

from riskledger.jobs.merging import run_payment_merge
from riskledger.operators.risk import policy_risks
from riskledger.plans.risk import SCORE_INPUT_TABLES
from riskledger.plans.transactions import payment_fairness
from riskledger.rules import REPORTING_RULES
from riskledger.sources import commits
from riskledger.sources.tables import Book, read_tables, stream_table
from riskledger.streaming import claims, lookup, payments, transactions, windows, words
from riskledger.streaming.lines import read_folder_stream
from riskledger.streaming.runtime import STATE_STORE_CONF
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    create_numbered_lines_dfs,
    get_physical_plan,
    collect_rows,
    settings,
    stopped_at_commit,
    write_tables,
)

NOON = datetime(2024, 7, 1, 12, tzinfo=UTC)


class StreamingCase(NamedTuple):
    streams: tuple[str, ...]
    at_rest: tuple[str, ...]
    build: Callable
    sql: str
    stopped_table: str


STREAMING_CASES = {
    "batch words": StreamingCase(
        ("stream_lines",),
        (),
        words.BatchWordCounts,
        words.BATCH_WORD_COUNTS_SQL,
        "batch_word_counts",
    ),
    "running words": StreamingCase(
        ("stream_lines",),
        (),
        words.RunningWordCounts,
        words.RUNNING_WORD_COUNTS_SQL,
        "word_totals",
    ),
    "event time words": StreamingCase(
        ("stream_lines",),
        (),
        windows.EventTimeWordCounts,
        windows.EVENT_TIME_WORD_COUNTS_SQL,
        "closed_windows",
    ),
    "trending words": StreamingCase(
        ("stream_lines",),
        (),
        windows.TrendingWords,
        windows.TRENDING_WORDS_SQL,
        "window_counts",
    ),
    "claim triage": StreamingCase(
        ("claims",),
        SCORE_INPUT_TABLES,
        lambda stream, *tables, folder: claims.ClaimTriage(
            stream, policy_risks(*tables, REPORTING_RULES), folder
        ),
        claims.CLAIM_ROUTES_SQL,
        "routed",
    ),
    "complaints after claims": StreamingCase(
        ("claims", "complaints"),
        (),
        claims.ComplaintMatcher,
        claims.COMPLAINTS_AFTER_CLAIMS_SQL,
        "events",
    ),
    "payment ingest": StreamingCase(
        ("csv_lines",),
        (),
        lambda lines, folder: payments.PaymentIngest(
            payments.filter_payment_lines(lines), folder
        ),
        payments.INGESTED_PAYMENTS_SQL,
        "payments",
    ),
    "policy risk": StreamingCase(
        ("payments",),
        ("customers", "policies"),
        lambda *tables, folder: payments.PolicyRiskTracker(
            *tables, folder, REPORTING_RULES
        ),
        payments.PAID_POLICY_RISK_SQL,
        "policy_risk",
    ),
    "transactions": StreamingCase(
        ("claims", "complaints", "payments"),
        ("customers", "policies"),
        lambda *tables, folder: transactions.TransactionTracker(
            Book(*tables[3:], *tables[:3]), folder
        ),
        transactions.DISTINCT_TRANSACTIONS_SQL,
        "count_changes",
    ),
}


@pytest.mark.parametrize("name", STREAMING_CASES)
def test_incremental_runs_match_batch_sql_after_failure(
    spark, folder, monkeypatch, name
):
    monkeypatch.setattr(commits, "COMPACT_AFTER", 2)
    case = STREAMING_CASES[name]
    tables = generate_edge_case_tables(seed=2)
    input_dir = f"{folder}/data"
    output_dir = f"{folder}/output"
    write_tables(input_dir, **{table: tables[table] for table in case.at_rest})
    for table in case.streams:
        random.Random(table).shuffle(tables[table])

    def write_chunks(*chunk_indices):
        for table in case.streams:
            rows = tables[table]
            for index in chunk_indices:
                start = len(rows) * index // 3
                end = len(rows) * (index + 1) // 3
                write_tables(input_dir, **{table: rows[start:end]})

    def run_job():
        streams = [
            stream_table(spark, input_dir, table, files_per_batch=1)
            for table in case.streams
        ]
        return case.build(
            *streams, *read_tables(spark, input_dir, *case.at_rest), folder=output_dir
        ).drain()

    write_chunks(0)
    run_job()
    write_chunks(1)
    with stopped_at_commit(
        f"{output_dir}/{case.stopped_table}", "batch-", after_commit=True
    ):
        run_job()
    write_chunks(2)
    assert_matches_sql(run_job(), case.sql, input_dir)


def write_text_atomically(folder, name, text, modified_at):
    """Atomically write a file to a watched folder with the given modification time."""
    temp_file = folder.parent / "draft"
    temp_file.write_text(text)
    os.utime(temp_file, (modified_at.timestamp(), modified_at.timestamp()))
    temp_file.rename(folder / name)


def test_batch_word_counts_shows_top_ten_once_per_interval(spark, tmp_path):
    input_dir, output_lines = tmp_path / "in", []
    input_dir.mkdir()

    def create_job():
        lines = read_folder_stream(spark, str(input_dir))
        return words.BatchWordCounts(
            lines, str(tmp_path / "out"), show=output_lines.append
        )

    (query,) = create_job().start(trigger_seconds=1)
    try:
        for second, text in enumerate(["z a b c d e f", "z g h i j k", "next"]):
            write_text_atomically(
                input_dir, str(second), text, NOON + timedelta(seconds=second)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    first_line = "2024-07-01 12:00:00  " + ", ".join(
        ['"z" 2', *(f'"{word}" 1' for word in "abcdefghi")]
    )
    assert output_lines == [first_line]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)

    write_text_atomically(input_dir, "old", "forgotten", NOON - timedelta(days=400))
    assert create_job().drain().count() == 14
    assert output_lines == [first_line, '2024-07-01 12:00:02  "next" 1']


def test_stream_matches_batch_query_after_merge_and_backdated_file(spark, folder):
    def run_job():
        static_dfs = read_tables(spark, folder, "customers", "policies")
        stream = stream_table(spark, folder, "payments")
        output_dir = f"{folder}/output"
        return payments.PolicyRiskTracker(
            stream, *static_dfs, output_dir, REPORTING_RULES
        ).drain()

    write_tables(
        folder, customers=[], policies=[], payments=[("PAY-1", "P1", "", "received")]
    )
    run_job()
    lines = create_numbered_lines_dfs(
        spark, payments=["PAY-1,P1,,,", "PAY-2,P1,,notreceived,"]
    )
    run_payment_merge(*read_tables(spark, folder, "payments"), lines, folder, "monday")
    write_tables(folder, payments=[("PAY-3", "P1", "", "received")])
    os.utime(f"{folder}/payments.parquet/part-0001.parquet", (0, NOON.timestamp()))

    expected = [("P1", 3, 1, "unfair")]
    assert (
        collect_rows(run_job().drop("risk"))
        == collect_rows(payment_fairness(spark, folder))
        == expected
    )


def test_lookup_prunes_buckets_for_small_micro_batch(spark, folder, monkeypatch):
    df = spark.range(5000).select(concat(lit("it's é"), "id").alias("policyid"), "id")
    lookup.BucketedLookup(spark, folder, df.schema, "policyid").table.replace(df)
    with settings(spark, {"spark.sql.shuffle.partitions": "77"}):
        reopened = lookup.BucketedLookup(spark, folder, df.schema, "policyid")
    assert len(reopened.table.read().inputFiles()) == lookup.MIN_BUCKETS

    pruned_df = reopened.around(df.filter("id = 7"))
    assert len(pruned_df.inputFiles()) == 1 and collect_rows(pruned_df, "id") == [(7,)]
    assert "In(policyid" in get_physical_plan(reopened.around(df.filter("id < 3")))
    assert reopened.around(df.filter("false")).isEmpty()

    monkeypatch.setattr(lookup, "MAX_PUSHED_KEYS", 2)
    pruned_df = reopened.around(df.filter("id < 3"))
    assert len(pruned_df.inputFiles()) <= 3 and pruned_df.filter("id < 3").count() == 3


@pytest.mark.parametrize(
    "name", ["claim triage", "complaints after claims", "transactions"]
)
def test_single_late_claim_scans_small_fraction_of_lookup_files(
    spark, folder, monkeypatch, name
):
    case = STREAMING_CASES[name]
    tables = generate_edge_case_tables(seed=2)
    scan_fractions = []
    original_around = lookup.BucketedLookup.around

    def record_scan_fraction(self, keys_df):
        pruned_df = original_around(self, keys_df)
        scan_fractions.append(
            len(pruned_df.inputFiles()) / len(self.table.read().inputFiles())
        )
        return pruned_df

    def run_job():
        streams = [stream_table(spark, folder, table) for table in case.streams]
        static_dfs = read_tables(spark, folder, *case.at_rest)
        return case.build(*streams, *static_dfs, folder=f"{folder}/output").drain()

    write_tables(
        folder, **{table: tables[table] for table in case.streams + case.at_rest}
    )
    run_job()
    monkeypatch.setattr(lookup.BucketedLookup, "around", record_scan_fraction)
    write_tables(folder, claims=[("late", "PLY-1", "", date(2022, 1, 20))])
    assert_matches_sql(run_job(), case.sql, folder)
    assert 0 < max(scan_fractions) < 0.15


def make_timestamped_line(text, offset_seconds, delay_seconds):
    received_at = NOON + timedelta(seconds=offset_seconds)
    return (
        1,
        (
            None
            if delay_seconds is None
            else received_at - timedelta(seconds=delay_seconds)
        ),
        received_at,
        text,
    )


def run_event_time_job(spark, folder, *lines):
    write_tables(f"{folder}/data", stream_lines=lines)
    stream = stream_table(spark, f"{folder}/data", "stream_lines")
    job = windows.EventTimeWordCounts(stream, f"{folder}/output", disorder_seconds=0)
    job.drain()
    return job


def test_future_timestamps_do_not_cause_valid_lines_to_be_dropped(spark, folder):
    run_event_time_job(
        spark,
        folder,
        make_timestamped_line("ahead", 0, -30),
        make_timestamped_line("wild", 0, -9000),
    )
    run_event_time_job(
        spark,
        folder,
        make_timestamped_line("behind", 0, 30),
        make_timestamped_line("blank", 0, None),
    )
    job = run_event_time_job(
        spark,
        folder,
        make_timestamped_line("last", 600, 0),
        make_timestamped_line("slow", 600, 31),
    )
    assert collect_rows(job.closed.read(), "word") == [("ahead",), ("behind",)]
    assert collect_rows(job.result(), "word") == [("ahead",), ("behind",), ("last",)]
    assert collect_rows(job.set_aside.read(), "line", "reason") == [
        ("blank", "untimed"),
        ("slow", "late"),
        ("wild", "early"),
    ]


def test_late_corrections_to_closed_windows_persist_across_restarts(spark, folder):
    ordered_lines = (
        make_timestamped_line("a", 0, 0),
        make_timestamped_line("b", 200, 0),
        make_timestamped_line("later", 600, 0),
    )
    run_event_time_job(spark, folder, *ordered_lines)
    run_event_time_job(
        spark,
        folder,
        make_timestamped_line("a", 0, 0),
        make_timestamped_line("overtaken", 100, 0),
    )
    job = run_event_time_job(spark, folder)
    corrected_counts = [("a", 2), ("b", 1), ("overtaken", 1)]
    assert collect_rows(job.closed.read(), "word", "word_count") == corrected_counts
    assert_matches_sql(
        job.result(), windows.EVENT_TIME_WORD_COUNTS_SQL, f"{folder}/data"
    )


def test_late_events_match_up_to_30_days_apart(spark, folder):
    def run_and_verify(claim_days=(), complaint_days=()):
        write_tables(
            folder,
            claims=[
                (f"CLM-{day}", "P1", "", NOON.date() + timedelta(day))
                for day in claim_days
            ],
            complaints=[
                (f"COM-{day}", "P1", "", "", "", NOON.date() + timedelta(day))
                for day in complaint_days
            ],
        )
        streams = [
            stream_table(spark, folder, table) for table in ("claims", "complaints")
        ]
        matches_df = claims.ComplaintMatcher(*streams, f"{folder}/output").drain()
        assert_matches_sql(matches_df, claims.COMPLAINTS_AFTER_CLAIMS_SQL, folder)

    run_and_verify(claim_days=[0, 200], complaint_days=[31, 61, 230])
    run_and_verify(complaint_days=[30])
    run_and_verify()
    run_and_verify(claim_days=[31])


def test_invalid_payment_lines_are_quarantined(spark, folder):
    # These lines are intentionally malformed for this test.
    reject_reasons = {
        ",P1,,,": "no_id",
        "PAY-2,P1": "short",
        "PAY-3,P1,,,2021-02-30": "bad_date",
    }
    lines = [payments.PAYMENTS_HEADER, "", "PAY-1,P1,,,", *reject_reasons]
    write_tables(
        folder,
        csv_lines=[
            (line_no, "payments.csv", line) for line_no, line in enumerate(lines)
        ],
    )
    job = payments.PaymentIngest(
        stream_table(spark, folder, "csv_lines"), f"{folder}/output"
    )
    assert collect_rows(job.drain()) == [("PAY-1", "P1", None, None, None)]
    assert (
        dict(collect_rows(job.quarantine.read(), "line", "reject_reason"))
        == reject_reasons
    )
