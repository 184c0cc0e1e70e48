"""Tests for the jobs that read raw text files."""

from pathlib import Path

import pytest

from riskledger.jobs.claim_risk import run_claim_risk
from riskledger.jobs.exchange import export_transactions, import_transactions
from riskledger.jobs.transactions import run_transactions
from riskledger.jobs.word_statistics import read_word_counts, run_word_statistics
from riskledger.operators.packing import RECORD_FIELDS
from riskledger.sources.quarantine import Quarantine
from riskledger.sources.records import RECORD_FORMATS
from tests.support import header, sort_rows, collect_rows, write_export
from tests.worked_example import (
    CUSTOMER_POLICIES,
    RAW_LINES,
    RECORDS,
    RULES,
    TRANSACTIONS,
)


def write_export_with_extra_lines(folder, **extra_lines):
    lines_by_table = {
        table: lines + extra_lines.get(table, []) for table, lines in RAW_LINES.items()
    }
    return write_export(folder, **lines_by_table)


def read_quarantined_rows(spark, folder, job):
    return collect_rows(
        Quarantine(spark, folder, job).read(), "file_name", "line", "reject_reason"
    )


@pytest.mark.parametrize("record_format", RECORD_FORMATS)
def test_transactions_and_claim_risk_jobs_match_worked_example(
    spark, folder, record_format
):
    write_export_with_extra_lines(
        folder, **{table: [header(table), "", "id,"] for table in RAW_LINES}
    )
    records_df = run_transactions(spark, folder, record_format=record_format)
    assert collect_rows(records_df) == sort_rows(RECORDS)
    scored_df = run_claim_risk(spark, folder, RULES, record_format)
    assert collect_rows(scored_df) == sort_rows(CUSTOMER_POLICIES)
    for part_file in Path(folder, "customer_policies").glob("part-*"):
        assert part_file.read_text().startswith(",".join(scored_df.columns))
    for job in (run_transactions, run_claim_risk):
        with pytest.raises(FileExistsError):
            job(spark, folder)


def test_malformed_lines_are_quarantined_with_reject_reason(spark, folder):
    # These lines are intentionally malformed.
    policy_lines = [
        "P11",
        "P12,C1,1",
        "P13,C1,1,n/a,5,2018-01-01",
        "P;14,C1,1, +400 ,5,2018",
    ]
    write_export_with_extra_lines(
        folder,
        policies=policy_lines,
        payments=["PAY,P4,TXN"],
        complaints=["COM,P4,TXN,late"],
    )
    records = collect_rows(run_transactions(spark, folder, payment_threshold=3))
    assert {
        ("P12;C1;1;None;None",),
        ("P4;C2;1;None;None",),
        ("P5;C3;1;None;None",),
    } < set(records)
    assert read_quarantined_rows(spark, folder, "transactions") == [
        ("complaints.csv", "COM,P4,TXN,late", "short"),
        ("payments.csv", "PAY,P4,TXN", "short"),
        ("policies.csv", "P11", "short"),
    ]

    scored_rows = collect_rows(run_claim_risk(spark, folder, RULES))
    assert len(scored_rows) == len(CUSTOMER_POLICIES) + 1
    assert ("P;14", None, None, None, None, 1) in scored_rows
    assert read_quarantined_rows(spark, folder, "customer_policies") == [
        ("policies.csv", policy_lines[0], "short"),
        ("policies.csv", policy_lines[1], "short"),
        ("policies.csv", policy_lines[2], "bad_number"),
        ("transactions", "P;14;C1;1;None;None", "field_count"),
    ]


def test_export_writes_records_as_sequence_file_keys_with_value_one(spark, folder):
    rows = [*TRANSACTIONS, ("a;b", "C1", 1, None, None)]
    export_transactions(spark.createDataFrame(rows, list(RECORD_FIELDS)), folder)
    entries = spark.sparkContext.sequenceFile(f"{folder}/transactions/part-*").collect()
    assert sorted(entries) == sorted((record, 1) for (record,) in RECORDS)
    assert read_quarantined_rows(spark, folder, "export") == [
        ("transactions", "a;b;C1;1;None;None", "separator_in_id")
    ]


def test_import_reads_and_validates_external_sequence_files(spark, folder):
    # The last two records are intentionally malformed.
    records = ["None; None;2;None;None", "P;C;many;None;None", "P;C"]
    entries_rdd = spark.sparkContext.parallelize([(record, 1) for record in records], 5)
    entries_rdd.saveAsSequenceFile(f"{folder}/transactions")
    imported_df = import_transactions(spark, folder)
    assert collect_rows(imported_df) == [(records[0], "None", " None", 2, None, None)]
    assert [row[2] for row in read_quarantined_rows(spark, folder, "import")] == [
        "field_count",
        "bad_number",
    ]


def test_word_statistics_preserve_all_tokens(spark, tmp_path):
    corpus_path = tmp_path / "play.txt"
    output_dir = str(tmp_path / "counts")
    corpus_path.write_text(
        'to be or  not to be\n\na\tb "\\ \ufeffx 7\n', encoding="utf-8"
    )
    expected = {
        "": 2,
        "be": 2,
        "not": 1,
        "or": 1,
        "to": 2,
        "a\tb": 1,
        '"\\': 1,
        "\ufeffx": 1,
        "7": 1,
    }
    assert run_word_statistics(spark, str(corpus_path), output_dir) == len(expected)
    assert dict(collect_rows(read_word_counts(spark, output_dir))) == expected
    with pytest.raises(FileExistsError):
        run_word_statistics(spark, str(corpus_path), output_dir)


def test_empty_corpus_has_no_words(spark, tmp_path):
    (tmp_path / "play.txt").touch()
    assert (
        run_word_statistics(spark, str(tmp_path / "play.txt"), str(tmp_path / "counts"))
        == 0
    )
