"""End-to-end tests for the CLI commands, chained into typical workflows."""

import pytest

from riskledger.cli import build_parser, main
from riskledger.cli.streams import TABLE_STREAMS
from riskledger.sources.commits import CommitTable
from riskledger.sources.outputs import read_csv
from riskledger.sources.tables import read_table
from tests.support import sort_rows, collect_rows, write_export, write_tables
from tests.worked_example import TABLES, TRANSACTIONS


def run(command):
    main(command.split())


def test_raw_files_and_loaded_tables_produce_same_customer_policies(spark, tmp_path):
    export_dir = f"{tmp_path}/export"
    data_dir = f"{tmp_path}/data"
    (tmp_path / "names.txt").write_text("Ada\n Bo \nCy\nDee\n")
    run(
        f"generate {export_dir} --customers 200 --as-of-year 2022 --names {tmp_path}/names.txt"
    )
    run(f"transactions {export_dir}")
    run(f"claim-risk {export_dir} --as-of-year 2022 --output {tmp_path}/scored")
    run(f"load {export_dir} {data_dir} --delivery first --strict")
    run(
        f"customer-policies {data_dir} {tmp_path}/work --as-of-year 2022 --table from_the_shell"
    )
    run(
        f"report customer_policies {data_dir} --as-of-year 2022 --output {tmp_path}/report"
    )

    published_df = spark.table("from_the_shell")
    assert published_df.count() == 200
    assert collect_rows(published_df.select("risk").distinct()) == [(-1,), (1,)]
    exported_df = read_csv(spark, f"{tmp_path}/scored", published_df.schema)
    assert collect_rows(exported_df) == collect_rows(published_df)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/report")) == collect_rows(
        published_df
    )
    first_customer_df = read_table(spark, data_dir, "customers").filter(
        "customerid = '1'"
    )
    assert collect_rows(first_customer_df, "fullname") == [("Bo Bo Bo",)]


def test_upserts_and_incremental_refresh_update_stored_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    export_dir = write_export(
        tmp_path / "export", policies=["P7,C1,,,,"], payments=["PAY-9,P4,,no,"]
    )
    run(f"upsert-policies {export_dir} {data_dir} --delivery monday")
    run(f"merge-payments {export_dir} {data_dir} --delivery monday")
    run(f"refresh {data_dir} {tmp_path}/store")
    increment_dir = write_tables(
        tmp_path / "new", claims=[], complaints=[("COM-9", "P7")], payments=[]
    )
    run(
        f"refresh {increment_dir} {tmp_path}/store --increment tuesday --output {tmp_path}/out"
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out").filter("policyid IN ('P4', 'P7')")
    ) == [
        ("P4", "C2", 1, None, "unfair", False),
        ("P7", "C1", 1, 1, None, True),
    ]


def test_transactions_export_import_round_trip(spark, tmp_path):
    run(
        f"export-transactions {write_tables(tmp_path / 'data', **TABLES)} {tmp_path}/exchange"
    )
    run(f"import-transactions {tmp_path}/exchange {tmp_path}/back")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/back").drop("record")
    ) == sort_rows(TRANSACTIONS)


def test_raw_file_can_be_audited_and_streamed(spark, tmp_path):
    export_dir = write_export(
        tmp_path / "export", payments=["PAY-1,P1,,,", "PAY-1,P1,,,", "PAY-2"]
    )
    run(f"number-lines {tmp_path}/data csv_lines {export_dir}/payments.csv")
    run(f"report csv_line_audit {tmp_path}/data --output {tmp_path}/audit")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/audit").drop("file_name")) == [
        ("complete", 2, 2),
        ("header", 1, 1),
        ("short", 1, 4),
    ]
    run(f"stream-payments {export_dir} {tmp_path}/loaded --drain")
    assert collect_rows(
        read_table(spark, f"{tmp_path}/loaded", "payments"), "paymentid"
    ) == [("PAY-1",)]


def test_batch_and_streaming_word_counts(spark, tmp_path, capsys):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "play.txt").write_text("to be or not to be\n")
    run(f"word-statistics {tmp_path}/text {tmp_path}/counts")
    run(f"stream-words {tmp_path}/stream --folder {tmp_path}/text --drain")
    stdout = capsys.readouterr().out
    assert "Distinct words: 4" in stdout and '"be" 2, "to" 2, "not" 1, "or" 1' in stdout
    counts_table = CommitTable(
        spark, f"{tmp_path}/stream/batch_word_counts", "word STRING"
    )
    assert counts_table.read().count() == 4


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("job", TABLE_STREAMS)
def test_streaming_job_commits_batch_in_drain_mode(awkward_dir, tmp_path, job):
    run(f"stream {job} {awkward_dir} {tmp_path} --drain")
    assert list(tmp_path.glob("checkpoints/*/commits/0"))


def test_rejects_unknown_report():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["report", "no_such_report", "anywhere"])
