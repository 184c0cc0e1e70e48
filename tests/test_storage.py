"""Tests for commit tables, the shared checkpoint folder, and file round trips."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from riskledger.sources import commits, filesystem
from riskledger.sources.commits import CommitTable, upsert_by, sum_by
from riskledger.sources.exports import append_export, read_header, read_numbered_lines
from riskledger.sources.outputs import read_csv, write_csv
from riskledger.sources.scratch import materialize, get_checkpoint_folder
from tests.support import sort_rows, collect_rows, settings

SCHEMA = "key STRING, amount BIGINT"


def amounts(spark, **values):
    return spark.createDataFrame(list(values.items()), SCHEMA).coalesce(1)


def test_append_is_idempotent_per_label(spark, folder):
    table = CommitTable(spark, folder, SCHEMA)
    assert collect_rows(table.read()) == []
    assert table.append(amounts(spark, a=1), "first")
    assert not table.append(amounts(spark, a=2), "first")
    assert table.append(amounts(spark, a=1), "second")
    assert collect_rows(table.read()) == [("a", 1), ("a", 1)]
    with pytest.raises(ValueError):
        table.append(amounts(spark, a=1), "../elsewhere")


def test_replace_is_atomic_and_preserves_reader_snapshots(spark, folder):
    table = CommitTable(spark, folder, SCHEMA)
    table.replace(amounts(spark, a=1))
    failing_df = amounts(spark, b=2).withColumn(
        "amount", raise_error("stopped").cast("long")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df, "next")
    snapshot_df = table.read()
    assert table.replace(amounts(spark, b=2), "next")
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )


@pytest.mark.parametrize("merge, merged", [(upsert_by("key"), 2), (sum_by("key"), 15)])
def test_compaction_preserves_merge_results(spark, folder, monkeypatch, merge, merged):
    monkeypatch.setattr(commits, "COMPACT_AFTER", 3)
    table = CommitTable(spark, folder, SCHEMA, merge)
    table.append(amounts(spark, a=1, b=7), "first")
    for amount in (9, 3, 2):
        table.compact()
        table.append(amounts(spark, a=amount))
    assert len(table.folders()) == 2
    assert not table.append(amounts(spark, a=1, b=7), "first")
    assert collect_rows(table.read()) == [("a", merged), ("b", 7)]


def test_compaction_defers_rewriting_older_data(spark, folder, monkeypatch):
    monkeypatch.setattr(commits, "COMPACT_AFTER", 2)
    monkeypatch.setattr(commits, "COMMITS_PER_SHELF", 3)
    table = CommitTable(spark, folder, SCHEMA)
    oldest_folders = []
    for amount in range(7):
        table.append(amounts(spark, a=amount), f"batch-{amount}")
        table.compact()
        oldest_folders.append(table.folders()[0])
    assert len(set(oldest_folders[3:])) == 1

    reopened = CommitTable(spark, folder, SCHEMA)
    assert len(reopened.folders()) == 3
    assert not reopened.append(amounts(spark, a=0), "batch-0")
    assert collect_rows(reopened.read()) == [("a", amount) for amount in range(7)]


def test_concurrent_write_conflict_fails_later_writer_and_allows_retry(
    spark, folder, monkeypatch
):
    original_publish = filesystem.publish

    def publish_after_concurrent_write(*args):
        monkeypatch.undo()
        CommitTable(spark, folder, SCHEMA).append(amounts(spark, b=2))
        original_publish(*args)

    monkeypatch.setattr(filesystem, "publish", publish_after_concurrent_write)
    table = CommitTable(spark, folder, SCHEMA)
    with pytest.raises(FileExistsError, match="another writer"):
        table.append(amounts(spark, a=1), "retried")
    assert collect_rows(table.read()) == [("b", 2)]
    assert table.append(amounts(spark, a=1), "retried")
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]


def test_materialize_writes_to_session_checkpoint_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_shared_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_round_trip_preserves_nulls_empty_strings_and_special_characters(
    spark, folder
):
    rows = list(
        enumerate([None, "", " a ", 'say "x"', "a,b", "back\\slash\\", "#", "None"])
    )
    write_csv(spark.createDataFrame(rows, "id INT, text STRING"), f"{folder}/out")
    assert collect_rows(read_csv(spark, f"{folder}/out", "id INT, text STRING")) == rows


def test_export_lines_are_written_verbatim(spark, folder):
    lines = ['1,"quoted", padded ', "#2,back\\slash", ","]
    lines_df = spark.createDataFrame(zip(lines), ["line"]).coalesce(1)
    append_export(lines_df, folder, "t", ["a", "b.c"])
    (part_file,) = Path(folder, "t.csv").glob("part-*")
    assert part_file.read_text().splitlines() == ["a,b.c", *lines]


def test_lines_are_numbered_in_order_across_part_files_and_splits(spark, tmp_path):
    export_dir = tmp_path / "with space" / "t.csv"
    export_dir.mkdir(parents=True)
    lines = [f"line {line_no}" for line_no in range(1, 901)]
    (export_dir / "part-0").write_text("")
    (export_dir / "part-1").write_text("\n".join(lines[:100]))
    (export_dir / "part-2").write_text("\r\n".join(lines[100:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_rows(read_numbered_lines(spark, [str(export_dir)]))
    assert actual == sort_rows(
        (line_no, "t.csv", line) for line_no, line in enumerate(lines, 1)
    )
    assert read_header(spark, str(export_dir)) == "line 1"


def test_materialize_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*")
        }

    existing_files = list_shuffle_files()
    materialize(spark.range(1000).repartition(3).distinct(), "shuffled")
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
