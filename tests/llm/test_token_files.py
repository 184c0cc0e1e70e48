import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskledger.llm.token_files import (
    TokenPart,
    read_token_files,
    stored_token_checksums,
    write_token_files,
)
from riskledger.llm.tokenizing import ID_TYPE
from tests.llm.support import (
    documents,
    generate_text,
    read_stored_texts,
    with_clashing_columns,
)


def read_manifest(corpus_dir):
    return pq.read_table(f"{corpus_dir}/manifest").sort_by("part").to_pylist()


@pytest.mark.parametrize(("end_id", "width"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, folder, plain_ids, end_id, width
):
    rows = [
        (None, "nameless"),
        (-5, "😀 é"),
        (0, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
    ]
    rows += [
        (3, generate_text(3, 50_000)),
        *((n * 2**40, generate_text(n, n)) for n in range(4, 30)),
    ]
    corpus_dir = f"{folder}/a corpus"
    write_token_files(
        with_clashing_columns(documents(spark, reversed(rows))), corpus_dir, end_id
    )
    expected = [(doc_id, [*plain_ids(text), end_id]) for doc_id, text in rows]

    actual = read_token_files(spark, corpus_dir).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in actual
    ] == expected
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]

    parts = read_manifest(corpus_dir)
    tokens = np.concatenate(
        [np.memmap(f"{corpus_dir}/{part['name']}.bin", width) for part in parts]
    )
    assert len(parts) > 1 and tokens.tolist() == [
        token for _, ids in expected for token in ids
    ]
    last_part = TokenPart(corpus_dir, parts[-1]["name"], parts[-1]["token_bytes"])
    assert last_part[0].tolist() == expected[parts[-1]["document_base"]][1]


def test_documents_with_null_ids_are_distributed_evenly_across_parts(spark, folder):
    docs_df = documents(spark, ((None, generate_text(n, 5)) for n in range(400)))
    write_token_files(docs_df, f"{folder}/corpus", end_id=2)
    assert [part["documents"] for part in read_manifest(f"{folder}/corpus")] == [50] * 8


def test_ignores_orphaned_files_and_rejects_truncated_files(spark, folder):
    corpus_dir = f"{folder}/corpus"
    write_token_files(documents(spark, [(1, "some text")]), corpus_dir, end_id=2)
    Path(corpus_dir, "tokens-000000-lost.bin").write_bytes(b"\1\2")
    assert read_token_files(spark, corpus_dir).count() == 1

    (part,) = read_manifest(corpus_dir)
    Path(corpus_dir, f"{part['name']}.bin").write_bytes(
        b"\1\2"
    )  # Simulate a truncated file
    with pytest.raises(ValueError, match="do not agree"):
        TokenPart(corpus_dir, part["name"], part["token_bytes"])


def test_empty_corpus_is_readable_and_cannot_be_overwritten(spark, folder):
    write_token_files(documents(spark, []), f"{folder}/corpus", end_id=2)
    assert read_token_files(spark, f"{folder}/corpus").collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), f"{folder}/corpus", end_id=2)


def test_stored_documents_round_trip(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(read_stored_texts(sample_dir).items()):
        ids = np.array([*plain_ids(text), 2], ID_TYPE)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, stored_token_checksums(spark, sample_dir).collect()))
        == expected
    )
