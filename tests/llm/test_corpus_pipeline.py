from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from riskledger.llm.corpus import read_corpus_table
from riskledger.llm.tokenizing import ID_TYPE
from riskledger.sources.scratch import materialize
from tests.llm.support import apply_random_edits, generate_text, generate_sentences

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "key": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_corpus(folder, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), f"{folder}/{name}.parquet"
        )


def test_pipeline_applies_each_stage_and_packs_clean_documents(
    spark, folder, plain_ids
):
    benchmark_item = generate_sentences("item", 4)
    clean = {n: generate_sentences(n, 20) for n in range(30)}
    clean |= {
        None: generate_sentences("nameless", 20),
        30: generate_sentences(30, 3000),
    }
    spam = {
        100 + n: generate_text(n, 150).upper().replace(" ", "!! ") for n in range(8)
    }  # Synthetic spam
    dirty = {
        200: clean[0],
        201: apply_random_edits(clean[1], 0, 1),
        202: f"{generate_sentences(202, 10)} {benchmark_item}",
        203: f"{generate_sentences(203, 20)} password=made-up-for-this-test",
        204: None,
        205: "",
    }
    write_corpus(
        folder,
        documents=[*(clean | spam | dirty).items(), (2, clean[2])],
        labels=[*((n, 1) for n in range(10, 31)), (100, 0), (101, 0)],
        benchmark=[(0, benchmark_item)],
    )

    docs, dropped_ids = read_corpus_table(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder), name)
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            {row.doc_id for row in docs.collect()}
            - {row.doc_id for row in output_df.collect()}
        )
        docs = output_df
    assert dropped_ids == [{*spam, 204, 205}, {200, 201}, {202}, set()]
    assert all(row.n_chars == len(row.text) for row in docs.collect())

    token_ids = defaultdict(list)
    for chunk in corpus_pipeline.pack(spark, docs, folder).orderBy("start").collect():
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, ID_TYPE).tolist()
    expected = clean | {203: f"{generate_sentences(203, 20)} [SECRET]"}
    assert token_ids == {
        doc_id: [*plain_ids(text), 1] for doc_id, text in expected.items()
    }


def test_empty_input_produces_empty_output(spark, folder):
    write_corpus(folder)
    assert corpus_pipeline.run(spark, folder).collect() == []
