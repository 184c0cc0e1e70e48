import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, log

from riskledger.llm.corpus import read_corpus_table
from riskledger.llm.importance import (
    ResamplingRules,
    drop_low_quality,
    gumbel_top_k,
    resample_by_quality,
)
from tests.llm.support import (
    documents,
    create_df,
    preserves_clashing_columns,
    generate_text,
    generate_sentences,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_rows


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_weights_match_reference_ngram_likelihood_ratio(spark):
    texts = ["the cat sat.", "the dog sat, sat", "BUY now!! now", "a cat"]

    def extract_features(text):
        words = re.findall(r"\w+|\S", text)
        words = [
            word if word != prev else "<ditto>"
            for prev, word in zip(["", *words], words)
        ]
        return [*words, *zip(words, words[1:])]

    raw_counts, target_counts = (
        Counter(f for text in corpus for f in extract_features(text))
        for corpus in (texts, texts[:2])
    )
    scale = target_counts.total() / raw_counts.total()
    rules = ResamplingRules(prior=0.5, passage_ngrams=10)
    docs = documents(spark, enumerate(texts))
    labels = create_labels_df(spark, [(0, 1), (1, 1), (2, 0)])
    for row in resample_by_quality(docs, labels, rules=rules).collect():
        ratios = [
            (target_counts[f] + 0.5) / (raw_counts[f] * scale + 0.5)
            for f in extract_features(texts[row.doc_id])
        ]
        assert row.log_weight == pytest.approx(
            10 * sum(map(math.log, ratios)) / len(ratios)
        )


def test_gumbel_top_k_samples_exactly_k_rows_in_proportion_to_weight(spark):
    weights = spark.range(40_000).select(
        col("id").alias("doc_id"),
        lit(0).alias("text_hash"),
        log(1 + 2 * (col("id") % 2)).alias("log_weight"),
    )

    def sample_doc_ids(df, seed):
        return {
            row.doc_id for row in gumbel_top_k(df, 1000, seed).filter("keep").collect()
        }

    sample = sample_doc_ids(weights, 0)
    assert len(sample) == 1000 and 700 < sum(doc_id % 2 for doc_id in sample) < 790
    assert sample == sample_doc_ids(weights.repartition(3), 0)
    assert len(sample & sample_doc_ids(weights, 1)) < 100


def test_resampling_agrees_with_held_out_labels(spark, large_dir):
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    predictions = resample_by_quality(docs, labels.filter(~is_held_out)).join(
        labels.filter(is_held_out), "doc_id"
    )
    keep_rates = dict(
        predictions.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.03


def test_quality_filter_keeps_exactly_the_sampled_documents_without_shuffle(
    spark, sample_dir
):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    filtered_df = drop_low_quality(docs, labels)
    assert "Exchange" not in get_physical_plan(filtered_df)
    sampled_df = resample_by_quality(docs, labels).filter("keep")
    assert collect_rows(filtered_df, "doc_id") == collect_rows(sampled_df, "doc_id")


def test_handles_edge_case_rows(spark):
    clean = [(n, generate_sentences(n, 10)) for n in range(40)]
    clean += [
        (None, generate_sentences(50, 10)),
        (41, generate_sentences(41, 5000)),
        clean[0],
    ]
    spam = [
        (100 + n, generate_text(n, 90).upper().replace(" ", "!! ")) for n in range(12)
    ]  # Synthetic spam
    docs = with_clashing_columns(
        documents(spark, [*clean, *spam, (60, None), (61, ""), (62, " \n")])
    )
    label_rows = [
        *((n, 1) for n in range(30)),
        (100, 0),
        (101, 0),
        (0, 1),
        (None, 1),
        (35, None),
        (41, 1),
    ]

    rows = drop_low_quality(docs, create_labels_df(spark, label_rows)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(clean)
    assert preserves_clashing_columns(rows)
    assert drop_low_quality(docs, create_labels_df(spark, [])).count() == len(
        clean
    ) + len(spam)
    assert (
        drop_low_quality(
            documents(spark, []), create_labels_df(spark, label_rows)
        ).collect()
        == []
    )
