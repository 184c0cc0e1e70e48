from riskledger.llm.corpus import bounded_sample, select_keyed_texts, exclude_documents
from riskledger.sources.scratch import materialize
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_rows, settings


def test_removes_rejected_and_duplicate_rows_with_one_text_shuffle(spark):
    expected = [(None, None), (1, "a"), (2, "c")]
    rejected = [(None, "b"), (1, "b")]
    docs = with_clashing_columns(documents(spark, expected * 2 + rejected))
    rejected_keys = materialize(
        select_keyed_texts(documents(spark, rejected)), "rejected"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = exclude_documents(docs, rejected_keys, distinct=True)
        assert get_physical_plan(result).count("Exchange") == 2
    rows = result.orderBy("doc_id").collect()
    assert result.columns == docs.columns and preserves_clashing_columns(rows)
    assert [(row.doc_id, row.text) for row in rows] == expected


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(spark.range(0, 9000, 1, partitions), "id", 50, 0)
        for partitions in (1, 5)
    )
    assert len(collect_rows(sample_a)) == 50 and collect_rows(sample_a) == collect_rows(
        sample_b
    )
