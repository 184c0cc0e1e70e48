import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit, when

from riskledger.llm.ordering import number_rows, range_partition_id
from riskledger.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    document_shards,
    write_shards,
)
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    read_stored_texts,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("size", [1, 2, 17, 1024, 1025])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size, numPartitions=1).withColumn(
        "to", permutation.apply(col("id"))
    )
    rows = permuted_df.withColumn("back", permutation.invert(col("to"))).collect()
    assert sorted(row.to for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_supports_a_trillion_rows(spark):
    permutation = FeistelPermutation(10**12 + 7)
    permuted_df = spark.range(10**12, 10**12 + 7).withColumn(
        "to", permutation.apply(col("id"))
    )
    rows = permuted_df.withColumn("back", permutation.invert(col("to"))).collect()
    assert all(0 <= row.to < permutation.size and row.back == row.id for row in rows)


def test_row_numbers_follow_sort_key_with_nulls_first(spark):
    keys = [None, -(2**62), 2**62, 5, 5, *range(100, 10_000, 7)]
    docs_df = documents(spark, ((key, str(i)) for i, key in enumerate(keys)))
    numbered_df, count = number_rows(docs_df, col("doc_id"), [col("text")], "number")
    rows = sorted(numbered_df.collect(), key=lambda row: row.number)
    assert [row.number for row in rows] == list(range(count))
    assert [row.doc_id for row in rows] == [None, *sorted(keys[1:])]


@pytest.mark.parametrize("hot", [None, 4000])
def test_skewed_key_is_split_across_range_partitions_in_order(spark, hot):
    row_id = col("id")
    df = spark.range(9000).withColumn(
        "key", when(row_id % 3 == 0, hot).otherwise(row_id)
    )
    partition_sizes = (
        df.groupBy(range_partition_id(df, col("key"), [row_id], 20)).count().collect()
    )
    assert (
        len(partition_sizes) == 20
        and max(size for _, size in partition_sizes) < 1.5 * 9000 / 20
    )

    numbered_df = number_rows(df, col("key"), [row_id], "number").rows.orderBy(
        "key", "id"
    )
    assert [row.number for row in numbered_df.collect()] == list(range(9000))


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    def get_assignments(num_partitions, seed):
        df = spark.range(2000).repartition(num_partitions).toDF("doc_id")
        return {
            row.doc_id: (row.slot, row.shard)
            for row in assign_shards(df, 8, seed).collect()
        }

    baseline = get_assignments(1, 0)
    reseeded = get_assignments(1, 1)
    assert baseline == get_assignments(5, 0)
    assert sum(baseline[doc_id] == reseeded[doc_id] for doc_id in baseline) < 10
    low_id_slots = [baseline[doc_id][0] for doc_id in range(200)]
    assert 100 < sum(low_id_slots) / 200 < 150


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (2, "x" * 500_000),
        (3, "b"),
        (3, "b"),
        (3, "c"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumns(
        {"shard": lit("old"), "a.map": create_map(lit(1), lit(2))}
    )
    assigned = assign_shards(docs_df, 3).collect()
    assert len(assigned) == len(rows) and preserves_clashing_columns(assigned)
    assert_shards_balanced_and_contiguous(assigned, 3)
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_written_shards_are_sorted_by_slot(spark, folder):
    write_shards(
        assign_shards(spark.range(50).toDF("doc_id"), 2),
        f"{folder}/out",
        rows_per_file=10,
    )
    table = pq.read_table(f"{folder}/out/shard=1/stretch=1")
    assert table["slot"].to_pylist() == list(range(10, 20))


def test_stored_documents_are_sharded_without_python_udfs(spark, sample_dir):
    shards_df = document_shards(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(shards_df)
    )
    rows = shards_df.collect()
    assert_shards_balanced_and_contiguous(rows, 8)
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in read_stored_texts(sample_dir).items()
    }
