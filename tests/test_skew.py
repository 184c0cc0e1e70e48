"""Skew handling splits a hot key with a third of all rows across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    greatest,
    lag,
    lead,
    lit,
    md5,
    row_number,
    spark_partition_id,
    when,
)

from riskledger.operators.sequences import KeyedSequence, preaggregate_hot_keys
from riskledger.operators.skew import replicate_rows, skew_join, union_by_name
from tests.support import get_physical_plan, collect_rows, settings

NUM_ROWS = 60_000

# Cluster-scale size thresholds, scaled down to match the test data.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def events(spark):
    row_id = col("id")
    return spark.range(NUM_ROWS, numPartitions=16).select(
        when(row_id % 3 == 0, "hot")
        .otherwise((row_id % 997).cast("string"))
        .alias("key"),
        date_from_unix_date(greatest(row_id % 10, lit(7)).cast("int")).alias("day"),
        md5(row_id.cast("string")).alias("event"),
        when(row_id % 5 > 0, row_id).alias("note"),
    )


def get_max_partition_size(df):
    sizes_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), F.max(F.hash("*"))
    )
    return max(partition.size for partition in sizes_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_unlike_plain_join(spark, events, how):
    totals_df = events.groupBy("key").count().filter(col("count") > 0)
    with settings(spark, LOW_THRESHOLD_CONF):
        assert (
            get_max_partition_size(events.join(totals_df, "key", how)) >= NUM_ROWS / 3
        )
        assert (
            get_max_partition_size(skew_join(events, totals_df, "key", how))
            < NUM_ROWS / 10
        )


def test_skew_join_splits_partitions_when_join_key_is_reused(spark, events):
    totals_df = events.groupBy("key").count()
    joined_df = skew_join(
        skew_join(events, totals_df, "key"), totals_df.toDF("key", "again"), "key"
    )
    with settings(spark, LOW_THRESHOLD_CONF):
        aggregated_df = joined_df.groupBy("key").agg(
            F.max("event"), F.sum("count"), F.sum("again")
        )
        aggregated_df.collect()
    assert get_physical_plan(aggregated_df).count("skew=true") == 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    left = spark.createDataFrame(
        [("a", 1), ("a", 1), ("", 2), (None, 3), ("b", 4)], ["key", "x"]
    )
    right = spark.createDataFrame(
        [("a", 5), ("a", 6), ("", 7), (None, 8)], ["key", "y"]
    )
    assert collect_rows(skew_join(left, right, "key", how)) == collect_rows(
        left.join(right, "key", how)
    )


def test_replicate_rows_distributes_copies_across_partitions(spark):
    counts = [("few", 1), ("hot", 500_000), ("just over", 1025), ("one block", 1024)]
    replicated_df = replicate_rows(
        spark.createDataFrame(counts, ["key", "times"]), "times"
    )
    assert collect_rows(replicated_df.groupBy("key").count()) == counts
    with settings(spark, LOW_THRESHOLD_CONF):
        assert get_max_partition_size(replicated_df) < 50_000


def test_hot_key_is_split_within_a_single_day(events):
    segmented_df = KeyedSequence(events, "key", ["day", "event"]).with_stretch(events)
    sizes_df = segmented_df.groupBy("key", "_stretch").count()
    assert sizes_df.agg(F.max("count")).first()[0] < NUM_ROWS / 10


@pytest.mark.parametrize(
    "sampled", ["true", "false", "key = 'hot' AND event < '1'", "key = '5'"]
)
def test_scan_matches_window_functions_for_any_split_points(events, sampled):
    scanned_df = KeyedSequence(events.filter(sampled), "key", ["day", "event"]).scan(
        events,
        totals={"number": lit(1), "noted": col("note").isNotNull().cast("int")},
        previous={"before": "note"},
        following={"after": "note"},
    )
    window = Window.partitionBy("key").orderBy("day", "event")
    expected_df = events.select(
        "*",
        row_number().over(window),
        count("note").over(window),
        lag("note").over(window),
        lead("note").over(window),
    )
    assert collect_rows(scanned_df) == collect_rows(expected_df)


def test_scan_merges_duplicates_of_a_heavily_repeated_row(events):
    positions_df = events.select("key", "day", "event")
    duplicates_df = positions_df.withColumns({"key": lit("7"), "event": lit("again")})
    parts = enumerate([positions_df, positions_df.filter("event < '8'"), duplicates_df])
    input_df = union_by_name(
        part_df.withColumn("part", lit(index)) for index, part_df in parts
    )
    sequence = KeyedSequence(input_df, "key", ["day", "event"])
    assert sequence.with_stretch(duplicates_df).agg(F.min("_stretch")).first()[0] > 0

    scanned_df = sequence.scan(input_df, totals={"number": lit(1)}, merge_copies=True)
    merged_df = input_df.groupBy(*positions_df.columns).agg(F.max("part"))
    window = Window.partitionBy("key").orderBy("day", "event")
    assert collect_rows(scanned_df) == collect_rows(
        merged_df.withColumn("number", row_number().over(window))
    )


def test_preaggregating_hot_keys_preserves_totals(events):
    input_df = events.select("key", "day", "note")
    aggregated_df = preaggregate_hot_keys(input_df, "key", ["note"], input_df)
    assert aggregated_df.filter("key = 'hot'").count() == 3
    assert aggregated_df.count() > NUM_ROWS / 2
    totals = [
        collect_rows(df.groupBy("key", "day").sum("note"))
        for df in (input_df, aggregated_df)
    ]
    assert totals[0] == totals[1]
