"""Word statistics over tables or streams that have a text column called ``line``.

Counts are partially aggregated before the shuffle, so a very frequent word is shuffled only once
per task. Rankings likewise select each task's top N words before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    row_number,
    size,
    split,
)

from riskledger.functions.sketches import distinct_sketch
from riskledger.functions.text import split_words


def explode_words(
    lines: DataFrame, *keep_cols: Column | str, keep_empty: bool = True
) -> DataFrame:
    """Explode each line into one row per ``word``, retaining ``keep_cols``."""
    words = lines.select(*keep_cols, explode(split_words(col("line"))).alias("word"))
    return words if keep_empty else words.filter(col("word") != "")


def count_words(
    lines: DataFrame, *group_cols: str, keep_empty: bool = True
) -> DataFrame:
    """Return the ``word_count`` of each word, optionally grouped by ``group_cols``."""
    words = explode_words(lines, *group_cols, keep_empty=keep_empty)
    return words.groupBy(*group_cols, "word").agg(count("*").alias("word_count"))


def count_words_and_lines(lines: DataFrame) -> DataFrame:
    """Return each word's ``word_count`` and the number of lines containing it (``line_count``)."""
    # Concatenate each line's words with their deduplicated copy so one explode yields both counts.
    # The position identifies which array a row came from.
    is_occurrence = col("position") < col("occurrences")
    combined_words = concat("words", array_distinct("words"))
    return (
        lines.select(split_words(col("line")).alias("words"))
        .select(size("words").alias("occurrences"), combined_words.alias("listed"))
        .select("occurrences", posexplode("listed").alias("position", "word"))
        .groupBy("word")
        .agg(
            count_if(is_occurrence).alias("word_count"),
            count_if(~is_occurrence).alias("line_count"),
        )
    )


def split_documents(documents: DataFrame) -> DataFrame:
    """Split each document into one row per line; a null text produces no rows."""
    return documents.select(explode(split("text", "\n")).alias("line"))


def measure_vocabulary(lines: DataFrame) -> DataFrame:
    """Return one row with the total, distinct and single-occurrence word counts."""
    return count_words(lines).agg(
        coalesce(F.sum("word_count"), lit(0)).alias("total_words"),
        count("*").alias("distinct_words"),
        count_if(col("word_count") == 1).alias("single_words"),
    )


def top_words(counts: DataFrame, group_col: str, top_n: int = 10) -> DataFrame:
    """Return each group's most frequent words with ``word_rank``, breaking ties by code point."""
    rank_window = Window.partitionBy(group_col).orderBy(desc("word_count"), "word")
    ranked = counts.withColumn("word_rank", row_number().over(rank_window))
    return ranked.filter(col("word_rank") <= top_n).select(
        group_col, "word_rank", "word", "word_count"
    )


def rank_file_words(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent non-empty words per ``file_name`` with their relative frequency."""
    counts = count_words(lines, "file_name", keep_empty=False)
    totals = counts.groupBy("file_name").agg(F.sum("word_count").alias("total"))
    return (
        top_words(counts, "file_name", top_n)
        .join(totals, "file_name")
        .withColumn("word_share", col("word_count") / col("total"))
        .drop("total")
    )


def find_frequent_words(lines: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return exact counts of non-empty words with relative frequency at least ``1 / one_in_n``."""
    counts = count_words(lines, keep_empty=False)
    total = counts.agg(F.sum("word_count")).scalar()
    return counts.withColumn("total_words", total).filter(
        col("word_count") * one_in_n >= col("total_words")
    )


def estimate_vocabularies(lines: DataFrame) -> DataFrame:
    """Estimate distinct word counts per file and, by merging the HLL sketches, for the corpus."""
    file_sketches = (
        explode_words(lines, "file_name")
        .groupBy("file_name")
        .agg(
            count("*").alias("total_words"),
            distinct_sketch(col("word")).alias("sketch"),
        )
    )
    corpus_sketch = file_sketches.agg(
        lit("corpus").alias("scope"),
        lit("").alias("file_name"),
        coalesce(F.sum("total_words"), lit(0)).alias("total_words"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return corpus_sketch.unionByName(
        file_sketches.withColumn("scope", lit("file"))
    ).select(
        "scope",
        "file_name",
        "total_words",
        hll_sketch_estimate("sketch").alias("distinct_words"),
    )
