"""Compute word counts for a corpus of text files."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count, substring_index

from riskledger.operators.words import count_words
from riskledger.sources import filesystem
from riskledger.sources.exports import read_lines


def run_word_statistics(spark: SparkSession, corpus_path: str, output_path: str) -> int:
    """Write one ``<count> <word>`` line per word and return the number of distinct words.

    A space is the only character that cannot occur in a word, so using it as the delimiter avoids
    quoting and lets even the empty string round-trip.

    Raises:
        FileExistsError: The output folder already exists.
    """
    filesystem.require_absent(spark, output_path)
    observation = Observation()
    counts = count_words(read_lines(spark, corpus_path)).observe(
        observation, count("*").alias("words")
    )
    counts.select(concat_ws(" ", "word_count", "word")).write.text(output_path)
    return observation.get["words"]


def read_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``run_word_statistics`` as ``word`` and ``word_count`` columns."""
    return read_lines(spark, folder).select(
        substring_index("line", " ", -1).alias("word"),
        substring_index("line", " ", 1).cast("long").alias("word_count"),
    )
