"""Word frequency and vocabulary statistics for the text tables."""

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators import words
from riskledger.sources.tables import read_table

TEXT_WORDS_SQL = (
    "SELECT file_name, unnest(string_split(line, ' ')) AS word FROM text_lines"
)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word in the text lines, including empty tokens."""
    return words.count_words(read_table(spark, data_dir, "text_lines"))


WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS word_count FROM ({TEXT_WORDS_SQL}) GROUP BY word"
)


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct word count across multi-line documents."""
    documents = read_table(spark, data_dir, "documents")
    return words.measure_vocabulary(words.split_documents(documents))


DISTINCT_WORD_COUNT_SQL = """
SELECT coalesce(sum(occurrences), 0)::BIGINT AS total_words, count(*) AS distinct_words,
    count(*) FILTER (occurrences = 1) AS single_words
FROM (
    SELECT count(*) AS occurrences
    FROM (SELECT unnest(string_split(replace(text, chr(10), ' '), ' ')) AS word FROM documents)
    GROUP BY word
)
"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each file with their relative frequencies."""
    return words.rank_file_words(read_table(spark, data_dir, "text_lines"))


TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word)::INT AS word_rank,
    word, count(*) AS word_count,
    count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS word_share
FROM ({TEXT_WORDS_SQL}) WHERE word <> '' GROUP BY file_name, word QUALIFY word_rank <= 10
"""


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that account for at least 0.1% of all words in the text lines."""
    heavy_hitters = words.find_frequent_words(read_table(spark, data_dir, "text_lines"))
    return heavy_hitters.withColumnRenamed("word_count", "estimated_count")


FREQUENT_WORDS_SQL = f"""
SELECT word, count(*) AS estimated_count, sum(count(*)) OVER ()::BIGINT AS total_words
FROM ({TEXT_WORDS_SQL}) WHERE word <> '' GROUP BY word
QUALIFY estimated_count * 1000 >= total_words
"""


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per file and across all files."""
    return words.estimate_vocabularies(read_table(spark, data_dir, "text_lines"))
