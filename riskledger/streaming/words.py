"""Streaming word counts whose results do not depend on the arrival order of the lines."""

import sys
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from riskledger.operators.words import count_words, count_words_and_lines, top_words
from riskledger.sources.commits import CommitTable, sum_by
from riskledger.sources.scratch import create_scratch_folder
from riskledger.sources.tables import stream_table
from riskledger.streaming.runtime import (
    StreamJob,
    create_commit_writer,
    deduplicate_stream,
    get_max_epoch_seconds,
)

BATCH_SECONDS = 2
PAIRS_SHOWN = 10


def interval_start_sql(time_col: str, seconds: int) -> str:
    """Return SQL that truncates a timestamp to the start of its epoch-aligned interval."""
    return f"to_timestamp(floor(epoch_us({time_col}) / {seconds}000000) * {seconds})"


class BatchWordCounts(StreamJob):
    """Count words in tumbling windows over ``received_at``.

    The query is stateless. Each micro-batch writes its own partial counts, and the counts of a
    window that spans several micro-batches are summed on read.

    Args:
        show: Callback that receives one line of text per window with its top ten words. A running
            job calls it once a later window has started; a drain calls it on completion.
            Late-arriving lines are still counted, but their window is not shown again.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        interval_seconds: int = BATCH_SECONDS,
        show: Callable[[str], object] = print,
    ) -> None:
        super().__init__(lines.sparkSession, folder)
        window = F.window("received_at", f"{interval_seconds} seconds")
        self._lines = lines.select(window.start.alias("batch_start"), "line")
        self._show = show
        self.counts = CommitTable(
            self.spark,
            f"{folder}/batch_word_counts",
            "batch_start TIMESTAMP, word STRING, word_count BIGINT",
            sum_by("batch_start", "word"),
        )
        self._shown = CommitTable(
            self.spark, f"{folder}/last_shown", "batch_start TIMESTAMP"
        )
        self._shown_until = get_max_epoch_seconds(self._shown, "batch_start")

    def writers(self) -> dict[str, DataStreamWriter]:
        def count_batch_words(batch_df: DataFrame) -> DataFrame:
            return count_words(batch_df, "batch_start")

        show = None if self.is_draining else self._show_complete
        return {
            "counts": create_commit_writer(
                self._lines, self.counts, count_batch_words, show
            )
        }

    def after_drain(self) -> None:
        self._show_new(lit(True))

    def result(self) -> DataFrame:
        return self.counts.read()

    def _show_complete(self, batch_df: DataFrame, _label: str) -> None:
        self._show_new(col("batch_start") < batch_df.agg(F.max("batch_start")).scalar())

    def _show_new(self, is_complete: Column) -> None:
        is_new = col("batch_start") > timestamp_seconds(lit(self._shown_until))
        pair = format_string('"%s" %d', "word", "word_count").alias("pair")
        pairs = array_join(
            sort_array(collect_list(struct("word_rank", pair))).pair, ", "
        )
        previews = (
            top_words(
                self.counts.read().filter(is_new & is_complete),
                "batch_start",
                PAIRS_SHOWN,
            )
            .groupBy("batch_start")
            .agg(pairs.alias("pairs"))
            .orderBy("batch_start")
            .select(
                unix_seconds("batch_start"), concat_ws("  ", "batch_start", "pairs")
            )
        )
        previous_shown_until = self._shown_until
        for window_start, preview in previews.toLocalIterator():
            self._show(preview)
            self._shown_until = window_start
        if self._shown_until > previous_shown_until:
            last_shown = timestamp_seconds(lit(self._shown_until)).alias("batch_start")
            self._shown.replace(self.spark.range(1, numPartitions=1).select(last_shown))


def stream_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 2-second tumbling windows and print each window's top words to stderr."""
    lines = stream_table(spark, data_dir, "stream_lines")
    show = partial(print, file=sys.stderr)
    return BatchWordCounts(
        lines, create_scratch_folder(spark, "batch-words"), show=show
    ).drain()


BATCH_WORD_COUNTS_SQL = f"""
SELECT {interval_start_sql("received_at", 2)} AS batch_start, word, count(*) AS word_count
FROM (SELECT received_at, unnest(string_split(line, ' ')) AS word FROM stream_lines)
GROUP BY ALL
"""


class RunningWordCounts(StreamJob):
    """Maintain running word totals, deduplicating rows on ``line_id`` and ``line``.

    A line can be redelivered at any time, so the deduplication state retains every line seen.
    """

    def __init__(self, lines: DataFrame, folder: str) -> None:
        super().__init__(lines.sparkSession, folder)
        self._lines = deduplicate_stream(lines.select("line_id", "line"))
        self.totals = CommitTable(
            self.spark,
            f"{folder}/word_totals",
            "word STRING, word_count BIGINT, line_count BIGINT",
            sum_by("word"),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        writer = create_commit_writer(self._lines, self.totals, count_words_and_lines)
        return {"totals": writer.outputMode("update")}

    def result(self) -> DataFrame:
        return self.totals.read()


def stream_running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word totals for the line stream, counting redelivered lines once."""
    lines = stream_table(spark, data_dir, "stream_lines")
    return RunningWordCounts(
        lines, create_scratch_folder(spark, "running-words")
    ).drain()


RUNNING_WORD_COUNTS_SQL = """
SELECT word, count(*) AS word_count, count(DISTINCT line_no) AS line_count
FROM (
    SELECT row_number() OVER () AS line_no, unnest(string_split(line, ' ')) AS word
    FROM (SELECT DISTINCT line_id, line FROM stream_lines)
)
GROUP BY word
"""
