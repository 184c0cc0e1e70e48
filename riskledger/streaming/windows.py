"""Windowed word counts that update closed windows when late data arrives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from riskledger.operators.words import count_words, top_words
from riskledger.sources.commits import CommitTable, upsert_by, sum_by
from riskledger.sources.scratch import create_scratch_folder
from riskledger.sources.tables import stream_table
from riskledger.streaming.runtime import (
    StreamJob,
    create_commit_writer,
    get_max_epoch_seconds,
)
from riskledger.streaming.words import interval_start_sql

# How far out of ``received_at`` order a source can be before closed windows must be recomputed.
OUT_OF_ORDER_SECONDS = 60


class WindowedWords(StreamJob):
    """Stores each micro-batch's word counts and emits a window's results when it closes.

    A window is written to ``closed`` once a window starting at least ``wait_seconds`` later is
    seen. A watermark would drop lines that arrive after that point. This job instead recomputes
    the window with the late data and upserts the results.

    When the stream is drained, the remaining windows are written to ``still_open``, so the result
    is complete and the job can still be resumed.

    Args:
        lines: Streaming DataFrame with the columns ``window_start`` and ``line``.
        key: The column that uniquely identifies an output row within a window.
    """

    keep_empty_word = True

    def __init__(
        self, lines: DataFrame, folder: str, wait_seconds: int, key: str
    ) -> None:
        super().__init__(lines.sparkSession, folder)
        self._lines = lines
        self._wait_seconds = wait_seconds
        self.counts = CommitTable(
            self.spark,
            f"{folder}/window_counts",
            "window_start TIMESTAMP, word STRING, word_count BIGINT",
            sum_by("window_start", "word"),
        )
        schema = self.report(self.counts.read()).schema
        self.closed = CommitTable(
            self.spark,
            f"{folder}/closed_windows",
            schema,
            upsert_by("window_start", key),
        )
        self.still_open = CommitTable(self.spark, f"{folder}/open_windows", schema)
        self._closed_until = get_max_epoch_seconds(self.closed, "window_start")

    def report(self, counts: DataFrame) -> DataFrame:
        """Build the output rows from each window's total word counts."""
        return counts

    def writers(self) -> dict[str, DataStreamWriter]:
        def count_batch_words(batch_df: DataFrame) -> DataFrame:
            return count_words(
                batch_df, "window_start", keep_empty=self.keep_empty_word
            )

        return {
            "windows": create_commit_writer(
                self._lines, self.counts, count_batch_words, self._close
            )
        }

    def after_drain(self) -> None:
        self.still_open.replace(self.report(self.counts.read().filter(self._is_open())))

    def result(self) -> DataFrame:
        return self.closed.read().union(self.still_open.read().filter(self._is_open()))

    def _is_open(self) -> Column:
        return col("window_start") > timestamp_seconds(lit(self._closed_until))

    def _close(self, batch_df: DataFrame, label: str) -> None:
        start_seconds = unix_seconds("window_start")
        min_start, max_start = batch_df.agg(
            F.min(start_seconds), F.max(start_seconds)
        ).first()
        if max_start is None:
            return
        cutoff = max(self._closed_until, max_start - self._wait_seconds)
        # Literal bounds let the scan skip the files of all other windows.
        bounds = (
            timestamp_seconds(lit(bound))
            for bound in (min(min_start, self._closed_until), cutoff)
        )
        counts = self.counts.read().filter(col("window_start").between(*bounds))
        counts_to_emit = counts.filter(self._is_open())
        if min_start <= self._closed_until:
            late_windows = (
                batch_df.filter(~self._is_open()).select("window_start").distinct()
            )
            counts_to_emit = counts_to_emit.union(
                counts.join(late_windows, "window_start", "left_semi")
            )
        self.closed.compact()
        self.closed.append(self.report(counts_to_emit), label)
        self._closed_until = cutoff


class EventTimeWordCounts(WindowedWords):
    """Counts words in tumbling windows over ``sent_at``.

    Rows with a missing timestamp, or whose ``sent_at`` and ``received_at`` differ by more than the
    tolerance, are quarantined in ``set_aside`` so they cannot close a window. Valid rows can be
    early or late by up to the tolerance, so the closing delay includes twice the tolerance and
    each window is written once.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        window_seconds: int = 2,
        tolerance_seconds: int = 30,
        disorder_seconds: int = OUT_OF_ORDER_SECONDS,
    ) -> None:
        delay_micros = unix_micros("received_at") - unix_micros("sent_at")
        tolerance_micros = tolerance_seconds * 1_000_000
        reject_reason = (
            when(delay_micros.isNull(), "untimed")
            .when(delay_micros > tolerance_micros, "late")
            .when(delay_micros < -tolerance_micros, "early")
        )
        window_start = F.window("sent_at", f"{window_seconds} seconds").start.alias(
            "window_start"
        )
        wait_seconds = window_seconds + 2 * tolerance_seconds + disorder_seconds
        valid_lines = lines.filter(reject_reason.isNull()).select(window_start, "line")
        super().__init__(valid_lines, folder, wait_seconds, key="word")
        self._untimely = lines.withColumn("reason", reject_reason).filter(
            reject_reason.isNotNull()
        )
        self.set_aside = CommitTable(
            self.spark, f"{folder}/set_aside", self._untimely.schema
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            **super().writers(),
            "set_aside": create_commit_writer(self._untimely, self.set_aside),
        }


def stream_event_time_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 2-second event-time windows, excluding early, late and untimestamped lines."""
    lines = stream_table(spark, data_dir, "stream_lines")
    return EventTimeWordCounts(
        lines, create_scratch_folder(spark, "event-time-words")
    ).drain()


EVENT_TIME_WORD_COUNTS_SQL = f"""
SELECT {interval_start_sql("sent_at", 2)} AS window_start, word, count(*) AS word_count
FROM (SELECT sent_at, received_at, unnest(string_split(line, ' ')) AS word FROM stream_lines)
WHERE abs(epoch_us(received_at) - epoch_us(sent_at)) <= 30000000
GROUP BY ALL
"""


class TrendingWords(WindowedWords):
    """Ranks the most frequent non-empty words in sliding windows over ``received_at``."""

    keep_empty_word = False

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        window_seconds: int = 60,
        slide_seconds: int = 20,
        top_n: int = 10,
        disorder_seconds: int = OUT_OF_ORDER_SECONDS,
    ) -> None:
        window = F.window(
            "received_at", f"{window_seconds} seconds", f"{slide_seconds} seconds"
        )
        self._top = top_n
        windowed_lines = lines.select(window.start.alias("window_start"), "line")
        super().__init__(
            windowed_lines, folder, window_seconds + disorder_seconds, key="word_rank"
        )

    def report(self, counts: DataFrame) -> DataFrame:
        ranked_words = top_words(counts, "window_start", self._top)
        return ranked_words.select("window_start", "word_rank", "word", "word_count")


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per 60-second window, sliding every 20 seconds."""
    lines = stream_table(spark, data_dir, "stream_lines")
    return TrendingWords(lines, create_scratch_folder(spark, "trending-words")).drain()


TRENDING_WORDS_SQL = f"""
WITH windowed AS (
    SELECT line,
        {interval_start_sql("received_at", 20)} - to_seconds(unnest([0, 20, 40])) AS window_start
    FROM stream_lines
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word)::INT AS word_rank,
    word, count(*) AS word_count
FROM (SELECT window_start, unnest(string_split(line, ' ')) AS word FROM windowed)
WHERE word <> '' GROUP BY window_start, word QUALIFY word_rank <= 10
"""
