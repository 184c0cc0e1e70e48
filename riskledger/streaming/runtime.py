"""Shared runtime for streaming jobs: query lifecycle and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskledger.session import default_settings
from riskledger.sources.commits import CommitTable

# State grows with key cardinality, so keep it on disk. Session settings override these defaults.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serializes session config changes when jobs are started from multiple threads.
_QUERY_START_LOCK = Lock()

_MIN_EPOCH_SECONDS = int(datetime(1, 1, 1, tzinfo=UTC).timestamp())


class StreamJob(ABC):
    """A group of streaming queries that store their tables and checkpoints in one folder.

    A new job created with the same folder resumes from the existing checkpoints.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.queries: list[StreamingQuery] = []
        self.is_draining = False

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the stream writers by name, configured except for checkpoint and trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has committed so far."""

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def start(self, trigger_seconds: int) -> list[StreamingQuery]:
        """Start the queries with a processing-time trigger. They run until the job is stopped."""
        self._launch(processingTime=f"{trigger_seconds} seconds")
        return self.queries

    def drain(self) -> DataFrame:
        """Process all available data, stop the queries and return the result."""
        try:
            self._launch(availableNow=True)
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        self.after_drain()
        return self.result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def after_drain(self) -> None:
        """Finalization hook, called by ``drain`` after the queries have terminated."""

    def _launch(self, **trigger: bool | str) -> None:
        self.is_draining = "availableNow" in trigger
        writers, self.queries = self.writers(), []
        # A query copies the session config when it starts.
        with _QUERY_START_LOCK, default_settings(self.spark, STATE_STORE_CONF):
            for name, writer in writers.items():
                query = writer.trigger(**trigger).start(
                    checkpointLocation=self.checkpoint(name)
                )
                self.queries.append(query)


def create_commit_writer(
    df: DataFrame,
    table: CommitTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    then: Callable[[DataFrame, str], object] | None = None,
) -> DataStreamWriter:
    """Create a writer that commits each micro-batch to a table exactly once, even on replay.

    Args:
        transform: Applied to each micro-batch before it is written.
        then: Post-commit callback that receives the committed rows and the commit label, including
            on replay. Do joins here, as these rows have a known size and support adaptive query
            execution.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        table.compact()
        if not table.append(transform(batch_df) if transform else batch_df, label):
            # Already committed before the restart, but the batch must run to update query state.
            batch_df.write.format("noop").mode("append").save()
        if then:
            then(table.read_commit(label), label)

    return df.writeStream.foreachBatch(write_batch)


def get_max_epoch_seconds(table: CommitTable, column: str) -> int:
    """Return a column's maximum timestamp in epoch seconds, defaulting to the start of year 1."""
    latest = (
        table.read().agg(unix_seconds(F.max(column))).first()[0]
        if table.folders()
        else None
    )
    return _MIN_EPOCH_SECONDS if latest is None else latest


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream regardless of how late duplicates arrive. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial
    aggregation combines them before the shuffle. A row is new if it has appeared in only one
    micro-batch, identified by the batch timestamp.
    """
    return (
        df.withColumn("_seen", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )
