"""Bucketed lookup tables that let each micro-batch read only the buckets it needs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from riskledger.sources.commits import PARTITION_COLUMN, CommitTable

MIN_BUCKETS = 32

# Maximum number of keys to push down to the scan. Above this limit, whole buckets are read.
MAX_PUSHED_KEYS = 10_000


class BucketedLookup:
    """A lookup table that is hash-bucketed by key and sorted by key within each bucket.

    The bucket count is fixed to the shuffle partition count of the session that first opens it.

    Args:
        keys: The lookup key columns. The first must be a string column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, *keys: str
    ) -> None:
        layout = CommitTable(spark, f"{path}/layout", "id BIGINT")
        if not layout.labels():
            num_buckets = max(
                MIN_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
            layout.append(spark.range(0), label=str(num_buckets))
        self._buckets = int(layout.labels()[0])
        self._keys = keys
        self.table = CommitTable(spark, path, schema, arrange=self._arrange)

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``. Join the result for exact matches."""
        first_key = self._keys[0]
        bucket_keys_df = (
            keys_df.dropna(subset=self._keys)
            .select(self._bucket(), first_key)
            .distinct()
        )
        key_rows = bucket_keys_df.take(MAX_PUSHED_KEYS + 1)
        if len(key_rows) > MAX_PUSHED_KEYS:
            return self.table.read(
                [
                    row[PARTITION_COLUMN]
                    for row in bucket_keys_df.select(PARTITION_COLUMN)
                    .distinct()
                    .collect()
                ]
            )
        candidates_df = self.table.read({row[PARTITION_COLUMN] for row in key_rows})
        return candidates_df.filter(
            _build_in_filter(first_key, {row[first_key] for row in key_rows})
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._keys), lit(self._buckets)).alias(PARTITION_COLUMN)

    def _arrange(self, df: DataFrame) -> DataFrame:
        bucketed_df = df.select("*", self._bucket()).hint("rebalance", PARTITION_COLUMN)
        return bucketed_df.sortWithinPartitions(PARTITION_COLUMN, *self._keys)


def _build_in_filter(column: str, texts: set[str]) -> Column:
    """Build an IN filter for predicate pushdown, avoiding the per-value JVM calls of ``isin``."""
    literals = ", ".join(f"string(X'{text.encode().hex()}')" for text in sorted(texts))
    return expr(f"{column} IN ({literals})") if texts else lit(False)
