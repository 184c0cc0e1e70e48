"""Working data in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor, so a job that loses one carries on from its last
written step.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from riskledger.session import default_settings, is_local
from riskledger.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Without eager cleanup, shuffle files fill executor disks until garbage collection frees them.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    return filesystem.create_temporary_folder(
        spark, get_checkpoint_folder(spark), purpose
    )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    This truncates the lineage, lets Spark clean up upstream shuffle files, and gives the planner
    accurate size statistics, so it broadcasts the result only if it is small.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialize_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit. Write derived results inside the block."""
    spark = rows.sparkSession
    with filesystem.temporary_folder(
        spark, get_checkpoint_folder(spark), purpose
    ) as path:
        yield _write_and_reload(rows, path)


def materialize_with_metric(
    rows: DataFrame, metric: Column, purpose: str
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("measure")), purpose
    )
    return materialized_df, observation.get["measure"]


def materialize_counting(
    rows: DataFrame, condition: Column, purpose: str
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching ``condition`` in the same pass."""
    return materialize_with_metric(rows, count_if(condition), purpose)
