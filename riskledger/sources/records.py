"""Read and write packed transaction records as Parquet or Hadoop SequenceFiles.

Parquet is the default. SequenceFiles, with the record as key and 1 as value, are for compatibility
with legacy jobs. Spark has no DataFrame source for them, so only that format uses the RDD API.
"""

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

TRANSACTIONS_FOLDER = "transactions"

PARQUET = "parquet"
SEQUENCE = "sequence"
RECORD_FORMATS = (PARQUET, SEQUENCE)

_SEQUENCE_OUTPUT_FORMAT = (
    "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
)
_KEY_TYPE = "org.apache.hadoop.io.Text"
_VALUE_TYPE = "org.apache.hadoop.io.IntWritable"


def _check_format(record_format: str) -> None:
    if record_format not in RECORD_FORMATS:
        raise ValueError(
            f"the record format is one of {RECORD_FORMATS}, not {record_format!r}"
        )


def with_quarantine_columns(records: DataFrame) -> DataFrame:
    """Add the ``file_name`` and ``line`` columns required by the quarantine schema."""
    return records.withColumns(
        {"file_name": lit(TRANSACTIONS_FOLDER), "line": col("record")}
    )


def write_records(records: DataFrame, path: str, record_format: str = PARQUET) -> None:
    """Write the ``record`` column to a directory that must not already exist."""
    _check_format(record_format)
    if record_format == PARQUET:
        records.select("record").write.parquet(path)
    else:
        pair_rdd = records.select("record", lit(1)).rdd.map(tuple)
        pair_rdd.saveAsNewAPIHadoopFile(
            path, _SEQUENCE_OUTPUT_FORMAT, _KEY_TYPE, _VALUE_TYPE
        )


def read_records(
    spark: SparkSession, path: str, record_format: str = PARQUET
) -> DataFrame:
    """Read a directory's data files into a ``record`` column, skipping marker files."""
    _check_format(record_format)
    if record_format == PARQUET:
        return spark.read.parquet(path).select("record")
    try:
        pair_rdd = spark.sparkContext.sequenceFile(path)
    except UnsupportedOperationException as error:
        # The reader infers types from the first record, so it fails if the files are empty.
        if "empty collection" not in str(error):
            raise
        pair_rdd = spark.sparkContext.emptyRDD()
    df = spark.createDataFrame(pair_rdd, "record STRING, one INT", verifySchema=False)
    return df.select("record")
