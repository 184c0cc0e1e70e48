"""Streaming text sources with the columns ``line`` and ``received_at``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskledger.sources.tables import create_file_stream_reader


def read_folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from text files in a folder, using file modification time as ``received_at``."""
    return (
        create_file_stream_reader(spark)
        .text(folder)
        .select(
            col("value").alias("line"),
            col("_metadata.file_modification_time").alias("received_at"),
        )
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. This source cannot be replayed after a restart."""
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    return reader.load().toDF("line", "received_at")
