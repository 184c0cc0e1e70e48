"""CSV and catalog table outputs for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with headers to a new directory. Nulls are blank; empty strings are ``""``."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output, distinguishing nulls from empty strings."""
    # Only unquoted empty fields are null, since a single-line field can never equal a newline.
    return spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue="\n").csv(path)


def publish_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> DataFrame:
    """Atomically point an external catalog table at a fully written Parquet directory."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    elif (
        spark.catalog.getTable(name).tableType != "EXTERNAL"
        or spark.table(name).schema != schema
    ):
        raise ValueError(
            f"{name} exists and is not an earlier publication of this result"
        )
    else:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{location}'", {"name": name}
        )
        spark.catalog.refreshTable(name)
    return spark.table(name)
