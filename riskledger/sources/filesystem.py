"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves consistently across processes and libraries."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and is never overwritten")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive size in bytes and the modification time of the path itself."""
    fs, hadoop_path = _resolve(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return size, fs.getFileStatus(hadoop_path).getModificationTime()


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Atomically rename a staging directory to ``target``, failing if the target exists."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    fs, target_path = _resolve(spark, qualify_path(spark, target))
    fs.mkdirs(target_path.getParent())
    # FileContext.rename fails if the target exists; FileSystem.rename would move the source into it.
    file_context = hadoop.FileContext.getFileContext(
        target_path.toUri(), sc._jsc.hadoopConfiguration()
    )
    no_options = sc._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        file_context.rename(
            fs.makeQualified(hadoop.Path(draft)), target_path, no_options
        )
    except Py4JJavaError as error:
        if fs.exists(target_path):
            raise FileExistsError(f"another writer has published {target}") from error
        raise


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that Hadoop deletes when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory and delete it when the context exits."""
    path = create_temporary_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)
