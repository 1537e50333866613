"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an empty folder, ignoring entries that Spark treats as hidden."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory() and not find_last_glob_match(
        spark, f"{path}/[^_.]*"
    )


def as_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path for a file stream source, converting a single file to a glob matching it."""
    fs, hadoop_path = _resolve(spark, path)
    folder, _, name = path.rpartition("/")
    return (
        path if fs.getFileStatus(hadoop_path).isDirectory() else f"{folder}/{{{name}}}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically in every process."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if none match."""
    fs, hadoop_path = _resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising `FileExistsError` instead of overwriting."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def write_to_new_folder(
    df: DataFrame, parent: str, partition_by: Sequence[str] | None = None
) -> str:
    """Write `df` as Parquet to a new, uniquely named folder under `parent` and return its path."""
    folder = f"{parent}/{uuid4().hex}"
    df.write.parquet(folder, partitionBy=partition_by)
    return folder
