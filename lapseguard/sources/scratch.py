"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lapseguard.sources import files

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_block", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory under the shared checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapseguard-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/lapseguard-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, using its own session by default.

    This truncates lineage, freezes non-deterministic columns and survives executor loss. It also
    gives the optimizer accurate size statistics for downstream joins.
    """
    spark = spark or rows.sparkSession
    path = files.write_to_new_folder(rows, f"{get_scratch_root(spark)}/intermediate")
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the directories that `materialize` created inside the block.

    Yields a function for materializing results that must outlive the block.
    """
    outer_context, scratch_paths = copy_context(), []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
