"""Arrow batch size settings for Python UDFs.

An executor and its Python workers each retain the memory allocated for their largest batch, so jobs
with many Python steps should use small batches. An explicit session setting is never overridden.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> bool:
    """Limit Arrow batches to 4 MB unless already configured. Return whether the config changed."""
    is_unset = spark.conf.get(BATCH_BYTES_CONF, None) is None
    if is_unset:
        spark.conf.set(BATCH_BYTES_CONF, "4m")
    return is_unset


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `use_small_batches` to jobs run inside the context and restore the config on exit."""
    conf_changed = use_small_batches(spark)
    try:
        yield
    finally:
        if conf_changed:
            spark.conf.unset(BATCH_BYTES_CONF)
