"""Read raw log files as the `log_lines` table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapseguard.sources.scratch import materialize


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all text files under a directory, numbering lines from 1 within each file.

    Large files are read in parallel splits. Lines are numbered within each split and then offset
    by the line counts of the preceding splits.
    """
    split_key = ["log_file", "split_start"]
    lines = materialize(
        spark.read.text(log_dir, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("log_file"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("counter"),
            F.col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("log_file").orderBy("split_start")
    )
    split_offsets = (
        lines.groupBy(split_key)
        .agg(F.count("*").alias("lines"), F.max("counter").alias("last_counter"))
        .select(*split_key, (cumulative_lines - F.col("last_counter")).alias("shift"))
    )
    line_no = F.col("counter") + F.col("shift")
    return lines.join(split_offsets, split_key).select(
        "log_file", line_no.alias("line_no"), "line"
    )
