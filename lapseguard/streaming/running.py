"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapseguard.operators.joins import semi_join
from lapseguard.schemas import get_declared_schema
from lapseguard.sources import files
from lapseguard.sources.readers import FolderSource, enforce_schema
from lapseguard.sources.scratch import short_lived_tables
from lapseguard.sources.workspace import Workspace

# By default Spark ignores new files that are over a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        poll_every: Processing-time trigger interval, such as "1 minute". If set, the job keeps
            polling for new files; otherwise it stops after processing the available input.
    """

    files_per_batch: int = 1000
    poll_every: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """A named streaming job in a workspace, with its own checkpoint and tables."""

    def __init__(self, workspace: Workspace, name: str, pace: Pace):
        self.workspace = workspace
        self.spark = workspace.spark
        self.root = workspace.stream_root(name)
        self.pace = pace
        self.tables = workspace.stream_tables(name)

    def read(self, table: str) -> DataFrame:
        """Read an input table as a file stream, enforcing its declared schema."""
        source = self.workspace.source
        if not isinstance(source, FolderSource):
            raise ValueError("a stream needs its input as a folder of Parquet tables")
        path = source.path(table)
        declared_schema = get_declared_schema(table)
        file_schema = (
            declared_schema
            if files.is_empty_folder(self.spark, path)
            else source.load(table).schema
        )
        reader = self.spark.readStream.schema(file_schema).options(
            maxFilesPerTrigger=self.pace.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        return enforce_schema(
            reader.parquet(files.as_stream_path(self.spark, path)),
            declared_schema,
            table,
        )

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `process_batch` with each micro-batch's new or updated rows and its batch ID.

        The last batch may be replayed after a restart.
        """

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_tables(self.spark):
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            process_with_cleanup
        )
        if self.pace.poll_every:
            writer = writer.trigger(processingTime=self.pace.poll_every)
        else:
            writer = writer.trigger(availableNow=True)
        writer.start(checkpointLocation=f"{self.root}/checkpoint").awaitTermination()


def filter_by_batch_keys(
    batch_df: DataFrame, static_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large static table to the keys present in a materialized batch.

    Spark knows a materialized batch's actual size and broadcasts its keys if it is small. The
    static table is then scanned but not shuffled, regardless of the join type that follows.
    """
    return semi_join(static_df, batch_df, keys)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. In a stream, `current_timestamp` is the batch timestamp, so a
    row whose minimum and maximum timestamps are equal has not appeared in any other batch.
    """
    seen_at = F.col("_seen")
    return (
        stream_df.withColumn("_seen", F.current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min(seen_at) == F.max(seen_at)).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
