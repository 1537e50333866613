"""Append-only tables partitioned by date, with idempotent appends for safe retries."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapseguard.operators.columns import conform_to_schema
from lapseguard.operators.joins import anti_join
from lapseguard.session import create_literal_df
from lapseguard.sources import files


@dataclass(frozen=True)
class Ledger:
    """An append-only Parquet table partitioned by `day_column`, then by `append`.

    When given, `days` must cover all rows involved. Only those partitions are listed and read,
    regardless of the table's size. Without `days`, the methods operate on the whole table.

    Jobs may concurrently append different rows to a single day. Multi-day appends must run
    sequentially.
    """

    spark: SparkSession
    path: str
    schema: StructType
    id_column: str
    day_column: str = "as_of"

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the stored rows, or an empty DataFrame if there are none."""
        paths = self._folders(days)
        return (
            self._read(paths)
            if paths
            else create_literal_df(self.spark, [], self.schema)
        )

    def append_new(
        self,
        df: DataFrame,
        days: Sequence[date] | None = None,
        match_on: Sequence[str] | None = None,
    ) -> None:
        """Append rows whose key (`match_on`, or `id_column` by default) is not already stored."""
        df = conform_to_schema(df, self.schema)
        if paths := self._folders(days):
            join_keys = match_on or [self.id_column]
            df = anti_join(df, self._read(paths), join_keys, nulls_match=join_keys)
        self._write(df, days)

    def append(self, df: DataFrame, days: Sequence[date] | None = None) -> None:
        """Append rows that are known to be new, without checking for existing keys."""
        self._write(conform_to_schema(df, self.schema), days)

    def _write(self, df: DataFrame, days: Sequence[date] | None) -> None:
        append_id = uuid4()
        if days is not None and len(days) == 1:
            df.drop(self.day_column).write.parquet(
                f"{self._folder(days[0])}/append={append_id}"
            )
            return
        # Rebalance to avoid small files while still splitting very large days across tasks.
        df = df.hint("rebalance", self.day_column).withColumn(
            "append", F.lit(str(append_id))
        )
        # With the default attempt id, this job would also commit a killed job's completed tasks.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", append_id.int % 2**31
        )
        writer.parquet(
            self.path, mode="append", partitionBy=[self.day_column, "append"]
        )

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day}"

    def _folders(self, days: Sequence[date] | None) -> list[str]:
        paths = [self.path] if days is None else map(self._folder, days)
        return [path for path in paths if files.exists(self.spark, path)]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)
