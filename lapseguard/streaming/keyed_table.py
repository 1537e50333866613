"""A streaming result table that supports upserts without a full rewrite on every batch."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from lapseguard.session import create_literal_df
from lapseguard.sources.snapshots import Snapshots

_LAST_BATCH_KEY = "last batch"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Each batch writes only the keys it affects.

    Attributes:
        tables: Snapshot store that holds the batches.
        schema: Table schema. Columns that are not in `merges` form the key.
        merges: Aggregate function for each value column, applied within and across batches:
            `sum`, `min` or `max`.
        max_batches: Number of stored batches that triggers compaction.
        name: Table name in the snapshot store.
    """

    tables: Snapshots
    schema: StructType
    merges: Mapping[str, Callable[[str], Column]]
    max_batches: int = 32
    name: str = "current"

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table, unless that batch has already been committed."""
        # Even a replayed batch must be computed, because that commits the streaming state.
        staged = self.tables.stage(self.name, self._merged(df))
        if batch_id > self.tables.progress.get(_LAST_BATCH_KEY, -1):
            self.tables.publish(
                extended={self.name: staged}, progress={_LAST_BATCH_KEY: batch_id}
            )
        if len(self.tables.paths[self.name]) >= self.max_batches:
            self.tables.store_table(self.name, self.read())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        if self.name not in self.tables:
            return create_literal_df(self.tables.spark, [], self.schema)
        df = self.tables.load(self.name)
        return df if len(self.tables.paths[self.name]) == 1 else self._merged(df)

    def _merged(self, df: DataFrame) -> DataFrame:
        keys = [name for name in self.schema.names if name not in self.merges]
        aggregations = [
            agg_func(name).alias(name) for name, agg_func in self.merges.items()
        ]
        return df.groupBy(keys).agg(*aggregations).select(self.schema.names)
