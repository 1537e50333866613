"""Versioned snapshots with atomic multi-table commits.

Parquet files are immutable and Spark has no multi-table transactions. New data is therefore staged
in new directories, which become visible to readers only once a small manifest references them.
Nothing is overwritten or deleted, so a job that fails at any point leaves the last snapshot intact.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from lapseguard.session import run_concurrently
from lapseguard.sources import files
from lapseguard.sources.readers import TableSource


@dataclass(frozen=True)
class StagedTable:
    """Table data that has been written and can be inspected before it is published."""

    paths: list[str]
    rows: DataFrame


class Snapshots(TableSource):
    """A versioned table store, opened at the latest snapshot or at an earlier `version`.

    Attributes:
        version: The number of snapshots published up to and including this one.
        paths: The data directories of each table, oldest first.
        progress: Metadata published with the tables, such as the last completed day.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        super().__init__(spark)
        self.root = files.qualify_path(spark, root)
        if version is None:
            path = files.find_last_glob_match(spark, f"{self.root}/manifests/*.json")
        else:
            path = self._manifest_path(version)
        manifest = json.loads(files.read_text(spark, path)) if path else {}
        self.version: int = manifest.get("version", 0)
        self.paths = _rebase_paths(manifest.get("paths", {}), ".", self.root)
        self.progress: dict = manifest.get("progress", {})
        self._publishing = Lock()

    def __contains__(self, name: str) -> bool:
        return name in self.paths

    def load(self, name: str) -> DataFrame:
        if name not in self:
            raise LookupError(f"no table {name} has been published in {self.root}")
        return self.spark.read.parquet(*self.paths[name])

    def parquet_paths(self, name: str) -> list[str] | None:
        return self.paths.get(name)

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] | None = None
    ) -> StagedTable:
        """Write a table's data without making it visible to readers."""
        path = files.write_to_new_folder(df, f"{self.root}/{name}", partition_by)
        return StagedTable([path], self.spark.read.schema(df.schema).parquet(path))

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, StagedTable]:
        """Stage multiple tables concurrently."""
        staged = run_concurrently(
            self.spark, lambda name: self.stage(name, tables[name]), tables
        )
        return dict(zip(tables, staged))

    def adopt(self, name: str, source: TableSource) -> StagedTable:
        """Stage a table from another source unchanged; Parquet data is referenced in place."""
        df = source.table(name)
        paths = source.parquet_paths(name)
        return StagedTable(paths, df) if paths else self.stage(name, df)

    def publish(
        self,
        replaced: Mapping[str, StagedTable] | None = None,
        extended: Mapping[str, StagedTable] | None = None,
        progress: Mapping | None = None,
    ) -> None:
        """Atomically replace some tables and append to others, leaving the rest unchanged.

        Raises `FileExistsError` if another run has published since this snapshot was opened.
        """
        with self._publishing:
            paths = self.paths | {
                name: table.paths for name, table in (replaced or {}).items()
            }
            for name, table in (extended or {}).items():
                paths[name] = [*paths.get(name, []), *table.paths]
            version, progress = self.version + 1, self.progress | dict(progress or {})
            rel_paths = _rebase_paths(paths, self.root, ".")
            manifest = json.dumps(
                {"version": version, "paths": rel_paths, "progress": progress}
            )
            files.create_text_atomically(
                self.spark, self._manifest_path(version), manifest
            )
            self.version, self.paths, self.progress = version, paths, progress

    def store(
        self, tables: Mapping[str, DataFrame], progress: Mapping | None = None
    ) -> dict[str, DataFrame]:
        """Stage and atomically publish tables, returning DataFrames backed by the written files."""
        staged = self.stage_all(tables)
        self.publish(staged, progress=progress)
        return {name: table.rows for name, table in staged.items()}

    def store_table(self, name: str, df: DataFrame) -> DataFrame:
        """Stage and publish one table, returning a DataFrame backed by the written files."""
        return self.store({name: df})[name]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:012d}.json"


def _rebase_paths(
    paths: Mapping[str, Sequence[str]], old_root: str, new_root: str
) -> dict[str, list[str]]:
    """Replace the `old_root` prefix with `new_root`, leaving other paths unchanged.

    Manifests record the store's own directories relative to its root so that it can be relocated.
    """

    def rebase(path: str) -> str:
        return (
            new_root + path.removeprefix(old_root)
            if path.startswith(f"{old_root}/")
            else path
        )

    return {name: list(map(rebase, table_paths)) for name, table_paths in paths.items()}
