"""Read named tables from directories, a Spark catalog or a database, with schema validation."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapseguard.schemas import TABLES, get_declared_schema
from lapseguard.session import run_concurrently
from lapseguard.sources import files

# Maps each declared type to the database storage types that may be cast to it.
_ALLOWED_CASTS = {
    "int": {"boolean", "tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "date": {"timestamp", "timestamp_ntz"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def enforce_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Cast the declared columns to their declared types, or raise `SchemaMismatch`.

    Simply passing the schema to Spark's reader would fill a missing column with nulls, and a
    reminder job would then report that nothing is due.
    """
    actual_types = dict(df.dtypes)
    errors, casts = [], {}
    for field in schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual in _ALLOWED_CASTS.get(expected, ()):
            casts[field.name] = F.col(field.name).cast(field.dataType)
        elif actual != expected:
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch(f"{label}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df


class TableSource(ABC):
    """Base class for a source of named tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def load(self, name: str) -> DataFrame:
        """Load the raw table without schema validation."""

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Load the table and validate it against `schema`, or its declared schema by default."""
        return enforce_schema(
            self.load(name),
            get_declared_schema(name) if schema is None else schema,
            name,
        )

    def tables(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Load and validate multiple tables, resolving their schemas concurrently."""
        return dict(zip(names, run_concurrently(self.spark, self.table, names)))

    def query(self, sql: str, schema: StructType) -> DataFrame:
        """Run a query with `{name}` table placeholders and validate the result schema."""
        result_df = self.spark.sql(sql, **self.tables(_parse_table_names(sql)))
        return enforce_schema(result_df, schema, "query result")

    def parquet_paths(self, name: str) -> list[str] | None:
        """Return the table's paths if it can be read in place as Parquet, otherwise None."""
        return None

    def create(self, name: str, df: DataFrame) -> None:
        """Create a table. If it already exists, raise an error and leave it unchanged."""
        raise TypeError(f"a {type(self).__name__} does not take new tables")


class FolderSource(TableSource):
    """Parquet tables stored as `NAME.parquet` or `NAME`, each a single file or a directory."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the table's file or directory."""
        base_path = f"{self.root}/{name}"
        return (
            base_path if files.exists(self.spark, base_path) else f"{base_path}.parquet"
        )

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def parquet_paths(self, name: str) -> list[str]:
        return [files.qualify_path(self.spark, self.path(name))]

    def create(self, name: str, df: DataFrame) -> None:
        df.write.parquet(self.path(name))


class CatalogSource(TableSource):
    """Tables in one namespace of the session's catalog, in any format the catalog supports."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark)
        self.namespace = namespace

    def load(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def create(self, name: str, df: DataFrame) -> None:
        df.write.saveAsTable(f"{self.namespace}.{name}")


class DataFrameSource(TableSource):
    """Tables backed by caller-provided DataFrames."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame]):
        super().__init__(spark)
        self.frames = frames

    def load(self, name: str) -> DataFrame:
        return self.frames[name]


@dataclass(frozen=True)
class JdbcPartitioning:
    """Options for a parallel JDBC read, range-partitioned on a numeric or date column.

    The bounds only determine the partition stride; rows outside them are still read.
    """

    column: str
    lower: object
    upper: object
    connections: int


class JdbcSource(TableSource):
    """Database tables accessed over JDBC.

    Args:
        url: The JDBC URL; the driver JAR must be on Spark's classpath.
        options: Additional options for Spark's JDBC reader, such as `user` and `password`.
        splits: Read partitioning for large tables, keyed by table name. Use the key
            `query_result` for query results.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        splits: Mapping[str, JdbcPartitioning] | None = None,
    ):
        super().__init__(spark)
        self.options = {"url": url, "fetchsize": "10000", "preferTimestampNTZ": "true"}
        self.options.update(options or {})
        self.splits = splits or {}

    def load(self, name: str) -> DataFrame:
        return self._read(name, self.splits.get(name))

    def query(self, sql: str, schema: StructType) -> DataFrame:
        """Push the query down to the database so that only its result is transferred."""
        rendered_sql = sql.format(**{name: name for name in _parse_table_names(sql)})
        result_df = self._read(
            f"({rendered_sql}) query_result", self.splits.get("query_result")
        )
        return enforce_schema(result_df, schema, "query result")

    def create(self, name: str, df: DataFrame) -> None:
        """Create a table. Tasks commit independently, so a task retry may write duplicates."""
        df.write.save(format="jdbc", dbtable=name, **self.options)

    def _read(self, relation: str, partitioning: JdbcPartitioning | None) -> DataFrame:
        options = self.options | {"dbtable": relation}
        if partitioning:
            options |= {
                "partitionColumn": partitioning.column,
                "lowerBound": str(partitioning.lower),
                "upperBound": str(partitioning.upper),
                "numPartitions": str(partitioning.connections),
            }
        return self.spark.read.load(format="jdbc", **options)


Location = str | Mapping[str, DataFrame] | TableSource


def open_source(spark: SparkSession, location: Location) -> TableSource:
    """Return a source for a directory, `catalog:NAMESPACE`, `jdbc:` URL or dict of DataFrames."""
    if isinstance(location, TableSource):
        return location
    if isinstance(location, Mapping):
        return DataFrameSource(spark, location)
    location = str(location)
    if location.startswith("jdbc:"):
        return JdbcSource(spark, location)
    if location.startswith("catalog:"):
        return CatalogSource(spark, location.removeprefix("catalog:"))
    return FolderSource(spark, location)


class _LaterExportSource(TableSource):
    """A source wrapper that reads a table's `_later` export when one is declared."""

    def __init__(self, source: TableSource):
        super().__init__(source.spark)
        self.source = source

    def load(self, name: str) -> DataFrame:
        return self.source.load(f"{name}_later" if f"{name}_later" in TABLES else name)


def open_later_export(
    spark: SparkSession, source: Location, export: Location | None
) -> TableSource:
    """Open `export` if given, otherwise fall back to the `_later` tables in `source`."""
    return (
        open_source(spark, export)
        if export
        else _LaterExportSource(open_source(spark, source))
    )


def scan_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read a table from a location and validate its schema."""
    return open_source(spark, location).table(name)


def scan_tables(
    spark: SparkSession, location: Location, *names: str
) -> list[DataFrame]:
    """Read and validate multiple tables from a location, returning them in the order given."""
    return list(open_source(spark, location).tables(names).values())


def _parse_table_names(sql: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(sql) if name}
