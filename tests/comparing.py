"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

from lapseguard.schemas import TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(
    folder: str | Path, query: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(name)
        result = connection.sql(query)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def to_row_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats to a precision at which both engines agree."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_sql(result: DataFrame, folder: str | Path, query: str) -> None:
    """Assert that the result matches the query's columns, types and rows, ignoring row order."""
    columns, rows = run_sql(folder, query)
    assert result.dtypes == columns, f"{result.dtypes} are not {columns}"
    actual = to_row_multiset(result)
    expected = to_row_multiset(rows)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, lacking: {missing[:3]}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or tuples of several, with nulls first."""
    sorted_rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once `df` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_writes() -> Iterator[dict[str, DataFrame]]:
    """Capture the DataFrames written to Parquet within the context, keyed by output path."""
    original, writes = DataFrameWriter.parquet, {}

    def record_write(writer, path, *args, **kwargs):
        writes[path] = writer._df
        return original(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def count_file_scans(path: str, *dfs: DataFrame) -> int:
    """Count file scans whose location contains `path`. Call before collecting the DataFrames."""
    plan_lines = [line for df in dfs for line in get_physical_plan(df).splitlines()]
    return sum("FileScan" in line and path in line for line in plan_lines)
