"""Reference SQL for validating query results with DuckDB.

Each statement is stored in a `sql` directory next to the query's code. It reads the input tables as
views, assumes the example run, and is written for clarity rather than performance.
"""

from pathlib import Path


def sql_statements() -> dict[str, str]:
    """Return all statements by name. One named after a query defines its full expected result."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
