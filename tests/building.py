"""Builders for small test tables. All people, addresses and messages are fictional."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapseguard.plans.context import EXAMPLE_RUN
from lapseguard.schemas import TABLES
from lapseguard.session import create_literal_df

TODAY = EXAMPLE_RUN.as_of
NOW = EXAMPLE_RUN.started_at
ADMIN = "admin@example.org"
MONITOR = "monitor@example.org"


def day(offset):
    """Return the date `offset` days after the run date."""
    return None if offset is None else TODAY + timedelta(offset)


def minutes_after_start(offset):
    """Return the timestamp `offset` minutes after the run started."""
    return None if offset is None else NOW + timedelta(minutes=offset)


def submission(
    row_id, project, board, days, status="OK", first=0, second=0, **overrides
):
    return {
        "submission_id": row_id,
        "project": project,
        "regbody": board,
        "expiry_date": day(days),
        "expirystatus": status,
        "needsattentionsent": first,
        "criticalsent": second,
        **overrides,
    }


def contact(project, address):
    return {"project": project, "emailaddress": address}


def make_investigator(
    row_id, name, address, apl=None, gcp=None, hsp=None, flags=0, **overrides
):
    return {
        "investigator_id": row_id,
        "name": name,
        "email_address": address,
        "apl_expiry_date": day(apl),
        "gcp_expiry_date": day(gcp),
        "hsp_expiry_date": day(hsp),
        **{
            column: flags
            for column in TABLES["investigators"].names
            if column.endswith("_sent")
        },
        **overrides,
    }


def make_message(message_id, rule="cert_first", **overrides):
    return {
        "message_id": message_id,
        "rule": rule,
        "kind": "notice",
        "as_of": TODAY,
        "queued_at": NOW,
        "sender": "sender@example.org",
        "recipients": ["someone@example.org", ADMIN],
        "subject": "subject",
        "body": "body",
        **overrides,
    }


def receipt(message_id, ok, minutes=0, error=None):
    return {
        "message_id": message_id,
        "ok": ok,
        "error": error,
        "attempted_at": minutes_after_start(minutes),
    }


def log_file(name, lines):
    return [
        {"log_file": name, "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the table's declared schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """A frame from tuples and a list of columns such as `a int, b string`."""
    schema = StructType.fromDDL(ddl)
    return create_literal_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def make_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return create_literal_df(spark, rows, TABLES[table])
