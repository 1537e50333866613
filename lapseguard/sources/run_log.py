"""Record job start, step and failure events in the run log."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lapseguard.plans.context import RunContext
from lapseguard.schemas import RUN_LOG
from lapseguard.session import create_literal_df
from lapseguard.sources.ledger import Ledger

logger = logging.getLogger(__name__)


def build_log_events(
    spark: SparkSession, run: RunContext, entries: Sequence[Mapping]
) -> DataFrame:
    """Build run log rows from entries, each with a `rule`, an `event` and any other log columns."""
    run_metadata = {"as_of": run.as_of, "logged_at": run.started_at}
    rows = [{"event_id": uuid4().hex, **run_metadata, **entry} for entry in entries]
    return create_literal_df(spark, rows, RUN_LOG).coalesce(1)


def append_log_entries(
    run_log: Ledger, run: RunContext, entries: Sequence[Mapping]
) -> None:
    """Append entries to the run log. Retries are not deduplicated, so every attempt is recorded."""
    run_log.append(build_log_events(run_log.spark, run, entries), [run.as_of])


@contextmanager
def failure_logged(run_log: Ledger, run: RunContext, *rules: str) -> Iterator[None]:
    """On an exception, log a `run_failed` event for each rule and re-raise."""
    try:
        yield
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        entries = [
            {"rule": rule, "event": "run_failed", "error": message} for rule in rules
        ]
        try:
            append_log_entries(run_log, run, entries)
        except Exception:
            logger.exception("the failure could not be written to the run log")
        raise
