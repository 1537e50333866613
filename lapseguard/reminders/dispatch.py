"""Export the outbox for the mail relay, with each run's messages sorted by urgency."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.operators.numbering import number_within_groups
from lapseguard.plans.rules import CERTIFICATE_RULES, CERTIFICATES, get_rule_names
from lapseguard.sources.readers import Location
from lapseguard.sources.workspace import Workspace

_RUN_KEY = ["as_of", "rule"]


def outbox_dispatch(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Write the full messages from the source's `outbox` in send order, partitioned by run.

    The source may be the output of the reminder jobs. The `dispatch` findings table is partitioned
    by run date and rule. Reading a partition's files in name order yields `send_position` 1, 2, ...
    If `run_dates` is given, only messages from those dates are read.
    """
    workspace = Workspace(spark, source, output)
    outbox = workspace.source.table("outbox").drop("append")
    if run_dates is not None:
        outbox = outbox.filter(F.col("as_of").isin(list(run_dates)))
    sorted_df = with_send_position(outbox).orderBy(*_RUN_KEY, "send_position")
    staged = workspace.findings.stage("dispatch", sorted_df, partition_by=_RUN_KEY)
    workspace.findings.publish({"dispatch": staged})
    return staged.rows.select("message_id", *_RUN_KEY, "send_position")


def with_send_position(messages: DataFrame) -> DataFrame:
    """Add a 1-based `send_position` per run, by certificate type (if any), then earliest expiry."""
    is_certificate = F.col("rule").isin(get_rule_names(CERTIFICATE_RULES))
    cert_ranks = [
        F.when(F.col("cert") == cert.name, rank)
        for rank, cert in enumerate(CERTIFICATES)
    ]
    sort_keys = [
        F.when(is_certificate, F.coalesce(*cert_ranks, F.lit(len(cert_ranks)))),
        "expiry_date",
        F.when(is_certificate, F.col("investigator_id")),
        F.when(~is_certificate, F.col("project")),
        F.when(~is_certificate, F.col("regbody")),
        "message_id",
    ]
    return number_within_groups(messages, "send_position", _RUN_KEY, sort_keys)
