"""Detect escalation runs with nothing to send, evaluating multiple run dates in one pass."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapseguard.operators.columns import union_all, unpivot_where
from lapseguard.operators.joins import with_match_flag
from lapseguard.plans.rules import EscalationTier
from lapseguard.reminders.approvals import is_due
from lapseguard.schemas import BOOLEAN, DATE, TEXT, build_schema
from lapseguard.session import create_literal_df


def count_eligible_per_run(
    submissions: DataFrame,
    contacts: DataFrame,
    tiers: Sequence[EscalationTier],
    run_dates: Sequence[date],
) -> DataFrame:
    """Count `eligible` submissions, and those `with_contacts`, per tier and run date.

    All dates use the table's current state. A submission stays eligible from its due date onward,
    so the counts are running totals and the cost does not grow with the number of run dates.
    """
    column_groups = [
        {
            "rule": F.lit(tier.name),
            "as_of": F.date_sub("expiry_date", tier.horizon),
            "applies": is_due(tier, max(run_dates)),
        }
        for tier in tiers
    ]
    due_by_tier = unpivot_where(submissions, ["project"], column_groups)
    daily_counts = (
        with_match_flag(due_by_tier, contacts, ["project"], "has_contact")
        .groupBy("rule", "as_of")
        .agg(
            F.count("*").alias("eligible"),
            F.count_if("has_contact").alias("with_contacts"),
        )
    )
    runs = create_literal_df(
        submissions.sparkSession,
        [
            {"rule": tier.name, "as_of": day, "is_run": True}
            for tier in tiers
            for day in run_dates
        ],
        build_schema(rule=TEXT, as_of=DATE, is_run=BOOLEAN),
    )
    cumulative_window = Window.partitionBy("rule").orderBy("as_of")
    running_totals = [
        F.coalesce(F.sum(name).over(cumulative_window), F.lit(0)).alias(name)
        for name in ("eligible", "with_contacts")
    ]
    timeline = union_all([daily_counts, runs]).select(
        "rule", "as_of", "is_run", *running_totals
    )
    return timeline.filter("is_run").drop("is_run")
