"""Predict which approvals will expire before they are renewed.

Features are point-in-time correct as of the day an approval's first notice is due. An event counts
as known only once it has both occurred and been recorded; statuses and flags are never used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapseguard.learning.modelling import (
    fit_risk_model,
    compute_roc_auc,
    report_metrics,
    smoothed_rate,
)
from lapseguard.operators.columns import alias_columns, filter_not_null, unpivot_groups
from lapseguard.operators.timelines import as_of_join
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import NEEDS_ATTENTION
from lapseguard.schemas import PROJECT_BOARD_KEY
from lapseguard.sources.readers import Location
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace

LEAD_DAYS = NEEDS_ATTENTION.horizon

# A submission in this lookback window is attributed to the expiring approval, not an earlier one.
_RECENT_DAYS = 90

_KNOWN_STATE = ("known_until", "last_renewal", "last_closure")


def approval_lapse_risk(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    learn_before: date | None = None,
) -> DataFrame:
    """Score approvals for lapse risk, so staff can follow up on the riskiest first.

    The model trains on approvals that expired before `learn_before` (default: the start of last
    year) and scores all later ones whose first notice is already due.
    """
    learn_before = learn_before or date(run.as_of.year - 1, 1, 1)
    workspace = Workspace(spark, source, output)
    expiry = F.col("expiry_date")
    approvals_df = build_approval_facts(workspace.table("irb_submissions"), run.as_of)
    risk = fit_risk_model(
        approvals_df.filter(expiry < learn_before), _feature_columns(), "lapsed"
    )
    scored_df = approvals_df.filter(expiry >= learn_before).select(
        *PROJECT_BOARD_KEY, expiry, "lapsed", risk.alias("risk")
    )
    report_metrics(workspace, "lapse_risk", compute_roc_auc(scored_df, "lapsed"))
    return scored_df


def build_approval_facts(submissions_df: DataFrame, as_of: date) -> DataFrame:
    """Build the `lapsed` label and point-in-time facts for approvals whose first notice is due."""
    approvals_df = _with_own_history(
        _extract_approvals(_build_timeline(submissions_df))
    ).filter(F.col("day") <= as_of)
    expired = F.col("expiry_date") < as_of
    approvals_df = materialize(
        approvals_df.withColumn("lapsed", F.when(expired, F.col("lapsed")))
    )
    facts_df = approvals_df.drop("seen_lapsing")
    for key in PROJECT_BOARD_KEY:
        facts_df = as_of_join(facts_df, _lapse_history(approvals_df, key), [key], "day")
    return materialize(facts_df)


def _build_timeline(submissions_df: DataFrame) -> DataFrame:
    """Return the state of each project and board pair on every change, forecast or outcome date."""
    expiry = F.col("expiry_date")
    filed = F.col("submission_date")
    approved = F.col("approval_date")
    recorded_on = F.greatest(filed, F.col("created_at").cast("date"))
    approval_known_on = F.when(approved.isNotNull(), F.greatest(approved, recorded_on))
    submission_type = F.col("submission_type")
    events = {
        "covered_until": (approved, expiry),
        "known_until": (approval_known_on, expiry),
        "last_renewal": (recorded_on, F.when(submission_type == "Renewal", filed)),
        "last_closure": (recorded_on, F.when(submission_type == "Closure", filed)),
        "forecast_for": (F.date_sub(expiry, LEAD_DAYS), expiry),
        "outcome_for": (F.date_add(expiry, 1), expiry),
        "watched_end": (
            F.date_add(expiry, 1),
            F.when(approval_known_on <= expiry, expiry),
        ),
    }
    groups = [
        {"event": F.lit(name), "day": day, "value": value}
        for name, (day, value) in events.items()
    ]
    events_df = unpivot_groups(
        filter_not_null(submissions_df, PROJECT_BOARD_KEY), PROJECT_BOARD_KEY, groups
    )
    window = Window.partitionBy(PROJECT_BOARD_KEY).orderBy("day")
    return (
        filter_not_null(events_df, ["day", "value"])
        .groupBy(*PROJECT_BOARD_KEY, "day")
        .agg(
            *alias_columns(
                {name: _max_if(F.col("event") == name, "value") for name in events}
            )
        )
        .withColumns(
            {
                name: F.max(name).over(window)
                for name in ("covered_until", *_KNOWN_STATE)
            }
        )
    )


def _extract_approvals(timeline_df: DataFrame) -> DataFrame:
    """Return one row per approval, combining its state on the forecast `day` and after expiry.

    `lapsed` is the ground-truth label, including late-arriving records. `seen_lapsing` is the
    outcome as observed on the day after expiry, or null if the approval was not yet recorded.
    """
    expiry = F.col("expiry_date")
    is_forecast = F.col("ahead")
    groups = [
        {"expiry_date": F.col("forecast_for"), "ahead": F.lit(True)},
        {"expiry_date": F.col("outcome_for"), "ahead": F.lit(False)},
    ]
    covered = _max_if(~is_forecast, "covered_until")
    known = _max_if(~is_forecast, "known_until")
    was_recorded = _max_if(~is_forecast, "watched_end").isNotNull()
    return (
        unpivot_groups(timeline_df, timeline_df.columns, groups)
        .filter(expiry.isNotNull())
        .groupBy(*PROJECT_BOARD_KEY, expiry)
        .agg(
            F.coalesce(covered <= expiry, F.lit(True)).alias("lapsed"),
            F.when(was_recorded, known <= expiry).alias("seen_lapsing"),
            *alias_columns(
                {name: _max_if(is_forecast, name) for name in ("day", *_KNOWN_STATE)}
            ),
        )
    )


def _max_if(condition: Column, col_name: str) -> Column:
    return F.max(F.when(condition, F.col(col_name)))


def _with_own_history(approvals_df: DataFrame) -> DataFrame:
    window = Window.partitionBy(PROJECT_BOARD_KEY).orderBy(F.unix_date("expiry_date"))
    history_window = window.rangeBetween(Window.unboundedPreceding, -LEAD_DAYS - 1)
    return approvals_df.withColumns(
        {
            "own_ended": F.count("seen_lapsing").over(history_window),
            "own_lapses": F.count_if("seen_lapsing").over(history_window),
        }
    )


def _lapse_history(approvals_df: DataFrame, key: str) -> DataFrame:
    """Return cumulative counts of observed expiries and lapses per key and day."""
    window = Window.partitionBy(key).orderBy("day")
    return (
        filter_not_null(approvals_df, ["seen_lapsing"])
        .groupBy(key, F.date_add("expiry_date", 1).alias("day"))
        .agg(F.count("*").alias("ended"), F.count_if("seen_lapsing").alias("lapses"))
        .select(
            key,
            "day",
            F.sum("ended").over(window).alias(f"{key}_ended"),
            F.sum("lapses").over(window).alias(f"{key}_lapses"),
        )
    )


def _feature_columns() -> list[Column]:
    lookback_start = F.date_sub("day", _RECENT_DAYS)
    flags = [
        F.col("known_until") > F.col("expiry_date"),
        F.col("last_renewal") >= lookback_start,
        F.col("last_closure").isNotNull(),
    ]
    rates = [
        smoothed_rate(
            F.col(f"{name}_lapses"), F.col(f"{name}_ended"), prior=0.5, strength=2
        )
        for name in ("own", *PROJECT_BOARD_KEY)
    ]
    return [flag.eqNullSafe(True) for flag in flags] + [
        F.log(rate / (1 - rate)) for rate in rates
    ]
