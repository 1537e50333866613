"""Predict each notice's risk of delivery failure from its recipient addresses."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.addresses import address_list, address_problem
from lapseguard.functions.text import canonical
from lapseguard.learning.modelling import (
    fit_risk_model,
    compute_roc_auc,
    report_metrics,
    smoothed_rate,
)
from lapseguard.operators.joins import lookup_join
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.reminders.messages import filter_notices
from lapseguard.sources.readers import Location, scan_tables
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace

SCORED_DAYS = 61

_FEATURES = ("worst_domain", "worst_address", "has_broken_address", "log_recipients")

# Training notices use out-of-fold statistics to avoid target leakage. Scored notices are assigned
# to a separate fold, so their statistics cover all of the training data.
_FOLDS = 5


def delivery_failure_risk(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    learn_before: date | None = None,
) -> DataFrame:
    """Score recent notices for delivery failure risk, so another channel can be used early.

    The model trains on notices before `learn_before` (default: two months before the run date).
    Receipts for later notices are used only for evaluation.
    """
    learn_before = learn_before or run.as_of - timedelta(SCORED_DAYS)
    workspace = Workspace(spark, source, output)
    outbox_df, receipts_df = scan_tables(spark, workspace, "outbox", "receipts")
    labels_df = receipts_df.groupBy("message_id").agg(
        (~F.min("ok")).alias("had_failure")
    )
    fold = F.when(F.col("as_of") < learn_before, F.pmod(F.unix_date("as_of"), _FOLDS))
    notices_df = materialize(
        filter_notices(outbox_df)
        .select(
            "message_id", "as_of", "recipients", fold.otherwise(_FOLDS).alias("fold")
        )
        .join(labels_df, "message_id", "left")
    )
    features_df = materialize(_build_features(notices_df, run.copy_to))
    is_train = F.col("fold") < _FOLDS
    risk = fit_risk_model(
        features_df.filter(is_train), list(map(F.col, _FEATURES)), "had_failure"
    )
    scored_df = features_df.filter(~is_train).select(
        "message_id", "had_failure", risk.alias("risk")
    )
    report_metrics(
        workspace, "delivery_risk", compute_roc_auc(scored_df, "had_failure")
    )
    return scored_df


def _build_features(
    notices_df: DataFrame, fixed_recipients: Sequence[str]
) -> DataFrame:
    """Build per-notice features, including the highest domain and address failure rates."""
    failed = F.when(F.col("fold") < _FOLDS, F.col("had_failure").cast("double"))
    base_rate = notices_df.agg(F.avg(failed)).first()[0] or 0.0
    # Downweight days when nearly every delivery failed: an outage says little about any address.
    day_weights_df = notices_df.groupBy("as_of").agg(
        (1 - F.avg(failed)).alias("weight")
    )
    addresses = F.array_except(
        F.transform("recipients", canonical), address_list(fixed_recipients)
    )
    recipients_df = (
        lookup_join(notices_df, day_weights_df, ["as_of"])
        .withColumns({"failed": failed, "address": F.explode_outer(addresses)})
        .withColumn("domain", F.substring_index("address", "@", -1))
    )
    domain_rate = _failure_rate("domain", prior=base_rate, strength=20)
    address_rate = _failure_rate("address", prior=domain_rate, strength=3)
    enriched_df = recipients_df
    for key in ("domain", "address"):
        enriched_df = lookup_join(
            enriched_df, _out_of_fold_stats(recipients_df, key), [key]
        )
    return enriched_df.groupBy("message_id", "fold", "had_failure").agg(
        F.max(domain_rate).alias("worst_domain"),
        F.max(address_rate).alias("worst_address"),
        F.bool_or(address_problem(F.col("address")).isNotNull()).alias(
            "has_broken_address"
        ),
        F.log1p(F.count("address")).alias("log_recipients"),
    )


def _out_of_fold_stats(recipients_df: DataFrame, key: str) -> DataFrame:
    def sum_out_of_fold(value: Column) -> Column:
        return F.array(
            *[F.sum(F.when(F.col("fold") != n, value)) for n in range(_FOLDS + 1)]
        )

    return (
        recipients_df.filter(F.col("failed").isNotNull())
        .groupBy(key)
        .agg(
            sum_out_of_fold(F.col("weight") * F.col("failed")).alias(f"{key}_failures"),
            sum_out_of_fold(F.col("weight")).alias(f"{key}_notices"),
        )
    )


def _failure_rate(key: str, prior: Column | float, strength: float) -> Column:
    failures = F.get(f"{key}_failures", "fold")
    notices = F.get(f"{key}_notices", "fold")
    return smoothed_rate(failures, notices, prior, strength)
