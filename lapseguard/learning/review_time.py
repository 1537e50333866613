"""Predict how many days a board will take to review a submission.

Review times are skewed and driven by multiplicative effects, so the model is additive in log days.
Its predictions are therefore close to the median, which keeps the absolute error low.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.learning.modelling import report_metrics
from lapseguard.operators.joins import lookup_join
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.sources.readers import Location
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace

# (grouping keys, shrinkage) pairs. Each effect is fitted to the residuals of the previous ones.
# Shrinkage is the number of reviews at which an observed difference gets half its weight.
_EFFECTS = (
    (["submission_type"], 3),
    (["regbody"], 3),
    (["regbody", "submission_type"], 100),
)


def review_time_model(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    learn_before: date | None = None,
) -> DataFrame:
    """Predict the days from filing to approval for recent submissions, including pending ones.

    The model trains on reviews completed before `learn_before` (default: the start of last year).
    Unseen boards and submission types get an effect of zero.
    """
    learn_before = learn_before or date(run.as_of.year - 1, 1, 1)
    workspace = Workspace(spark, source, output)
    days = F.datediff("approval_date", "submission_date")
    actual = F.col("actual_days")
    df = workspace.table("irb_submissions").withColumn(
        "actual_days", F.when(days >= 0, days)
    )
    train_df = df.filter(actual.isNotNull() & (F.col("approval_date") < learn_before))
    # Pre-aggregate to counts in a single pass; the rest of training reads only these counts.
    counts_df = materialize(
        train_df.groupBy("regbody", "submission_type", actual).count()
    )
    intercept, median = counts_df.agg(
        F.sum(F.log1p(actual) * F.col("count")) / F.sum("count"),
        F.percentile(actual, 0.5, F.col("count")),
    ).first()

    test_df = df.filter(F.col("submission_date") >= learn_before)
    counts_df, test_df = (
        x.withColumn("fit", F.lit(intercept or 0.0)) for x in (counts_df, test_df)
    )
    for keys, shrinkage in _EFFECTS:
        residual_sum = F.sum((F.log1p(actual) - F.col("fit")) * F.col("count"))
        effect = (residual_sum / (F.sum("count") + shrinkage)).alias("effect")
        effects_df = materialize(counts_df.groupBy(keys).agg(effect))
        counts_df, test_df = (
            _add_effect(x, effects_df, keys) for x in (counts_df, test_df)
        )

    predicted = F.greatest(F.expm1("fit"), F.lit(0.0)).alias("predicted_days")
    scored_df = test_df.select("submission_id", actual, predicted)
    metrics_df = scored_df.agg(
        F.count(actual).alias("rows"),
        F.avg(F.abs(actual - F.col("predicted_days"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.lit(median))).alias("mean_absolute_error_of_median"),
    )
    report_metrics(workspace, "review_time", metrics_df.first().asDict())
    return scored_df


def _add_effect(
    df: DataFrame, effects_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    joined_df = lookup_join(df, effects_df, join_keys, nulls_match=join_keys)
    return joined_df.withColumn("fit", F.col("fit") + F.zeroifnull("effect")).drop(
        "effect"
    )
