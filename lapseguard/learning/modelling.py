"""Helpers for classifier training and model evaluation."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lapseguard.schemas import TEXT, build_schema
from lapseguard.session import create_literal_df
from lapseguard.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_RISK_BINS = 10_000


def fit_risk_model(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    Features must be non-null. If either class is missing, return the smoothed base rate.
    """
    values = F.array(*[feature.cast("double") for feature in features])
    labelled_df = train_df.filter(F.col(label_col).isNotNull()).select(
        array_to_vector(values).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    n_rows, n_positive = labelled_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_rows):
        return F.lit((n_positive + 1) / (n_rows + 2))
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled_df)
    terms = [
        feature.cast("double") * float(w)
        for feature, w in zip(features, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def smoothed_rate(
    hits: Column, trials: Column, prior: Column | float, strength: float
) -> Column:
    """Smooth a rate towards `prior` with `strength` pseudo-observations. Nulls count as zero."""
    return (F.zeroifnull(hits) + prior * strength) / (F.zeroifnull(trials) + strength)


def compute_roc_auc(scored_df: DataFrame, label_col: str) -> dict[str, float | None]:
    """Compute the ROC AUC of `risk` over rows with a non-null label.

    The AUC is approximated from a histogram of the scores with a fixed number of bins.
    """
    label = F.col(label_col)
    histogram = (
        scored_df.groupBy(F.floor(F.col("risk") * _RISK_BINS))
        .agg(F.count_if(label), F.count_if(~label))
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(histogram):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    total_pairs = positives * negatives
    return {
        "rows": positives + negatives,
        "positive_rows": positives,
        "area_under_roc": concordant_pairs / total_pairs if total_pairs else None,
    }


def report_metrics(
    workspace: Workspace, model: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the metrics and write them to the `<model>_quality` findings table."""
    logger.info("quality of %s: %s", model, dict(metrics))
    rows = [{"metric": metric, "value": value} for metric, value in metrics.items()]
    df = create_literal_df(
        workspace.spark, rows, build_schema(metric=TEXT, value=DoubleType())
    )
    workspace.findings.store_table(f"{model}_quality", df.coalesce(1))
