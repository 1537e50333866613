"""Tests for model quality on held-out periods, labels against brute force, and data leakage."""

from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean, median

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapseguard.learning.delivery_risk import delivery_failure_risk
from lapseguard.learning.lapse_risk import build_approval_facts, approval_lapse_risk
from lapseguard.learning.review_time import review_time_model
from lapseguard.operators.changes import update_where
from lapseguard.sources.readers import scan_table, scan_tables
from lapseguard.sources.workspace import Workspace
from tests.building import TODAY, day, make_message, receipt, submission
from tests.comparing import to_row_multiset, values

LAST_YEAR = date(2024, 1, 1)


def area_under_roc(outcomes_and_risks):
    labeled = pd.DataFrame(outcomes_and_risks, columns=["outcome", "risk"]).dropna()
    positive_ranks = labeled.risk.rank()[labeled.outcome.astype(bool)]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labeled) - len(positive_ranks)
    )


def read_quality_metrics(spark, output, model_name):
    return dict(
        Workspace(spark, {}, output).findings.table(f"{model_name}_quality").collect()
    )


def compute_expected_lapses(submissions):
    periods_by_key = defaultdict(list)
    for row in submissions:
        if None not in (row.project, row.regbody, row.expiry_date):
            period = row.approval_date or date.max, row.expiry_date
            periods_by_key[row.project, row.regbody].append(period)

    def has_lapsed(key, expiry):
        return not any(
            start <= expiry + timedelta(1) and end > expiry
            for start, end in periods_by_key[key]
        )

    return {
        (*key, expiry, has_lapsed(key, expiry) if expiry < TODAY else None)
        for key, periods in periods_by_key.items()
        for _, expiry in periods
        if LAST_YEAR <= expiry <= day(61)
    }


@pytest.mark.parametrize(
    ("dataset", "least_quality"), [("office_data", 0.8), ("awkward_data", 0)]
)
def test_lapse_risk_on_held_out_approvals(
    spark, request, output, dataset, least_quality
):
    source = request.getfixturevalue(dataset)
    scored = approval_lapse_risk(spark, source, output).collect()
    expected = compute_expected_lapses(
        scan_table(spark, source, "irb_submissions").collect()
    )
    assert to_row_multiset(row[:4] for row in scored) == to_row_multiset(expected)
    assert all(0 <= row.risk <= 1 for row in scored)
    auc = area_under_roc([(row.lapsed, row.risk) for row in scored])
    assert auc >= least_quality
    metrics = read_quality_metrics(spark, output, "lapse_risk")
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_lapse_features_do_not_leak_future_data(spark, office_data):
    cutoff = date(2024, 5, 15)
    submissions = scan_table(spark, office_data, "irb_submissions")
    exists_at_cutoff = (
        F.greatest("submission_date", F.col("created_at").cast("date")) <= cutoff
    )
    null_dates = {"approval_date": None, "expiry_date": None}
    is_pending = ~(F.col("approval_date") <= cutoff).eqNullSafe(True)
    cutoff_snapshot = update_where(
        submissions.where(exists_at_cutoff), is_pending, null_dates
    )
    snapshot_features, current_features = (
        to_row_multiset(build_approval_facts(df, cutoff).drop("lapsed"))
        for df in (cutoff_snapshot, submissions)
    )
    assert snapshot_features.total() > 1000
    assert snapshot_features <= current_features


def test_review_time_model_beats_median_baseline_on_held_out_submissions(
    spark, office_data, output
):
    submissions = scan_table(spark, office_data, "irb_submissions").collect()
    submitted = [row for row in submissions if row.submission_date]
    approved = [
        row
        for row in submitted
        if (row.approval_date or date.min) >= row.submission_date
    ]
    review_days = {
        row.submission_id: (row.approval_date - row.submission_date).days
        for row in approved
    }
    median_days = median(
        review_days[row.submission_id]
        for row in approved
        if row.approval_date < LAST_YEAR
    )

    scored = review_time_model(spark, office_data, output).collect()
    holdout_ids = [
        row.submission_id for row in submitted if row.submission_date >= LAST_YEAR
    ]
    assert to_row_multiset(row[:2] for row in scored) == to_row_multiset(
        (key, review_days.get(key)) for key in holdout_ids
    )
    labeled = [row for row in scored if row.actual_days is not None]
    model_mae = fmean(abs(row.actual_days - row.predicted_days) for row in labeled)
    baseline_mae = fmean(abs(row.actual_days - median_days) for row in labeled)
    assert model_mae <= 0.65 * baseline_mae
    metrics = read_quality_metrics(spark, output, "review_time")
    assert metrics["rows"] == len(labeled)
    assert metrics["mean_absolute_error"] == pytest.approx(model_mae)
    assert metrics["mean_absolute_error_of_median"] == pytest.approx(baseline_mae)


def test_unseen_boards_fall_back_to_baseline_without_label_leakage(spark, tables):
    def make_reviewed_submission(submission_id, board, submission_offset, review_days):
        dates = {
            "submission_date": day(submission_offset),
            "approval_date": day(submission_offset + review_days),
        }
        return submission(submission_id, "A", board, None, **dates)

    rows = [
        make_reviewed_submission(1, "R1", -900, 20),
        make_reviewed_submission(2, "new", -300, 250),
        make_reviewed_submission(3, None, -9, -1),
    ]
    scored = review_time_model(spark, tables(irb_submissions=rows))
    assert to_row_multiset(scored) == to_row_multiset([(2, 250, 20.0), (3, None, 20.0)])


@pytest.mark.parametrize(
    ("dataset", "least_quality"), [("office_data", 0.64), ("awkward_data", 0)]
)
def test_delivery_risk_on_held_out_notices(spark, request, dataset, least_quality):
    source = request.getfixturevalue(dataset)
    outbox, receipts = scan_tables(spark, source, "outbox", "receipts")
    holdout_notices = outbox.where("kind = 'notice' AND as_of >= '2024-11-01'")
    outcomes = {(row.message_id, row.ok) for row in receipts.collect()}
    expected = [
        (
            key,
            (
                True
                if (key, False) in outcomes
                else False if (key, True) in outcomes else None
            ),
        )
        for key in values(holdout_notices, "message_id")
    ]
    scored = sorted(delivery_failure_risk(spark, source).collect())
    assert [row[:2] for row in scored] == expected
    assert all(0 <= row.risk <= 1 for row in scored)
    assert area_under_roc([row[1:] for row in scored]) >= least_quality

    unlabeled_source = {
        "outbox": outbox,
        "receipts": receipts.join(holdout_notices, "message_id", "left_anti"),
    }
    scored_without_labels = sorted(
        delivery_failure_risk(spark, unlabeled_source).collect()
    )
    assert [row.risk for row in scored_without_labels] == pytest.approx(
        [row.risk for row in scored], abs=1e-6
    )


def test_models_score_every_row_without_training_data(spark, tables):
    source = tables(
        irb_submissions=[submission(1, "A", "R1", 10, submission_date=day(-5))],
        outbox=[make_message("m", recipients=[])],
        receipts=[receipt("m", False)],
    )
    assert values(approval_lapse_risk(spark, source), "lapsed", "risk") == [(None, 0.5)]
    assert values(review_time_model(spark, source), "predicted_days") == [0.0]
    assert values(delivery_failure_risk(spark, source), "had_failure", "risk") == [
        (True, 0.5)
    ]


@pytest.mark.parametrize(
    "model", [approval_lapse_risk, review_time_model, delivery_failure_risk]
)
def test_empty_tables_produce_no_scores(spark, empty_data, model):
    assert model(spark, empty_data).isEmpty()
