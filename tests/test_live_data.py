"""Tests for daily runs against a source database that changes between runs."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lapseguard.plans.context import EXAMPLE_RUN
from lapseguard.plans.rules import CERT_FIRST, Certificate
from lapseguard.reminders import queries
from lapseguard.reminders.exports import (
    live_reminder_run,
    refresh_reminder_state,
    reminder_write_back,
)
from lapseguard.reminders.queries import daily_reminder_run
from lapseguard.sources.workspace import Workspace
from tests.building import contact, day, make_investigator, submission, make_table_df
from tests.comparing import recorded_writes, count_file_scans, values


@pytest.fixture
def edited_source(spark, tables, output):
    """Return a source that was edited after a daily run and lacks that run's reminder state."""
    unchanged = submission(1, "A", "R1", 10)
    address = "i1@example.org"
    source = tables(
        irb_submissions=[
            unchanged,
            submission(2, "A", "R2", 50),
            submission(3, "A", "R3", 50),
        ],
        investigators=[
            make_investigator(1, "One", address, apl=20, gcp=20, flags=None)
        ],
        projectemails=[contact("A", address)],
    )
    daily_reminder_run(spark, source, output)
    closed = submission(2, "A", "R2", 50, "Closed")
    new = submission(4, "A", "R4", 50)
    renewed = make_investigator(1, "One", address, apl=20, gcp=25, flags=None)
    return tables(irb_submissions=[unchanged, closed, new], investigators=[renewed])


def test_only_new_or_renewed_items_trigger_reminders_after_refresh(
    spark, edited_source, output
):
    items = refresh_reminder_state(spark, edited_source, output, export=edited_source)
    assert values(items, "item", "row_id", "origin", "expirystatus", "first_sent") == [
        ("APL", 1, "kept", None, 1),
        ("GCP", 1, "redated", None, None),
        ("HSP", 1, "kept", None, None),
        ("submission", 1, "kept", "Critical", 1),
        ("submission", 2, "kept", "Closed", 1),
        ("submission", 4, "new", "OK", 0),
    ]
    daily_reminder_run(spark, edited_source, output, EXAMPLE_RUN.on(day(1)))
    queued = (
        Workspace(spark, edited_source, output)
        .outbox.read([day(1)])
        .filter("kind = 'notice'")
    )
    assert values(queued, "regbody", "cert") == [(None, "GCP"), ("R4", None)]


def test_write_back_preserves_later_edits(spark, edited_source, output):
    changes = reminder_write_back(spark, edited_source, output, edited_source).drop(
        "expiry_date"
    )
    assert values(changes, *changes.columns) == [
        ("investigators", 1, "apl_60_day_sent", None, "1"),
        ("irb_submissions", 1, "criticalsent", "0", "1"),
        ("irb_submissions", 1, "expirystatus", "OK", "Critical"),
        ("irb_submissions", 1, "needsattentionsent", "0", "1"),
        # The closed submission keeps its status, but its sent flag is still updated.
        ("irb_submissions", 2, "needsattentionsent", "0", "1"),
    ]


@pytest.mark.parametrize(
    ("job", "status"),
    [
        (queries.needs_attention_notices, "OK"),
        (queries.critical_notices, "Needs Attention"),
        (queries.certificate_reminders, "OK"),
        (queries.certificate_final_reminders, "OK"),
        (daily_reminder_run, "OK"),
    ],
)
def test_each_run_reads_latest_source_without_explicit_refresh(
    spark, tables, output, job, status
):
    def run_and_get_notified_ids(run_date, expiry_offsets):
        source = tables(
            irb_submissions=[
                submission(n, "A", str(n), days, status) for n, days in expiry_offsets
            ],
            investigators=[
                make_investigator(n, "I", "i@example.org", days)
                for n, days in expiry_offsets
            ],
            projectemails=[contact("A", "a@example.org")],
        )
        job(spark, source, output, EXAMPLE_RUN.on(run_date))
        notices = (
            Workspace(spark, {}, output)
            .outbox.read([run_date])
            .filter("kind = 'notice'")
            .collect()
        )
        return {int(row.regbody or row.investigator_id) for row in notices}

    # Rows 2 to 5 each expire one day beyond a horizon and are renewed before becoming due for it.
    first_day_ids = run_and_get_notified_ids(
        day(0), [(1, 5), (2, 8), (3, 31), (4, 32), (5, 62)]
    )
    second_day_ids = run_and_get_notified_ids(
        day(1), [(1, 5), (2, 400), (3, 400), (4, 400), (5, 400), (6, 5)]
    )
    assert 1 in first_day_ids and second_day_ids == {6}
    state = Workspace(spark, {}, output).state
    assert state.version == 2 * len(state.paths)


def test_both_tiers_share_one_submissions_scan(spark, tables):
    rows = [submission(1, "A", "R1", 10), submission(2, "A", "R2", 35)]
    source = tables(
        irb_submissions=rows,
        irb_submissions_later=rows,
        investigators=[],
        investigators_later=[],
        projectemails=[contact("A", "a@example.org")],
    )
    with recorded_writes() as writes:
        notices = live_reminder_run(spark, source)
    assert values(notices, "as_of", "rule", "regbody") == [
        (day(0), "critical", "R1"),
        (day(0), "needs_attention", "R1"),
        (day(0), "needs_attention", "R2"),
        (day(7), "critical", "R2"),
    ]
    # Each run scans once to find due rows and once to store the table.
    # The later run first needs an extra scan to compare it with the stored state.
    assert count_file_scans("/irb_submissions.parquet", *writes.values()) == 2
    assert count_file_scans("/irb_submissions_later.parquet", *writes.values()) == 3


def test_run_preserves_flags_set_by_unknown_rules(spark, output):
    columns = {"lab_ends": F.lit(day(5)), "lab_first": F.lit(0), "lab_final": F.lit(0)}
    investigators = make_table_df(
        spark, "investigators", [make_investigator(1, "One", "i1@example.org")]
    )
    source = {"investigators": investigators.withColumns(columns)}
    rule = replace(CERT_FIRST, name="lab", certificates=(Certificate("LAB", *columns),))
    queries.certificate_reminders(spark, source, output, rule=rule)
    queries.certificate_final_reminders(spark, source, output)
    next_day_messages = queries.certificate_reminders(
        spark, source, output, EXAMPLE_RUN.on(day(1)), rule
    )
    assert values(next_day_messages, "kind") == ["heartbeat"]
