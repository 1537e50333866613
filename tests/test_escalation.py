"""End-to-end tests for the approval jobs, covering the outbox, stored table and run log."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapseguard.plans.context import EXAMPLE_RUN
from lapseguard.plans.rules import CRITICAL, NEEDS_ATTENTION, TIERS
from lapseguard.reminders import history, queries
from lapseguard.reminders.approvals import escalate
from lapseguard.reminders.catch_up import catch_up
from lapseguard.reminders.jobs import run_rules
from lapseguard.reminders.settling import reconcile_receipts
from lapseguard.sources.ledger import Ledger
from lapseguard.sources.snapshots import Snapshots
from lapseguard.sources.workspace import Workspace
from tests.building import (
    ADMIN,
    MONITOR,
    contact,
    day,
    receipt,
    submission,
    make_table_df,
)
from tests.comparing import to_row_multiset, values
from tests.faults import stopping

A1 = "a1@example.org"
A2 = "a2@example.org"
B1 = "b1@example.org"
CONTACTS = [
    contact("A", A2),
    contact("A", A1),
    contact("B", B1),
    contact("D", "d1@example.org"),
]

SUBMISSION_WITHOUT_CONTACT = submission(8, "C", "R1", 40)
SUBMISSIONS = [
    submission(1, "A", "R1", 61),
    submission(2, "A", "R2", 62),
    submission(3, "B", "R1", 31, "Needs Attention", first=1),
    submission(4, "B", "R2", 32, "Needs Attention", first=1),
    submission(5, "A", "R3", -10),
    submission(6, "B", "R3", None),
    submission(7, "B", "R4", 10, first=None),
    SUBMISSION_WITHOUT_CONTACT,
    submission(9, "A", "R1", 61),
    submission(10, "B", "R1", 31, "Needs Attention", first=0),
    submission(11, "A", "R4", 5, "Critical", first=1, second=1),
    submission(12, "A", "R5", 5, first=1),
]


@pytest.fixture
def source(tables):
    return tables(irb_submissions=SUBMISSIONS, projectemails=CONTACTS)


@pytest.fixture
def reopen(spark, source, output):
    """Return a factory that reopens the test workspace, simulating a new process."""
    return lambda: Workspace(spark, source, output)


def get_changed_submission_ids(workspace):
    before = workspace.source.table("irb_submissions")
    after = workspace.table("irb_submissions")
    assert after.count() == before.count()
    return values(after.exceptAll(before), "submission_id")


def test_first_tier_notifies_contacts_once_per_submission_and_advances_all_due(
    spark, source, output, reopen
):
    notices = queries.needs_attention_notices(spark, source, output)
    assert values(notices, "regbody", "recipients") == [
        ("R1", f"{A1}, {A1}, {A2}, {A2}, {ADMIN}"),
        ("R3", f"{A1}, {A2}, {ADMIN}"),
    ]
    assert get_changed_submission_ids(reopen()) == [1, 5, 8, 9]
    assert values(reopen().run_log.read(), "event", "n") == [
        ("due_count", 2),
        ("queued", None),
        ("queued", None),
        ("rows_updated", 4),
        ("started", 61),
    ]


def test_second_tier_queues_separate_notices_when_first_tier_flags_differ(reopen):
    run_rules(reopen(), [CRITICAL], EXAMPLE_RUN)
    messages = reopen().outbox.read()
    assert values(messages, "recipients") == [[B1, B1, ADMIN]] * 2
    assert len(set(values(messages, "message_id"))) == 2
    assert get_changed_submission_ids(reopen()) == [3, 10]


def test_advance_on_delivery_skips_submissions_without_contacts(reopen):
    (outcome,) = run_rules(
        reopen(), [replace(NEEDS_ATTENTION, advance="delivered")], EXAMPLE_RUN
    )
    assert (get_changed_submission_ids(reopen()), outcome.rows_updated) == (
        [1, 5, 9],
        3,
    )


def test_case_insensitive_tier_advances_rows_and_preserves_original_keys(
    spark, tables, output
):
    rows = [submission(1, "a ", "r1", 9, "ok"), submission(2, " A", "R1", 9)]
    workspace = Workspace(
        spark, tables(irb_submissions=rows, projectemails=CONTACTS), output
    )
    tier = replace(NEEDS_ATTENTION, case_blind=True, advance="delivered")
    run_rules(workspace, [tier], EXAMPLE_RUN)
    stored = values(workspace.table("irb_submissions"), "project", "expirystatus")
    assert stored == [(" A", "OK"), ("a ", "Needs Attention")]


@pytest.mark.parametrize(
    ("advance", "by_shared_id"), [("eligible", []), ("delivered", ["R9"])]
)
def test_both_tiers_handle_null_keys_and_duplicate_ids(
    spark, tables, output, advance, by_shared_id
):
    # Synthetic rows that are intentionally invalid.
    rows = [
        *[submission(1, "B", None, 9)] * 2,
        submission(2, "B", "R2", 50),
        submission(2, "B", "R9", 9, "Closed"),
        submission(None, "B", "R3", 9, "Needs Attention", first=None),
        submission(4, None, "R4", 9),
        submission(5, "B", "R5", 9, None),
        submission(6, "B", "R6", None),
    ]
    workspace = Workspace(
        spark, tables(irb_submissions=rows, projectemails=CONTACTS), output
    )
    run_rules(
        workspace, [replace(tier, advance=advance) for tier in TIERS], EXAMPLE_RUN
    )
    assert values(workspace.outbox.read(), "rule", "regbody") == [
        *[("critical", board) for board in (None, "R3", *by_shared_id)],
        *[("needs_attention", board) for board in (None, "R2")],
    ]


def test_missing_flag_column_does_not_block_other_tiers(reopen):
    with pytest.raises(Exception, match="boardsent"):
        run_rules(
            reopen(),
            [replace(CRITICAL, flag="boardsent"), NEEDS_ATTENTION],
            EXAMPLE_RUN,
        )
    assert values(reopen().run_log.read().filter("event = 'run_failed'"), "rule") == [
        "critical"
    ]
    assert get_changed_submission_ids(reopen()) == [1, 5, 8, 9]


def test_emits_one_heartbeat_and_updates_no_rows_when_no_contacts_match(
    spark, tables, output
):
    source = tables(
        irb_submissions=[SUBMISSION_WITHOUT_CONTACT], projectemails=CONTACTS
    )
    for _ in range(2):
        messages = queries.needs_attention_notices(spark, source, output)
    assert values(messages, "kind", "project", "recipients") == [
        ("heartbeat", None, MONITOR)
    ]
    assert get_changed_submission_ids(Workspace(spark, source, output)) == []


def test_extra_columns_are_preserved(spark, output):
    extended = make_table_df(spark, "irb_submissions", SUBMISSIONS).withColumn(
        "shelf", F.lit(7)
    )
    contacts = make_table_df(spark, "projectemails", CONTACTS)
    source = {"irb_submissions": extended, "projectemails": contacts}
    queries.escalate_approvals(spark, source, output)
    stored = Workspace(spark, {}, output).table("irb_submissions")
    assert (stored.dtypes, values(stored, "shelf")) == (
        extended.dtypes,
        [7] * len(SUBMISSIONS),
    )


@pytest.mark.parametrize(
    "fault",
    [
        pytest.param((Ledger, "append_new", 1), id="before the first tier's messages"),
        pytest.param(
            (Ledger, "append_new", 2, True), id="after the second tier's messages"
        ),
        pytest.param((Snapshots, "publish"), id="before the table is published"),
        pytest.param((Ledger, "append_new", 3), id="before the log"),
    ],
)
def test_retry_after_failure_matches_uninterrupted_run(reopen, fault):
    with stopping(*fault):
        run_rules(reopen(), TIERS, EXAMPLE_RUN)
    run_rules(reopen(), TIERS, EXAMPLE_RUN)

    messages = reopen().outbox.read()
    log = reopen().run_log.read()
    assert values(messages, "kind", "rule", "regbody") == [
        *[("notice", "critical", board) for board in ("R1", "R1", "R3")],
        *[("notice", "needs_attention", board) for board in ("R1", "R3")],
    ]
    assert get_changed_submission_ids(reopen()) == [1, 3, 5, 8, 9, 10]
    assert values(log.filter("event = 'queued'"), "message_id") == values(
        messages, "message_id"
    )
    assert set(values(log.filter("event = 'run_failed'"), "error")) == {
        "OSError: power cut"
    }


def test_simulated_restart_stores_both_tiers_without_heartbeat(spark, source, reopen):
    queries.escalation_restart(spark, source, reopen().root)
    assert get_changed_submission_ids(reopen()) == [1, 3, 5, 8, 9, 10]
    assert values(reopen().outbox.read(), "kind") == ["notice"] * 5


@pytest.mark.parametrize(
    ("advance", "delivered_boards", "expected"),
    [
        ("eligible", ["R3"], [1, 5, 8, 9]),
        ("eligible", [], []),
        ("delivered", ["R1", "R3"], [1, 5, 9]),
        ("delivered", ["R3"], [5]),
    ],
)
def test_receipts_determine_which_submissions_advance(
    spark, reopen, advance, delivered_boards, expected
):
    tier = replace(NEEDS_ATTENTION, advance=advance)
    run_rules(reopen(), [tier], EXAMPLE_RUN, await_receipts=True)
    queued = reopen().outbox.read().collect()
    receipt_rows = [
        receipt(row.message_id, row.regbody in delivered_boards) for row in queued
    ]
    reconcile_receipts(
        reopen(), [tier], EXAMPLE_RUN, make_table_df(spark, "receipts", receipt_rows)
    )
    assert get_changed_submission_ids(reopen()) == expected
    assert values(reopen().outbox.read(), "kind") == ["notice", "notice"]


def test_reconciliation_does_not_advance_submission_past_unqueued_notice(spark, reopen):
    run_rules(reopen(), TIERS, EXAMPLE_RUN, await_receipts=True)
    receipt_rows = [
        receipt(row.message_id, True) for row in reopen().outbox.read().collect()
    ]
    for _ in range(2):
        reconcile_receipts(
            reopen(), TIERS, EXAMPLE_RUN, make_table_df(spark, "receipts", receipt_rows)
        )
    statuses = dict(
        values(reopen().table("irb_submissions"), "submission_id", "expirystatus")
    )
    assert (statuses[3], statuses[5]) == ("Critical", "Needs Attention")


def test_apply_approval_receipts_is_idempotent(spark, awkward_data, output):
    changes = history.apply_approval_receipts(spark, awkward_data, output)
    changed_ids = get_changed_submission_ids(Workspace(spark, awkward_data, output))
    assert changed_ids == values(changes, "submission_id") != []
    assert history.apply_approval_receipts(spark, awkward_data, output).isEmpty()


def test_each_run_with_nothing_due_emits_one_heartbeat(spark, source, output, reopen):
    for _ in range(2):
        queries.heartbeat_if_none_due(
            spark, source, output, run_dates=[day(-72), day(-71), day(0)]
        )
    assert values(reopen().outbox.read(), "rule", "as_of") == [
        ("critical", day(-72)),
        ("critical", day(-71)),
        ("needs_attention", day(-72)),
    ]


def test_interrupted_backfill_matches_daily_runs(spark, source, reopen):
    daily_workspace = Workspace(spark, source)
    runs = [EXAMPLE_RUN.on(day(offset)) for offset in range(-1, 3)]
    expected = [
        outcome for run in runs for outcome in run_rules(daily_workspace, TIERS, run)
    ]

    with stopping(Snapshots, "publish", on_call=2):
        catch_up(reopen(), TIERS, runs[0], runs[-1].as_of, days_per_step=2)
    assert (
        catch_up(reopen(), TIERS, runs[0], runs[-1].as_of, days_per_step=2) == expected
    )

    assert reopen().state.version == 2
    assert to_row_multiset(reopen().table("irb_submissions")) == to_row_multiset(
        daily_workspace.table("irb_submissions")
    )
    columns = ["as_of", "message_id", "recipients", "body"]
    assert values(reopen().outbox.read(), *columns) == values(
        daily_workspace.outbox.read(), *columns
    )


def test_backfill_resumes_after_last_completed_day(spark, source, output, reopen):
    with stopping(Snapshots, "publish", on_call=3, afterwards=True):
        queries.missed_days_catch_up(spark, source, output)
    assert max(values(reopen().outbox.read(), "as_of")) == day(2)
    assert queries.missed_days_catch_up(spark, source, output).count() == 14
    assert reopen().state.version == 7


def test_backfill_includes_days_before_a_completed_day(spark, source, output, reopen):
    queries.missed_days_catch_up(spark, source, output, EXAMPLE_RUN.on(day(3)), day(3))
    outcomes = queries.missed_days_catch_up(spark, source, output, days_per_step=7)
    assert values(outcomes, "as_of") == [day(offset // 2) for offset in range(14)]
    notices = reopen().outbox.read().filter("kind = 'notice'")
    assert set(values(notices, "as_of")) == {day(3)}


def simulate_escalation_rules(rows, run_dates):
    """Apply the rules row by row for each date; return final rows and (id, date, tier) transitions."""
    rows, transitions = [dict(row) for row in rows], []
    for run_date in run_dates:
        for tier in TIERS:
            due_rows = [
                row
                for row in rows
                if (row["expirystatus"], row[tier.flag]) == (tier.from_status, 0)
                and (row["expiry_date"] - run_date).days <= tier.horizon
            ]
            if any(row["project"] == "A" for row in due_rows):
                for row in due_rows:
                    row.update({"expirystatus": tier.to_status, tier.flag: 1})
                    transitions.append((row["submission_id"], run_date, tier.name))
    return rows, transitions


SUBMISSION_STRATEGY = st.tuples(
    st.sampled_from(["A", "C", "C", None]),
    st.just("R1"),
    st.integers(29, 37) | st.integers(59, 67),
    st.sampled_from(["OK", "Needs Attention"]),
    st.sampled_from([0, 0, 0, 1, None]),
    st.sampled_from([0, 0, 0, 1, None]),
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(SUBMISSION_STRATEGY, min_size=8, max_size=20))
def test_multi_day_escalation_matches_daily_simulation(spark, submission_args):
    rows = [
        submission(submission_id, *args)
        for submission_id, args in enumerate(submission_args)
    ]
    run_dates = [day(offset) for offset in range(5)]
    expected_rows, expected_transitions = simulate_escalation_rules(rows, run_dates)
    input_df, expected_df = (
        make_table_df(spark, "irb_submissions", data) for data in (rows, expected_rows)
    )
    contacts = make_table_df(spark, "projectemails", CONTACTS)
    escalation = escalate(input_df, contacts, TIERS, run_dates[0], run_dates[-1])
    transitions = [
        (row.submission_id, row.as_of, tier.name)
        for tier, escalated_df in escalation.taken.items()
        for row in escalated_df.collect()
    ]
    assert to_row_multiset(escalation.submissions) == to_row_multiset(expected_df)
    assert sorted(transitions) == sorted(expected_transitions)


@pytest.mark.parametrize(
    ("tiers", "problem"),
    [
        (TIERS[::-1], "earlier tier"),
        ([replace(CRITICAL, advance="delivered")], "day by day"),
    ],
)
def test_multi_day_escalation_rejects_unsupported_tiers(spark, tiers, problem):
    inputs = make_table_df(spark, "irb_submissions", []), make_table_df(
        spark, "projectemails", []
    )
    with pytest.raises(ValueError, match=problem):
        escalate(*inputs, tiers, day(0), day(1))
