"""Tests for the certificate jobs, the daily run, and the message history jobs."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapseguard.plans.context import EXAMPLE_RUN
from lapseguard.plans.rules import CERT_FINAL, CERT_FIRST, Certificate
from lapseguard.reminders import history, queries
from lapseguard.reminders.digests import read_digest_items
from lapseguard.reminders.dispatch import outbox_dispatch
from lapseguard.reminders.jobs import run_rules
from lapseguard.reminders.settling import reconcile_receipts
from lapseguard.schemas import OUTBOX
from lapseguard.sources.readers import SchemaMismatch
from lapseguard.sources.workspace import Workspace
from tests.building import (
    ADMIN,
    MONITOR,
    contact,
    day,
    make_investigator,
    make_message,
    receipt,
    submission,
    make_table_df,
)
from tests.comparing import to_row_multiset, values

INVESTIGATORS = [
    make_investigator(1, "One", "i1@example.org", 30, 31),
    make_investigator(2, "Two", "i2@example.org", 0, -1, 7, flags=None),
    make_investigator(3, "Three", None, 5),
    make_investigator(4, "Four", "   ", 5),
    make_investigator(5, "Five", " i5@example.org ", 8),
    make_investigator(
        6, "Six", "i6@example.org", 3, 3, apl_60_day_sent=1, gcp_30_day_sent=1
    ),
    make_investigator(7, None, "i7@example.org", hsp=1),
]
DUE_FOR_FIRST_NOTICE = [
    (1, "APL"),
    (2, "APL"),
    (2, "HSP"),
    (5, "APL"),
    (6, "GCP"),
    (7, "HSP"),
]
DUE_FOR_FINAL_NOTICE = [(2, "APL"), (2, "HSP"), (6, "APL"), (7, "HSP")]


@pytest.fixture
def source(tables):
    return tables(investigators=INVESTIGATORS)


@pytest.fixture
def workspace(spark, source, output):
    return Workspace(spark, source, output)


def get_changed_flags(workspace):
    """Return (investigator_id, column) for each stored value that differs from the input."""
    stored_rows = workspace.table("investigators").orderBy("investigator_id").collect()
    return [
        (row.investigator_id, column)
        for row, original in zip(stored_rows, INVESTIGATORS, strict=True)
        for column in original
        if row[column] != original[column]
    ]


def build_expected_flags(certificates, days):
    return [
        (investigator_id, f"{cert.lower()}_{days}_day_sent")
        for investigator_id, cert in certificates
    ]


def build_receipts(workspace, failing):
    """Build receipts for queued notices, marking the certificates in `failing` as failed."""
    receipt_rows = [
        (
            receipt(row.message_id, False, error="550 no mailbox")
            if (row.investigator_id, row.cert) in failing
            else receipt(row.message_id, True)
        )
        for row in workspace.outbox.read().filter("kind = 'notice'").collect()
    ]
    return make_table_df(workspace.spark, "receipts", receipt_rows)


def test_final_reminder_flags_queued_certificates_and_logs_zero_counts(workspace):
    run_rules(workspace, [CERT_FINAL], EXAMPLE_RUN)
    log = workspace.run_log.read()
    assert (
        values(workspace.outbox.read(), "investigator_id", "cert")
        == DUE_FOR_FINAL_NOTICE
    )
    assert get_changed_flags(workspace) == build_expected_flags(
        DUE_FOR_FINAL_NOTICE, 30
    )
    counts = values(log.filter("event = 'due_count'"), "cert", "n")
    assert counts == [("APL", 2), ("GCP", 0), ("HSP", 2)]
    details = F.from_json("detail", "investigator_id bigint, flag_column string").alias(
        "flag"
    )
    flagged = log.filter("event = 'flag_set'").select(details).select("flag.*")
    assert to_row_multiset(flagged) == to_row_multiset(
        build_expected_flags(DUE_FOR_FINAL_NOTICE, 30)
    )


def test_retry_is_idempotent_and_next_run_emits_heartbeat(spark, source, output):
    first_run, retried_run = (
        to_row_multiset(queries.certificate_reminders(spark, source, output))
        for _ in range(2)
    )
    next_run = queries.certificate_reminders(
        spark, source, output, replace(EXAMPLE_RUN, run_no=2)
    )
    assert retried_run == first_run
    assert first_run.total() == len(DUE_FOR_FIRST_NOTICE)
    assert values(next_run, "kind", "recipients") == [("heartbeat", MONITOR)]


def test_failed_delivery_stays_due_without_blocking_others(workspace):
    run_rules(workspace, [CERT_FIRST], EXAMPLE_RUN, await_receipts=True)
    assert get_changed_flags(workspace) == []
    reconcile_receipts(
        workspace,
        [CERT_FIRST],
        EXAMPLE_RUN,
        build_receipts(workspace, failing=[(2, "APL")]),
    )
    assert get_changed_flags(workspace) == build_expected_flags(
        [due for due in DUE_FOR_FIRST_NOTICE if due != (2, "APL")], 60
    )
    failures = workspace.run_log.read().filter("event = 'failed'")
    assert values(failures, "cert", "error") == [("APL", "550 no mailbox")]

    run_rules(workspace, [CERT_FIRST], replace(EXAMPLE_RUN, run_no=2))
    requeued = workspace.outbox.read().filter("run_no = 2")
    assert values(requeued, "investigator_id", "cert") == [(2, "APL")]


def test_emits_one_heartbeat_and_sets_no_flags_when_all_deliveries_fail(workspace):
    run_rules(workspace, [CERT_FIRST], EXAMPLE_RUN, await_receipts=True)
    for _ in range(2):
        counts = reconcile_receipts(
            workspace,
            [CERT_FIRST],
            EXAMPLE_RUN,
            build_receipts(workspace, DUE_FOR_FIRST_NOTICE),
        )
    assert counts == {"cert_first": 0}
    assert get_changed_flags(workspace) == []
    assert values(
        workspace.outbox.read().filter("kind = 'heartbeat'"), "recipients"
    ) == [[MONITOR]]
    assert workspace.run_log.read().filter("event = 'failed'").count() == len(
        DUE_FOR_FIRST_NOTICE
    )


def test_new_certificate_type_requires_only_configuration(spark, output):
    null_flag = F.lit(None).cast("int")
    columns = {
        "lab_ends": F.lit(day(45)),
        "lab_first": null_flag,
        "lab_final": null_flag,
    }
    investigators = make_table_df(
        spark, "investigators", INVESTIGATORS[:1]
    ).withColumns(columns)
    rule = replace(CERT_FIRST, horizon=45, certificates=(Certificate("LAB", *columns),))
    notices = queries.certificate_reminders(
        spark, {"investigators": investigators}, output, rule=rule
    )
    assert values(notices, "cert") == ["LAB"]
    stored = Workspace(spark, {}, output).table("investigators")
    assert values(stored, "lab_first", "lab_final", "apl_60_day_sent") == [(1, None, 0)]


def test_schema_mismatch_fails_only_dependent_rules(spark, output):
    source = {
        "irb_submissions": make_table_df(spark, "irb_submissions", []).drop(
            "criticalsent"
        ),
        "projectemails": make_table_df(spark, "projectemails", []),
        "investigators": make_table_df(spark, "investigators", INVESTIGATORS),
    }
    with pytest.raises(ExceptionGroup) as exc_info:
        queries.daily_reminder_run(spark, source, output)
    assert exc_info.group_contains(SchemaMismatch)

    workspace = Workspace(spark, source, output)
    expected_error = "SchemaMismatch: irb_submissions: criticalsent is missing"
    failures = values(
        workspace.run_log.read().filter("event = 'run_failed'"), "rule", "error"
    )
    assert failures == [
        ("critical", expected_error),
        ("needs_attention", expected_error),
    ]
    assert set(get_changed_flags(workspace)) == {
        *build_expected_flags(DUE_FOR_FIRST_NOTICE, 60),
        *build_expected_flags(DUE_FOR_FINAL_NOTICE, 30),
    }


def test_outbox_append_deduplicates_only_against_same_day_notices(
    spark, tables, source, workspace
):
    cert_fields = {"cert": "APL", "expiry_date": day(0), "investigator_id": 2}
    existing_messages = [
        make_message("same day", as_of=day(-1), **cert_fields),
        make_message(
            "earlier", as_of=day(-2), cert="HSP", expiry_date=day(7), investigator_id=2
        ),
    ]
    tables(outbox=existing_messages)
    for _ in range(2):
        appended = history.outbox_append(spark, source, workspace.root)
    expected = [(2, "GCP"), (2, "HSP"), (5, "APL"), (6, "GCP"), (7, "HSP")]
    assert values(appended, "investigator_id", "cert") == expected
    assert f" i5@example.org , {ADMIN}" in values(appended, "recipients")
    preserved = workspace.outbox.read().filter("run_no IS NULL")
    assert values(preserved, *OUTBOX.names) == values(
        workspace.table("outbox"), *OUTBOX.names
    )


@pytest.mark.parametrize(
    "job",
    [
        history.run_log_append,
        queries.certificate_flag_update,
        history.apply_certificate_receipts,
    ],
)
def test_job_is_idempotent(spark, awkward_data, output, job):
    assert to_row_multiset(job(spark, awkward_data, output)) == to_row_multiset(
        job(spark, awkward_data, output)
    )


def test_existing_heartbeat_is_not_duplicated(spark, tables, source, workspace):
    existing_messages = [
        make_message("a", as_of=day(-1)),
        make_message("b", as_of=day(-2), kind="heartbeat"),
    ]
    tables(outbox=existing_messages, receipts=[receipt("a", False), receipt("b", True)])
    runs = history.heartbeat_if_none_delivered(spark, source, workspace.root)
    assert values(runs, "heartbeat_to") == [MONITOR, MONITOR]
    assert values(workspace.outbox.read(), "kind", "as_of") == [("heartbeat", day(-1))]


def test_each_address_gets_one_digest(spark, awkward_data, output):
    due = queries.recipient_digest(spark, awkward_data, output)
    digests = Workspace(spark, awkward_data, output).outbox.read()
    assert values(digests, "recipients") == [
        [address] for address in values(due, "address")
    ]


def test_digest_joins_to_all_its_items_on_message_id(spark, tables, output):
    office_email = "office@example.org"
    source = tables(
        irb_submissions=[
            *(submission(submission_id, "A", "R1", 9) for submission_id in (1, 2)),
            submission(3, "A", None, 50),
            submission(4, "B", "R2", -3),
            submission(5, "B", "R3", 99),
        ],
        projectemails=[
            contact("A", office_email),
            contact("B", office_email.upper()),
            contact("B", "b@x.org"),
        ],
        investigators=[
            make_investigator(7, "Seven", f" {office_email}", gcp=5, hsp=99)
        ],
    )
    for _ in range(2):
        queries.recipient_digest(spark, source, output)
    digests = Workspace(spark, {}, output).outbox.read()
    digest_recipients = digests.select("message_id", "recipients")
    items = digest_recipients.join(read_digest_items(spark, output), "message_id")
    assert values(items, *items.columns[1:]) == [
        (["b@x.org"], "B", "R2", None, None, day(-3)),
        ([office_email], None, None, 7, "GCP", day(5)),
        ([office_email], "A", None, None, None, day(50)),
        ([office_email], "A", "R1", None, None, day(9)),
        ([office_email], "B", "R2", None, None, day(-3)),
    ]
    assert all(
        "2024-12-29: the approval of B by R2" in body
        for body in values(digests, "body")
    )


def test_dispatch_files_are_sorted_by_urgency(spark, source, output, tmp_path):
    queries.certificate_reminders(spark, source, output)
    outbox_dispatch(spark, output, str(tmp_path / "relay"))
    (partition_dir,) = tmp_path.glob(
        "relay/findings/dispatch/*/as_of=2025-01-01/rule=cert_first"
    )
    tables = map(pq.read_table, sorted(partition_dir.glob("*.parquet")))
    rows = [row for table in tables for row in table.to_pylist()]
    assert [row["send_position"] for row in rows] == [1, 2, 3, 4, 5, 6]
    send_order = [(row["investigator_id"], row["cert"]) for row in rows if row["body"]]
    assert send_order == [
        (2, "APL"),
        (5, "APL"),
        (1, "APL"),
        (6, "GCP"),
        (7, "HSP"),
        (2, "HSP"),
    ]


def test_retry_queue_contains_complete_messages(spark, tables, output):
    attempts = [
        receipt("lost", False),
        receipt("late", False),
        receipt("late", True, 90),
    ]
    source = tables(
        outbox=[make_message("lost"), make_message("late")], receipts=attempts
    )
    history.retry_queue(spark, source, output)
    (queued,) = Workspace(spark, source, output).findings.table("retry_queue").collect()
    assert queued.asDict().items() >= make_message("lost").items()
