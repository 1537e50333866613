"""Streaming results must match a full batch run, regardless of arrival order or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from lapseguard.plans.context import EXAMPLE_RUN
from lapseguard.reminders.queries import certificate_reminders, daily_reminder_run
from lapseguard.sources.ledger import Ledger
from lapseguard.sources.readers import SchemaMismatch
from lapseguard.sources.scratch import materialize
from lapseguard.sources.snapshots import Snapshots
from lapseguard.sources.workspace import Workspace
from lapseguard.statements import sql_statements
from lapseguard.streaming import bursts, delivery, reminders, submissions
from lapseguard.streaming.keyed_table import KeyedTable
from lapseguard.streaming.running import Pace, filter_by_batch_keys
from tests.awkward import generate_edge_case_tables
from tests.building import (
    contact,
    day,
    make_df,
    make_investigator,
    make_message,
    minutes_after_start,
    receipt,
    submission,
    make_table_df,
    write_file,
)
from tests.comparing import (
    assert_matches_sql,
    get_physical_plan,
    to_row_multiset,
    values,
)
from tests.faults import stopping

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAM_TO_BATCH_READERS = {
    delivery.stream_message_status: delivery.read_message_status,
    delivery.stream_delivery_windows: delivery.read_delivery_windows,
    delivery.stream_unconfirmed_messages: delivery.read_unconfirmed_messages,
    bursts.stream_failure_bursts: bursts.read_failure_bursts,
    submissions.stream_current_approvals: submissions.read_current_approvals,
}


def write_file_atomically(source, table, part, rows):
    """Write to a hidden path and rename it, so streams never read a partial file."""
    temp_path = Path(source, f"{table}.parquet", f".{part}")
    write_file(temp_path, table, rows)
    temp_path.rename(temp_path.with_name(f"{part}.parquet"))


@pytest.fixture
def run_in_pieces(spark, tables, output):
    """Run a job on shuffled input in three parts, injecting one crash between write and commit."""

    def run(job, streamed, last_write):
        data = generate_edge_case_tables(seed=2)
        source = tables(
            **{name: rows for name, rows in data.items() if name not in streamed}
        )
        shuffled = {
            name: Random(0).sample(data[name], len(data[name])) for name in streamed
        }
        for part in range(3):
            for name, rows in shuffled.items():
                write_file_atomically(source, name, part, rows[part::3])
            if part == 0:
                job(spark, source, output, pace=ONE_FILE_PER_BATCH)
        with stopping(*last_write, afterwards=True):
            job(spark, source, output, pace=ONE_FILE_PER_BATCH)
        result = job(spark, source, output, pace=ONE_FILE_PER_BATCH)
        assert not result.isEmpty()
        assert_matches_sql(result, source, sql_statements()[job.__name__])
        return result, Workspace(spark, source, output)

    return run


@pytest.mark.parametrize(
    ("job", "streamed", "last_write"),
    [
        (reminders.stream_approval_notices, ["irb_submissions"], (Ledger, "append")),
        (reminders.stream_certificate_reminders, ["investigators"], (Ledger, "append")),
        (delivery.stream_message_status, ["receipts"], (Snapshots, "publish")),
        (delivery.stream_delivery_windows, ["receipts"], (Snapshots, "publish")),
        (
            delivery.stream_unconfirmed_messages,
            ["outbox", "receipts"],
            (Snapshots, "publish"),
        ),
        (bursts.stream_failure_bursts, ["receipts"], (Ledger, "append_new")),
        (
            submissions.stream_current_approvals,
            ["irb_submissions"],
            (Snapshots, "publish"),
        ),
    ],
)
def test_results_are_unaffected_by_ordering_batching_or_crashes(
    spark, output, run_in_pieces, job, streamed, last_write
):
    result, _ = run_in_pieces(job, streamed, last_write)
    if reader := STREAM_TO_BATCH_READERS.get(job):
        assert to_row_multiset(reader(spark, output)) == to_row_multiset(result)


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (
            reminders.stream_approval_notices,
            "irb_submissions",
            submission(1, "A", None, 10),
        ),
        (
            reminders.stream_certificate_reminders,
            "investigators",
            make_investigator(1, "I", "i@x", 20),
        ),
    ],
)
def test_restart_on_later_day_does_not_duplicate_notices(
    spark, tables, output, job, table, row
):
    source = tables(projectemails=[contact("A", "a@example.org")])
    write_file_atomically(source, table, 0, [row, row])
    with stopping(Ledger, "append", afterwards=True):
        job(spark, source, output)
    assert job(spark, source, output, EXAMPLE_RUN.on(day(2))).count() == 1


def test_restart_months_later_does_not_duplicate_overdue_approval_notice(
    spark, tables, output
):
    job = reminders.stream_approval_notices
    source = tables(projectemails=[contact("A", "a@x.org")])
    write_file_atomically(source, "irb_submissions", 0, [submission(1, "A", None, 10)])
    with stopping(Ledger, "append", afterwards=True):
        job(spark, source, output)
    assert job(spark, source, output, EXAMPLE_RUN.on(day(200))).count() == 1


@pytest.mark.parametrize("streams_first", [True, False])
def test_streams_and_daily_runs_do_not_duplicate_notices(
    spark, tables, output, streams_first
):
    source = tables(projectemails=[contact("A", "a@example.org")])
    write_file_atomically(source, "irb_submissions", 0, [submission(1, "A", None, 10)])
    write_file_atomically(
        source, "investigators", 0, [make_investigator(1, "One", "i1@example.org", 20)]
    )
    streams = [
        reminders.stream_approval_notices,
        reminders.stream_certificate_reminders,
    ]
    jobs = (
        [*streams, daily_reminder_run]
        if streams_first
        else [daily_reminder_run, *streams]
    )
    for day_offset, job in enumerate(jobs):
        job(spark, source, output, EXAMPLE_RUN.on(day(day_offset)))
    notices = Workspace(spark, {}, output).outbox.read().filter("kind = 'notice'")
    assert values(notices, "rule") == ["cert_first", "critical", "needs_attention"]


def test_receipt_batch_is_readable_without_table_rewrite(spark, tables, output):
    cert_fields = {"investigator_id": 1, "cert": "APL", "expiry_date": day(20)}
    investigators = [make_investigator(1, "One", "i1@example.org", 20)]
    source = tables(
        investigators=investigators, outbox=[make_message("m", **cert_fields)]
    )
    write_file_atomically(source, "receipts", 0, [receipt("m", True)])
    with stopping(KeyedTable, "upsert", afterwards=True):
        reminders.stream_receipt_flags(spark, source, output)
    assert not list(Path(output).rglob("investigators"))
    assert values(
        reminders.read_flagged_investigators(spark, output), "apl_60_day_sent"
    ) == [1]
    assert values(certificate_reminders(spark, source, output), "kind") == ["heartbeat"]


def test_small_batch_does_not_shuffle_static_table(spark):
    matched_df = filter_by_batch_keys(
        materialize(spark.range(1)), spark.range(5_000_000), ["id"]
    )
    assert matched_df.collect() == [(0,)]
    assert "SortMergeJoin" not in get_physical_plan(matched_df)


def test_stream_state_excludes_error_text(spark, tmp_path, output):
    # Use random error text so that compression cannot hide it from the file size check.
    error = Random(0).randbytes(200_000).hex()
    write_file_atomically(
        tmp_path,
        "receipts",
        0,
        [receipt("m", False, 0, error + suffix) for suffix in "aab"],
    )
    assert values(
        delivery.stream_message_status(spark, str(tmp_path), output), "attempts"
    ) == [2]
    assert max(path.stat().st_size for path in Path(output).rglob("*")) < 100_000


def test_streamed_receipt_flags_match_batch_job(run_in_pieces):
    job = reminders.stream_receipt_flags
    _, workspace = run_in_pieces(job, ["receipts"], (Snapshots, "publish"))
    investigators = workspace.table("investigators")
    flags = investigators.select("investigator_id", investigators.colRegex("`.*_sent`"))
    assert_matches_sql(
        flags, workspace.source.root, sql_statements()["apply_certificate_receipts"]
    )


def test_synced_rows_are_stored_once_with_unique_ids(run_in_pieces):
    job = submissions.stream_legacy_sync
    result, workspace = run_in_pieces(job, ["projectbodies"], (Snapshots, "publish"))
    row_counts = dict(result.groupBy("outcome").sum("row_count").collect())
    ids = values(workspace.table("irb_submissions"), "submission_id")
    expected_count = (
        workspace.source.table("irb_submissions").count() + row_counts["inserted"]
    )
    assert len(ids) == len(set(ids)) == expected_count
    quarantined_count = workspace.table("quarantined_projectbodies").count()
    assert (
        quarantined_count
        == row_counts["unknown_project"] + row_counts["unknown_regbody"]
    )


def test_late_failure_merges_two_bursts_across_midnight(spark, tmp_path, output):
    source = str(tmp_path)
    columns = ["started_at", "ended_at", "failures", "messages"]
    initial_failures = [
        receipt(f"m{n % 2}", False, n, "421") for n in (948, 949, 950, 970, 971, 972)
    ]
    write_file_atomically(
        source,
        "receipts",
        0,
        initial_failures + [receipt("m0", False, n, "421") for n in (0, 1, 2)],
    )
    assert bursts.stream_failure_bursts(spark, source, output).count() == 3
    write_file_atomically(
        source, "receipts", 1, [receipt("m0", False, 960, "421"), *initial_failures]
    )
    assert values(bursts.stream_failure_bursts(spark, source, output), *columns) == [
        (minutes_after_start(0), minutes_after_start(2), 3, 1),
        (minutes_after_start(948), minutes_after_start(972), 7, 2),
    ]


def test_alert_updates_as_receipts_arrive(spark, tmp_path, output):
    source = str(tmp_path)
    write_file_atomically(source, "outbox", 0, [make_message("m")])
    steps = [(receipt("m", True, 61), ["silent"]), (receipt("m", False, 0), ["failed"])]
    steps += [(receipt("m", True, 60), []), (receipt("m", False, 5), [])]
    for part, (attempt, expected_reasons) in enumerate(steps):
        write_file_atomically(source, "receipts", part, [attempt])
        alerts = delivery.stream_unconfirmed_messages(spark, source, output)
        assert values(alerts, "reason") == expected_reasons


def test_stream_reads_file_with_old_modification_time(spark, tmp_path, output):
    for part in range(2):
        write_file_atomically(tmp_path, "receipts", part, [receipt("m", False, part)])
        mtime = time.time() - part * 1e8
        os.utime(tmp_path / "receipts.parquet" / f"{part}.parquet", (mtime, mtime))
        statuses = delivery.stream_message_status(spark, str(tmp_path), output)
    assert values(statuses, "attempts") == [2]


def test_polling_stream_picks_up_new_files_while_running(spark, tmp_path, output):
    def wait_until_caught_up():
        deadline = time.monotonic() + 60
        while not spark.streams.active and time.monotonic() < deadline:
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        return query

    write_file_atomically(tmp_path, "receipts", 0, [receipt("m", False)])
    trigger = Pace(poll_every="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            delivery.stream_message_status, spark, str(tmp_path), output, trigger
        )
        query = wait_until_caught_up()
        try:
            write_file_atomically(tmp_path, "receipts", 1, [receipt("m", True, 5)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "status", "attempts") == [("delivered", 2)]


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "receipts").mkdir()
    assert delivery.stream_message_status(spark, str(tmp_path)).isEmpty()


def test_stream_rejects_files_missing_a_required_column(spark, tmp_path):
    make_table_df(spark, "receipts", []).drop("ok").write.parquet(
        str(tmp_path / "receipts")
    )
    with pytest.raises(SchemaMismatch, match="ok is missing"):
        delivery.stream_message_status(spark, str(tmp_path))


def test_keyed_table_upsert_is_idempotent_per_batch(spark, output):
    batches = [
        [("a", 1), (None, 1), ("a", 1)],
        [("a", 2)],
        [(None, None), ("b", 3)],
        [("b", 4)],
    ]
    dfs = [make_df(spark, "key string, n bigint", rows) for rows in batches]
    table = KeyedTable(
        Snapshots(spark, output), dfs[0].schema, {"n": F.sum}, max_batches=3
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(dfs[batch_id], batch_id)
    assert values(table.read(), "key", "n") == [(None, 1), ("a", 4), ("b", 7)]
    assert [len(paths) for paths in table.tables.paths.values()] == [2]
