"""Tests for text log parsing. All lines are synthetic, and some are deliberately truncated."""

from datetime import date, datetime

from lapseguard.logs import events
from lapseguard.logs.lines import LINE_KEY
from lapseguard.logs.text_files import read_log_files
from lapseguard.sources.workspace import Workspace
from tests.building import log_file
from tests.comparing import to_row_multiset, values

LOG_LINES = [
    "FLAGGED, id: 1, flag: apl_60_day_sent",
    "STARTED at 2024-01-05 09:00:00, rule: cert_first, horizon: 30",
    "QUEUED, cert: GCP, id: 7, to: a@example.org",
    "relay is slow",
    "SENT at 2024-01-05 09:00:02, to: a@example.org, name: Li, Ko, cert: GCP, expiry: 2024-02-01",
    "QUEUED, cert: HSP, id: 8, to: b@example.org",
    "FAILED at 2024-01-05 09:00:03, error: 550 no mailbox <b@example.org>",
    "  in relay, step 4",
    "  in mailer, step 9",
    "STARTED at 2024-01",
]


def test_log_import_preserves_commas_and_forward_fills_timestamps(spark, tables):
    events_df = events.log_import(spark, tables(log_lines=log_file("a.log", LOG_LINES)))
    rows = {row.line_no: row for row in events_df.collect()}
    assert sorted(rows) == [1, 2, 3, 5, 6, 7]
    assert (rows[1].logged_at, rows[6].logged_at) == (
        None,
        datetime(2024, 1, 5, 9, 0, 2),
    )
    assert (rows[5].name, rows[5].expiry_date, rows[5].error) == (
        "Li, Ko",
        date(2024, 2, 1),
        None,
    )


def test_each_line_is_stored_as_either_parsed_or_unparsed(spark, awkward_data, output):
    events.log_import(spark, awkward_data, output)
    workspace = Workspace(spark, awkward_data, output)
    events_df, unparsed_df, lines_df = (
        workspace.table(name).select(*LINE_KEY)
        for name in ("log_events", "log_leftovers", "log_lines")
    )
    assert to_row_multiset(events_df) + to_row_multiset(unparsed_df) == to_row_multiset(
        lines_df.distinct()
    )


def test_extracts_runs_sends_and_failures_from_raw_file(spark, tmp_path):
    (tmp_path / "mail.log").write_text("\n".join(LOG_LINES))
    source = {"log_lines": read_log_files(spark, str(tmp_path))}
    runs = values(
        events.log_run_summary(spark, source), "start_line", "rule", "outcome"
    )
    assert runs == [(2, "cert_first", "partial"), (10, None, "incomplete")]
    unflagged_df = events.log_unflagged_sends(spark, source)
    assert values(unflagged_df, "line_no", "cert", "investigator_id") == [(5, "GCP", 7)]
    assert to_row_multiset(events.log_error_signatures(spark, source)) == {
        ("# no mailbox <>", 1, 1, 2): 1
    }
