"""Tests for reconciling a run of all four reminder rules with the mail relay's delivery receipts."""

from dataclasses import replace

import pytest

from lapseguard.plans.rules import CRITICAL, NEEDS_ATTENTION
from lapseguard.reminders.settling import settle_reminder_run
from tests.building import (
    TODAY,
    contact,
    day,
    make_investigator,
    submission,
    write_tables,
)
from tests.comparing import recorded_writes, count_file_scans, values


def build_receipt(rule, days_to_expiry, ok, **fields):
    return {
        "rule": rule,
        "as_of": TODAY,
        "expiry_date": day(days_to_expiry),
        "ok": ok,
        **fields,
    }


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    # Synthetic test data with intentional duplicate IDs and null values.
    return write_tables(
        tmp_path_factory.mktemp("input"),
        irb_submissions=[
            *[submission(1, "A", None, 9)] * 2,
            submission(2, "A", None, 9, "Needs Attention", first=1),
            submission(3, None, "R", 9),
            submission(3, "A", "R", 9, "Needs Attention", first=None),
            submission(None, "A", "R", 9),
        ],
        investigators=[
            make_investigator(1, None, "i1@example.org", apl=5, gcp=6, flags=None),
            make_investigator(None, "Nobody", "i2@example.org", apl=5),
        ],
        projectemails=[contact("A", "a@example.org"), contact(None, "b@example.org")],
        run_receipts=[
            *[build_receipt("needs_attention", 9, True, project="A")] * 2,
            build_receipt("critical", 9, False, project="A"),
            build_receipt("critical", 9, True, project="A", regbody="R"),
            build_receipt("critical", 9, True, project="a"),
            build_receipt("cert_first", 5, True, investigator_id=1, cert="APL"),
            build_receipt("cert_final", 5, None, investigator_id=1, cert="APL"),
            build_receipt("cert_final", 6, True, investigator_id=1, cert="GCP"),
        ],
    )


@pytest.fixture(scope="module")
def settled(spark, source):
    with recorded_writes() as writes:
        return settle_reminder_run(spark, source), writes


def test_items_report_delivery_status_and_flag_per_rule(settled):
    items_df, _ = settled
    assert values(items_df, *items_df.columns) == [
        ("cert_final", 1, "APL", False, None),
        ("cert_final", 1, "GCP", True, 1),
        ("cert_first", 1, "APL", True, 1),
        ("cert_first", 1, "GCP", False, None),
        ("critical", 2, None, False, 1),
        ("critical", 3, None, False, 1),
        ("critical", 3, None, True, 1),
        *[("needs_attention", 1, None, True, 1)] * 2,
        ("needs_attention", 3, None, False, None),
        ("needs_attention", 3, None, False, 1),
    ]


def test_rules_on_same_table_share_file_scans(settled):
    items_df, writes = settled
    assert count_file_scans("/state/irb_submissions/", items_df) == 1
    assert count_file_scans("/state/investigators/", items_df) == 1
    # One scan per rule for its notices, one to compute both rules' flags, and one to write the table.
    assert count_file_scans("/investigators.parquet", *writes.values()) == 4


def test_case_sensitivity_is_applied_per_tier(spark, source):
    rules = [NEEDS_ATTENTION, replace(CRITICAL, case_blind=True)]
    delivered_df = settle_reminder_run(spark, source, rules=rules).filter("delivered")
    assert values(delivered_df, "rule", "row_id") == [
        ("critical", 2),
        *[("needs_attention", 1)] * 2,
    ]
