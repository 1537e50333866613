"""Tests for approximate reports, predicate pushdown and column pruning."""

import re

import pytest
from pyspark.sql import functions as F

from lapseguard.reminders import previews
from lapseguard.reports import addresses, certificates, coverage
from lapseguard.sources.readers import open_source
from lapseguard.statements import sql_statements
from lapseguard.steps import certificates as certificate_steps
from lapseguard.steps import escalation as escalation_steps
from tests.building import day
from tests.comparing import get_physical_plan, run_sql, to_row_multiset

DATASETS = ["office_data", "awkward_data", "empty_data"]


def get_file_scans(df):
    return [line for line in get_physical_plan(df).splitlines() if "FileScan" in line]


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_recipient_reach_is_within_tolerance_of_exact_count(
    spark, request, dataset
):
    source = request.getfixturevalue(dataset)
    expected_dtypes, exact_rows = run_sql(
        source, sql_statements()["exact_recipient_reach"]
    )
    reach_df = addresses.approx_recipient_reach(spark, source)
    estimates = {
        (rule, month, entries): n for rule, month, n, entries in reach_df.collect()
    }
    assert reach_df.dtypes == expected_dtypes
    assert reach_df.count() == len(exact_rows)
    for rule, month, distinct_count, entries in exact_rows:
        assert estimates[rule, month, entries] == pytest.approx(
            distinct_count, rel=0.02, abs=1
        )


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_recipients_includes_frequent_and_excludes_infrequent_addresses(
    spark, request, dataset
):
    source = request.getfixturevalue(dataset)
    expected_dtypes, exact_rows = run_sql(
        source, sql_statements()["exact_recipient_entries"]
    )
    heavy_hitters_df = addresses.heavy_recipients(spark, source)
    exact_counts = dict(exact_rows)
    estimates = dict(heavy_hitters_df.collect())
    total = sum(exact_counts.values())
    assert heavy_hitters_df.dtypes == expected_dtypes
    assert all(
        address in estimates for address, n in exact_counts.items() if n > total / 1000
    )
    assert all(exact_counts[address] >= total / 2000 for address in estimates)
    assert all(
        abs(n - exact_counts[address]) <= total / 4000
        for address, n in estimates.items()
    )


def test_case_insensitive_notices_ignore_case_and_trailing_spaces(spark, awkward_data):
    def uppercase_and_pad(df):
        text_columns = {"project", "regbody", "expirystatus", "emailaddress"} & set(
            df.columns
        )
        return df.withColumns(
            {name: F.concat(F.upper(name), F.lit("  ")) for name in text_columns}
        )

    original_tables = open_source(spark, awkward_data).tables(
        ["irb_submissions", "projectemails"]
    )
    modified_tables = {
        name: uppercase_and_pad(df) for name, df in original_tables.items()
    }
    notices = [
        to_row_multiset(previews.case_blind_notices(spark, source))
        for source in (original_tables, modified_tables)
    ]
    assert notices[0] == notices[1]


def test_due_approval_filters_are_pushed_down(spark, office_data):
    (scan,) = get_file_scans(escalation_steps.critical_notice_keys(spark, office_data))
    assert f"LessThanOrEqual(expiry_date,{day(31)})" in scan
    assert "EqualTo(expirystatus,Needs Attention)" in scan
    assert "irb_number" not in scan


def test_certificate_notices_use_single_filtered_scan_without_shuffle(
    spark, office_data
):
    notices_df = previews.render_messages(spark, office_data)
    (scan,) = get_file_scans(notices_df)
    assert f"LessThanOrEqual(hsp_expiry_date,{day(30)})" in scan
    assert "Or(IsNull(apl_60_day_sent),EqualTo(apl_60_day_sent,0))" in scan
    assert "Exchange" not in get_physical_plan(notices_df)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (certificate_steps.certificates_within_horizon, f"(hsp_expiry_date,{day(7)})"),
        (
            certificate_steps.certificates_awaiting_reminder,
            "EqualTo(hsp_30_day_sent,0)",
        ),
        (certificate_steps.final_reminder_counts, f"(hsp_expiry_date,{day(7)})"),
        (previews.certificate_due_counts, f"(hsp_expiry_date,{day(30)})"),
        (certificates.missed_certificate_reminders, f"(hsp_expiry_date,{day(30)})"),
    ],
)
def test_certificate_filters_are_pushed_down(spark, office_data, query, pushed):
    (scan,) = get_file_scans(query(spark, office_data))
    assert pushed in scan.split("PushedFilters")[1]


def test_approval_lapses_prunes_unused_columns(spark, office_data):
    (scan,) = get_file_scans(coverage.approval_lapses(spark, office_data))
    scanned_columns = re.findall(r"(\w+):(?:string|date)", scan.split("ReadSchema")[1])
    assert scanned_columns == ["project", "regbody", "approval_date", "expiry_date"]
