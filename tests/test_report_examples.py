"""Tests for the reports on small inputs with hand-computed expected results."""

from lapseguard.reports import certificates, compliance, delivery, escalation
from lapseguard.steps import wording
from tests.building import (
    ADMIN,
    contact,
    day,
    make_investigator,
    make_message,
    minutes_after_start,
    receipt,
    submission,
)
from tests.comparing import to_row_multiset


def test_unreachable_approvals_report_first_matching_reason(spark, tables):
    rows = [
        submission(n, project, "R", 9)
        for n, project in enumerate([None, "A", "B", "C"])
    ]
    contacts = [
        contact("B", " "),
        contact("B", None),
        contact("C", ""),
        contact("C", "c@x.org"),
    ]
    source = tables(
        irb_submissions=[*rows, submission(9, "A", "R", 62)], projectemails=contacts
    )
    unreachable_df = escalation.unreachable_approvals(spark, source).select(
        "submission_id", "reason"
    )
    assert dict(unreachable_df.collect()) == {
        0: "no_project",
        1: "no_contact",
        2: "blank_contacts",
    }


def test_stuck_submissions_match_no_escalation_tier(spark, tables):
    states = [
        (" ", 0),
        ("ok ", 0),
        ("OK", None),
        ("OK", 2),
        ("OK", 0),
        ("Closed", None),
    ]
    rows = [submission(n, "A", "R", 61, *state) for n, state in enumerate(states)]
    stuck_df = escalation.stuck_submissions(spark, tables(irb_submissions=rows))
    reasons = ["missing_status", "status_spelling", "null_flag", "flag_already_set"]
    assert to_row_multiset(
        stuck_df.select("submission_id", "reason")
    ) == to_row_multiset(enumerate(reasons))


def test_approval_is_superseded_only_by_later_expiry_for_same_regbody(spark, tables):
    expiries = [
        ("R1", 9),
        ("R1", 300),
        ("R1", 300),
        ("R2", 9),
        ("R2", 9),
        (None, 9),
        (None, 300),
    ]
    rows = [
        submission(n, "A", *regbody_expiry) for n, regbody_expiry in enumerate(expiries)
    ]
    superseded_df = escalation.superseded_approvals(spark, tables(irb_submissions=rows))
    assert superseded_df.collect() == [(0, day(9), 2, day(300))]


def test_notice_is_matched_to_next_renewal(spark, tables):
    filings = [("Renewal", -1), ("Amendment", 2), ("Renewal", 12), ("Renewal", 12)]
    rows = [
        submission(
            n,
            "A",
            "R",
            400,
            submission_type=submission_type,
            submission_date=day(day_offset),
        )
        for n, (submission_type, day_offset) in enumerate(filings)
    ]
    notices = [
        make_message(p, "critical", project=p, regbody="R", expiry_date=day(11))
        for p in "AB"
    ]
    renewals_df = escalation.renewal_after_notice(
        spark, tables(irb_submissions=rows, outbox=notices)
    )
    assert to_row_multiset(renewals_df.drop("rule")) == to_row_multiset(
        [("A", 2, 12, False), ("B", None, None, False)]
    )


def test_transfers_require_agreement_and_approval(spark, tables):
    def make_transfer(project, institution, **fields):
        return {"project": project, "mta_institution": institution, **fields}

    samples = [
        make_transfer("A", "J", sample_type=sample_type)
        for sample_type in ("S", "S", None)
    ]
    source = tables(
        mta_tracking=[make_transfer(*pair, regbody="R") for pair in ("AI", "BJ", "CI")],
        sample_tracking=[*samples, make_transfer("A", "I"), make_transfer("D", None)],
        irb_submissions=[submission(1, "A", "R", -1), submission(2, "B", "R", 0)],
    )
    assert compliance.samples_without_agreement(spark, source).collect() == [
        ("A", "J", 3, 1, True)
    ]
    unapproved_df = compliance.transfers_without_approval(spark, source)
    assert to_row_multiset(unapproved_df) == to_row_multiset(
        [("A", "I", "R", day(-1), 1), ("C", "I", "R", None, 0)]
    )


def test_delivery_reports_for_single_address_with_five_notices(spark, tables):
    outbox = [
        make_message(f"m{n}", as_of=day(n), queued_at=minutes_after_start(n))
        for n in (0, 1, 2, 7, 8)
    ]
    outcomes = [("m0", True)] * 2 + [
        ("m1", False),
        ("m1", True),
        ("m2", False),
        ("m7", False),
    ]
    source = tables(outbox=outbox, receipts=[receipt(*outcome) for outcome in outcomes])
    repeated_df = delivery.repeated_notices(spark, source).select(
        "messages", "last_as_of"
    )
    assert repeated_df.collect() == [(2, day(1))]
    failing_df = delivery.failing_addresses(spark, source)
    assert failing_df.collect() == [
        ("someone@example.org", 2, minutes_after_start(2), minutes_after_start(1))
    ]
    rates = dict(
        delivery.delivery_daily_rates(spark, source)
        .select("as_of", "rate_7d")
        .collect()
    )
    assert rates == {day(0): 1, day(1): 1, day(2): 2 / 3, day(7): 1 / 3, day(8): 0}
    idle_rule_gaps = [
        (rule, day(0), day(8), 9)
        for rule in ("needs_attention", "critical", "cert_final")
    ]
    cert_first_gap = ("cert_first", day(3), day(6), 4)
    assert to_row_multiset(delivery.missed_runs(spark, source)) == to_row_multiset(
        [*idle_rule_gaps, cert_first_gap]
    )


def test_notice_coverage_audit_reports_delivery_independently_of_sent_flag(
    spark, tables
):
    notice_fields = {"project": "A", "expiry_date": day(62)}
    regbodies = [None, "R", "S"]
    source = tables(
        irb_submissions=[
            submission(n, "A", regbody, 62, first=n)
            for n, regbody in enumerate(regbodies)
        ],
        outbox=[
            make_message("lost", "needs_attention", regbody="R", **notice_fields),
            make_message("late", "needs_attention", as_of=day(5), **notice_fields),
        ],
        receipts=[receipt("lost", False), receipt("late", True)],
    )
    audit_df = delivery.notice_coverage_audit(spark, source)
    assert to_row_multiset(
        audit_df.select("regbody", "outcome", "days_late", "flagged")
    ) == to_row_multiset(
        [
            (None, "delivered", 4, False),
            ("R", "undelivered", None, True),
            ("S", "never_queued", None, False),
        ]
    )


def test_handles_investigators_with_missing_address_or_name(spark, tables):
    investigators = [
        make_investigator(1, None, " ", -1, 30, 31),
        make_investigator(2, "Two", "\t", 0),
    ]
    source = tables(investigators=investigators)
    missed_df = certificates.missed_certificate_reminders(spark, source).drop(
        "expiry_date"
    )
    expected = [(1, "APL", -1, "expired_unreminded"), (1, "GCP", 30, "no_address")]
    assert to_row_multiset(missed_df) == to_row_multiset(expected)
    assert wording.investigator_headers(spark, source).collect() == [
        (2, f"\t, {ADMIN}")
    ]
    formatted_df = wording.investigators_as_text(spark, source).select(
        "name", "gcp_expiry_date"
    )
    assert to_row_multiset(formatted_df) == to_row_multiset(
        [("", "2025-01-31"), ("Two", "")]
    )
