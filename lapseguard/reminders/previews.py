"""Read-only previews of the messages the reminder jobs would send and their send order."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.addresses import (
    HEADER_SEPARATOR,
    LOG_SEPARATOR,
    join_addresses,
)
from lapseguard.functions.dates import days_until
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import (
    CERT_FIRST,
    CERTIFICATE_RULES,
    NEEDS_ATTENTION,
    CertificateRule,
    EscalationTier,
)
from lapseguard.reminders import approvals, certificates
from lapseguard.reminders.approvals import APPROVAL_KEY
from lapseguard.reminders.messages import with_recipient_header
from lapseguard.schemas import DATE, TEXT, build_schema
from lapseguard.sources.readers import Location, open_source, scan_table, scan_tables

# Portable SQL that runs on Spark or a database. `$cutoff` is the latest expiry date that is due.
DUE_CONTACTS_QUERY = """
    SELECT s.project, s.regbody, s.expiry_date, c.emailaddress
    FROM {irb_submissions} s JOIN {projectemails} c ON c.project = s.project
    WHERE s.expirystatus = 'OK' AND s.needsattentionsent = 0
      AND s.expiry_date <= CAST('$cutoff' AS DATE)
"""
DUE_CONTACTS_SCHEMA = build_schema(
    project=TEXT, regbody=TEXT, expiry_date=DATE, emailaddress=TEXT
)

PREVIEW_SUBJECT = "{cert} ends {expiry}"
PREVIEW_BODY = "Hello {name}, your {cert} certificate ends on {expiry}. Days left: {days}. Record {id}."


def certificate_due_counts(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Count the reminders due per rule and certificate before anything is sent."""
    investigators = scan_table(spark, source, "investigators")
    return certificates.count_due(investigators, CERTIFICATE_RULES, run.as_of)


def due_contact_scan(
    spark: SparkSession,
    source: Location,
    run: RunContext = EXAMPLE_RUN,
    sql: str = DUE_CONTACTS_QUERY,
    horizon: int = NEEDS_ATTENTION.horizon,
) -> DataFrame:
    """Query due first-tier submissions joined to their contacts, using SQL on any source type."""
    cutoff = run.as_of + timedelta(horizon)
    return open_source(spark, source).query(
        sql.replace("$cutoff", str(cutoff)), DUE_CONTACTS_SCHEMA
    )


def approval_send_order(
    spark: SparkSession,
    source: Location,
    run: RunContext = EXAMPLE_RUN,
    rule: EscalationTier = NEEDS_ATTENTION,
) -> DataFrame:
    """Assign send positions to a tier's notices, most urgent first."""
    submissions, contacts = scan_tables(
        spark, source, "irb_submissions", "projectemails"
    )
    due = approvals.filter_due_submissions(submissions, rule, run.as_of)
    notices = approvals.aggregate_notices(due, rule).select(*APPROVAL_KEY)
    ordered = approvals.order_approvals(
        approvals.filter_with_contacts(notices, contacts, rule)
    )
    return ordered.withColumn("days_left", days_until(F.col("expiry_date"), run.as_of))


def certificate_send_order(
    spark: SparkSession,
    source: Location,
    run: RunContext = EXAMPLE_RUN,
    rule: CertificateRule = CERT_FIRST,
) -> DataFrame:
    """Assign send positions to a rule's reminders, ordered by certificate, then by urgency."""
    due = certificates.get_due_certificates(
        scan_table(spark, source, "investigators"), rule, run.as_of
    )
    ordered = certificates.order_certificates(due.drop("name", "email_address"))
    return ordered.select("send_position", "cert", "investigator_id", "expiry_date")


def render_messages(
    spark: SparkSession,
    source: Location,
    run: RunContext = EXAMPLE_RUN,
    subject: str = PREVIEW_SUBJECT,
    body: str = PREVIEW_BODY,
) -> DataFrame:
    """Preview the first certificate reminders with custom templates, copied to `run.copy_to`."""
    rule = replace(CERT_FIRST, subject=subject, body=body)
    investigators = scan_table(spark, source, "investigators")
    return certificates.build_certificate_notices(investigators, rule, run).select(
        "investigator_id",
        "cert",
        "subject",
        "body",
        join_addresses(F.col("recipients"), HEADER_SEPARATOR).alias("header_to"),
        join_addresses(F.col("recipients"), LOG_SEPARATOR).alias("log_to"),
    )


def case_blind_notices(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Preview first-tier notices, ignoring case and trailing spaces, with distinct recipients."""
    tier = replace(NEEDS_ATTENTION, case_blind=True, distinct_recipients=True)
    submissions, contacts = scan_tables(
        spark, source, "irb_submissions", "projectemails"
    )
    due = approvals.filter_due_submissions(submissions, tier, run.as_of)
    notices = with_recipient_header(
        approvals.approval_notices(due, contacts, tier, run)
    )
    return notices.select(*APPROVAL_KEY, "submissions", "recipients")
