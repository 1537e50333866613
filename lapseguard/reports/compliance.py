"""Compliance reports on project approvals, staff certificates and sample transfer agreements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.predicates import any_of, non_blank
from lapseguard.functions.text import canonical
from lapseguard.operators.columns import filter_not_null
from lapseguard.operators.integrity import find_orphan_rows
from lapseguard.operators.joins import lookup_join, with_match_flag
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import CERTIFICATES
from lapseguard.reminders.contacts import get_project_addresses
from lapseguard.schemas import PROJECT_BOARD_KEY
from lapseguard.sources.readers import Location, scan_tables

_AGREEMENT_KEY = ["project", "mta_institution"]


def samples_without_agreement(spark: SparkSession, source: Location) -> DataFrame:
    """Find samples shipped to an institution with which their project has no transfer agreement."""
    samples, agreements = scan_tables(spark, source, "sample_tracking", "mta_tracking")
    shipments = samples.groupBy(_AGREEMENT_KEY).agg(
        F.count("*").alias("samples"),
        F.count_distinct("sample_type").alias("sample_types"),
    )
    unmatched = find_orphan_rows(shipments, agreements, _AGREEMENT_KEY)
    return with_match_flag(unmatched, agreements, ["project"], "project_has_agreement")


def transfers_without_approval(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Find transfer agreements with no active approval at their board, and count their samples."""
    agreements, samples, submissions = scan_tables(
        spark, source, "mta_tracking", "sample_tracking", "irb_submissions"
    )
    columns = [*_AGREEMENT_KEY, "regbody"]
    complete_agreements = (
        filter_not_null(agreements, columns).select(columns).distinct()
    )
    last_expiry = F.col("last_expiry")
    with_expiry = lookup_join(
        complete_agreements,
        _get_latest_expiry_per_board(submissions),
        PROJECT_BOARD_KEY,
    )
    unapproved = with_expiry.filter(last_expiry.isNull() | (last_expiry < run.as_of))
    sample_counts = samples.groupBy(_AGREEMENT_KEY).agg(F.count("*").alias("samples"))
    return lookup_join(unapproved, sample_counts, _AGREEMENT_KEY).fillna({"samples": 0})


def project_compliance_summary(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Return one row per project summarising its approvals, contacts and their certificates.

    Each table is aggregated by its join key first, so shared mailboxes do not cause join fan-out.
    """
    projects, submissions, contacts, investigators = scan_tables(
        spark, source, "projects", "irb_submissions", "projectemails", "investigators"
    )
    has_expired = F.col("last_expiry") < run.as_of
    approval_stats = (
        _get_latest_expiry_per_board(submissions)
        .groupBy("project")
        .agg(
            F.count("*").alias("boards"),
            F.count_if(has_expired).alias("boards_expired"),
            F.min(F.when(~has_expired, F.col("last_expiry"))).alias("next_expiry"),
        )
    )
    has_expired_cert = any_of(
        F.col(certificate.expiry) < run.as_of for certificate in CERTIFICATES
    )
    staff_per_address = (
        investigators.filter(non_blank(F.col("email_address")))
        .groupBy(canonical(F.col("email_address")).alias("address"))
        .agg(
            F.count("*").alias("staff"),
            F.count_if(has_expired_cert).alias("staff_expired"),
        )
    )
    contact_stats = (
        lookup_join(get_project_addresses(contacts), staff_per_address, ["address"])
        .groupBy("project")
        .agg(
            F.count("*").alias("contacts"),
            F.sum("staff").alias("staff"),
            F.sum("staff_expired").alias("staff_expired"),
        )
    )
    project_keys = filter_not_null(projects, ["project"]).select("project").distinct()
    return (
        project_keys.join(approval_stats, "project", "left")
        .join(contact_stats, "project", "left")
        .fillna(0)
    )


def _get_latest_expiry_per_board(submissions: DataFrame) -> DataFrame:
    with_expiry = filter_not_null(submissions, [*PROJECT_BOARD_KEY, "expiry_date"])
    return with_expiry.groupBy(PROJECT_BOARD_KEY).agg(
        F.max("expiry_date").alias("last_expiry")
    )
