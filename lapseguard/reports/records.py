"""Data quality reports on records that cause duplicate or missed reminders."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.dates import due_within
from lapseguard.operators.columns import filter_not_null, union_all, unpivot_where
from lapseguard.operators.joins import lookup_join
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import CERTIFICATE_RULES, TIERS, Rule
from lapseguard.sources.readers import Location, scan_table, scan_tables

_FILING_KEY = ["project", "regbody", "submission_date"]
_FILING_DETAIL_COLUMNS = [
    "submission_type",
    "protocol_version",
    "approval_date",
    "expiry_date",
]


def stale_reminder_flags(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """List flags that are set before their reminder is due and will therefore suppress it.

    No job clears a flag, so flags go stale when a renewal only updates the expiry date.
    """
    submissions, investigators = scan_tables(
        spark, source, "irb_submissions", "investigators"
    )

    def build_stale_case(
        rule: Rule, flag_column: str, expiry_column: str
    ) -> dict[str, Column]:
        return {
            "rule": F.lit(rule.name),
            "flag_column": F.lit(flag_column),
            "expiry_date": F.col(expiry_column),
            "due_on": F.date_sub(expiry_column, rule.horizon),
            "applies": (F.col(flag_column) != 0)
            & ~due_within(F.col(expiry_column), run.as_of, rule.horizon),
        }

    approval_cases = [
        build_stale_case(tier, tier.flag, "expiry_date") for tier in TIERS
    ]
    cert_cases = [
        build_stale_case(rule, rule.flag(cert), cert.expiry)
        for rule in CERTIFICATE_RULES
        for cert in rule.certificates
    ]
    return union_all(
        [
            unpivot_where(
                submissions, [F.col("submission_id").alias("row_id")], approval_cases
            ),
            unpivot_where(
                investigators, [F.col("investigator_id").alias("row_id")], cert_cases
            ),
        ]
    )


def double_entered_submissions(spark: SparkSession, source: Location) -> DataFrame:
    """List duplicate filings entered under a new ID; each one repeats a notice's recipients."""
    filings = filter_not_null(scan_table(spark, source, "irb_submissions"), _FILING_KEY)
    duplicate_groups = (
        filings.groupBy(_FILING_KEY + _FILING_DETAIL_COLUMNS)
        .agg(F.min("submission_id").alias("original_id"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    return (
        lookup_join(
            filings,
            duplicate_groups,
            _FILING_KEY + _FILING_DETAIL_COLUMNS,
            "inner",
            nulls_match=_FILING_DETAIL_COLUMNS,
        )
        .filter(F.col("submission_id") != F.col("original_id"))
        .select("submission_id", "original_id", "entries")
    )


def implausible_submission_dates(
    spark: SparkSession,
    source: Location,
    run: RunContext = EXAMPLE_RUN,
    longest_term: int = 1830,
) -> DataFrame:
    """List submissions whose dates are out of order, missing or implausibly far in the future.

    A missing or very distant expiry date means that no reminder will be sent.
    """
    submission_date, approval_date, expiry_date = map(
        F.col, ["submission_date", "approval_date", "expiry_date"]
    )
    is_closure = F.col("submission_type").eqNullSafe("Closure")
    checks = {
        "approved_before_filed": approval_date < submission_date,
        "ends_before_approved": expiry_date < approval_date,
        "in_the_future": (submission_date > run.as_of) | (approval_date > run.as_of),
        "distant_expiry": expiry_date > run.as_of + timedelta(longest_term),
        "approved_without_expiry": approval_date.isNotNull()
        & expiry_date.isNull()
        & ~is_closure,
    }
    cases = [
        {"problem": F.lit(name), "applies": condition}
        for name, condition in checks.items()
    ]
    submissions = scan_table(spark, source, "irb_submissions")
    return unpivot_where(
        submissions,
        ["submission_id", submission_date, approval_date, expiry_date],
        cases,
    )
