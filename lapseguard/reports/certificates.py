"""Reports on certificate expiry status and missed reminders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.dates import days_until, due_within
from lapseguard.functions.predicates import any_of, unsent_or_null
from lapseguard.operators.columns import unpivot_groups, unpivot_where
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import CERT_FINAL, CERT_FIRST, CERTIFICATES, Certificate
from lapseguard.reminders.certificates import has_email_address
from lapseguard.sources.readers import Location, scan_table


def certificate_register(
    spark: SparkSession,
    source: Location,
    run: RunContext = EXAMPLE_RUN,
    certificates: Sequence[Certificate] = CERTIFICATES,
) -> DataFrame:
    """Return one row per investigator and certificate, with expiry status and reminder flags."""
    column_groups = [
        {
            "cert": F.lit(certificate.name),
            "expiry_date": F.col(certificate.expiry),
            "first_sent": F.coalesce(certificate.first_flag, F.lit(0)),
            "final_sent": F.coalesce(certificate.final_flag, F.lit(0)),
        }
        for certificate in certificates
    ]
    days_left = days_until(F.col("expiry_date"), run.as_of)
    expiry_status = (
        F.when(days_left.isNull(), "not_held")
        .when(days_left < 0, "expired")
        .when(days_left <= CERT_FINAL.horizon, "final")
        .when(days_left <= CERT_FIRST.horizon, "due")
        .otherwise("valid")
    )
    id_columns = ["investigator_id", has_email_address().alias("reachable")]
    return unpivot_groups(
        scan_table(spark, source, "investigators"), id_columns, column_groups
    ).select(
        "investigator_id",
        "cert",
        "expiry_date",
        days_left.alias("days_left"),
        expiry_status.alias("standing"),
        "first_sent",
        "final_sent",
        "reachable",
    )


def missed_certificate_reminders(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """List certificates with no reminder sent that are expired, or due with no email address."""

    def is_due_and_unsent(cert: Certificate) -> Column:
        is_unsent = unsent_or_null(F.col(cert.first_flag)) & unsent_or_null(
            F.col(cert.final_flag)
        )
        return is_unsent & due_within(F.col(cert.expiry), run.as_of, CERT_FIRST.horizon)

    def build_missed_case(cert: Certificate) -> dict[str, Column]:
        days_left = days_until(F.col(cert.expiry), run.as_of)
        return {
            "cert": F.lit(cert.name),
            "expiry_date": F.col(cert.expiry),
            "days_left": days_left,
            "reason": F.when(days_left < 0, "expired_unreminded").otherwise(
                "no_address"
            ),
            "applies": is_due_and_unsent(cert)
            & ((days_left < 0) | ~has_email_address()),
        }

    # The date and flag predicates can be pushed down, but not if combined with the address check.
    investigators = scan_table(spark, source, "investigators")
    investigators = investigators.filter(any_of(map(is_due_and_unsent, CERTIFICATES)))
    return unpivot_where(
        investigators, ["investigator_id"], list(map(build_missed_case, CERTIFICATES))
    )
