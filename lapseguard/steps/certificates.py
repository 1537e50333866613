"""Individual steps that derive certificate reminders and sent flags from investigator records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.dates import due_between
from lapseguard.functions.predicates import unsent_or_null
from lapseguard.operators.columns import filter_not_null, unpivot_groups, unpivot_where
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import CERT_FINAL, CERTIFICATES, Certificate
from lapseguard.reminders import certificates, receipts
from lapseguard.reminders.previews import certificate_send_order
from lapseguard.sources.readers import Location, scan_table, scan_tables

_CERTIFICATE_KEY = ["investigator_id", "cert", "expiry_date"]


def certificate_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Unpivot investigators to one row per certificate, including its final reminder flag."""
    column_groups = [
        {
            "cert": F.lit(cert.name),
            "expiry_date": F.col(cert.expiry),
            "flag_column": F.lit(cert.final_flag),
            "sent": F.col(cert.final_flag),
        }
        for cert in CERTIFICATES
    ]
    id_columns = ["investigator_id", "email_address"]
    return unpivot_groups(_read_investigators(spark, source), id_columns, column_groups)


def dated_certificates_with_address(spark: SparkSession, source: Location) -> DataFrame:
    """Return certificates with a non-null expiry date and email address."""
    non_null_df = filter_not_null(
        certificate_rows(spark, source), ["expiry_date", "email_address"]
    )
    return non_null_df.select(_CERTIFICATE_KEY)


def reachable_investigators(spark: SparkSession, source: Location) -> DataFrame:
    """Return investigators whose email address is non-empty after trimming spaces."""
    with_email_df = _read_investigators(spark, source).filter(
        certificates.has_email_address()
    )
    return with_email_df.select("investigator_id", "email_address")


def certificates_within_horizon(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Return certificates that match the final reminder's date filter, ignoring the sent flag."""
    return _filter_certificates(
        _read_investigators(spark, source),
        lambda cert: due_between(F.col(cert.expiry), run.as_of, 0, CERT_FINAL.horizon),
    )


def certificates_awaiting_reminder(spark: SparkSession, source: Location) -> DataFrame:
    """Return certificates whose final reminder flag is unsent or null, ignoring the expiry date."""
    investigators_df = _read_investigators(spark, source)
    return _filter_certificates(
        investigators_df, lambda cert: unsent_or_null(F.col(cert.final_flag))
    )


def final_flags_as_read(spark: SparkSession, source: Location) -> DataFrame:
    """Return the final reminder flags as the job interprets them, treating null as not sent."""
    flag_columns = receipts.get_flag_columns([CERT_FINAL])
    return (
        _read_investigators(spark, source)
        .select("investigator_id", *flag_columns)
        .fillna(0, flag_columns)
    )


def final_reminder_counts(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Count the final reminders due per certificate type, including zero counts."""
    return certificates.count_due(
        _read_investigators(spark, source), [CERT_FINAL], run.as_of
    )


def final_reminder_order(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Number the final reminders in send order."""
    return certificate_send_order(spark, source, run, CERT_FINAL)


def deliveries_per_run(spark: SparkSession, source: Location) -> DataFrame:
    """Count the notices, successful sends and heartbeats for each past run."""
    return receipts.count_deliveries_per_run(
        *scan_tables(spark, source, "outbox", "receipts")
    )


def final_flags_after_delivery(spark: SparkSession, source: Location) -> DataFrame:
    """Return each investigator's final reminder flags after applying delivery receipts."""
    flag_columns = receipts.get_flag_columns([CERT_FINAL])
    return _read_with_delivery_flags(spark, source).select(
        "investigator_id", *flag_columns
    )


def final_reminders_still_due(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Return the final reminders that are still due after applying all delivery receipts."""
    flagged_df = _read_with_delivery_flags(spark, source)
    return certificates.get_due_certificates(flagged_df, CERT_FINAL, run.as_of).select(
        _CERTIFICATE_KEY
    )


def _read_investigators(spark: SparkSession, source: Location) -> DataFrame:
    return scan_table(spark, source, "investigators")


def _read_with_delivery_flags(spark: SparkSession, source: Location) -> DataFrame:
    investigators_df, *history_dfs = scan_tables(
        spark, source, "investigators", "outbox", "receipts"
    )
    delivered_df = receipts.filter_delivered_notices(*history_dfs, [CERT_FINAL.name])
    return receipts.flag_delivered(investigators_df, delivered_df, [CERT_FINAL])


def _filter_certificates(
    investigators_df: DataFrame, predicate: Callable[[Certificate], Column]
) -> DataFrame:
    column_groups = [
        {
            "cert": F.lit(cert.name),
            "expiry_date": F.col(cert.expiry),
            "applies": predicate(cert),
        }
        for cert in CERTIFICATES
    ]
    return unpivot_where(investigators_df, ["investigator_id"], column_groups)
