"""Individual steps that format values for messages and log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.addresses import (
    LOG_SEPARATOR,
    add_fixed_recipients,
    join_addresses,
)
from lapseguard.functions.dates import iso_date, log_timestamp
from lapseguard.functions.text import to_display_string, render_template
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import CERTIFICATES
from lapseguard.reminders.certificates import has_email_address
from lapseguard.sources.readers import Location, scan_table


def submission_descriptions(
    spark: SparkSession,
    source: Location,
    template: str = "{project} at {regbody}, approved until {expiry_date}",
) -> DataFrame:
    """Render a template for each submission; any column can be used as a placeholder."""
    submissions_df = scan_table(spark, source, "irb_submissions")
    description = render_template(
        template, {name: F.col(name) for name in submissions_df.columns}
    )
    return submissions_df.select("submission_id", description.alias("description"))


def expiry_dates_as_text(spark: SparkSession, source: Location) -> DataFrame:
    """Format certificate expiry dates as the ISO strings used in reminders."""
    date_columns = [
        iso_date(F.col(cert.expiry)).alias(cert.expiry) for cert in CERTIFICATES
    ]
    return scan_table(spark, source, "investigators").select(
        "investigator_id", *date_columns
    )


def investigators_as_text(spark: SparkSession, source: Location) -> DataFrame:
    """Format every investigator column as the display string used in templates."""
    investigators_df = scan_table(spark, source, "investigators")
    string_columns = [
        to_display_string(F.col(name)).alias(name) for name in investigators_df.columns
    ]
    return investigators_df.select(string_columns)


def trimmed_addresses(spark: SparkSession, source: Location) -> DataFrame:
    """Trim each investigator's email address as the blank check does; tabs are not trimmed."""
    trimmed = F.trim("email_address").alias("trimmed")
    return scan_table(spark, source, "investigators").select("investigator_id", trimmed)


def investigator_headers(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Build the reminder's recipient header for each investigator with an email address."""
    header = join_addresses(add_fixed_recipients(F.array("email_address"), run.copy_to))
    investigators_df = scan_table(spark, source, "investigators").filter(
        has_email_address()
    )
    return investigators_df.select("investigator_id", header.alias("recipients"))


def outbox_recipient_texts(spark: SparkSession, source: Location) -> DataFrame:
    """Format each outbox message's recipients for the email header and for the log."""
    return scan_table(spark, source, "outbox").select(
        "message_id",
        join_addresses(F.col("recipients")).alias("header_to"),
        join_addresses(F.col("recipients"), LOG_SEPARATOR).alias("log_to"),
    )


def outbox_without_addresses(spark: SparkSession, source: Location) -> DataFrame:
    """Return outbox messages without their email addresses or personalized body."""
    return scan_table(spark, source, "outbox").drop("sender", "recipients", "body")


def attempt_times_as_text(spark: SparkSession, source: Location) -> DataFrame:
    """Format each delivery attempt's timestamp as it appears in the log."""
    logged_text = log_timestamp(F.col("attempted_at")).alias("logged_text")
    return scan_table(spark, source, "receipts").select("message_id", logged_text)
