"""Due-date filters, notices and sent-flag updates for certificate reminders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapseguard.functions.addresses import add_fixed_recipients
from lapseguard.functions.dates import days_until, due_between, iso_date
from lapseguard.functions.predicates import any_of, non_blank, unsent_or_null
from lapseguard.functions.text import render_template
from lapseguard.operators.changes import update_where
from lapseguard.operators.columns import alias_columns, unpivot_groups, unpivot_where
from lapseguard.operators.numbering import number_in_order
from lapseguard.plans.context import RunContext
from lapseguard.plans.rules import Certificate, CertificateRule
from lapseguard.reminders.messages import NOTICE, build_messages


def has_email_address() -> Column:
    """Return a predicate for investigators with a non-blank email address."""
    return non_blank(F.col("email_address"))


def is_due(rule: CertificateRule, certificate: Certificate, as_of: date) -> Column:
    """Return a predicate for rows where this certificate is due under the rule on `as_of`."""
    is_expiring = due_between(F.col(certificate.expiry), as_of, 0, rule.horizon)
    return (
        has_email_address()
        & is_expiring
        & unsent_or_null(F.col(rule.flag(certificate)))
    )


def is_any_due(rule: CertificateRule, as_of: date) -> Column:
    """Return a predicate for rows where any certificate is due under the rule on `as_of`."""
    return any_of(is_due(rule, certificate, as_of) for certificate in rule.certificates)


def get_due_certificates(
    investigators: DataFrame, rule: CertificateRule, as_of: date
) -> DataFrame:
    """Unpivot to one row per due certificate, using a single scan with predicate pushdown."""
    groups = [
        {
            "cert": F.lit(certificate.name),
            "cert_position": F.lit(position),
            "expiry_date": F.col(certificate.expiry),
            "applies": is_due(rule, certificate, as_of),
        }
        for position, certificate in enumerate(rule.certificates, 1)
    ]
    return unpivot_where(
        investigators, ["investigator_id", "name", "email_address"], groups
    )


def build_certificate_notices(
    investigators: DataFrame, rule: CertificateRule, run: RunContext
) -> DataFrame:
    """Build one notice per due certificate. Requires no shuffle and supports streaming input."""
    notices_df = get_due_certificates(investigators, rule, run.as_of).withColumns(
        {
            "rule": F.lit(rule.name),
            "as_of": F.lit(run.as_of),
            "recipients": add_fixed_recipients(F.array("email_address"), run.copy_to),
        }
    )
    fields = {
        "id": F.col("investigator_id"),
        "name": F.col("name"),
        "cert": F.col("cert"),
        "expiry": iso_date(F.col("expiry_date")),
        "days": days_until(F.col("expiry_date"), run.as_of),
    }
    return build_messages(
        notices_df,
        run,
        NOTICE,
        identity=["investigator_id", "cert", "expiry_date"],
        subject=render_template(rule.subject, fields),
        body=render_template(rule.body, fields),
    )


def flag_due(investigators: DataFrame, rule: CertificateRule, as_of: date) -> DataFrame:
    """Set the sent flag of every due certificate with column updates, avoiding a join."""
    for certificate in rule.certificates:
        due_condition = is_due(rule, certificate, as_of)
        investigators = update_where(
            investigators, due_condition, {rule.flag(certificate): 1}
        )
    return investigators


def count_due(
    investigators: DataFrame, rules: Sequence[CertificateRule], as_of: date
) -> DataFrame:
    """Compute the `due` count per rule and certificate in a single scan, including zero counts."""
    cases = {
        f"{rule.name}_{position}": (rule, certificate)
        for rule in rules
        for position, certificate in enumerate(rule.certificates)
    }
    counts_df = investigators.filter(
        any_of(is_any_due(rule, as_of) for rule in rules)
    ).agg(
        *alias_columns(
            {name: F.count_if(is_due(*case, as_of)) for name, case in cases.items()}
        )
    )
    groups = [
        {"rule": F.lit(rule.name), "cert": F.lit(certificate.name), "due": F.col(name)}
        for name, (rule, certificate) in cases.items()
    ]
    return unpivot_groups(counts_df, [], groups)


def order_certificates(due_df: DataFrame) -> DataFrame:
    """Add `send_position`, following the rule's certificate order, then expiry and investigator."""
    sort_keys = ["cert_position", "expiry_date", "investigator_id"]
    return number_in_order(due_df, "send_position", sort_keys)
