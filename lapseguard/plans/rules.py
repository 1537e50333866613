"""Reminder rules: trigger conditions, message templates, and status and flag updates."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar, Literal


@dataclass(frozen=True)
class EscalationTier:
    """One escalation step for an expiring or expired approval.

    Attributes:
        name: Rule name recorded in the outbox and run log.
        horizon: Maximum number of days until expiry for a submission to be due.
        from_status: Status required for the rule to apply.
        to_status: Status set after escalation.
        flag: Sent flag column, which must be exactly 0 and is set to 1.
        subject: Subject template with `project`, `regbody`, `expiry` and `days` placeholders.
        body: Body template with the same placeholders.
        split_by: Extra grouping columns that split an approval's submissions into separate notices.
        distinct_recipients: Deduplicate recipients rather than listing them once per submission
            and contact row.
        case_blind: Ignore case and trailing spaces in statuses, keys and addresses.
        advance: With "eligible", any delivered notice advances all due submissions, even those
            with no reachable recipient. With "delivered", each requires its own delivered notice.
    """

    table: ClassVar[str] = "irb_submissions"

    name: str
    horizon: int
    from_status: str
    to_status: str
    flag: str
    subject: str
    body: str
    split_by: tuple[str, ...] = ()
    distinct_recipients: bool = False
    case_blind: bool = False
    advance: Literal["eligible", "delivered"] = "eligible"


@dataclass(frozen=True)
class Certificate:
    """Column names in the investigators table for one certificate type."""

    name: str
    expiry: str
    first_flag: str
    final_flag: str


# The flag names are historical: "60_day" tracks the 30-day reminder and "30_day" the 7-day one.
CERTIFICATES = (
    Certificate("APL", "apl_expiry_date", "apl_60_day_sent", "apl_30_day_sent"),
    Certificate("GCP", "gcp_expiry_date", "gcp_60_day_sent", "gcp_30_day_sent"),
    Certificate("HSP", "hsp_expiry_date", "hsp_60_day_sent", "hsp_30_day_sent"),
)


@dataclass(frozen=True)
class CertificateRule:
    """A one-time reminder for certificates that expire soon but have not yet expired.

    Attributes:
        name: Rule name recorded in the outbox and run log.
        horizon: A certificate is due when it expires in 0 to this many days.
        stage: Which of the certificate's two sent flags tracks this reminder.
        subject: Subject template with `id`, `name`, `cert`, `expiry` and `days` placeholders.
        body: Body template with the same placeholders.
        certificates: Certificate types to check, in sending order.
    """

    table: ClassVar[str] = "investigators"

    name: str
    horizon: int
    stage: Literal["first", "final"]
    subject: str
    body: str
    certificates: tuple[Certificate, ...] = CERTIFICATES

    def flag(self, certificate: Certificate) -> str:
        """Return the certificate's sent flag column for this reminder stage."""
        return (
            certificate.first_flag if self.stage == "first" else certificate.final_flag
        )


Rule = EscalationTier | CertificateRule


def get_rule_names(rules: Iterable[Rule]) -> list[str]:
    """Return the rule names used in the outbox and run log."""
    return [rule.name for rule in rules]


def group_rules_by_table(rules: Sequence[Rule]) -> dict[str, list[Rule]]:
    """Group rules by the table they update, preserving their order."""
    return {
        rule.table: [other for other in rules if other.table == rule.table]
        for rule in rules
    }


NEEDS_ATTENTION = EscalationTier(
    name="needs_attention",
    horizon=61,
    from_status="OK",
    to_status="Needs Attention",
    flag="needsattentionsent",
    subject="Time to renew an ethics approval",
    body=(
        "Study: {project}\nBoard: {regbody}\nApproved until: {expiry}\n\n"
        "Start the renewal now, so that the board has time to decide before that date.\n"
    ),
)

CRITICAL = EscalationTier(
    name="critical",
    horizon=31,
    from_status="Needs Attention",
    to_status="Critical",
    flag="criticalsent",
    subject="Urgent: an ethics approval is running out",
    body=(
        "Study: {project}\nBoard: {regbody}\nApproved until: {expiry}\n\n"
        "Work on the study has to stop after that date. File the renewal today.\n"
    ),
    split_by=("needsattentionsent",),
)

CERT_FIRST = CertificateRule(
    name="cert_first",
    horizon=30,
    stage="first",
    subject="Time to renew your {cert} certificate",
    body=(
        "Holder: {name}\nCertificate: {cert}\nValid until: {expiry}\n\n"
        "Book the renewal now and hand the new certificate in at the research office.\n"
    ),
)

CERT_FINAL = CertificateRule(
    name="cert_final",
    horizon=7,
    stage="final",
    subject="Last days to renew your {cert} certificate",
    body=(
        "Holder: {name}\nCertificate: {cert}\nValid until: {expiry}\n\n"
        "No further reminder will follow. Hand the new certificate in by that date.\n"
    ),
)

TIERS = (NEEDS_ATTENTION, CRITICAL)
CERTIFICATE_RULES = (CERT_FIRST, CERT_FINAL)
DAILY_RULES = TIERS + CERTIFICATE_RULES
