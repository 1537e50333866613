"""Daily digests: one message per address instead of one per approval and certificate.

A shared mailbox can match a large fraction of all approvals, so a digest's full item list is never
collected into one row. The message holds only a summary. The projects and certificates it covers
are stored separately, and due approvals are stored once per project. `read_digest_items` joins them
to rebuild the list for the mail relay.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.predicates import any_of
from lapseguard.functions.text import canonical, render_template
from lapseguard.operators.columns import union_all, unpivot_where
from lapseguard.operators.joins import lookup_join
from lapseguard.plans.context import RunContext
from lapseguard.plans.rules import (
    CERTIFICATE_RULES,
    TIERS,
    CertificateRule,
    EscalationTier,
)
from lapseguard.reminders import approvals, certificates
from lapseguard.reminders.contacts import get_project_addresses
from lapseguard.reminders.messages import DIGEST, build_messages, message_id
from lapseguard.schemas import BIGINT, DATE, INT, TEXT, build_schema
from lapseguard.sources.ledger import Ledger
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace

SUBJECT = "Your renewals as of {as_of}"
BODY = (
    "Approvals to renew: {approvals}\n"
    "Certificates to renew: {certificates}\n"
    "First to end, on {earliest_expiry}: {most_urgent}\n\n"
    "The list that comes with this message names each of them with its end date.\n"
)

_APPROVALS_SCHEMA = build_schema(
    as_of=DATE, run_no=INT, project=TEXT, regbody=TEXT, expiry_date=DATE
)
_TOPICS_SCHEMA = build_schema(
    as_of=DATE,
    run_no=INT,
    message_id=TEXT,
    project=TEXT,
    investigator_id=BIGINT,
    cert=TEXT,
    expiry_date=DATE,
)


def queue_digests(
    workspace: Workspace,
    submissions: DataFrame,
    contacts: DataFrame,
    investigators: DataFrame,
    run: RunContext,
    tiers: Sequence[EscalationTier] = TIERS,
    rules: Sequence[CertificateRule] = CERTIFICATE_RULES,
) -> DataFrame:
    """Store the due items for each address, then queue its digest. Retries are idempotent.

    Returns the `approvals` and `certificates` counts and the `earliest_expiry` per `address`.
    """
    is_due = any_of(approvals.is_due(tier, run.as_of) for tier in tiers)
    due_approvals = materialize(
        submissions.filter(is_due).select(*approvals.APPROVAL_KEY).distinct()
    )
    due_certificates = _get_due_certificates(investigators, rules, run.as_of)
    topics = materialize(
        union_all(
            [_summarize_projects_by_contact(due_approvals, contacts), due_certificates]
        )
    )
    summary_df = topics.groupBy("address").agg(
        F.coalesce(F.sum("approvals"), F.lit(0)).alias("approvals"),
        F.count("cert").alias("certificates"),
        F.min("first")["expiry_date"].alias("earliest_expiry"),
        F.min("first")["wording"].alias("most_urgent"),
    )

    run_columns = {
        "rule": F.lit(DIGEST),
        "as_of": F.lit(run.as_of),
        "run_no": F.lit(run.run_no),
    }
    digest_id = message_id(run, DIGEST, ["address"])
    topics = topics.withColumns(run_columns).withColumn("message_id", digest_id)
    for ledger, df in zip(
        _open_ledgers(workspace), [topics, due_approvals.withColumns(run_columns)]
    ):
        ledger.append_new(df, [run.as_of], match_on=ledger.schema.names)

    df = summary_df.withColumns(run_columns | {"recipients": F.array("address")})
    fields = {name: F.col(name) for name in df.columns}
    subject = render_template(SUBJECT, fields)
    body = render_template(BODY, fields)
    messages = build_messages(df, run, DIGEST, ["address"], subject, body)
    workspace.outbox.append_new(messages, [run.as_of])
    return summary_df.drop("most_urgent")


def read_digest_items(
    spark: SparkSession, output: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Return one row per approval or certificate in each digest, with the digest's `message_id`."""
    topics, due_approvals = (
        ledger.read(days) for ledger in _open_ledgers(Workspace(spark, {}, output))
    )
    join_keys = ["as_of", "run_no", "project"]
    items = [
        topics.select("message_id", *join_keys).join(due_approvals, join_keys),
        topics.dropna(subset="cert"),
    ]
    return union_all(items).select(
        "message_id", "project", "regbody", "investigator_id", "cert", "expiry_date"
    )


def _open_ledgers(workspace: Workspace) -> tuple[Ledger, Ledger]:
    spark = workspace.spark
    root = f"{workspace.root}/digests"
    return (
        Ledger(spark, f"{root}/topics", _TOPICS_SCHEMA, "message_id"),
        Ledger(spark, f"{root}/approvals", _APPROVALS_SCHEMA, "project"),
    )


def _render_with_expiry(template: str, *fields: str) -> Column:
    description = render_template(template, {name: F.col(name) for name in fields})
    return F.struct("expiry_date", description.alias("wording"))


def _summarize_projects_by_contact(due_df: DataFrame, contacts: DataFrame) -> DataFrame:
    """Pre-aggregate approvals by project so that the join yields one row per project contact."""
    earliest = F.min(
        _render_with_expiry(
            "the approval of {project} by {regbody}", "project", "regbody"
        )
    )
    summary_df = due_df.groupBy("project").agg(
        F.count("*").alias("approvals"), earliest.alias("first")
    )
    return lookup_join(
        get_project_addresses(contacts), summary_df, ["project"], "inner"
    )


def _get_due_certificates(
    investigators: DataFrame, rules: Sequence[CertificateRule], as_of: date
) -> DataFrame:
    """Return one row per certificate that is due under any of the rules."""
    conditions_by_cert = {}
    for rule in rules:
        for certificate in rule.certificates:
            conditions_by_cert.setdefault(certificate, []).append(
                certificates.is_due(rule, certificate, as_of)
            )
    groups = [
        {
            "cert": F.lit(cert.name),
            "expiry_date": F.col(cert.expiry),
            "applies": any_of(conditions),
        }
        for cert, conditions in conditions_by_cert.items()
    ]
    address = canonical(F.col("email_address")).alias("address")
    due_df = unpivot_where(investigators, [address, "investigator_id", "name"], groups)
    expiry_struct = _render_with_expiry(
        "the {cert} certificate of {name}", "cert", "name"
    )
    return due_df.withColumn("first", expiry_struct)
