"""Due-date filters, recipient lookup and status escalation for approval reminders."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapseguard.functions.addresses import add_fixed_recipients
from lapseguard.functions.dates import due_within, iso_date
from lapseguard.functions.predicates import any_of, in_status_unsent
from lapseguard.functions.text import collation_key, render_template
from lapseguard.operators.changes import update_where
from lapseguard.operators.joins import lookup_join, semi_join
from lapseguard.operators.numbering import number_in_order
from lapseguard.plans.context import RunContext
from lapseguard.plans.rules import EscalationTier
from lapseguard.reminders.messages import NOTICE, build_messages

# Submissions with the same key belong to one approval and share its notice.
APPROVAL_KEY = ("project", "regbody", "expiry_date")


def normalize_for_tier(text: Column, tier: EscalationTier) -> Column:
    """Return the collation key if the tier is case-insensitive, otherwise the text unchanged."""
    return collation_key(text) if tier.case_blind else text


def with_normalized_columns(
    df: DataFrame, tier: EscalationTier, *columns: str
) -> DataFrame:
    """Normalize the given columns for comparison under the tier's collation."""
    return df.withColumns(
        {name: normalize_for_tier(F.col(name), tier) for name in columns}
    )


def awaits(tier: EscalationTier) -> Column:
    """Return a predicate for unsent submissions in the tier's `from_status`, ignoring expiry."""
    status = F.col("expirystatus")
    from_status = F.lit(tier.from_status)
    return in_status_unsent(
        normalize_for_tier(status, tier),
        normalize_for_tier(from_status, tier),
        F.col(tier.flag),
    )


def is_due(tier: EscalationTier, as_of: date) -> Column:
    """Return a predicate for submissions that are due under the tier on `as_of`."""
    return awaits(tier) & due_within(F.col("expiry_date"), as_of, tier.horizon)


def filter_due_submissions(
    submissions: DataFrame, tier: EscalationTier, as_of: date
) -> DataFrame:
    """Filter to submissions that are due under the tier and add the `as_of` column."""
    return submissions.filter(is_due(tier, as_of)).withColumn("as_of", F.lit(as_of))


def select_candidate_submissions(
    submissions: DataFrame, tiers: Sequence[EscalationTier], as_of: date
) -> DataFrame:
    """Filter to submissions that may be due under any tier and prune unused columns.

    Each tier checks its own flag later, so a missing flag column fails only that tier.
    """
    is_candidate = any_of(
        (
            normalize_for_tier(F.col("expirystatus"), tier)
            == normalize_for_tier(F.lit(tier.from_status), tier)
        )
        & due_within(F.col("expiry_date"), as_of, tier.horizon)
        for tier in tiers
    )
    used_columns = {"submission_id", "expirystatus", *APPROVAL_KEY}
    used_columns |= {
        name.lower() for tier in tiers for name in (tier.flag, *tier.split_by)
    }
    columns = [name for name in submissions.columns if name.lower() in used_columns]
    return submissions.filter(is_candidate).select(columns)


def get_tier_updates(tier: EscalationTier) -> dict[str, object]:
    """Return the column values to set when the tier advances a submission."""
    return {"expirystatus": tier.to_status, tier.flag: 1}


def filter_with_contacts(
    df: DataFrame, contacts: DataFrame, tier: EscalationTier
) -> DataFrame:
    """Filter to rows whose project has at least one contact row."""
    return semi_join(
        with_normalized_columns(df, tier, "project"),
        with_normalized_columns(contacts, tier, "project"),
        ["project"],
    )


def aggregate_notices(due_df: DataFrame, tier: EscalationTier) -> DataFrame:
    """Aggregate to one row per notice, with its approval's count of due `submissions`."""
    approval_keys = ["as_of", *APPROVAL_KEY]
    counts_df = (
        with_normalized_columns(due_df, tier, "project", "regbody")
        .groupBy(*approval_keys, *tier.split_by)
        .agg(F.count("*").alias("submissions"))
    )
    if not tier.split_by:
        return counts_df
    approval_total = F.sum("submissions").over(Window.partitionBy(approval_keys))
    return counts_df.withColumn("submissions", approval_total)


def collect_recipients(contacts: DataFrame, distinct: bool = False) -> DataFrame:
    """Collect each project's non-null addresses into a sorted `recipients` array."""
    collect = F.collect_set if distinct else F.collect_list
    addresses = F.sort_array(collect("emailaddress"))
    return contacts.groupBy("project").agg(addresses.alias("recipients"))


def lookup_recipients(
    notices: DataFrame, contacts: DataFrame, tier: EscalationTier
) -> DataFrame:
    """Add project contacts as `recipients`, dropping notices whose project has no contacts.

    Submissions are never joined to contacts directly. The array is built once per project, only for
    projects with a notice. Unless the tier deduplicates recipients, each address is then repeated
    `submissions` times.
    """
    contacts = with_normalized_columns(contacts, tier, "project", "emailaddress")
    if tier.case_blind:
        contacts = contacts.replace("", None, "emailaddress")
    matched_contacts = semi_join(contacts, notices, ["project"])
    recipients_df = collect_recipients(matched_contacts, tier.distinct_recipients)
    # Rebalance: Spark sizes the join by its inputs, but a large project's notices gain long arrays.
    joined_df = lookup_join(notices, recipients_df, ["project"], "inner").hint(
        "rebalance", *APPROVAL_KEY
    )
    if tier.distinct_recipients:
        return joined_df
    repeat_count = F.col("submissions").cast("int")
    repeated = F.transform(
        "recipients", lambda address: F.array_repeat(address, repeat_count)
    )
    return joined_df.withColumn("recipients", F.flatten(repeated))


def approval_notices(
    due_df: DataFrame, contacts: DataFrame, tier: EscalationTier, run: RunContext
) -> DataFrame:
    """Build the tier's notices for due submissions, each dated by its `as_of` column."""
    notices_df = lookup_recipients(
        aggregate_notices(due_df, tier), contacts, tier
    ).withColumns(
        {
            "rule": F.lit(tier.name),
            "recipients": add_fixed_recipients(F.col("recipients"), run.copy_to),
        }
    )
    fields = {
        "project": F.col("project"),
        "regbody": F.col("regbody"),
        "expiry": iso_date(F.col("expiry_date")),
        "days": F.datediff("expiry_date", "as_of"),
    }
    return build_messages(
        notices_df,
        run,
        NOTICE,
        identity=[*APPROVAL_KEY, *tier.split_by],
        subject=render_template(tier.subject, fields),
        body=render_template(tier.body, fields),
    )


def order_approvals(approvals: DataFrame) -> DataFrame:
    """Add `send_position`, ordered by earliest expiry, then project and regulatory body."""
    return number_in_order(
        approvals, "send_position", ["expiry_date", "project", "regbody"]
    )


@dataclass(frozen=True)
class EscalationResult:
    """The updated submissions and, in `taken`, the rows each tier advanced, dated by `as_of`."""

    submissions: DataFrame
    taken: dict[EscalationTier, DataFrame]


def escalate(
    submissions: DataFrame,
    contacts: DataFrame,
    tiers: Sequence[EscalationTier],
    start_date: date,
    end_date: date | None = None,
) -> EscalationResult:
    """Compute the result of running the tiers in order daily, assuming every notice is delivered.

    Days are not replayed individually. A tier sends on exactly the dates when a submission with
    contacts becomes due, and each submission advances on the first send date on which it is due.
    One small aggregate per tier therefore covers any date range, and the table is rewritten once.
    """
    _validate_tier_chain(tiers)
    df = submissions.withColumn("_status_since", F.lit(start_date))
    advanced_by_tier = {}
    for tier in tiers:
        due_condition = is_due(tier, end_date or start_date)
        due_from = F.greatest("_status_since", F.date_sub("expiry_date", tier.horizon))
        candidates = df.filter(due_condition).select("project", due_from.alias("day"))
        send_dates = (
            filter_with_contacts(candidates, contacts, tier)
            .select("day")
            .distinct()
            .collect()
        )
        advanced_on = _first_on_or_after(due_from, [row.day for row in send_dates])
        should_advance = due_condition & advanced_on.isNotNull()
        advanced_by_tier[tier] = (
            df.filter(should_advance)
            .withColumn("as_of", advanced_on)
            .drop("_status_since")
        )
        df = update_where(
            df, should_advance, get_tier_updates(tier) | {"_status_since": advanced_on}
        )
    return EscalationResult(df.drop("_status_since"), advanced_by_tier)


def _first_on_or_after(day: Column, candidate_dates: Sequence[date]) -> Column:
    cases = [
        F.when(day <= candidate, candidate) for candidate in sorted(candidate_dates)
    ]
    return F.coalesce(*cases, F.lit(None).cast("date"))


def _validate_tier_chain(tiers: Sequence[EscalationTier]) -> None:
    previous_statuses = set()
    for tier in tiers:
        if previous_statuses & {tier.from_status, tier.to_status}:
            raise ValueError(
                f"tier {tier.name} uses a status that an earlier tier has left"
            )
        if tier.advance != "eligible":
            raise ValueError(
                f"tier {tier.name} advances by its notices and has to run day by day"
            )
        previous_statuses.add(tier.from_status)
