"""Probabilistic record linkage for investigator records.

Uses unsupervised Fellegi-Sunter linkage with Winkler's value frequency adjustment. Records that
agree on two fields form a block. The frequencies of those two values outside the block give the
probability of chance agreement, and the rate at which true duplicates agree on the two fields is
estimated by expectation-maximisation (EM). A rare name is therefore enough to link records, while
a common one also needs a matching mailbox or dates.

Disagreement is also modelled. A block is contradicted if its records differ in both mailbox and
dates, and its duplicate rate is then estimated only from the other contradicted blocks.

Each block is scored as a whole, so there are no pairwise comparisons and no block size limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapseguard.functions.names import tokenize_name, normalize_spelling
from lapseguard.functions.text import canonical, regexp_extract_or_null
from lapseguard.operators.columns import filter_not_null, unpivot_groups
from lapseguard.operators.components import connected_components
from lapseguard.operators.joins import lookup_join
from lapseguard.plans.rules import CERTIFICATES
from lapseguard.sources.readers import Location, scan_table
from lapseguard.sources.scratch import materialize

_BLOCKING_KEY = ["evidence", "field_1", "value_1", "field_2", "value_2"]
_EM_STEPS = 200
_LONG_VALUE_LENGTH = 9


def investigator_fuzzy_linkage(
    spark: SparkSession, source: Location, min_confidence: float = 0.8
) -> DataFrame:
    """Link records of the same person across abbreviated, reordered or transliterated names.

    Each record gets a `person_id`, the number of that person's `records`, and the `evidence` and
    `confidence` of its strongest link, both of which are null for unmatched records.
    """
    records = materialize(
        _comparable_fields(scan_table(spark, source, "investigators"))
    )
    block_members = _assign_blocks(records)
    blocks = materialize(_blocks_with_expected_collisions(block_members, records))
    confidence = _match_probability(
        _learn_repeat_rates(blocks, block_members), F.col("chance")
    )
    accepted_blocks = blocks.withColumn("confidence", confidence).filter(
        confidence >= min_confidence
    )
    links = materialize(
        lookup_join(block_members, accepted_blocks, _BLOCKING_KEY, "inner")
    )
    edges = links.select("investigator_id", "first_record").toDF("a", "b")
    strongest_link = F.max(F.struct("confidence", "evidence")).alias("link")
    return (
        connected_components(records.select("investigator_id"), edges)
        .join(
            links.groupBy("investigator_id").agg(strongest_link),
            "investigator_id",
            "left",
        )
        .select(
            "investigator_id",
            F.col("group_id").alias("person_id"),
            F.col("group_size").alias("records"),
            "link.evidence",
            "link.confidence",
        )
    )


def _comparable_fields(investigators: DataFrame) -> DataFrame:
    """Normalize the matching fields, deriving a missing name from a mailbox such as `a.surname`."""
    expiry_cols = [certificate.expiry for certificate in CERTIFICATES]
    normalized = investigators.select(
        "investigator_id",
        normalize_spelling(F.col("name")).alias("name"),
        normalize_spelling(
            regexp_extract_or_null(canonical(F.col("email_address")), "^([^@]+)@")
        ).alias("mailbox"),
        F.when(
            F.coalesce(*expiry_cols).isNotNull(), F.array(expiry_cols).cast("string")
        ).alias("dates"),
    )
    has_name = F.col("name").rlike(r"\p{L}")
    words = tokenize_name(F.when(has_name, F.col("name")).otherwise(F.col("mailbox")))
    return normalized.withColumn("words", words).select(
        "investigator_id",
        F.when(F.size("words") > 1, F.get("words", 0)).alias("first"),
        F.try_element_at("words", F.lit(-1)).alias("last"),
        "mailbox",
        "dates",
    )


def _null_if_initial(col_name: str) -> Column:
    """Return the column's value, or null if it is only an initial."""
    return F.when(F.length(col_name) > 1, F.col(col_name))


def _assign_blocks(records: DataFrame) -> DataFrame:
    """Return one row per record and blocking key. Either end of a name may be the surname."""
    first = _null_if_initial("first")
    last = _null_if_initial("last")
    mailbox = ("mailbox", F.col("mailbox"))
    dates = ("dates", F.col("dates"))
    has_full_name = first.isNotNull() & last.isNotNull()
    sorted_names = [
        ("name", F.when(has_full_name, func(first, last)))
        for func in (F.least, F.greatest)
    ]
    blocking_rules = [
        _block_columns("full name", *sorted_names),
        _block_columns("mailbox and dates", mailbox, dates),
    ]
    for surname, given_name_col in [(last, "first"), (F.nullif(first, last), "last")]:
        name = ("name", surname)
        initial = ("initial", F.left(given_name_col, F.lit(1)))
        blocking_rules += [
            _block_columns("name and initial", name, initial)
            | {"stands_for": _null_if_initial(given_name_col)},
            _block_columns("name and mailbox", name, mailbox),
            _block_columns("name and dates", name, dates),
        ]
    passthrough_cols = ["investigator_id", "mailbox", "dates"]
    return filter_not_null(
        unpivot_groups(records, passthrough_cols, blocking_rules), _BLOCKING_KEY
    )


def _block_columns(
    evidence: str, field_1: tuple[str, Column], field_2: tuple[str, Column]
) -> dict[str, Column]:
    key_cols = dict(zip(_BLOCKING_KEY, map(F.lit, [evidence, *field_1, *field_2])))
    return key_cols | {"stands_for": F.lit(None).cast("string")}


def _blocks_with_expected_collisions(
    block_members: DataFrame, records: DataFrame
) -> DataFrame:
    """Return multi-record blocks with their expected number of coincidental matches (`chance`).

    Blocks in which an initial abbreviates different names are dropped as ambiguous.
    """
    blocks = (
        block_members.groupBy(_BLOCKING_KEY)
        .agg(
            F.count("*").alias("size"),
            F.min("investigator_id").alias("first_record"),
            _has_multiple_values("stands_for").alias("is_ambiguous"),
            (_has_multiple_values("mailbox") & _has_multiple_values("dates")).alias(
                "is_contradicted"
            ),
        )
        .filter((F.col("size") > 1) & ~F.col("is_ambiguous"))
    )
    frequencies = _value_frequencies(records)
    for n in (1, 2):
        join_keys = [f"field_{n}", f"value_{n}"]
        field_frequencies = frequencies.toDF(*join_keys, f"holders_{n}", f"total_{n}")
        blocks = lookup_join(blocks, field_frequencies, join_keys, "inner")
    size = F.col("size")
    expected_collisions = (
        (F.col("holders_1") - size) * (F.col("holders_2") - size) / F.col("total_2")
    )
    return blocks.select(
        *_BLOCKING_KEY,
        "size",
        "first_record",
        "is_contradicted",
        expected_collisions.alias("chance"),
    )


def _has_multiple_values(col_name: str) -> Column:
    """Check whether a group has more than one distinct non-null value."""
    value_hash = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
    return ~F.min(value_hash).eqNullSafe(F.max(value_hash))


def _value_frequencies(records: DataFrame) -> DataFrame:
    """Return each repeated value's smoothed count (`holders`) and the `total` for its field.

    Good-Turing smoothing gives a value unseen outside its block a non-zero probability. It is
    computed per value length, because unrelated people share short names more often than long ones.
    """
    fields = [
        ("name", _null_if_initial("first")),
        ("name", _null_if_initial("last")),
        ("initial", F.left("first", F.lit(1))),
        ("initial", F.left("last", F.lit(1))),
        ("mailbox", F.col("mailbox")),
        ("dates", F.col("dates")),
    ]
    column_groups = [{"field": F.lit(field), "value": value} for field, value in fields]
    non_null_values = filter_not_null(
        unpivot_groups(records, [], column_groups), ["value"]
    )
    length = F.least(F.length("value"), F.lit(_LONG_VALUE_LENGTH)).alias("length")
    count = F.col("count")
    counts = materialize(non_null_values.groupBy("field", length, "value").count())
    pseudocount = F.least(
        2 * (F.count_if(count == 2) + 1) / (F.count_if(count == 1) + 1), F.lit(1.0)
    )
    total = F.sum(F.sum(count)).over(Window.partitionBy("field"))
    smoothing_terms = counts.groupBy("field", "length").agg(
        pseudocount.alias("unseen"), total.alias("total")
    )
    repeated_values = lookup_join(
        counts.filter(count > 1), smoothing_terms, ["field", "length"], "inner"
    )
    return repeated_values.select(
        "field", "value", (count + F.col("unseen")).alias("holders"), "total"
    )


def _learn_repeat_rates(blocks: DataFrame, block_members: DataFrame) -> Column:
    """Estimate, per evidence type, the fraction of records that agree with a true duplicate.

    Contradicted blocks use a separate leave-one-out rate, so that a block cannot inflate its own
    score. The estimate needs only a log-scale histogram of `chance`, which stays small regardless
    of table size.
    """
    log_bucket = F.pow(2, F.rint(F.log2("chance"))).alias("chance")
    bins = blocks.groupBy("evidence", "is_contradicted", log_bucket).agg(
        F.sum("size").alias("size")
    )
    histogram = sorted(bins.collect())
    rates = F.lit(None).cast("double")
    for evidence, n_eligible in block_members.groupBy("evidence").count().collect():
        evidence_bins = [row for row in histogram if row.evidence == evidence]
        overall_rate, contradicted_rate = (
            _estimate_rate([(row.chance, row.size) for row in rows], n_eligible)
            for rows in (
                evidence_bins,
                [row for row in evidence_bins if row.is_contradicted],
            )
        )
        leave_one_out_rate = F.greatest(
            contradicted_rate - F.col("size") / n_eligible, F.lit(0.0)
        )
        rate = F.when(F.col("is_contradicted"), leave_one_out_rate).otherwise(
            overall_rate
        )
        rates = F.when(F.col("evidence") == evidence, rate).otherwise(rates)
    return rates


def _estimate_rate(histogram: Sequence[tuple[float, int]], n_eligible: int) -> float:
    rate = 0.5
    for _ in range(_EM_STEPS):
        rate = (
            sum(
                size * _match_probability(rate, collisions)
                for collisions, size in histogram
            )
            / n_eligible
        )
    return rate


def _match_probability(
    duplicate_rate: Column | float, expected_collisions: Column | float
) -> Column | float:
    """Return the posterior probability that a block match is a true duplicate, by Bayes' rule."""
    collision_probability = expected_collisions / (1 + expected_collisions)
    return duplicate_rate / (
        duplicate_rate + (1 - duplicate_rate) * collision_probability
    )
