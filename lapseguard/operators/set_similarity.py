"""Exact Jaccard self-join using prefix and positional filtering (Xiao et al., WWW 2008).

Elements are ordered by ascending frequency. Two sets can reach the threshold only if enough
elements follow their first shared one. Candidate pairs are therefore generated only from each
set's rarest elements, and an element present in nearly every set produces none. Oversized buckets,
which occur when all elements are common, are split by the second shared element, then the third,
until generating pairs is cheaper than splitting further. Sets are stored as one row per element
and are never collected into arrays.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapseguard.operators.columns import union_all
from lapseguard.operators.joins import lookup_join, tiled_join
from lapseguard.operators.numbering import number_within_groups
from lapseguard.sources.scratch import materialize

# Sets sharing this many prefix elements are usually similar, so pair them without further splits.
_MAX_SIGNATURE_LENGTH = 4
# Split a bucket if its pair count exceeds this multiple of the rows the split would produce.
_PAIRS_PER_ROW = 4


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs `owner_a` < `owner_b` whose sets have Jaccard `similarity` >= `threshold`.

    `members` must contain distinct, non-null (`owner`, `element`) rows. Owners with fewer than
    `min_size` elements are excluded. Identical sets are deduplicated before the search.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    members = materialize(members)
    owners = materialize(_fingerprint_sets(members).filter(F.col("size") >= min_size))
    shared = _rank_shared_elements(members, owners)
    matches = _measured(
        _generate_candidate_pairs(shared, min_similarity), shared, min_similarity
    )
    duplicate_sets = (
        owners.groupBy(F.col("set_id").alias("small"))
        .count()
        .filter(F.col("count") > 1)
    )
    exact_matches = duplicate_sets.select(
        "small", F.col("small").alias("large"), F.lit(1.0).alias("similarity")
    )
    left_owners = owners.select(
        F.col("set_id").alias("small"), F.col("owner").alias("one")
    )
    right_owners = owners.select(
        F.col("set_id").alias("large"), F.col("owner").alias("other")
    )
    return (
        tiled_join(
            matches.unionByName(exact_matches).join(left_owners, "small"),
            right_owners,
            "large",
        )
        .filter((F.col("small") != F.col("large")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("owner_a"),
            F.greatest("one", "other").alias("owner_b"),
            "similarity",
        )
    )


def _fingerprint_sets(members: DataFrame) -> DataFrame:
    """Compute each owner's set `size` and a 128-bit `set_id` that depends only on the elements."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "element")) for seed in (1, 2)]
    set_id = F.concat_ws(":", *map(F.hex, hashes))
    return members.groupBy("owner").agg(
        F.count("*").alias("size"), set_id.alias("set_id")
    )


def _rank_shared_elements(members: DataFrame, owners: DataFrame) -> DataFrame:
    """Rank elements found in multiple sets by descending frequency, per set, as `remaining`."""
    elements = lookup_join(members, owners, ["owner"], "inner").drop("owner").distinct()
    frequencies = elements.groupBy("element").count().filter(F.col("count") > 1)
    shared = materialize(lookup_join(elements, frequencies, ["element"], "inner"))
    return number_within_groups(
        shared, "remaining", ["set_id"], [F.desc("count"), "element"]
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, least: Fraction
) -> Column:
    """Check `overlap / (total_size - overlap) >= least` using integer arithmetic."""
    return overlap * least.denominator >= (total_size - overlap) * least.numerator


def _generate_candidate_pairs(shared: DataFrame, least: Fraction) -> DataFrame:
    """Return set pairs (`small`, `large`) that may meet the threshold, with their `total_size`.

    Each posting links a set to a `signature`, a hash of the first elements it may share with
    another set. `bound` is the upper bound on their overlap in that case.
    """
    size = F.col("size")
    bound = F.col("bound")
    remaining = F.col("remaining")
    # At best, the smaller set matches a set of equal size and the larger matches its own subset.
    can_be_small = _meets_jaccard_threshold(bound, size + size, least)
    can_be_large = _meets_jaccard_threshold(bound, size + bound, least)
    num_extensions = bound - F.ceil(size * least.numerator / least.denominator) + 1
    postings = shared.withColumn("signature", F.xxhash64("element"))
    pairs = []
    for length in range(1, _MAX_SIGNATURE_LENGTH + 1):
        postings = postings.withColumn("bound", remaining + length - 1).filter(
            can_be_large
        )
        postings = postings.select(
            "signature", "set_id", "size", "bound", remaining.alias("last")
        )
        is_oversized = F.count_if(can_be_small) * F.count("*") > _PAIRS_PER_ROW * F.sum(
            num_extensions
        )
        buckets = postings.groupBy("signature").agg(
            (F.count("*") > 1).alias("is_shared"),
            (is_oversized & F.lit(length < _MAX_SIGNATURE_LENGTH)).alias("is_split"),
        )
        postings = materialize(
            lookup_join(postings, buckets.filter("is_shared"), ["signature"], "inner")
        )
        # Pair a set now if the signature alone meets the threshold, as it may share nothing else.
        is_final = ~F.col("is_split") | _meets_jaccard_threshold(
            F.lit(length), size + length, least
        )
        pairs.append(
            _join_within_buckets(
                postings.filter(can_be_small), postings.filter(is_final), least
            )
        )
        postings_to_split = postings.filter("is_split")
        if postings_to_split.isEmpty():
            break
        extensions = postings_to_split.join(
            shared.select("set_id", "element", "remaining"), "set_id"
        )
        postings = extensions.filter(remaining < F.col("last")).withColumn(
            "signature", F.xxhash64("signature", "element")
        )
    return union_all(pairs).distinct()


def _join_within_buckets(
    small: DataFrame, large: DataFrame, least: Fraction
) -> DataFrame:
    columns = ["signature", "set_id", "size", "bound"]
    candidates = tiled_join(
        small.select(columns).toDF("signature", "small", "small_size", "small_bound"),
        large.select(columns).toDF("signature", "large", "large_size", "large_bound"),
        "signature",
    )
    return (
        candidates.filter(F.expr("(small_size, small) < (large_size, large)"))
        .withColumn("total_size", F.col("small_size") + F.col("large_size"))
        .filter(
            _meets_jaccard_threshold(
                F.least("small_bound", "large_bound"), F.col("total_size"), least
            )
        )
        .select("small", "large", "total_size")
    )


def _measured(candidates: DataFrame, shared: DataFrame, least: Fraction) -> DataFrame:
    elements = shared.select("set_id", "element")
    overlap = F.col("count")
    total_size = F.col("total_size")
    return (
        candidates.join(elements.toDF("small", "element"), "small")
        .join(elements.toDF("large", "element"), ["large", "element"])
        .groupBy("small", "large", "total_size")
        .count()
        .filter(_meets_jaccard_threshold(overlap, total_size, least))
        .select(
            "small", "large", (overlap / (total_size - overlap)).alias("similarity")
        )
    )
