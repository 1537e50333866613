"""Mix sources to target weights with pivotal dependent rounding (Deville and Tillé, 1998).

A source's target implies a fractional copy count for each of its documents. Rounding the counts
independently would accumulate random error. Instead, mass is transferred between two fractional
counts at a time, randomly and without bias, until one is an integer; their size-weighted sum is
preserved. Each node of a reduction tree repeats this until one residual remains, and passes it to
its parent. The root's residual is rounded to the nearest integer, so a source deviates from its
target by at most half of one document.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapseguard.llm.frames import (
    pack_rows,
    repeated,
    row_key,
    deterministic_uniform,
    unpack_rows,
)
from lapseguard.operators.joins import lookup_join
from lapseguard.operators.numbering import number_in_order
from lapseguard.sources.scratch import materialize

# Weights keyed by source name, or a sequence assigned round-robin in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DOCUMENT_KEY = ["doc_id", "source", "row_key"]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: float = 2.0,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    Sampling depends only on the documents and the seed, so reruns and task retries give the same
    result. Rows with the same id, source and text share a copy count and are treated as one
    document of their combined size. Null sources and ids are ordinary values. A text that is null
    or has no words has size 0 and is excluded; long texts are never split. Empty input returns an
    empty result.

    Args:
        docs: Documents with `doc_id`, `source` and `text` columns. Size is measured in words.
        weights: Relative source weights. Sources missing from a mapping get weight 0.
        budget: Size of the mix, as a multiple of the corpus size.
        max_copies: Cap on a source's target, as a multiple of its size. The excess is
            redistributed to the other sources.
        seed: Random seed. Different seeds give independent roundings.
        fan_in: Average number of fractional counts per node of the reduction tree.

    Returns:
        `doc_id`, `source`, `row_key`, the number of rows with that key (`n_rows`), `size`,
        `source_size`, the source's `target`, and the number of `copies` of each of those rows.
    """
    if fan_in < 2:
        raise ValueError("a node must combine at least two fractions")
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    sizes_df = docs.select(
        "doc_id", "source", row_key().alias("row_key"), word_count.alias("size")
    )
    deduped_df = materialize(
        sizes_df.groupBy(*_DOCUMENT_KEY, "size").agg(F.count("*").alias("n_rows"))
    )
    mass = F.col("size") * F.col("n_rows")
    sources_df = deduped_df.groupBy("source").agg(
        F.sum(mass).alias("source_size"), F.ceil(F.count("*") / fan_in).alias("n_nodes")
    )
    sources_df = materialize(
        with_source_targets(sources_df, weights, budget, max_copies)
    )
    sampling_rate = F.least(
        F.try_divide("target", "source_size"), F.lit(float(max_copies))
    )
    fractions_df = lookup_join(
        deduped_df, sources_df, ["source"], "inner", nulls_match=["source"]
    ).withColumns(
        {
            "copies": F.when(mass > 0, sampling_rate).otherwise(0.0),
            "mass": mass,
            "node": F.pmod(F.xxhash64(*_DOCUMENT_KEY, F.lit(seed)), F.col("n_nodes")),
        }
    )
    n_leaves = sources_df.agg(F.max("n_nodes")).first()[0] or 1
    rounded_df = _round_in_tree(fractions_df, n_leaves, fan_in, seed)
    return rounded_df.select(
        *_DOCUMENT_KEY, "n_rows", "size", "source_size", "target", "copies"
    )


def apply_mix(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each document, unchanged, according to its copy count from `plan_mix`."""
    packed_df = pack_rows(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), row_key=row_key()
    )
    copies_df = plan_df.filter(F.col("copies") > 0).select(*_DOCUMENT_KEY, "copies")
    return unpack_rows(
        repeated(
            lookup_join(packed_df, copies_df, _DOCUMENT_KEY, "inner", _DOCUMENT_KEY),
            "copies",
        )
    )


def with_source_targets(
    sources_df: DataFrame, weights: Weights, budget: float, max_copies: float
) -> DataFrame:
    """Add a `target` column to rows of `source` and `source_size` using water-filling.

    All uncapped sources get the same allocation per unit of weight. That level is raised whenever
    more sources hit their cap, until no more do. The sources are never collected to the driver.
    """
    weighted_df = materialize(_with_weights(sources_df, weights))
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        n_capped, remaining_budget, uncapped_weight = weighted_df.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return weighted_df.withColumn("target", F.least(weight * level, cap)).drop(
                "weight"
            )
        level = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def pivot(
    copies: list[float], masses: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one count in place, preserving expectations and the weighted sum."""
    carry_idx = None
    for idx, (mass, draw) in enumerate(zip(masses, draws)):
        if copies[idx].is_integer():
            continue
        if carry_idx is None:
            carry_idx = idx
            continue
        (carry_int, carry_frac), (int_part, frac) = divmod(
            copies[carry_idx], 1
        ), divmod(copies[idx], 1)
        carry_mass = masses[carry_idx]
        pair_mass = carry_frac * carry_mass + frac * mass
        # The carried item gets either its maximum or its minimum feasible share of the pair's mass.
        upper = min(pair_mass, carry_mass)
        lower = max(pair_mass - mass, 0.0)
        if draw * (upper - lower) < carry_frac * carry_mass - lower:
            carry_frac = upper / carry_mass
            frac = (pair_mass - upper) / mass
        else:
            carry_frac = lower / carry_mass
            frac = min(pair_mass, mass) / mass
        copies[carry_idx], copies[idx] = carry_int + carry_frac, int_part + frac
        carry_idx = next(
            (i for i in (carry_idx, idx) if not copies[i].is_integer()), None
        )
    return copies


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    source = F.col("source")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source.eqNullSafe(name), float(weights[name])) for name in weights
        ]
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked_df = number_in_order(sources_df, "rank", [source.asc_nulls_last()])
    weight_array = F.array(*(F.lit(float(weight)) for weight in weight_values))
    weight_idx = ((F.col("rank") - 1) % len(weight_values)).cast("int")
    return ranked_df.withColumn("weight", weight_array[weight_idx]).drop("rank")


def _round_in_tree(
    fractions_df: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Apply pivotal rounding per source and node, then recurse on the residuals one level up."""
    draws_df = fractions_df.withColumn(
        "draw", deterministic_uniform(*_DOCUMENT_KEY, F.lit(seed), F.lit(n_nodes))
    )
    sampled_df = draws_df.groupBy("source", "node").applyInArrow(
        _pivotal_sample_node, draws_df.schema
    )
    rounded_copies = F.round("copies").cast("int")
    if n_nodes == 1:
        return sampled_df.withColumn("copies", rounded_copies)
    sampled_df = materialize(sampled_df)
    is_integer = F.col("copies") == rounded_copies
    residuals_df = sampled_df.filter(~is_integer).withColumn(
        "node", F.floor(F.col("node") / fan_in)
    )
    parent_df = _round_in_tree(residuals_df, -(-n_nodes // fan_in), fan_in, seed)
    return (
        sampled_df.filter(is_integer)
        .withColumn("copies", rounded_copies)
        .unionByName(parent_df)
    )


def _pivotal_sample_node(node: pa.Table) -> pa.Table:
    # Process large documents first so that the residual is more likely to be a small one.
    node = node.sort_by(
        [("mass", "descending"), ("row_key", "ascending"), ("doc_id", "ascending")]
    )
    copies = pivot(*(node[name].to_pylist() for name in ("copies", "mass", "draw")))
    return node.set_column(
        node.column_names.index("copies"), "copies", pa.array(copies)
    )
