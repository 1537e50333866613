"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node takes two hops, each to the neighbour with the lowest hash, and is
labelled with the lowest-hash node on that path. Nodes with the same label are merged, so a star
contracts in one iteration and a chain shrinks to about a third of its length. The iteration count
is logarithmic, and the total cost is dominated by the first iteration. Neighbours are only
aggregated, never collected, so high-degree nodes need no more memory than leaf nodes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapseguard.operators.columns import filter_not_null, unpivot_groups
from lapseguard.operators.joins import lookup_join
from lapseguard.sources.scratch import materialize, short_lived_tables


def star_edges(
    df: DataFrame, node_col: str, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Build edges (`a`, `b`) connecting all nodes that have the same values in `keys`.

    Each node is linked to its group's minimum node, so a group of n needs only n - 1 edges rather
    than all pairs. Keys that contain a null or occur in more than `max_rows` rows produce no edges.
    """
    size = F.col("_size")
    hubs = df.groupBy(*keys).agg(
        F.min(node_col).alias("a"), F.count("*").alias("_size")
    )
    hubs = hubs.filter(size > 1 if max_rows is None else size.between(2, max_rows))
    return lookup_join(df, hubs, keys, "inner").select("a", F.col(node_col).alias("b"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with its component's minimum node (`group_id`) and size (`group_size`).

    `nodes` must be a single column of distinct values. An isolated node is a component of size 1.
    """
    (node_col,) = nodes.columns
    labels = component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    membership = lookup_join(labels, components, ["label"], "inner").withColumnRenamed(
        "node", node_col
    )
    return nodes.join(membership, node_col, "left").select(
        node_col,
        F.coalesce("group_id", node_col).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with a `label` that uniquely identifies its component."""
    with short_lived_tables(edges.sparkSession) as persist_result:
        return persist_result(_contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_contraction_labels(edges, seed=len(mappings)))
        edges = materialize(
            _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
        mappings.append(mapping)
    labels = edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "label", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    a, b = F.col("a"), F.col("b")
    neighbours = unpivot_groups(
        edges, [], [{"node": a, "near": b}, {"node": b, "near": a}]
    )
    next_hops = (
        filter_not_null(neighbours, ["node"])
        .groupBy("node")
        .agg(F.min_by("near", hash_node("near")).alias("near"))
    )
    paths = lookup_join(next_hops, next_hops.toDF("near", "far"), ["near"])
    visited = [
        F.struct(hash_node(column), F.col(column).alias("name"))
        for column in paths.columns
    ]
    return paths.select("node", F.least(*visited)["name"].alias("label"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(column, "_new"), [column])
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
