"""Weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each (key, shard) pair gets an exponentially distributed score with the shard's weight as its rate,
and the key is assigned to the lowest-scoring shard. A score depends only on the key and shard, so
adding, removing or reweighting a shard moves only the records that this shard gains or loses. Only
built-in Spark expressions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapseguard.llm.frames import pack_rows, deterministic_uniform, unpack_rows

# Row-numbering buckets per shuffle partition. Using several keeps the partitions balanced.
_PIECES_PER_PARTITION = 8


def equal_shard_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to `n_shards - 1`."""
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(
    key: Column, weights: Mapping[int, float], seed: int = 0
) -> Column:
    """Return the shard id for a key. Null keys are hashed like any other value."""
    if not weights or not all(weight > 0 for weight in weights.values()):
        raise ValueError("there must be shards, and each must have a positive weight")
    key_hash = F.xxhash64(F.lit(seed), key)
    scores = [
        F.struct(
            (
                -F.log(deterministic_uniform(key_hash, F.lit(shard))) / float(weight)
            ).alias("wait"),
            F.lit(shard).alias("shard"),
        )
        for shard, weight in weights.items()
    ]
    return F.array_min(F.array(*scores))["shard"]


def assign_shards(
    df: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    content: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within that shard.

    Slots are ordered by a hash of `key` and `content`, giving each shard a deterministic shuffled
    order. Rows are numbered per hash range, so no single task has to number a whole shard.

    Rows with equal or null keys share a shard, and every row, including duplicates, gets its own
    slot. The content may be null or of any length. Empty input returns an empty result.

    Args:
        df: Input records. They are evaluated twice, so they must be deterministic.
        weights: Mapping from shard id to its relative share of the keys.
        key: The stable column that alone determines the shard.
        content: A column that distributes rows with the same key across slots.
        seed: Hash seed. Different seeds give independent assignments.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = rendezvous_shard(F.col(key), weights, seed)
    n_buckets = -(-_PIECES_PER_PARTITION * n_partitions // len(weights))
    sharded = pack_rows(
        df,
        shard=shard,
        key=F.col(key),
        turn=deterministic_uniform(key, content, F.lit(seed)),
    )
    sharded = sharded.withColumn("piece", F.floor(F.col("turn") * n_buckets))

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("piece"))
    bucket_sizes = sharded.groupBy("shard", "piece").count()
    offsets = bucket_sizes.select(
        "shard", "piece", (running_total - F.col("count")).alias("start")
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", "piece").orderBy("turn", "key")
    )
    # Safe to broadcast: one row per shard and bucket, regardless of the input size.
    ranked = sharded.withColumn("rank", rank).join(
        F.broadcast(offsets), ["shard", "piece"]
    )
    return unpack_rows(
        ranked, shard=F.col("shard"), slot=F.col("start") + F.col("rank") - 1
    )
