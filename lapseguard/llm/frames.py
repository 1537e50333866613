"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapseguard.llm.arrays import iter_text_batch_slices
from lapseguard.operators.joins import lookup_join

# Broadcast limit for narrow tables. With a few numeric columns, this is tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# Bytes of text per NumPy batch. Small batches keep the arrays in the CPU cache.
TEXT_BATCH_BYTES = 1 << 19

# Bloom filter size in 64-bit words, which is also its maximum row count when broadcast.
_FILTER_WORDS = 1_000_000
_KEY_COLUMNS = ["doc_id", "row_key"]


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to size-limited batches without splitting a text."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batch_slices = iter_text_batch_slices(texts, TEXT_BATCH_BYTES)
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in batch_slices]
        )

    return apply_in_batches


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add working columns without name collisions."""
    return rows.select(F.struct("*").alias("row"), *_alias_columns(columns))


def unpack_rows(rows: DataFrame, **added: Column) -> DataFrame:
    """Restore the columns nested by `pack_rows` and append `added`, replacing same-named ones."""
    names = [
        name for name in rows.schema["row"].dataType.names if name.lower() not in added
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in names), *_alias_columns(added)
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating the struct only once."""
    packed = pack_rows(rows, added=struct)
    names = packed.schema["added"].dataType.names
    return unpack_rows(packed, **{name: F.col("added")[name] for name in names})


def repeated(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the count in `count_col`, then drop that column."""
    copies = F.explode(F.sequence(F.lit(1), F.col(count_col)))
    return (
        rows.filter(F.col(count_col) > 0).withColumn(count_col, copies).drop(count_col)
    )


def row_key() -> Column:
    """Return a text hash that distinguishes different texts with the same or a null `doc_id`."""
    return F.xxhash64("text")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small enough."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def select_documents(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a `left_semi` or `left_anti` join against the materialized `keys`.

    The join keys are `doc_id` and `row_key`. A small key table is broadcast, so no text is
    shuffled. Otherwise a fixed-size Bloom filter is broadcast, and only documents that pass it are
    shuffled for the join. The result is exact in both cases.
    """
    rows = pack_rows(docs, doc_id=F.col("doc_id").cast("long"), row_key=row_key())
    keys = keys.select(F.col("doc_id").cast("long"), "row_key")
    if keys.count() <= MAX_BROADCAST_ROWS:
        return unpack_rows(
            lookup_join(rows, F.broadcast(keys), _KEY_COLUMNS, how, _KEY_COLUMNS)
        )
    probed = _with_bloom_filter_match(rows, keys)
    may_match = F.col("may_match")
    # Use an outer join because Spark would push a semi or anti join below the Bloom filter.
    flagged_keys = keys.distinct().withColumn("mark", F.lit(True))
    joined = lookup_join(
        probed.filter(may_match), flagged_keys, _KEY_COLUMNS, "left", _KEY_COLUMNS
    )
    if how == "left_semi":
        return unpack_rows(joined.filter("mark"))
    return unpack_rows(joined.filter(F.isnull("mark"))).union(
        unpack_rows(probed.filter(~may_match))
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def _with_bloom_filter_match(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add `may_match`, a Bloom filter membership test against `keys` with no false negatives.

    Each key sets three bits in one word. The false positive rate is about 6% at ten million keys.
    """
    word_index = F.pmod(F.xxhash64(*_KEY_COLUMNS), F.lit(_FILTER_WORDS)).alias("word")
    first_bit, second_bit, third_bit = (
        F.expr(f"shiftleft(1L, int(xxhash64({seed}, doc_id, row_key) & 63))")
        for seed in range(3)
    )
    key_mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(key_mask).alias("bits"))
    probed = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    may_match = key_mask.bitwiseAND(F.col("bits")).eqNullSafe(key_mask)
    return probed.select(*rows.columns, may_match.alias("may_match"))


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
