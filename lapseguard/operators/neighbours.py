"""Lag and lead lookups over sequences that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapseguard.operators.columns import alias_columns

BLOCK_SIZE = 32_768


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the nearest non-null value of each expression strictly `before` or `after` each row.

    The non-null `keys` identify a sequence, ordered by the integer `position_col`. Rows with the
    same keys and position must be exact duplicates and are deduplicated.

    Each sequence is split into blocks of `block_size` positions, which are windowed separately.
    If a row finds no value in its own block, it falls back to the value carried over from
    neighbouring blocks, computed from one summary row per block.
    """
    before, after = dict(before or {}), dict(after or {})
    value_cols = [*before, *after]
    block_keys = [*keys, "_block"]
    df = df.withColumns(
        before | after | {"_block": F.expr(f"{position_col} div {block_size}")}
    )

    def nearest_non_null(
        name: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        sort_order = F.asc(order_col) if name in before else F.desc(order_col)
        window = Window.partitionBy(*partition_cols).orderBy(sort_order)
        return F.last(name, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def boundary_value(name: str) -> Column:
        agg_func = F.max_by if name in before else F.min_by
        return agg_func(name, F.when(F.col(name).isNotNull(), F.col(position_col)))

    carryover = (
        df.groupBy(block_keys)
        .agg(*alias_columns({name: boundary_value(name) for name in value_cols}))
        .select(
            *block_keys,
            *alias_columns(
                {
                    f"_far_{name}": nearest_non_null(name, keys, "_block")
                    for name in value_cols
                }
            ),
        )
    )
    return (
        df.distinct()
        .withColumns(
            {
                name: nearest_non_null(name, block_keys, position_col)
                for name in value_cols
            }
        )
        .join(carryover, block_keys)
        .withColumns({name: F.coalesce(name, f"_far_{name}") for name in value_cols})
        .drop("_block", *[f"_far_{name}" for name in value_cols])
    )
