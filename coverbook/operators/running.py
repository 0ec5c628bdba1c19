"""Running aggregates over groups of any size.

A window function processes each group in a single task. These operators instead split a group into *blocks*, contiguous
ranges of its sort order. Blocks are processed independently, and only one summary row per block is combined across the
group to compute the aggregate of the preceding blocks.

Callers supply the block ID in ``BLOCK_COL``, either derived from the sort columns or added by ``with_range_blocks``.
Keys and block IDs must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, spark_partition_id

from coverbook.storage.scratch import pin

BLOCK_COL = "_block"


def rows_through_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows into blocks of roughly equal size, regardless of skew in the key and sort columns.

    Spark picks the range boundaries by sampling, so the result is pinned to keep block IDs consistent downstream.
    """
    return pin(
        df.repartitionByRange(*keys, *order_by).withColumn(
            BLOCK_COL, spark_partition_id()
        )
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    running: str,
    overall: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col`` as ``running``, and the group total as ``overall``."""
    return running_aggregates(
        df,
        keys,
        order_by,
        sums={running: value_col},
        maxima={},
        totals={overall: value_col},
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    running: str,
) -> DataFrame:
    """Add the inclusive cumulative maximum of ``value`` as ``running``, ignoring nulls.

    To forward-fill the latest value, pass a struct whose leading fields are the sort columns.
    """
    return running_aggregates(
        df, keys, order_by, sums={}, maxima={running: value}, totals={}
    )


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column | str],
    maxima: Mapping[str, Column | str],
    totals: Mapping[str, Column | str],
) -> DataFrame:
    """Add running ``sums``, running ``maxima`` and group ``totals``, each keyed by output column, in one shuffle."""
    group_window = Window.partitionBy(*keys)
    prefix_window = rows_before_current(group_window.orderBy(BLOCK_COL))
    block_window = rows_through_current(
        Window.partitionBy(*keys, BLOCK_COL).orderBy(*order_by)
    )
    prefix_cols = {name: f"_before_{name}" for name in (*sums, *maxima)}
    block_summary_df = df.groupBy(*keys, BLOCK_COL).agg(
        *[
            F.sum(F.sum(value)).over(prefix_window).alias(prefix_cols[name])
            for name, value in sums.items()
        ],
        *[
            F.max(F.max(value)).over(prefix_window).alias(prefix_cols[name])
            for name, value in maxima.items()
        ],
        *[
            F.sum(F.sum(value)).over(group_window).alias(name)
            for name, value in totals.items()
        ],
    )
    within_block_df = df.select(
        "*",
        *[F.sum(value).over(block_window).alias(name) for name, value in sums.items()],
        *[
            F.max(value).over(block_window).alias(name)
            for name, value in maxima.items()
        ],
    )
    return within_block_df.join(block_summary_df, [*keys, BLOCK_COL]).select(
        *df.columns,
        *[
            coalesce(col(prefix_cols[name]) + col(name), name, prefix_cols[name]).alias(
                name
            )
            for name in sums
        ],
        *[greatest(prefix_cols[name], name).alias(name) for name in maxima],
        *totals,
    )
