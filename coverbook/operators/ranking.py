"""Top-k selection, globally or per group.

Spark applies these limits within each task before the shuffle, so even a large group shuffles only a few rows.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    least,
    lit,
    row_number,
)

from coverbook.operators.copies import COPIES_COL


def ascending_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return the standard tie-breaking sort order: each column ascending, nulls last."""
    return [asc_nulls_last(name) for name in columns]


def top_rows(df: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` rows, breaking ties on all columns. Each copy of a row counts toward ``k``."""
    tiebreak_cols = [name for name in df.columns if name != COPIES_COL]
    top_df = df.orderBy(order_by, *ascending_nulls_last(tiebreak_cols)).limit(k)
    if COPIES_COL not in df.columns:
        return top_df
    explode_expr = explode(
        array_repeat(lit(True), least(col(COPIES_COL), lit(k)).cast("int"))
    )
    return top_rows(
        top_df.withColumn(COPIES_COL, explode_expr).drop(COPIES_COL), order_by, k
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based row number in ``rank_col``."""
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")
