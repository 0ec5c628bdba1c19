"""Operators for frequency-weighted rows.

A DataFrame may have a ``copies`` column holding the number of identical rows that each row represents. Weighted totals
match those over the expanded data, without the cost of materializing the duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from coverbook.session import shuffle_partitions
from coverbook.tables import TOTAL

COPIES_COL = "copies"

_MAX_DIRECT_COPIES = 100
_COPIES_PER_CHUNK = 10_000


def copies(df: DataFrame) -> Column:
    """Return each row's weight: the ``copies`` column if present, otherwise 1."""
    return col(COPIES_COL) if COPIES_COL in df.columns else lit(1).cast("long")


def weighted_amount(df: DataFrame, amount_col: str) -> Column:
    """Return ``amount_col`` multiplied by the row's weight."""
    return (
        (col(amount_col) * col(COPIES_COL)).cast(TOTAL)
        if COPIES_COL in df.columns
        else col(amount_col)
    )


def weighted_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression for the weighted row count, optionally filtered by ``condition``."""
    weight = copies(df) if condition is None else when(condition, copies(df))
    return coalesce(F.sum(weight), lit(0))


def explode_copies(df: DataFrame, index_col: str | None = None) -> DataFrame:
    """Repeat each row ``copies`` times, optionally adding a zero-based copy index as ``index_col``.

    A few rows can account for most of the output. To avoid skew, rows with many copies are split into chunks and
    repartitioned across all tasks.
    """
    n_copies = col(COPIES_COL)
    offset = col("_done")
    chunked_df = (
        df.filter(n_copies > _MAX_DIRECT_COPIES)
        .withColumn(
            "_done", explode(sequence(lit(0), n_copies - 1, lit(_COPIES_PER_CHUNK)))
        )
        .repartition(shuffle_partitions(df.sparkSession))
        .withColumn(COPIES_COL, least(n_copies - offset, lit(_COPIES_PER_CHUNK)))
    )
    unchunked_df = df.filter(n_copies <= _MAX_DIRECT_COPIES).withColumn("_done", lit(0))
    explode_expr = posexplode(array_repeat(lit(True), n_copies.cast("int"))).alias(
        "_place", "_copy"
    )
    exploded_df = unchunked_df.unionByName(chunked_df).select("*", explode_expr)
    indexed_df = (
        exploded_df.withColumn(index_col, offset + col("_place"))
        if index_col
        else exploded_df
    )
    return indexed_df.drop(COPIES_COL, "_done", "_place", "_copy")
