"""Slowly changing dimensions: SCD Type 2 versioning and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from coverbook.operators.joins import lookup_join, union_all, drop_null_rows
from coverbook.operators.running import (
    BLOCK_COL,
    rows_before_current,
    running_max,
    rows_through_current,
    with_range_blocks,
)


def build_scd2_versions(
    observations: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep observations that differ from the previous one, adding ``version``, ``valid_from`` and ``valid_to``.

    Observations must be unique by ``key`` and ``time_col``, and neither may be null.
    """
    states = observations.select(
        key, col(time_col).alias("valid_from"), struct(*tracked_cols).alias("_state")
    )
    block_window = Window.partitionBy(key, BLOCK_COL).orderBy("valid_from")
    changes = (
        with_range_blocks(states, [key], ["valid_from"])
        .withColumn(
            "_repeats", col("_state").eqNullSafe(lag("_state").over(block_window))
        )
        .filter(~col("_repeats"))
        .withColumns(
            {
                "_place": row_number().over(block_window),
                "_next": lead("valid_from").over(block_window),
            }
        )
    )
    return (
        changes.join(_block_boundaries(changes, key), [key, BLOCK_COL])
        .filter((col("_place") > 1) | ~col("_continues"))
        .select(
            key,
            (col("_offset") + col("_place")).cast("int").alias("version"),
            "_state.*",
            "valid_from",
            coalesce("_next", "_next_in_later_block").alias("valid_to"),
        )
    )


def _block_boundaries(changes: DataFrame, key: str) -> DataFrame:
    """Return each block's version offset, next change time, and whether it starts in the previous block's last state."""
    asc_window = Window.partitionBy(key).orderBy(BLOCK_COL)
    desc_window = Window.partitionBy(key).orderBy(desc(BLOCK_COL))
    new_version_count = col("_size") - col("_continues").cast("long")
    first_change = when(col("_continues"), col("_second_time")).otherwise(
        col("_first_time")
    )
    return (
        changes.groupBy(key, BLOCK_COL)
        .agg(
            count("*").alias("_size"),
            min_by("_state", "_place").alias("_first_state"),
            max_by("_state", "_place").alias("_last_state"),
            F.min("valid_from").alias("_first_time"),
            F.min("_next").alias("_second_time"),
        )
        .withColumn(
            "_continues",
            col("_first_state").eqNullSafe(lag("_last_state").over(asc_window)),
        )
        .select(
            key,
            BLOCK_COL,
            "_continues",
            (
                F.sum(new_version_count).over(rows_through_current(asc_window))
                - col("_size")
            ).alias("_offset"),
            F.min(first_change)
            .over(rows_before_current(desc_window))
            .alias("_next_in_later_block"),
        )
    )


def join_version_as_of(
    df: DataFrame, versions: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the key's latest version whose ``valid_from`` is at or before the row's ``time_col``.

    Versions and lookup times are unioned into one timeline to avoid joining each row to every version of its key.
    """
    version_starts = versions.select(
        key,
        col("valid_from").alias(time_col),
        struct("valid_from", *columns).alias("_version"),
    )
    lookup_times = drop_null_rows(df.select(key, time_col), key, time_col).distinct()
    order = [col(time_col), col("_version").isNull()]
    timeline = with_range_blocks(
        union_all([version_starts, lookup_times]), [key], order
    )
    matched_versions = (
        running_max(timeline, [key], order, col("_version"), "_valid")
        .filter(col("_version").isNull())
        .select(key, time_col, *[f"_valid.{name}" for name in columns])
    )
    return lookup_join(df, matched_versions, [key, time_col])
