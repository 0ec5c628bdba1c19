"""Exact percentiles, computed without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, when

from coverbook.operators.copies import weighted_count
from coverbook.operators.joins import drop_null_rows
from coverbook.operators.running import BLOCK_COL, running_sum

_BUCKET_WIDTH = 1000
"""Distinct values are ranked in buckets of this width. A bucket holds at most 100,000 distinct monetary amounts."""


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's value count ``n`` and one column per entry in ``percentiles``.

    Uses the nearest-rank method: percentile p is the value at position ceil(p * n / 100) in ascending order, with no
    interpolation. Rows are weighted by ``copies``, and those with a null key or value are excluded.
    """
    # A non-nullable bucket stops the optimizer from adding a null filter to one use of counts_df, so both share a scan.
    bucket = coalesce(floor(col(value_col).cast("double") / _BUCKET_WIDTH), lit(0))
    counts_df = (
        drop_null_rows(df, *keys, value_col)
        .groupBy(*keys, value_col)
        .agg(weighted_count(df).alias("_count"))
    )
    percentile_exprs = [
        F.min(
            when(col("_position") * 100 >= col("n") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    ranked_df = running_sum(
        counts_df.withColumn(BLOCK_COL, bucket),
        keys,
        [value_col],
        "_count",
        running="_position",
        overall="n",
    )
    return ranked_df.groupBy(*keys, "n").agg(*percentile_exprs)
