"""Exact-size sampling without replacement, independent of input order and partitioning."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    isnull,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    shiftright,
)

from coverbook.functions.draws import KeyedRandom
from coverbook.operators.copies import COPIES_COL, weighted_count
from coverbook.operators.joins import lookup_join
from coverbook.operators.ranking import ascending_nulls_last, top_per_group
from coverbook.operators.running import rows_through_current

_BUCKET_BITS = 12


def sample_exact_fraction(
    df: DataFrame, key: str, fraction: Fraction, seed: int
) -> DataFrame:
    """Sample exactly floor(n * fraction) of n rows, numbered consecutively from 0 in ``draw_no``.

    ``key`` must be unique. Rows are sampled in hash order. Row counts for 4,096 hash range buckets give each bucket's
    offset, so only buckets that overlap the sample are shuffled, and each is numbered independently.
    """
    hashed = df.withColumn("_ticket", KeyedRandom(seed, key).bits("sample")).withColumn(
        "_bucket", shiftright("_ticket", 64 - _BUCKET_BITS)
    )
    total_count = F.sum("count").over(Window.partitionBy())
    buckets = (
        hashed.groupBy("_bucket")
        .count()
        .select(
            "_bucket",
            (
                F.sum("count").over(rows_through_current(Window.orderBy("_bucket")))
                - col("count")
            ).alias("_start"),
            call_function(
                "div", total_count * fraction.numerator, lit(fraction.denominator)
            ).alias("_size"),
        )
        .filter(col("_start") < col("_size"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("_bucket").orderBy("_ticket", key)
    )
    return (
        hashed.join(broadcast(buckets), "_bucket")
        .withColumn("draw_no", col("_start") + rank_in_bucket - 1)
        .filter(col("draw_no") < col("_size"))
        .select(*df.columns, "draw_no")
    )


def sample_per_stratum(
    df: DataFrame, strata: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Sample ``k`` rows per stratum, or all if there are fewer, adding a 1-based ``sample_no`` and ``stratum_size``.

    Each row gets an exponentially distributed arrival time, and the ``k`` earliest are selected. Duplicate rows would
    share a hash, so they are counted and assigned cumulative times instead: with m copies remaining, the next
    interarrival time is an exponential variate divided by m. This gives each copy the same selection probability as
    any other row.
    """
    columns = [name for name in df.columns if name != COPIES_COL]
    deduplicated = df.groupBy(*columns).agg(weighted_count(df).alias(COPIES_COL))
    rng = KeyedRandom(seed, *columns, *[isnull(name) for name in columns], "_copy")
    interarrival = -log1p(-rng.uniform("wait")) / (col(COPIES_COL) - col("_copy"))
    order = ascending_nulls_last(["_time", *columns])

    first_copies = deduplicated.withColumn("_copy", lit(0).cast("long")).withColumn(
        "_time", interarrival
    )
    candidates = (
        top_per_group(first_copies, strata, order, k, "_contender")
        .withColumn(
            "_copy",
            explode(sequence(lit(0).cast("long"), least(col(COPIES_COL), lit(k)) - 1)),
        )
        .withColumn(
            "_time",
            F.sum(interarrival).over(
                rows_through_current(
                    Window.partitionBy(*strata, "_contender").orderBy("_copy")
                )
            ),
        )
    )
    sampled = top_per_group(candidates, strata, order, k, "sample_no").select(
        *columns, "sample_no"
    )
    stratum_sizes = deduplicated.groupBy(*strata).agg(
        F.sum(COPIES_COL).alias("stratum_size")
    )
    return lookup_join(sampled, stratum_sizes, strata, "inner", nulls_match=True)
