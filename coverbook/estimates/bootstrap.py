"""Bootstrap confidence intervals for loss ratios."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    percentile,
    sequence,
    try_divide,
)

from coverbook.functions.draws import KeyedRandom
from coverbook.functions.money import loss_ratio, total
from coverbook.marts.rankings import filter_paying_policies
from coverbook.operators.joins import lookup_join
from coverbook.session import shuffle_partitions
from coverbook.storage.scratch import pin

_MAX_POISSON_COUNT = 16
"""A Poisson count with mean 1 exceeds this about once in 10**15 draws."""


def compute_loss_ratio_intervals(
    policy_mart: DataFrame,
    seed: int,
    num_resamples: int = 300,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute each product's loss ratio and percentile confidence interval. Expects one mart row per policy."""
    policies_df = pin(
        filter_paying_policies(policy_mart).select(
            "product", "policy_id", "total_premiums", "total_claims"
        )
    )
    observed_df = (
        policies_df.groupBy("product")
        .agg(
            F.count("*").alias("n"),
            total("total_premiums").alias("premiums"),
            total("total_claims").alias("claims"),
        )
        .select(
            "product",
            col("n").alias("n_policies"),
            loss_ratio("claims", "premiums").alias("loss_ratio"),
        )
    )
    tail = (1 - confidence) / 2
    bounds_df = (
        _bootstrap_loss_ratios(policies_df, seed, num_resamples)
        .groupBy("product")
        .agg(
            percentile("ratio", tail).alias("lower_bound"),
            percentile("ratio", 1 - tail).alias("upper_bound"),
        )
    )
    return lookup_join(observed_df, bounds_df, ["product"], nulls_match=True)


def _bootstrap_loss_ratios(
    policies_df: DataFrame, seed: int, num_resamples: int
) -> DataFrame:
    """Compute ``ratio`` per product and resample, or null if the resample is empty.

    Uses the Poisson bootstrap: each policy gets an independent weight in each resample, so all resamples are
    aggregated in one pass and only partial sums are shuffled. Whole cents sum exactly as doubles, in any order,
    up to ninety trillion currency units per product.
    """
    cents_cols = [
        (col(f"total_{name}") * 100).cast("double").alias(name)
        for name in ("premiums", "claims")
    ]
    weight = col("times")

    # Repartition because input splits are sized by bytes read, which doesn't reflect the per-row cost of resampling.
    repartitioned_df = policies_df.repartition(
        shuffle_partitions(policies_df.sparkSession), "policy_id"
    )
    return (
        repartitioned_df.select("product", "policy_id", *cents_cols)
        .withColumn("resample", explode(sequence(lit(1), lit(num_resamples))))
        .withColumn(
            "draw", KeyedRandom(seed, "policy_id", "resample").uniform("bootstrap")
        )
        .withColumn("times", _poisson_inverse_cdf("draw"))
        .groupBy("product", "resample")
        .agg(
            try_divide(
                F.sum(weight * col("claims")), F.sum(weight * col("premiums"))
            ).alias("ratio")
        )
    )


def _poisson_inverse_cdf(uniform_col: str) -> Column:
    """Convert a uniform draw to a Poisson count with mean 1 by inverse transform sampling."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    cases = " ".join(
        f"WHEN {uniform_col} < {threshold}D THEN {count}"
        for count, threshold in enumerate(cdf)
    )
    return expr(f"CASE {cases} ELSE {_MAX_POISSON_COUNT} END")
