"""Policy performance aggregated by segment and by policyholder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, count, count_distinct, count_if, grouping, when

from coverbook.functions.money import loss_ratio, total


def loss_ratio_by_segment(
    policy_mart: DataFrame, by: Sequence[str] = ("state", "product", "status")
) -> DataFrame:
    """Aggregate over a cube of the ``by`` columns. The ``by_*`` flags distinguish subtotals from null values."""
    segments = _aggregate_with_loss_ratio(
        policy_mart.cube(*by),
        *[(grouping(name) == 0).alias(f"by_{name}") for name in by],
        count("*").alias("n_rows"),
        count_distinct("policy_id").alias("n_policies"),
    )
    flag_columns = [f"by_{name}" for name in by]
    return segments.select(*flag_columns, *segments.drop(*flag_columns).columns)


def compute_policyholder_performance(policies_with_totals: DataFrame) -> DataFrame:
    """Compute policy counts, in-force coverage, premiums, claims and loss ratio per policyholder.

    The input must have one row per policy.
    """
    is_in_force = col("status") == "Inforce"
    return _aggregate_with_loss_ratio(
        policies_with_totals.groupBy("policyholder_id"),
        count("*").alias("n_policies"),
        count_if(is_in_force).alias("n_inforce"),
        total(when(is_in_force, col("face_amount"))).alias("inforce_face_amount"),
    )


def _aggregate_with_loss_ratio(grouped: GroupedData, *measures: Column) -> DataFrame:
    sums = [total(name).alias(name) for name in ("total_premiums", "total_claims")]
    return grouped.agg(*measures, *sums).withColumn(
        "loss_ratio", loss_ratio("total_claims", "total_premiums")
    )
