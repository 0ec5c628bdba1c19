"""Build the policy and monthly marts. Partial aggregation before the shuffle prevents skew from hot policy keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coverbook.functions.dates import month_start
from coverbook.functions.money import loss_ratio, coalesce_zero
from coverbook.marts.flows import AMOUNT_COLUMNS, CashFlows, sums
from coverbook.operators.joins import lookup_join, union_all, drop_null_rows
from coverbook.tables import POLICY_MART

_POLICY_MEASURES = ("total_premiums", "n_payments", "total_claims", "n_claims")


def policy_totals(flows: CashFlows) -> DataFrame:
    """Compute totals, counts and loss ratio for each policy id with a cash flow, even if no policy matches it."""
    return (
        drop_null_rows(flows.summed_by("policy_id", col("policy_id")), "policy_id")
        .withColumnsRenamed({"premiums": "total_premiums", "claims": "total_claims"})
        .withColumn("loss_ratio", loss_ratio("total_claims", "total_premiums"))
    )


def merge_policy_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two sets of policy totals by policy id and recompute the loss ratio."""
    merged = (
        union_all([left, right])
        .groupBy("policy_id")
        .agg(*[F.sum(name).alias(name) for name in _POLICY_MEASURES])
    )
    return merged.withColumn("loss_ratio", loss_ratio("total_claims", "total_premiums"))


def with_totals(policies: DataFrame, totals: DataFrame) -> DataFrame:
    """Join totals to policies on ``policy_id``. Policies without cash flows get zeros and a null loss ratio."""
    return lookup_join(policies, totals, ["policy_id"]).withColumns(
        {name: coalesce_zero(name) for name in _POLICY_MEASURES}
    )


def policy_mart(policies: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the policy mart with one row per input policy row."""
    return POLICY_MART.conform(with_totals(policies, totals))


def monthly_mart(flows: CashFlows) -> DataFrame:
    """Build one row per month with a cash flow. Claims without a reported date are grouped under a null month."""
    monthly = flows.summed_by("month", month_start("entry_date"))
    return monthly.select(
        "month",
        "premiums",
        "claims",
        loss_ratio("claims", "premiums").alias("loss_ratio"),
    )


def merge_monthly_marts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two monthly marts by month and recompute the loss ratio."""
    merged = union_all([left, right]).groupBy("month").agg(*sums(*AMOUNT_COLUMNS))
    return merged.withColumn("loss_ratio", loss_ratio("claims", "premiums"))
