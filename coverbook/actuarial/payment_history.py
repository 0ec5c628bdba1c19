"""Chronological payment history per policy.

Payments are pre-aggregated to daily or coarser grain before any window function runs. This limits skew: a policy's
window partition has at most one row per day, regardless of its payment count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    last,
    lit,
    when,
)

from coverbook.functions.dates import period_number
from coverbook.functions.money import coalesce_zero, total
from coverbook.operators.joins import lookup_join, union_all, drop_null_rows
from coverbook.operators.running import rows_before_current, rows_through_current
from coverbook.operators.salting import salted_lookup_join
from coverbook.tables import TOTAL

GRACE_DAYS = 60
"""Maximum number of days without a payment before a policy is considered lapsed."""


def payment_spells(clean_payments: DataFrame) -> DataFrame:
    """Sessionize each policy's payments into continuous spells, with the gap in days since the previous spell."""
    intervals = build_payment_intervals(
        clean_payments, count("*").alias("n_payments"), F.sum("amount").alias("amount")
    )
    spells = merge_payment_intervals(
        intervals,
        F.sum("n_payments").alias("n_payments"),
        total("amount").alias("total_amount"),
    )
    previous_end = lag("last_payment_date").over(
        Window.partitionBy("policy_id").orderBy("spell")
    )
    return spells.withColumn("gap_days", datediff("first_payment_date", previous_end))


def build_payment_intervals(clean_payments: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return each policy's first and last payment date per time bucket. Buckets are too short to contain a lapse."""
    return (
        drop_null_rows(clean_payments, "policy_id")
        .groupBy(
            "policy_id", period_number("payment_date", GRACE_DAYS + 1).alias("period")
        )
        .agg(
            F.min("payment_date").alias("first_payment_date"),
            F.max("payment_date").alias("last_payment_date"),
            *agg_exprs,
        )
        .drop("period")
    )


def merge_payment_intervals(intervals: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Merge intervals that overlap or are at most ``GRACE_DAYS`` apart into spells, numbered from 1 per policy."""
    window = Window.partitionBy("policy_id").orderBy("first_payment_date")
    gap_days = datediff(
        "first_payment_date",
        F.max("last_payment_date").over(rows_before_current(window)),
    )
    return (
        intervals.withColumn("opens", coalesce(gap_days > GRACE_DAYS, lit(True)))
        .withColumn("spell", count_if("opens").over(window).cast("int"))
        .groupBy("policy_id", "spell")
        .agg(
            F.min("first_payment_date").alias("first_payment_date"),
            F.max("last_payment_date").alias("last_payment_date"),
            *agg_exprs,
        )
    )


def with_payments_to_loss(claims: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Add the policy's last payment date and cumulative premiums as of each claim's loss date.

    The as-of join unions loss and payment dates into one timeline per policy to avoid a many-to-many join.
    """
    losses = drop_null_rows(claims, "policy_id", "loss_date").select(
        "policy_id", col("loss_date").alias("day")
    )
    payments = clean_payments.select(
        "policy_id", col("payment_date").alias("day"), "amount"
    )
    matched_payments = salted_lookup_join(
        payments, losses.select("policy_id").distinct(), "policy_id", "semi"
    )
    timeline = (
        union_all([matched_payments, losses.withColumn("is_loss", lit(True))])
        .groupBy("policy_id", "day")
        .agg(F.sum("amount").alias("paid"), F.max("is_loss").alias("is_loss"))
    )

    running_window = rows_through_current(
        Window.partitionBy("policy_id").orderBy("day")
    )
    running_totals = timeline.select(
        "policy_id",
        "is_loss",
        col("day").alias("loss_date"),
        F.max(when(col("paid").isNotNull(), col("day")))
        .over(running_window)
        .alias("last_payment_date"),
        last("paid", ignorenulls=True).over(running_window).alias("last_day_amount"),
        F.sum("paid").over(running_window).cast(TOTAL).alias("premiums_to_loss"),
    )
    return lookup_join(
        claims, running_totals.filter("is_loss"), ["policy_id", "loss_date"]
    ).select(
        *claims.columns,
        "last_payment_date",
        "last_day_amount",
        datediff("loss_date", "last_payment_date").alias("days_since_payment"),
        coalesce_zero("premiums_to_loss").alias("premiums_to_loss"),
    )
