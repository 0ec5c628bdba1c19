"""Metrics on late-arriving data, which determine how soon a month's figures can be published."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, last_day, when

from coverbook.functions.dates import month_start, utc_day
from coverbook.functions.money import coalesce_zero, total
from coverbook.operators.copies import weighted_amount, copies
from coverbook.operators.joins import union_labelled, drop_null_rows
from coverbook.operators.running import rows_through_current

PERCENTILES = (95, 99)


def load_lateness(
    clean_payments: DataFrame, clean_claims: DataFrame, closing_days: int = 5
) -> DataFrame:
    """Report the rows loaded after the close, and load delay percentiles, per dataset and month of the monthly mart.

    A month closes ``closing_days`` after its last day. ``days_to_95_pct`` and ``days_to_99_pct`` are the days from
    month end until that percentage of its rows was loaded. Rows with a null date or load time are excluded.
    """
    datasets = {
        "premiums": _aggregate_by_load_delay(clean_payments, "payment_date", "amount"),
        "claims": _aggregate_by_load_delay(
            clean_claims, "reported_date", "paid_amount"
        ),
    }
    month_window = Window.partitionBy("dataset", "month")
    cumulative = union_labelled("dataset", datasets).withColumns(
        {
            "so_far": F.sum("n").over(
                rows_through_current(month_window.orderBy("days"))
            ),
            "in_all": F.sum("n").over(month_window),
        }
    )
    is_late = col("days") > closing_days
    percentile_conditions = {
        f"days_to_{percent}_pct": col("so_far") * 100 >= col("in_all") * percent
        for percent in PERCENTILES
    }
    return cumulative.groupBy("dataset", "month").agg(
        F.sum("n").alias("n_rows"),
        total("amount").alias("total_amount"),
        coalesce_zero(F.sum(when(is_late, col("n")))).alias("n_late"),
        total(when(is_late, col("amount"))).alias("late_amount"),
        *[
            F.min(when(condition, col("days"))).alias(name)
            for name, condition in percentile_conditions.items()
        ],
    )


def _aggregate_by_load_delay(
    df: DataFrame, date_col: str, amount_col: str
) -> DataFrame:
    """Sum counts and amounts by month and ``days`` from month end to load: at most one row per month and load day."""
    delay_days = datediff(utc_day("ingested_at"), last_day(date_col))
    return (
        drop_null_rows(df, date_col, "ingested_at")
        .groupBy(month_start(date_col).alias("month"), delay_days.alias("days"))
        .agg(
            F.sum(copies(df)).alias("n"),
            total(weighted_amount(df, amount_col)).alias("amount"),
        )
    )
