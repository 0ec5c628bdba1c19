"""Monthly premium forecasts per product, based on a linear trend over the previous 12 months."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    date_sub,
    day,
    explode,
    greatest,
    last_day,
    lit,
    map_from_entries,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from coverbook.functions.dates import month_start
from coverbook.functions.money import coalesce_zero, total
from coverbook.operators.joins import drop_null_rows
from coverbook.tables import PAYMENT_DEDUP_KEYS

HISTORY_MONTHS = 12


def forecast_premiums(
    clean_payments: DataFrame,
    current_policies: DataFrame,
    first_month: date,
    months: int = 6,
) -> DataFrame:
    """Return forecast and actual premiums from ``first_month`` for each product with a payment in the prior 12 months.

    Installments are due every 30 days, so monthly income depends on the length of the month. The trend is therefore
    fitted to premiums per day. Payments from ``first_month`` onward are reported as actuals but excluded from the fit.
    """
    start = lit(first_month.replace(day=1))
    since = add_months(start, -HISTORY_MONTHS)
    until = add_months(start, months)
    payments = clean_payments.select(*PAYMENT_DEDUP_KEYS).filter(
        col("payment_date").between(since, date_sub(until, 1))
    )
    products = drop_null_rows(current_policies, "product").select(
        "policy_id", "product"
    )
    series = (
        payments.groupBy("policy_id", month_start("payment_date").alias("month"))
        .agg(total("amount").alias("paid"))
        .join(products, "policy_id")
        .groupBy("product", "month")
        .agg(total("paid").alias("paid"))
        .groupBy("product")
        .agg(
            F.min("month").alias("since"),
            map_from_entries(collect_list(struct("month", "paid"))).alias("paid"),
        )
        .filter(col("since") < start)
        .withColumn("step", explode(sequence(lit(-HISTORY_MONTHS), lit(months - 1))))
        .withColumn("month", add_months(start, "step"))
        .withColumn("actual_premiums", coalesce_zero(try_element_at("paid", "month")))
    )

    step = col("step")
    days_in_month = day(last_day("month"))
    window = Window.partitionBy("product")
    past_rate = when(step < 0, col("actual_premiums").cast("double") / days_in_month)
    trend = (
        regr_intercept(past_rate, step).over(window)
        + regr_slope(past_rate, step).over(window) * step
    )
    return (
        series.withColumn(
            "forecast_premiums", greatest(trend, lit(0.0)) * days_in_month
        )
        .filter(step >= 0)
        .select("product", "month", "actual_premiums", "forecast_premiums")
    )


def compute_forecast_error(forecast: DataFrame) -> float | None:
    """Return the weighted absolute percentage error (WAPE): total absolute error divided by total actual premiums."""
    total_abs_error = F.sum(F.abs(col("forecast_premiums") - col("actual_premiums")))
    return forecast.agg(try_divide(total_abs_error, F.sum("actual_premiums"))).first()[
        0
    ]
