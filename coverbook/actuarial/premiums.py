"""Premium accounting: earned premium and arrears."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    last_day,
    least,
    lit,
    when,
)

from coverbook.functions.dates import month_start
from coverbook.functions.money import (
    INSTALLMENT_DAYS,
    installment,
    coalesce_zero,
    total,
)
from coverbook.tables import TOTAL

_MAX_EARNING_MONTHS = 3
"""A 30-day earning period can span three calendar months, from the end of January into March."""


def compute_earned_premium(
    clean_payments: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Compute received, earned and unearned premium per month, earning each payment pro rata over 30 days.

    If ``cutoff`` is given, premium is recognized only up to and including that date.
    """
    payments = (
        clean_payments.filter(col("payment_date") <= cutoff)
        if cutoff
        else clean_payments
    )
    daily_totals = payments.groupBy("payment_date").agg(F.sum("amount").alias("amount"))
    paid_through = date_add("payment_date", INSTALLMENT_DAYS - 1)
    close_date = least(last_day("month"), lit(cutoff))
    months = array(
        *[
            add_months(month_start("payment_date"), offset)
            for offset in range(_MAX_EARNING_MONTHS)
        ]
    )
    earned_days = (
        datediff(least(paid_through, close_date), greatest("payment_date", "month")) + 1
    )
    unearned_days = greatest(datediff(paid_through, close_date), lit(0))
    amount = col("amount")
    return (
        daily_totals.withColumn("month", explode(months))
        .filter(earned_days > 0)
        .groupBy("month")
        .agg(
            total(when(col("month") <= col("payment_date"), amount)).alias("received"),
            (F.sum(amount * earned_days) / INSTALLMENT_DAYS)
            .cast(TOTAL)
            .alias("earned"),
            (F.sum(amount * unearned_days) / INSTALLMENT_DAYS)
            .cast(TOTAL)
            .alias("unearned"),
        )
    )


def premium_arrears(
    current_policies: DataFrame, clean_payments: DataFrame, as_of: date
) -> DataFrame:
    """Compare premium due and paid before ``as_of`` for each in-force policy. Negative arrears are overpayments."""
    is_in_force = (
        (col("status") == "Inforce")
        & (col("annual_premium") > 0)
        & (col("issue_date") < as_of)
    )
    n_due = ceil(datediff(lit(as_of), "issue_date") / INSTALLMENT_DAYS).cast("int")
    premiums_due = (
        current_policies.filter(is_in_force)
        .select(
            "policy_id",
            installment("annual_premium").alias("installment"),
            n_due.alias("n_due"),
        )
        .withColumn("amount_due", (col("installment") * col("n_due")).cast(TOTAL))
    )
    premiums_paid = (
        clean_payments.filter(col("payment_date") < as_of)
        .groupBy("policy_id")
        .agg(
            total("amount").alias("amount_paid"),
            F.max("payment_date").alias("last_payment_date"),
        )
    )
    return (
        premiums_due.join(premiums_paid, "policy_id", "left")
        .withColumn("amount_paid", coalesce_zero("amount_paid"))
        .withColumn("arrears", (col("amount_due") - col("amount_paid")).cast(TOTAL))
    )
