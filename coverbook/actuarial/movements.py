"""Policy movements: new business, lapses, reinstatements and status transitions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    date_add,
    explode,
    isnull,
    lit,
    row_number,
    when,
    year,
)

from coverbook.actuarial.payment_history import (
    GRACE_DAYS,
    merge_payment_intervals,
    build_payment_intervals,
)
from coverbook.functions.dates import month_start, utc_day
from coverbook.functions.money import total
from coverbook.operators.months import fill_missing_months
from coverbook.operators.running import rows_through_current

_MOVEMENTS = ("started", "reinstated", "lapsed")


def policy_exhibit(
    current_policies: DataFrame, clean_payments: DataFrame, as_of: date
) -> DataFrame:
    """Build a monthly roll-forward of paying policies per product, from its first policy start up to ``as_of``.

    A policy starts with its first payment, lapses on the day after its grace period, and is reinstated by any later
    payment, so ``n_closing = n_opening + n_started + n_reinstated - n_lapsed``. Payment spells that would lapse on or
    before the issue date are excluded as misdated.
    """
    lapse_date = date_add("last_payment_date", GRACE_DAYS + 1)
    spells = (
        merge_payment_intervals(
            build_payment_intervals(clean_payments.filter(col("payment_date") < as_of))
        )
        .join(
            current_policies.select("policy_id", "product", "issue_date"), "policy_id"
        )
        .filter(isnull("issue_date") | (lapse_date > col("issue_date")))
        .withColumn(
            "spell", row_number().over(Window.partitionBy("policy_id").orderBy("spell"))
        )
    )
    start_type = when(col("spell") == 1, "started").otherwise("reinstated")
    events = create_map(
        start_type, col("first_payment_date"), lit("lapsed"), lapse_date
    )
    movement_counts = (
        spells.select("product", explode(events).alias("movement", "day"))
        .filter(col("day") < as_of)
        .groupBy("product", month_start("day").alias("month"))
        .agg(
            *[
                count_if(col("movement") == name).alias(f"n_{name}")
                for name in _MOVEMENTS
            ]
        )
    )
    count_cols = [f"n_{name}" for name in _MOVEMENTS]
    monthly = fill_missing_months(
        movement_counts, "product", count_cols, through=as_of - timedelta(days=1)
    )
    net_change = col("n_started") + col("n_reinstated") - col("n_lapsed")
    closing = F.sum(net_change).over(
        rows_through_current(Window.partitionBy("product").orderBy("month"))
    )
    opening = closing - net_change
    return monthly.select(
        "product",
        "month",
        opening.alias("n_opening"),
        *count_cols,
        closing.alias("n_closing"),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count status changes and sum their face amounts by load year, old status and new status.

    Invalid transitions, such as 'Surrendered' to 'Inforce', indicate data quality issues in the policy feed.
    """
    previous_versions = history.selectExpr(
        "policy_id", "version + 1 AS version", "status AS old_status"
    )
    return (
        history.join(previous_versions, ["policy_id", "version"])
        .filter(~col("status").eqNullSafe(col("old_status")))
        .groupBy(
            year(utc_day("valid_from")).alias("load_year"),
            "old_status",
            col("status").alias("new_status"),
        )
        .agg(count("*").alias("n_changes"), total("face_amount").alias("face_amount"))
    )
