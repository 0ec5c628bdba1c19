"""Lapse alerts for policies with a payment gap of more than sixty days."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_add, lead, when
from pyspark.sql.streaming import StreamingQuery

from coverbook.actuarial.payment_history import (
    GRACE_DAYS,
    merge_payment_intervals,
    build_payment_intervals,
)
from coverbook.operators.joins import union_all
from coverbook.staging.stage import clean_payments
from coverbook.storage.warehouse import Warehouse
from coverbook.streaming.runner import start
from coverbook.tables import LAPSE_WATCH


def watch_lapses(
    payments: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``lapse_watch``: each policy's continuous payment intervals and the lapse alert that follows each.

    A payment can only create, extend or merge intervals, so the stored intervals are the only state needed. A
    late-arriving payment shortens, splits or retracts an alert without reprocessing earlier payments.
    """

    def write_batch(batch: DataFrame, tag: str) -> None:
        existing_intervals = warehouse.read(LAPSE_WATCH).join(
            batch.select("policy_id").distinct(), "policy_id", "semi"
        )
        merged_intervals = merge_payment_intervals(
            union_all([existing_intervals, build_payment_intervals(batch)])
        )
        alert_cols = {
            "alert_date": date_add("last_payment_date", GRACE_DAYS + 1),
            "resumed_on": lead("first_payment_date").over(
                Window.partitionBy("policy_id").orderBy("spell")
            ),
        }
        warehouse.upsert(LAPSE_WATCH, merged_intervals.withColumns(alert_cols), tag)

    payment_dates = clean_payments(payments).select("policy_id", "payment_date")
    return start(payment_dates, warehouse, LAPSE_WATCH.name, write_batch, interval)


def lapse_alerts(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return the alerts due on or before ``as_of``. ``resumed_on`` is null unless payments resumed before that date.

    Alerts are written in advance, so they become due even if no further payment arrives.
    """
    due_alerts = warehouse.read(LAPSE_WATCH).filter(col("alert_date") <= as_of)
    resumed_on = when(col("resumed_on") < as_of, col("resumed_on"))
    return due_alerts.select(
        "policy_id", "last_payment_date", "alert_date", resumed_on.alias("resumed_on")
    )
