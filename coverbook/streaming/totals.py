"""Incremental streaming aggregations. Late-arriving rows are added to the totals for their month, policy or day."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, date_sub, explode
from pyspark.sql.streaming import StreamingQuery

from coverbook.functions.dates import utc_day
from coverbook.marts import build
from coverbook.marts.flows import CashFlows
from coverbook.operators.joins import (
    filter_by_keys,
    union_all,
    union_labelled,
    drop_null_rows,
)
from coverbook.staging import stage
from coverbook.staging.rules import PAYMENT_RULES, clean_rows
from coverbook.storage.scratch import pin
from coverbook.storage.warehouse import Warehouse
from coverbook.streaming.runner import start
from coverbook.tables import (
    MONTHLY_MART,
    PAYMENT_DEDUP_KEYS,
    POLICY_TOTALS,
    QUALITY_WINDOWS,
    STG_POLICIES,
)

WINDOW_DAYS = 7


def monthly_trends(
    payments: DataFrame,
    claims: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the monthly mart, which a batch job may have initialized."""

    def write_batch(flows: CashFlows, tag: str) -> None:
        warehouse.replace(
            MONTHLY_MART,
            build.merge_monthly_marts(
                warehouse.read(MONTHLY_MART), build.monthly_mart(flows)
            ),
            tag,
        )

    return _start_cash_flow_stream(
        payments, claims, warehouse, MONTHLY_MART.name, write_batch, interval
    )


def policy_totals(
    payments: DataFrame,
    claims: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into ``policy_totals``, upserting only the affected policies."""

    def write_batch(flows: CashFlows, tag: str) -> None:
        batch_totals = pin(build.policy_totals(flows))
        existing_totals = filter_by_keys(
            warehouse.read(POLICY_TOTALS), batch_totals, "policy_id"
        )
        warehouse.upsert(
            POLICY_TOTALS, build.merge_policy_totals(existing_totals, batch_totals), tag
        )

    return _start_cash_flow_stream(
        payments, claims, warehouse, POLICY_TOTALS.name, write_batch, interval
    )


def quality_windows(
    payments: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of payment quality issues over sliding seven-day windows of ingestion time.

    Each micro-batch is pre-aggregated by day, so a payment is processed once rather than seven times. The daily counts
    are merged into the stored windows, which keeps the stream stateless.
    """
    issue_counts = [
        count_if(col("dq_issue") == label).alias(f"n_{label}")
        for label in PAYMENT_RULES
    ]
    window_starts = explode(
        array(*[date_sub("day", offset) for offset in range(WINDOW_DAYS)])
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in QUALITY_WINDOWS.columns
        if name != "window_start"
    ]

    def write_batch(batch: DataFrame, tag: str) -> None:
        daily_counts = batch.groupBy("day").agg(
            count("*").alias("n_rows"), *issue_counts
        )
        windows = union_all(
            [
                daily_counts.withColumn("window_start", window_starts),
                warehouse.read(QUALITY_WINDOWS),
            ]
        )
        warehouse.replace(
            QUALITY_WINDOWS, windows.groupBy("window_start").agg(*sum_exprs), tag
        )

    staged = stage.stage_payments(drop_null_rows(payments, "ingested_at"))
    quality_events = staged.select(utc_day("ingested_at").alias("day"), "dq_issue")
    return start(quality_events, warehouse, QUALITY_WINDOWS.name, write_batch, interval)


def _start_cash_flow_stream(
    payments: DataFrame,
    claims: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[CashFlows, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's cash flows, validating claims against the current staged policies.

    A stream-static join would shuffle all policies on every batch and couldn't split a skewed key. Joining inside
    ``foreachBatch`` allows the policies to be filtered first to those referenced by the batch's claims.
    """
    warehouse.require(STG_POLICIES)
    events = {
        "premiums": stage.clean_payments(payments).select(*PAYMENT_DEDUP_KEYS),
        "claims": claims.select(
            "policy_id", "loss_date", "reported_date", "paid_amount"
        ),
    }

    def process_batch(batch: DataFrame, tag: str) -> None:
        batch_claims = pin(batch.filter("dataset = 'claims'"))
        staged = stage.stage_weighted_claims(
            batch_claims,
            filter_by_keys(warehouse.read(STG_POLICIES), batch_claims, "policy_id"),
        )
        write_batch(
            CashFlows.of(batch.filter("dataset = 'premiums'"), clean_rows(staged)), tag
        )

    return start(
        union_labelled("dataset", events), warehouse, name, process_batch, interval
    )
