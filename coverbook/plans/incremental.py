"""Incremental mart updates from append-only raw tables, without rescanning old payments.

Each write is tagged with a load-time watermark, and the next run applies the rows loaded at or after it. The mart is
written last. If a run is interrupted before that, the next run first completes the same increment under the same tag,
so no row is applied twice. The raw tables must be complete up to the run's cutoff: a late-arriving row with an earlier
load time requires a rebuild.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, unix_micros

from coverbook import tables
from coverbook.book import Book
from coverbook.functions.dates import as_utc, from_micros, timestamp_literal, to_micros
from coverbook.functions.money import loss_ratio, coalesce_zero
from coverbook.marts import build
from coverbook.marts.flows import AMOUNT_COLUMNS, CashFlows
from coverbook.operators.joins import lookup_join, filter_by_keys, union_all
from coverbook.plans.rebuild import rebuild_staging, stored_cash_flows
from coverbook.session import run_concurrently
from coverbook.staging.rules import clean_rows
from coverbook.staging.stage import stage_weighted_claims, stage_claims, stage_policies
from coverbook.storage.scratch import pin, temporary_pins
from coverbook.storage.warehouse import Warehouse
from coverbook.tables import (
    MONTHLY_MART,
    POLICY_MART,
    POLICY_TOTALS,
    RESTATEMENTS,
    Table,
)

_WATERMARK_PREFIX = "until"


def get_watermark(warehouse: Warehouse, table: Table) -> datetime | None:
    """Return the table's load-time watermark, or None if another job wrote it last."""
    prefix, *parts = (warehouse.tags(table) or [""])[-1].split("_")
    return from_micros(int(parts[0])) if prefix == _WATERMARK_PREFIX else None


def advance_policy_mart(
    warehouse: Warehouse, book: Book, until: datetime | None = None
) -> None:
    """Update staging and the policy mart with the rows loaded before ``until`` (all rows by default).

    The first run does a full build. Later runs upsert only the mart rows of policies referenced by the new rows, and
    set their ``refreshed`` flag.
    """
    until = as_utc(
        until or _next_watermark(book, get_watermark(warehouse, POLICY_MART))
    )
    watermarks = {
        get_watermark(warehouse, table)
        for table in (*tables.STAGING_LAYER, POLICY_TOTALS, POLICY_MART)
    }
    if None in watermarks:
        _build_policy_mart(
            warehouse,
            book.loaded_before(until),
            _next_tag(warehouse, POLICY_MART, until),
        )
        return

    for cutoff in sorted({*watermarks, until}):
        since = get_watermark(warehouse, POLICY_MART)
        if since < cutoff:
            tag = _next_tag(warehouse, POLICY_MART, cutoff)
            with temporary_pins(warehouse.spark):
                _merge_increment(
                    warehouse,
                    book.loaded_between(since, cutoff),
                    book.loaded_before(since).claims,
                    tag,
                )


def advance_monthly_mart(
    warehouse: Warehouse, book: Book, until: datetime | None = None
) -> None:
    """Update the monthly mart with the rows loaded before ``until`` (all rows by default).

    The first run does a full build. Later runs record each new or changed month, with its old and new values, in
    ``monthly_restatements`` and then merge it into the mart.
    """
    until = as_utc(
        until or _next_watermark(book, get_watermark(warehouse, MONTHLY_MART))
    )
    if get_watermark(warehouse, MONTHLY_MART) is None:
        initial_mart = book.loaded_before(until).monthly_mart
        warehouse.replace(
            MONTHLY_MART, initial_mart, _next_tag(warehouse, MONTHLY_MART, until)
        )
        return

    _merge_last_restatement(warehouse)
    since = get_watermark(warehouse, MONTHLY_MART)
    if since < until:
        with temporary_pins(warehouse.spark):
            _record_restatement(warehouse, book, since, until)
        _merge_last_restatement(warehouse)


def _added_claims(
    new_claims: DataFrame,
    policies: DataFrame,
    old_claims: DataFrame,
    new_policies: DataFrame,
) -> DataFrame:
    """Return the clean claims that an increment adds to the marts.

    A claim counts once for each policy row it passes validation against. New claims are therefore joined to all policy
    rows, and old claims to the new policy rows only. Increments are purely additive.
    """
    weighted_claims = [
        stage_weighted_claims(new_claims, policies),
        stage_weighted_claims(old_claims, new_policies),
    ]
    return clean_rows(union_all(weighted_claims))


def _build_policy_mart(warehouse: Warehouse, book: Book, tag: str) -> None:
    rebuild_staging(warehouse, book, tag)
    totals = warehouse.replace(
        POLICY_TOTALS, build.policy_totals(stored_cash_flows(warehouse)), tag
    )
    mart = build.policy_mart(warehouse.read(tables.STG_POLICIES), totals)
    warehouse.replace(
        tables.POLICY_MART_WITH_REFRESHED, mart.withColumn("refreshed", lit(False)), tag
    )


def _merge_increment(
    warehouse: Warehouse, increment: Book, old_claims: DataFrame, tag: str
) -> None:
    """Merge an increment into staging, the policy totals and the policy mart.

    The new rows are materialized first, so Spark knows their size and can filter the stored tables without a shuffle.
    """
    # New policy rows differ from all stored rows in load time, so they only need deduplicating within the increment.
    new_policies, new_payments, new_claims = run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(tables.STG_POLICIES, increment.staged_policies, tag),
        lambda: warehouse.append(tables.STG_PAYMENTS, increment.staged_payments, tag),
        lambda: pin(increment.claims),
    )
    affected_ids = union_all(
        df.select("policy_id") for df in (new_policies, new_payments, new_claims)
    )
    policies, old_totals, claims_to_recheck = run_concurrently(
        warehouse.spark,
        lambda: pin(
            filter_by_keys(
                warehouse.read(tables.STG_POLICIES), affected_ids, "policy_id"
            )
        ),
        lambda: pin(
            filter_by_keys(warehouse.read(POLICY_TOTALS), affected_ids, "policy_id")
        ),
        lambda: pin(filter_by_keys(old_claims, new_policies, "policy_id")),
    )

    # Keep totals for unknown ids too, so a late-arriving policy's earlier payments are already aggregated.
    flows = CashFlows.of(
        clean_rows(new_payments),
        _added_claims(new_claims, policies, claims_to_recheck, new_policies),
    )
    totals, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(
            POLICY_TOTALS,
            build.merge_policy_totals(old_totals, build.policy_totals(flows)),
            tag,
        ),
        lambda: warehouse.upsert(
            tables.STG_CLAIMS,
            stage_claims(union_all([new_claims, claims_to_recheck]), policies),
            tag,
        ),
    )
    mart_updates = build.policy_mart(policies, totals)
    warehouse.upsert(
        tables.POLICY_MART_WITH_REFRESHED,
        mart_updates.withColumn("refreshed", lit(True)),
        tag,
    )


def _record_restatement(
    warehouse: Warehouse, book: Book, since: datetime, until: datetime
) -> None:
    """Record the months added or changed by the rows loaded in a period, with their ``old_`` and ``new_`` values."""
    increment = book.loaded_between(since, until)
    new_claims, new_policies = run_concurrently(
        warehouse.spark,
        lambda: pin(increment.claims),
        lambda: pin(increment.staged_policies),
    )
    policies = stage_policies(
        filter_by_keys(book.loaded_before(until).policies, new_claims, "policy_id")
    )
    claims = _added_claims(
        new_claims, policies, book.loaded_before(since).claims, new_policies
    )
    monthly_deltas = build.monthly_mart(CashFlows.of(increment.clean_payments, claims))

    old_mart = warehouse.read(MONTHLY_MART).withColumnsRenamed(
        {name: f"old_{name}" for name in (*AMOUNT_COLUMNS, "loss_ratio")}
    )
    changes = (
        lookup_join(monthly_deltas, old_mart, ["month"], nulls_match=True)
        .filter(isnull("old_premiums") | (col("premiums") != 0) | (col("claims") != 0))
        .withColumns(
            {
                f"new_{name}": coalesce_zero(f"old_{name}") + col(name)
                for name in AMOUNT_COLUMNS
            }
        )
        .withColumns(
            {
                "new_loss_ratio": loss_ratio("new_claims", "new_premiums"),
                "loaded_before": timestamp_literal(until),
            }
        )
    )
    warehouse.append(RESTATEMENTS, changes, _next_tag(warehouse, MONTHLY_MART, until))


def _merge_last_restatement(warehouse: Warehouse) -> None:
    """Upsert the latest restatement into the monthly mart, unless the mart has been written to since."""
    until = get_watermark(warehouse, RESTATEMENTS)
    if until and (tag := _next_tag(warehouse, MONTHLY_MART, until)) in warehouse.tags(
        RESTATEMENTS
    ):
        renames = {f"new_{name}": name for name in MONTHLY_MART.columns}
        warehouse.upsert(
            MONTHLY_MART,
            warehouse.read_tagged(RESTATEMENTS, tag).withColumnsRenamed(renames),
            tag,
        )


def _next_watermark(book: Book, watermark: datetime | None) -> datetime:
    """Return the timestamp just after the latest load, skipping the rows and files loaded before ``watermark``."""
    load_times = union_all(df.select("ingested_at") for df in book.raw_tables.values())
    if watermark:
        load_times = load_times.filter(
            col("ingested_at") >= timestamp_literal(watermark)
        )
    latest_micros = load_times.agg(unix_micros(F.max("ingested_at"))).first()[0]
    return (
        from_micros(latest_micros + 1)
        if latest_micros is not None
        else watermark or from_micros(0)
    )


def _next_tag(warehouse: Warehouse, mart: Table, until: datetime) -> str:
    """Build the next watermark tag. The mart's tag count keeps it unique across rebuilds up to the same watermark."""
    return f"{_WATERMARK_PREFIX}_{to_micros(until)}_{len(set(warehouse.tags(mart)))}"
