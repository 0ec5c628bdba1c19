"""Merge a delivery into existing tables without a full reload.

Only new and changed rows are written. Each write is atomic, so an interrupted merge leaves its table unchanged, and
merges are idempotent.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from coverbook import tables
from coverbook.book import Book
from coverbook.functions.dates import as_utc, to_micros
from coverbook.operators.joins import lookup_join, filter_by_keys, prefilter_by_key
from coverbook.plans import incremental
from coverbook.plans.load import take_in
from coverbook.session import create_local_df, run_concurrently
from coverbook.sources.feeds import (
    CLAIM_FEED,
    PAYMENT_FEED,
    POLICY_FEED,
    Feed,
    delivery_digest,
)
from coverbook.staging.current import current_policies, last_loaded
from coverbook.storage.scratch import pin, temporary_pins
from coverbook.storage.warehouse import Warehouse
from coverbook.tables import PAYMENT_DEDUP_KEYS, Table

log = logging.getLogger(__name__)

_INCREMENTAL_STEPS = (incremental.advance_policy_mart, incremental.advance_monthly_mart)


def nightly_refresh(
    warehouse: Warehouse, delivery: str, load_time: datetime
) -> DataFrame:
    """Run ``merge_delivery``, then propagate the appended rows through staging to both marts."""
    append_counts = merge_delivery(warehouse, delivery, load_time)
    run_concurrently(
        warehouse.spark,
        *[
            partial(step, warehouse, Book(warehouse.read))
            for step in _INCREMENTAL_STEPS
        ],
    )
    return append_counts


def merge_delivery(
    warehouse: Warehouse, delivery: str, load_time: datetime
) -> DataFrame:
    """Append a delivery's new or changed policies and claims, and its new payments, to the raw tables.

    Returns the ``appended`` row count per table. Records are compared with the raw tables, the source of every report;
    ``current_policies`` and ``current_claims`` are also updated if they exist. Rerunning the job with the same files
    and load time is a no-op.
    """
    tag = f"merge-{to_micros(load_time)}-{delivery_digest(warehouse.spark, delivery)}"
    is_pending = any(tag not in warehouse.tags(table) for table in tables.RAW_LAYER)
    watermarks = filter(
        None, (incremental.get_watermark(warehouse, mart) for mart in tables.MART_LAYER)
    )
    if is_pending and any(as_utc(load_time) < watermark for watermark in watermarks):
        raise ValueError(
            f"the marts have been advanced beyond {load_time}, and would miss rows stamped with it"
        )

    def merge_keyed_feed(
        feed: Feed, table: Table, get_latest: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        source = pin(
            get_latest(_ingest_feed(warehouse, feed, delivery, load_time, tag))
        )
        existing = get_latest(
            filter_by_keys(warehouse.read(feed.raw), source, *table.key)
        )
        appended = warehouse.append(
            feed.raw,
            _classify_changes(source, existing, table).filter("action != 'unchanged'"),
            tag,
        )
        return (
            warehouse.upsert(table, appended, tag)
            if warehouse.exists(table)
            else appended
        )

    with temporary_pins(warehouse.spark):
        appended = run_concurrently(
            warehouse.spark,
            partial(
                merge_keyed_feed, POLICY_FEED, tables.CURRENT_POLICIES, current_policies
            ),
            partial(merge_new_payments, warehouse, delivery, load_time, tag),
            partial(
                merge_keyed_feed,
                CLAIM_FEED,
                tables.CURRENT_CLAIMS,
                lambda claims: last_loaded(claims, "claim_id"),
            ),
        )
    counts = [
        dict(table_name=table.name, appended=df.count())
        for table, df in zip(tables.RAW_LAYER, appended)
    ]
    log.info("merged %s: %s", delivery, counts)
    return create_local_df(
        warehouse.spark, counts, "table_name string, appended bigint"
    )


def store_current_policies(warehouse: Warehouse, policies: DataFrame) -> None:
    """Overwrite the merge target ``current_policies`` with the most recently loaded row for each policy."""
    warehouse.replace(tables.CURRENT_POLICIES, current_policies(policies))


def store_current_claims(warehouse: Warehouse, claims: DataFrame) -> None:
    """Overwrite the merge target ``current_claims`` with the most recently loaded row for each claim."""
    warehouse.replace(tables.CURRENT_CLAIMS, last_loaded(claims, "claim_id"))


def upsert_policies(
    warehouse: Warehouse, delivery: str, load_time: datetime
) -> DataFrame:
    """Merge the delivered policies into ``current_policies``, and return that table with each row's ``action``."""
    source = current_policies(_ingest_feed(warehouse, POLICY_FEED, delivery, load_time))
    return upsert_changes(warehouse, tables.CURRENT_POLICIES, source)


def upsert_claims(
    warehouse: Warehouse, delivery: str, load_time: datetime
) -> DataFrame:
    """Merge the delivered claims into ``current_claims``, and return it with ``action`` and the previous amount."""
    source = last_loaded(
        _ingest_feed(warehouse, CLAIM_FEED, delivery, load_time), "claim_id"
    )
    return upsert_changes(
        warehouse, tables.CURRENT_CLAIMS, source, remember=["paid_amount"]
    )


def upsert_changes(
    warehouse: Warehouse, table: Table, source: DataFrame, remember: Sequence[str] = ()
) -> DataFrame:
    """Insert the source rows with a new key and update those that differ in more than their load time.

    Returns the merged table with an ``action`` of 'inserted', 'updated', 'unchanged' or, if the source lacks the key,
    'kept'. For each column in ``remember``, ``previous_<column>`` holds its value before the merge.
    """
    key_cols = list(table.key)
    previous_cols = {f"previous_{name}": name for name in remember}
    stored_values = [
        col("stored")[name].alias(alias) for alias, name in previous_cols.items()
    ]
    classified = pin(
        _classify_changes(source, warehouse.read(table), table).select(
            *table.columns, "action", *stored_values
        )
    )
    warehouse.upsert(table, classified.filter(col("action") != "unchanged"))

    not_in_source = isnull("action")
    previous_values = {
        alias: when(not_in_source, col(name)).otherwise(col(alias))
        for alias, name in previous_cols.items()
    }
    merged = warehouse.read(table).join(
        classified.select(*key_cols, "action", *previous_cols), key_cols, "left"
    )
    return merged.withColumns(
        {"action": coalesce("action", lit("kept")), **previous_values}
    )


def merge_new_payments(
    warehouse: Warehouse, delivery: str, load_time: datetime, tag: str = ""
) -> DataFrame:
    """Deduplicate the delivered payments, append those missing from the raw table, and return the appended rows.

    The raw table is much larger than the delivery, so it is prefiltered by the delivered policy ids during the scan.
    This avoids shuffling unrelated payments even if the delivery is too large to broadcast.
    """
    with temporary_pins(warehouse.spark):
        incoming = _ingest_feed(warehouse, PAYMENT_FEED, delivery, load_time, tag)
        any_method = F.min("payment_method").alias("payment_method")
        source = pin(
            incoming.groupBy(*PAYMENT_DEDUP_KEYS, "ingested_at").agg(any_method)
        )
        existing = prefilter_by_key(
            warehouse.read(tables.RAW_PAYMENTS).select(*PAYMENT_DEDUP_KEYS),
            source,
            "policy_id",
        )
        matched_keys = lookup_join(
            existing,
            source.select(*PAYMENT_DEDUP_KEYS),
            PAYMENT_DEDUP_KEYS,
            "semi",
            nulls_match=True,
        ).distinct()
        new_payments = lookup_join(
            source, matched_keys, PAYMENT_DEDUP_KEYS, "anti", nulls_match=True
        )
        return warehouse.append(tables.RAW_PAYMENTS, new_payments, tag)


def _classify_changes(
    source: DataFrame, existing: DataFrame, table: Table
) -> DataFrame:
    """Add the existing values for each source row's key as ``stored``, and the resulting merge ``action``."""
    payload = struct(
        *[name for name in table.columns if name not in (*table.key, "ingested_at")]
    )
    action = (
        when(isnull("stored"), "inserted")
        .when(payload == col("stored"), "unchanged")
        .otherwise("updated")
    )
    joined = source.join(
        existing.select(*table.key, payload.alias("stored")), list(table.key), "left"
    )
    return joined.withColumn("action", action)


def _ingest_feed(
    warehouse: Warehouse, feed: Feed, delivery: str, load_time: datetime, tag: str = ""
) -> DataFrame:
    files = feed.delivered_files(warehouse.spark, delivery)
    return feed.raw.conform(take_in(warehouse, feed, files, load_time, tag).rows)
