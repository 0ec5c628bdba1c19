"""Ingestion streams: file loading, staging and payment deduplication."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coverbook import tables
from coverbook.operators.joins import filter_by_keys, drop_null_rows
from coverbook.plans.load import check_empty_files, report_load, take_in
from coverbook.sources.feeds import PAYMENT_FEED
from coverbook.sources.lines import TextFiles, scan_text
from coverbook.staging import stage
from coverbook.staging.rules import flagged_rows
from coverbook.storage.scratch import temporary_pins
from coverbook.storage.warehouse import Warehouse
from coverbook.streaming.runner import (
    MAX_BATCH_BYTES,
    create_file_stream_reader,
    start,
    start_stateful_stream,
)


def load_payment_files(
    landing_dir: str,
    warehouse: Warehouse,
    interval: str | None = None,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Append each payment CSV file in ``landing_dir`` to the raw table exactly once, timestamped by ``clock``.

    Files must be moved into the directory atomically. Invalid files are recorded in ``loaded_files`` and don't stop
    the stream. Zero-byte files never appear in a micro-batch, so they are checked whenever the stream lists the
    directory anyway: at startup, and on every batch when ``interval`` is set.
    """

    def write_batch(lines: DataFrame, tag: str) -> None:
        ingest_result = take_in(
            warehouse, PAYMENT_FEED, TextFiles(lines, landing_dir), clock(), tag
        )
        report_load(
            PAYMENT_FEED,
            ingest_result,
            warehouse.append(tables.RAW_PAYMENTS_WITH_FILE, ingest_result.rows, tag),
        )
        if interval:
            check_empty_files(warehouse, PAYMENT_FEED, str(landing_dir), clock())

    line_stream = scan_text(
        create_file_stream_reader(warehouse.spark, max_batch_bytes), str(landing_dir)
    )
    with temporary_pins(warehouse.spark):
        check_empty_files(warehouse, PAYMENT_FEED, str(landing_dir), clock())
    return start(
        line_stream, warehouse, tables.RAW_PAYMENTS.name, write_batch, interval
    )


def stage_payments(
    payments: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append incoming payments to staging with their ``dq_issue``, and copy flagged rows to ``payment_review``."""

    def write_batch(batch: DataFrame, tag: str) -> None:
        warehouse.append(
            tables.PAYMENT_REVIEW,
            flagged_rows(warehouse.append(tables.STG_PAYMENTS, batch, tag)),
            tag,
        )

    return start(
        stage.stage_payments(payments),
        warehouse,
        tables.STG_PAYMENTS.name,
        write_batch,
        interval,
    )


def stage_claims(
    claims: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append incoming claims to staging, validated against the staged policies as of each micro-batch."""

    def write_batch(batch: DataFrame, tag: str) -> None:
        policies = filter_by_keys(
            warehouse.require(tables.STG_POLICIES), batch, "policy_id"
        )
        warehouse.append(tables.STG_CLAIMS, stage.stage_claims(batch, policies), tag)

    return start(claims, warehouse, tables.STG_CLAIMS.name, write_batch, interval)


def unique_payments(
    payments: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate valid payments with a non-null policy id across batches and append them to ``unique_payments``."""
    deduplicated = drop_null_rows(
        stage.clean_payments(payments), "policy_id"
    ).dropDuplicates(tables.PAYMENT_DEDUP_KEYS)
    return start_stateful_stream(
        deduplicated, warehouse, tables.UNIQUE_PAYMENTS, interval
    )
