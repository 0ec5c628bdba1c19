"""Warehouse jobs. Each takes only paths and scalar arguments so that a scheduler can call it.

The load time defaults to the current time. Naive datetimes are treated as UTC.
"""

from dataclasses import asdict
from datetime import UTC, date, datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from coverbook import defaults, tables
from coverbook.book import Book
from coverbook.operators.joins import union_labelled
from coverbook.plans import incremental, raw_database
from coverbook.plans.load import (
    LOAD_REPORT_COLUMNS,
    audit_reload,
    load_feed,
    load_sound_records,
    reload_raw_tables,
)
from coverbook.plans.merge import merge_delivery, nightly_refresh
from coverbook.plans.publish import export_marts, publish_marts
from coverbook.plans.rebuild import rebuild_warehouse, reconcile_stored
from coverbook.plans.refresh import full_refresh
from coverbook.plans.standard_reports import build_overview, standard_reports
from coverbook.quality.profile import row_counts
from coverbook.session import create_local_df, run_concurrently
from coverbook.sources import catalog
from coverbook.sources.database import Database
from coverbook.sources.feeds import CSV_FEEDS, FEEDS, Feed
from coverbook.storage.scratch import temporary_pins
from coverbook.storage.warehouse import Warehouse
from coverbook.streaming.jobs import StreamName, start_stream
from coverbook.synthetic.delivery import generate_delivery


def generate(
    spark: SparkSession,
    delivery: str,
    policies: int = 800,
    as_of: date | None = None,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Write a synthetic delivery with known defect rates, ending the day before --as-of (default: today)."""
    feed_counts = generate_delivery(
        spark, policies, as_of or _now().date(), seed, delivery
    )
    return create_local_df(
        spark,
        [dict(feed=feed, n=n) for feed, n in feed_counts.items()],
        "feed string, n bigint",
    )


def validate(
    spark: SparkSession, delivery: str, quoted_line_breaks: bool = False
) -> DataFrame:
    """Validate every file in a delivery without loading it. Invalid files are listed first."""
    feeds = _get_feeds(quoted_line_breaks)
    results = {
        feed.dataset: feed.validate_files(feed.delivered_files(spark, delivery))
        for feed in feeds
    }
    files_df = union_labelled("dataset", results)
    return files_df.orderBy(files_df["fault"].isNull(), "dataset", "file_name")


def refresh(
    spark: SparkSession,
    delivery: str,
    warehouse: str,
    load_time: datetime | None = None,
    stop_after: Literal["raw", "staging"] | None = None,
    start_over: bool = False,
) -> None:
    """Run a full refresh of the raw tables, staging and marts from a delivery.

    An interrupted refresh of the same delivery is resumed unless --start-over is set.
    """
    full_refresh(
        Warehouse(spark, warehouse),
        delivery,
        load_time or _now(),
        stop_after,
        start_over,
    )


def reload(
    spark: SparkSession,
    delivery: str,
    warehouse: str,
    load_time: datetime | None = None,
) -> DataFrame:
    """Overwrite only the raw tables from a delivery, and audit rows read against rows stored."""
    target = Warehouse(spark, warehouse)
    return audit_reload(
        target, reload_raw_tables(target, delivery, load_time or _now())
    )


def load(
    spark: SparkSession,
    delivery: str,
    warehouse: str,
    load_time: datetime | None = None,
    tag: str = "",
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Append a delivery's valid files to the raw tables.

    With --tag, such as the delivery date, the command is idempotent.
    With --quoted-line-breaks, a CSV record may span multiple lines.
    """
    target = Warehouse(spark, warehouse)
    load_ts = load_time or _now()
    feeds = _get_feeds(quoted_line_breaks)
    reports = run_concurrently(
        spark,
        *[
            partial(load_feed, target, feed, delivery, load_ts, tag=tag)
            for feed in feeds
        ],
    )
    return create_local_df(spark, map(asdict, reports), LOAD_REPORT_COLUMNS)


def salvage(
    spark: SparkSession,
    delivery: str,
    warehouse: str,
    load_time: datetime | None = None,
    tag: str = "",
) -> DataFrame:
    """Append valid records from all CSV files, including invalid files, and list the quarantined records.

    With --tag, the command is idempotent.
    """
    with temporary_pins(spark):
        lines_by_feed = {
            feed: feed.delivered_files(spark, delivery).numbered() for feed in CSV_FEEDS
        }
        return load_sound_records(
            Warehouse(spark, warehouse), lines_by_feed, load_time or _now(), tag
        )


def merge(
    spark: SparkSession,
    delivery: str,
    warehouse: str,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append only the new or changed records from an overlapping delivery to the raw tables."""
    return merge_delivery(Warehouse(spark, warehouse), delivery, load_time or _now())


def nightly(
    spark: SparkSession,
    delivery: str,
    warehouse: str,
    load_time: datetime | None = None,
) -> DataFrame:
    """Merge an overlapping delivery, then update staging and both marts."""
    return nightly_refresh(Warehouse(spark, warehouse), delivery, load_time or _now())


def ingest(
    spark: SparkSession,
    delivery: str,
    warehouse: str,
    url: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Reload the raw database tables at --url from a delivery, and record file validation results in the warehouse."""
    target = Warehouse(spark, warehouse)
    return raw_database.ingest_to_database(
        target, delivery, _create_database(spark, url), load_time or _now()
    )


def extract(
    spark: SparkSession, warehouse: str, url: str | None = None, parts: int = 8
) -> DataFrame:
    """Rebuild staging and marts from the raw database tables at --url, reading each in --parts partitions."""
    return raw_database.rebuild_from_database(
        Warehouse(spark, warehouse), _create_database(spark, url), parts
    )


def summary(spark: SparkSession, warehouse: str, only: str | None = None) -> DataFrame:
    """Show an overview of a built warehouse's standard reports, or all columns of one report with --only."""
    reports = standard_reports(Warehouse(spark, warehouse))
    if only and only not in reports:
        raise LookupError(f"{only} isn't one of {', '.join(reports)}")
    return reports[only] if only else build_overview(reports)


def rebuild(
    spark: SparkSession, warehouse: str, raw_from: str | None = None
) -> DataFrame:
    """Rebuild staging and marts from the warehouse's raw tables, or from those in --raw-from."""
    return rebuild_warehouse(
        Warehouse(spark, warehouse), Book.open(spark, raw_from or warehouse)
    )


def advance(
    spark: SparkSession,
    warehouse: str,
    raw_from: str | None = None,
    until: datetime | None = None,
) -> None:
    """Incrementally merge the raw rows loaded since the last run into staging and both marts.

    Requires append-only raw tables. If they have been overwritten, use rebuild.
    """
    target = Warehouse(spark, warehouse)
    book = Book.open(spark, raw_from or warehouse)
    incremental.advance_policy_mart(target, book, until)
    incremental.advance_monthly_mart(target, book, until)


def reconcile(
    spark: SparkSession, warehouse: str, raw_from: str | None = None
) -> DataFrame:
    """Reconcile the raw totals with the stored marts to the cent, and fail on any unexplained difference."""
    return reconcile_stored(
        Warehouse(spark, warehouse), Book.open(spark, raw_from or warehouse)
    )


def audit(spark: SparkSession, warehouse: str, like: str = "%") -> DataFrame:
    """Count total and flagged rows in the tables whose names match a SQL LIKE pattern."""
    matching_tables = catalog.filter_tables_like(
        spark, Warehouse(spark, warehouse).tables(), like
    )
    if not matching_tables:
        raise LookupError(f"{warehouse} holds no table like {like!r}")
    return row_counts(matching_tables)


def compact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compact each table's accumulated writes into one, and list the superseded folders.

    No other job may write to the warehouse during compaction. Nothing is deleted.
    """
    target = Warehouse(spark, warehouse)
    stored_tables = [
        tables.EXTENDED_TABLES.get(table, table) for table in tables.WAREHOUSE_TABLES
    ]
    run_concurrently(
        spark, *[partial(target.compact, table) for table in stored_tables]
    )
    superseded_folders = [
        {"folder": folder}
        for table in stored_tables
        for folder in target.superseded(table)
    ]
    return create_local_df(spark, superseded_folders, "folder string")


def sql(spark: SparkSession, warehouse: str, query: str) -> DataFrame:
    """Run a Spark SQL query over the warehouse's tables."""
    for name, df in Warehouse(spark, warehouse).tables().items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def export(spark: SparkSession, warehouse: str, folder: str) -> None:
    """Write both stored marts as CSV files, one subfolder per mart."""
    export_marts(spark, _read_marts(Warehouse(spark, warehouse)), folder)


def publish(spark: SparkSession, warehouse: str, url: str | None = None) -> DataFrame:
    """Load both stored marts into the database at --url or spark.coverbook.database.url, and show control totals."""
    return publish_marts(
        spark, _read_marts(Warehouse(spark, warehouse)), _create_database(spark, url)
    )


def stream(
    spark: SparkSession,
    name: StreamName,
    landing: str,
    warehouse: str,
    every: str | None = None,
) -> None:
    """Run a streaming query over the files in a landing folder, resuming from its checkpoint.

    With --every, such as '5 minutes', it runs until stopped. Otherwise it processes the available files and exits.
    """
    start_stream(name, landing, Warehouse(spark, warehouse), every).awaitTermination()


COMMANDS = (
    generate,
    validate,
    refresh,
    reload,
    load,
    salvage,
    merge,
    nightly,
    ingest,
    extract,
    rebuild,
    advance,
    reconcile,
    summary,
    audit,
    compact,
    sql,
    export,
    publish,
    stream,
)


def _now() -> datetime:
    return datetime.now(UTC)


def _get_feeds(quoted_line_breaks: bool) -> list[Feed]:
    return [
        feed.with_quoted_line_breaks() if quoted_line_breaks else feed for feed in FEEDS
    ]


def _create_database(spark: SparkSession, url: str | None) -> Database:
    if (database := Database.configured(spark, url)) is None:
        raise ValueError(
            "give the database's JDBC address with --url or in spark.coverbook.database.url"
        )
    return database


def _read_marts(warehouse: Warehouse) -> dict[tables.Table, DataFrame]:
    return {mart: warehouse.require(mart) for mart in tables.MART_LAYER}
