"""Predefined warehouse jobs. They write to ``target``, which defaults to a new directory under the shared one."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from coverbook import tables
from coverbook.book import Book
from coverbook.defaults import LOAD_TIME
from coverbook.plans import incremental
from coverbook.quality.profile import row_counts
from coverbook.sources import catalog, exports
from coverbook.sources.feeds import CSV_FEEDS
from coverbook.sources.lines import to_scan_format
from coverbook.storage.files import table_path
from coverbook.storage.scratch import new_scratch_path
from coverbook.storage.warehouse import Warehouse

YEAR_END_CLOSE = datetime(2025, 1, 1, tzinfo=UTC)
MONTH_END_CLOSES = (datetime(2025, 5, 1, tzinfo=UTC), datetime(2025, 6, 1, tzinfo=UTC))


def row_count_audit(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Register the raw tables in a catalog database, look them up by name pattern, and count their rows."""
    database = database or f"coverbook_{uuid.uuid4().hex}"
    source = Warehouse(spark, data_dir)
    catalog.create_database(spark, database, new_scratch_path(spark, "database"))
    for table in tables.RAW_LAYER:
        if source.exists(table):
            catalog.sync_table(spark, database, table, source)
        else:
            catalog.register_table(
                spark, database, table, table_path(data_dir, table.name)
            )
    return row_counts(catalog.find_tables(spark, database, like="raw_%")).drop(
        "n_flagged"
    )


def incremental_policy_mart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = MONTH_END_CLOSES,
) -> DataFrame:
    """Build the policy mart as of the first cutoff, advance it to each later cutoff, then merge all remaining rows."""
    warehouse = Warehouse.at(spark, target)
    book = Book.open(spark, data_dir)
    for until in (*cutoffs, None):
        incremental.advance_policy_mart(warehouse, book, until)
    return warehouse.read(tables.POLICY_MART_WITH_REFRESHED)


def restate_monthly_trends(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = YEAR_END_CLOSE,
) -> DataFrame:
    """Publish the monthly mart as of ``cutoff``, merge all newer rows, and return the restated months."""
    warehouse = Warehouse.at(spark, target)
    book = Book.open(spark, data_dir)
    for until in (cutoff, None):
        incremental.advance_monthly_mart(warehouse, book, until)
    return warehouse.read(tables.RESTATEMENTS).drop("loaded_before")


def _get_marts(book: Book) -> dict[tables.Table, DataFrame]:
    return {
        tables.POLICY_MART: book.policy_mart,
        tables.MONTHLY_MART: book.monthly_mart,
    }
