"""Predefined queries that validate a delivery's archived lines and export the raw feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverbook import tables
from coverbook.book import Book
from coverbook.operators.joins import union_labelled
from coverbook.session import run_concurrently
from coverbook.sources import exports
from coverbook.sources.feeds import CLAIM_FEED, CSV_FEEDS
from coverbook.storage.scratch import new_scratch_path


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy and payment file's record count and any error that prevents it from loading."""
    checks = [
        partial(feed.validate_lines, feed.archived_lines(spark, data_dir))
        for feed in CSV_FEEDS
    ]
    return union_labelled(
        "dataset",
        {
            feed.dataset: result
            for feed, result in zip(CSV_FEEDS, run_concurrently(spark, *checks))
        },
    )


def validate_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim file's record count and any error that prevents it from loading."""
    return CLAIM_FEED.validate_lines(CLAIM_FEED.archived_lines(spark, data_dir))


def export_payments_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the raw payments as CSV files under ``target`` and read them back."""
    folder = target or new_scratch_path(spark, "export")
    exports.write_csv(Book.open(spark, data_dir).payments, tables.PAYMENTS, folder)
    return exports.read_csv(spark, tables.PAYMENTS, folder)


def export_claims_json(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the raw claims as JSON Lines files under ``target`` and read them back."""
    folder = target or new_scratch_path(spark, "export")
    exports.write_json_lines(Book.open(spark, data_dir).claims, tables.CLAIMS, folder)
    return exports.read_json_lines(spark, tables.CLAIMS, folder)
