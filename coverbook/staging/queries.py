"""Staging query entry points. Queries that write a table use the warehouse at ``target``, or a new one if omitted."""

from pyspark.sql import DataFrame, SparkSession

from coverbook import tables
from coverbook.book import Book
from coverbook.staging import current
from coverbook.storage.scratch import temporary_pins
from coverbook.storage.warehouse import Warehouse


def stg_policies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the policies with state and status normalized and exact duplicates removed."""
    return Warehouse.at(spark, target).replace(
        tables.STG_POLICIES, Book.open(spark, data_dir).staged_policies
    )


def stg_premium_payments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every payment with the first data quality rule it violates."""
    return Warehouse.at(spark, target).replace(
        tables.STG_PAYMENTS, Book.open(spark, data_dir).staged_payments
    )


def stg_claims(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every claim, once per matching staged policy row, with the first data quality rule it violates."""
    return Warehouse.at(spark, target).replace(
        tables.STG_CLAIMS, Book.open(spark, data_dir).staged_claims
    )


def current_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each policy."""
    return Book.open(spark, data_dir).current_policies


def current_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each claim, validated against the current policy record."""
    return Book.open(spark, data_dir).current_claims


def policy_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each policy's SCD2 versions with their validity periods."""
    with temporary_pins(spark):
        history = current.policy_history(Book.open(spark, data_dir).policies)
        return Warehouse.at(spark, target).replace(tables.POLICY_HISTORY, history)


def recheck_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's quality issue at load time and now, to find flags changed by late-arriving policy rows."""
    book = Book.open(spark, data_dir)
    return current.recheck_claims(
        book.claims, current.policy_history(book.policies), book.current_policies
    )
