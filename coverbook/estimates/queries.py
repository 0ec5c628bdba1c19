"""Predefined estimation queries."""

from pyspark.sql import DataFrame, SparkSession

from coverbook import defaults, tables
from coverbook.book import Book
from coverbook.estimates import bootstrap, sketches
from coverbook.storage.warehouse import Warehouse


def approx_paying_policies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store monthly sketches of paying policies, and estimate distinct counts per month, per year and overall."""
    sketches_df = sketches.monthly_payer_sketches(
        Book.open(spark, data_dir).clean_payments
    )
    return sketches.estimate_paying_policies(
        Warehouse.at(spark, target).replace(tables.PAYER_SKETCHES, sketches_df)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly percentiles of clean payment and claim amounts."""
    book = Book.open(spark, data_dir)
    return sketches.compute_amount_quantiles(book.clean_payments, book.clean_claims)


def frequent_payment_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy ids that account for at least 0.5% of the payment feed."""
    return sketches.find_frequent_policies(Book.open(spark, data_dir).payments)


def loss_ratio_intervals(
    spark: SparkSession, data_dir: str, seed: int = defaults.SEED
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each product's loss ratio."""
    return bootstrap.compute_loss_ratio_intervals(
        Book.open(spark, data_dir).deduplicated_mart, seed
    )
