"""Queries that generate test data sized to match, or derived from, a real book."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from coverbook import tables
from coverbook.book import Book
from coverbook.defaults import AS_OF, SEED
from coverbook.operators.sampling import sample_exact_fraction
from coverbook.sources import exports
from coverbook.storage.scratch import new_scratch_path
from coverbook.synthetic import defects, delivery, records


def generate_test_delivery(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Write a synthetic delivery with as many policies as the book has policy rows, and return its policies."""
    output_dir = target or new_scratch_path(spark, "delivery")
    delivery.generate_delivery(
        spark, Book.open(spark, data_dir).policies.count(), as_of, seed, output_dir
    )
    return exports.read_csv(spark, tables.POLICIES, output_dir)


def expand_payment_schedule(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = SEED
) -> DataFrame:
    """Generate a test schedule of roughly monthly installments for each policy."""
    return records.generate_payment_schedule(
        Book.open(spark, data_dir).current_policies, as_of, seed
    )


def sample_policies(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample exactly 10% of the current policies without replacement."""
    return sample_exact_fraction(
        Book.open(spark, data_dir).current_policies, "policy_id", Fraction(1, 10), seed
    ).drop("draw_no")


def derive_claims(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = SEED
) -> DataFrame:
    """Generate one realistic test claim for each policy in a 10% sample."""
    return records.derive_claims(
        Book.open(spark, data_dir).current_policies, as_of, seed
    )


def inject_payment_defects(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return the payments with 1% of amounts negated and 1% set to null."""
    return defects.corrupt_payments(Book.open(spark, data_dir).payments, seed)


def inject_duplicate_payments(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return the payments with 1% duplicated, resampling each duplicate's payment method."""
    return defects.add_duplicate_payments(Book.open(spark, data_dir).payments, seed)


def inject_claim_defects(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return the claims with 3% of amounts negated, 2% of losses backdated before issue and 2% unknown policy ids."""
    book = Book.open(spark, data_dir)
    return defects.corrupt_claims(book.claims, book.current_policies, seed)
