"""Predefined data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from coverbook import defaults
from coverbook.book import Book
from coverbook.quality import (
    issues,
    lateness,
    orphans,
    plausibility,
    profile,
    reconciliation,
    repeats,
)


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged payments and claims by data quality issue."""
    book = Book.as_built(spark, data_dir)
    return issues.issue_summary(book.staged_payments, book.counted_claims)


def dq_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all violations of each data quality rule, including those masked by an earlier rule."""
    book = Book.open(spark, data_dir)
    return issues.count_rule_violations(
        book.payments, book.claims, book.staged_policies
    )


def recent_flagged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most recently loaded flagged payments."""
    return issues.get_latest_flagged_rows(
        Book.as_built(spark, data_dir).staged_payments
    )


def recent_flagged_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most recently loaded flagged claims."""
    return issues.get_latest_flagged_rows(Book.as_built(spark, data_dir).counted_claims)


def sample_flagged_rows(
    spark: SparkSession, data_dir: str, seed: int = defaults.SEED
) -> DataFrame:
    """Randomly sample 25 flagged rows per data quality issue."""
    book = Book.open(spark, data_dir)
    return issues.sample_flagged(book.staged_payments, book.counted_claims, seed)


def load_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each daily load's flagged rate, with an alert when it triples relative to the previous four weeks."""
    book = Book.open(spark, data_dir)
    return issues.detect_load_anomalies(book.staged_payments, book.counted_claims)


def load_lateness(
    spark: SparkSession, data_dir: str, closing_days: int = 5
) -> DataFrame:
    """Report premiums and claims that arrived after month-end close, and how long each month's data took to arrive."""
    book = Book.open(spark, data_dir)
    return lateness.load_lateness(book.clean_payments, book.clean_claims, closing_days)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw tables' columns: null, distinct and blank counts, and value ranges."""
    return profile.column_profile(Book.open(spark, data_dir).raw_tables)


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate payments and the amount by which they overstate premiums in the marts."""
    return repeats.duplicate_payments(Book.open(spark, data_dir).clean_payments)


def claim_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claims that were reloaded with a different amount, and the size of the change."""
    return repeats.claim_revisions(Book.open(spark, data_dir).claims)


def policy_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report policy ids still duplicated after staging, their conflicting columns and the claim row fan-out."""
    book = Book.open(spark, data_dir)
    return repeats.policy_id_conflicts(book.staged_policies, book.claims)


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for clean payments with no matching policy."""
    book = Book.open(spark, data_dir)
    return orphans.orphan_totals(book.clean_payments, book.policies)


def match_orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each orphan payment to its likely policy, using its malformed id or its amount and date."""
    book = Book.open(spark, data_dir)
    return orphans.match_orphans(book.clean_payments, book.current_policies)


def payment_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean payments that exceed ten times their policy's typical payment."""
    return plausibility.find_payment_outliers(Book.open(spark, data_dir).clean_payments)


def claims_over_face_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies whose claims exceed the face amount, and the claim that crossed the limit."""
    book = Book.open(spark, data_dir)
    return plausibility.claims_over_face_amount(
        book.current_claims, book.current_policies
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw premium and claim totals with both marts. Raises unless they reconcile to the cent."""
    book = Book.open(spark, data_dir)
    return reconciliation.reconcile(
        raw_payments=book.payments,
        raw_claims=book.claims,
        staged_policies=book.staged_policies,
        staged_payments=book.staged_payments,
        staged_claims=book.counted_claims,
        policy_mart=book.policy_mart,
        monthly_mart=book.monthly_mart,
    )
