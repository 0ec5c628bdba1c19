"""Predefined actuarial report queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.actuarial import (
    causes,
    experience,
    movements,
    networks,
    payment_history,
    premiums,
    reserving,
    valuation,
)
from coverbook.book import Book
from coverbook.defaults import AS_OF, VALUATION_DATE
from coverbook.staging.current import policy_history
from coverbook.storage.scratch import pin


def claims_triangle(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Aggregate clean claims by loss quarter and reporting lag in quarters."""
    return reserving.claims_triangle(
        Book.open(spark, data_dir).clean_claims, valuation_date
    )


def chain_ladder_reserves(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Estimate incurred but not reported (IBNR) claims per loss quarter using the chain ladder method."""
    return reserving.compute_chain_ladder_reserves(
        claims_triangle(spark, data_dir, valuation_date)
    )


def cape_cod_reserves(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Estimate IBNR claims per loss quarter from earned premium, as a cross-check on the chain ladder."""
    earned = premiums.compute_earned_premium(
        Book.open(spark, data_dir).clean_payments, valuation_date
    )
    return reserving.compute_cape_cod_reserves(
        claims_triangle(spark, data_dir, valuation_date), earned, valuation_date
    )


def claim_cause_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 95th percentile of claim amount and reporting delay by cause."""
    return causes.compute_cause_statistics(Book.open(spark, data_dir).clean_claims)


def claim_experience_study(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute claim frequency per 1,000 exposure years by product and calendar year."""
    book = Book.open(spark, data_dir)
    return experience.compute_claim_experience(
        book.current_policies, book.clean_payments, book.current_claims, as_of
    )


def persistency_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the share of each product's policies still in force after each 30-day period."""
    book = Book.open(spark, data_dir)
    return experience.persistency_curve(
        experience.compute_policy_durations(
            book.current_policies, book.clean_payments, as_of
        )
    )


def inforce_valuation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    periods: int = 120,
    interest: float = 0.04,
) -> DataFrame:
    """Compute the present value of future premiums and claims for each in-force policy."""
    book = Book.open(spark, data_dir)
    durations = pin(
        experience.compute_policy_durations(
            book.current_policies, book.clean_payments, as_of
        )
    )
    curve = pin(experience.persistency_curve(durations))
    return valuation.inforce_valuation(
        durations, curve, book.deduplicated_mart, periods, interest
    )


def earned_premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute received, earned and unearned premium per month."""
    return premiums.compute_earned_premium(Book.open(spark, data_dir).clean_payments)


def premium_arrears(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare premium due with premium paid for each in-force policy."""
    book = Book.open(spark, data_dir)
    return premiums.premium_arrears(book.current_policies, book.clean_payments, as_of)


def payment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each policy's payments into continuous spells to show lapses and reinstatements."""
    return payment_history.payment_spells(Book.open(spark, data_dir).clean_payments)


def policy_exhibit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a monthly roll-forward of paying policies per product, with starts, lapses and reinstatements."""
    book = Book.open(spark, data_dir)
    return movements.policy_exhibit(book.current_policies, book.clean_payments, as_of)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total face amount of each policy status transition by load year."""
    return movements.status_transitions(
        policy_history(Book.open(spark, data_dir).policies)
    )


def claim_last_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with its policy's last payment and cumulative premiums as of the loss date."""
    book = Book.open(spark, data_dir)
    claims = book.claims.select("claim_id", "policy_id", "loss_date", "paid_amount")
    return payment_history.with_payments_to_loss(claims, book.clean_payments)


def policyholder_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of policyholders linked by shared or transferred policies."""
    return networks.policyholder_networks(Book.open(spark, data_dir).policies)
