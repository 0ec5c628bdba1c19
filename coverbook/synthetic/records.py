"""Generate realistic policies, payments and claims. Each row is seeded by its own key, so tasks can run in parallel."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
    sequence,
)

from coverbook.actuarial.causes import CAUSES
from coverbook.functions.draws import KeyedRandom
from coverbook.functions.money import INSTALLMENT_DAYS, installment
from coverbook.operators.joins import drop_null_rows
from coverbook.operators.sampling import sample_exact_fraction
from coverbook.tables import MONEY

# Possible values for generated records. Ranges are inclusive.
STATES = ("CA", "TX", "FL", "NY", "IL", "WA", "MA", "GA", "NC", "AZ")
PRODUCTS = ("Term 10", "Term 20", "Whole Life", "UL", "IUL")
FACE_AMOUNTS = (100_000, 200_000, 300_000, 500_000, 750_000, 1_000_000)
STATUS_PERCENTS = {
    "Inforce": 70,
    "Lapsed": 10,
    "Surrendered": 8,
    "Pending": 8,
    "Cancelled": 4,
}
PAYMENT_METHODS = ("ACH", "Card", "Check")
POLICY_AGE_DAYS = (30, 2190)
PREMIUM_RATES = (0.004, 0.02)
INSTALLMENTS = (6, 48)
PAYMENT_SHIFT_DAYS = (-3, 3)
REPORTING_DELAY_DAYS = (0, 45)
CLAIM_AMOUNTS = (1_000, 250_000)
HOLDERS_PER_POLICY = Fraction(4, 5)
CLAIMS_PER_POLICY = Fraction(1, 10)
FIRST_POLICY_NUMBER = 100_000
FIRST_HOLDER_NUMBER = 200_000
FIRST_CLAIM_NUMBER = 300_000

_POLICIES_PER_TASK = 500_000


def generate_policies(
    spark: SparkSession, n_policies: int, as_of: date, seed: int
) -> DataFrame:
    """Generate ``n_policies`` policies with consecutive ids, issued in the six years before ``as_of``."""
    rng = KeyedRandom(seed, "id")
    face_amount = rng.choice("face amount", FACE_AMOUNTS)
    min_rate, max_rate = PREMIUM_RATES
    rate = min_rate + rng.uniform("premium rate") * (max_rate - min_rate)
    holder_index = rng.integer("holder", 0, int(n_policies * HOLDERS_PER_POLICY))
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_policies // _POLICIES_PER_TASK
    )
    return spark.range(0, n_policies, 1, n_partitions).select(
        _format_id("P", FIRST_POLICY_NUMBER + col("id")).alias("policy_id"),
        date_sub(lit(as_of), rng.days("age", *POLICY_AGE_DAYS)).alias("issue_date"),
        rng.choice("state", STATES).alias("state"),
        rng.choice("product", PRODUCTS).alias("product"),
        face_amount.cast(MONEY).alias("face_amount"),
        (face_amount * rate).cast(MONEY).alias("annual_premium"),
        _format_id("PH", FIRST_HOLDER_NUMBER + holder_index).alias("policyholder_id"),
        rng.weighted_choice("status", STATUS_PERCENTS).alias("status"),
    )


def generate_payment_schedule(policies: DataFrame, as_of: date, seed: int) -> DataFrame:
    """Generate roughly monthly installments for each policy, numbered from 0 and dated before ``as_of``."""
    n_installments = KeyedRandom(seed, "policy_id").days("installments", *INSTALLMENTS)
    rng = KeyedRandom(seed, "policy_id", "installment")
    days_after_issue = col("installment") * INSTALLMENT_DAYS + rng.days(
        "shift", *PAYMENT_SHIFT_DAYS
    )
    return (
        drop_null_rows(policies, "issue_date", "annual_premium")
        .select(
            "policy_id", "issue_date", installment("annual_premium").alias("amount")
        )
        .withColumn("installment", explode(sequence(lit(0), n_installments - 1)))
        .select(
            "policy_id",
            "installment",
            date_add("issue_date", days_after_issue).alias("payment_date"),
            "amount",
            rng.choice("method", PAYMENT_METHODS).alias("payment_method"),
        )
        .filter(col("payment_date") < as_of)
    )


def derive_claims(policies: DataFrame, as_of: date, seed: int) -> DataFrame:
    """Generate one claim each for exactly 10% of the policies issued before ``as_of``, with consecutive claim ids."""
    issued_policies = policies.filter(col("issue_date") < as_of).select(
        "policy_id", "issue_date"
    )
    rng = KeyedRandom(seed, "policy_id")
    loss_date = date_add(
        "issue_date", rng.days("loss", 0, datediff(lit(as_of), "issue_date") - 1)
    )
    min_amount, max_amount = CLAIM_AMOUNTS
    amount_cents = rng.integer("amount", min_amount * 100, max_amount * 100)
    return sample_exact_fraction(
        issued_policies, "policy_id", CLAIMS_PER_POLICY, seed
    ).select(
        _format_id("C", FIRST_CLAIM_NUMBER + col("draw_no")).alias("claim_id"),
        "policy_id",
        loss_date.alias("loss_date"),
        date_add(loss_date, rng.days("delay", *REPORTING_DELAY_DAYS)).alias(
            "reported_date"
        ),
        (amount_cents * expr("0.01")).cast(MONEY).alias("paid_amount"),
        rng.choice("cause", CAUSES).alias("cause"),
    )


def _format_id(prefix: str, number: Column) -> Column:
    return concat(lit(prefix), number.cast("string"))
