"""Inject defects at known rates to test the data quality rules. Each function adds flag columns marking affected rows.

Random values are derived from each row's contents, so identical rows get the same defects.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, date_sub, explode, lit, when

from coverbook.functions.draws import KeyedRandom
from coverbook.operators.joins import lookup_join
from coverbook.synthetic.records import PAYMENT_METHODS
from coverbook.tables import MONEY

BACKDATING_DAYS = (1, 365)


@dataclass(frozen=True)
class DefectRates:
    """The probability of each defect per row."""

    negated_payment: float = 0.01
    blanked_payment: float = 0.01
    repeated_payment: float = 0.01
    negated_claim: float = 0.03
    backdated_claim: float = 0.02
    orphaned_claim: float = 0.02


DEFAULT_RATES = DefectRates()


def corrupt_payments(
    payments: DataFrame, seed: int, rates: DefectRates = DEFAULT_RATES
) -> DataFrame:
    """Randomly negate payment amounts and, independently, set some to null."""
    rng = KeyedRandom(seed, *payments.columns)
    is_negated = rng.chance("negate", rates.negated_payment)
    is_blanked = rng.chance("blank", rates.blanked_payment)
    amount = col("amount")
    return payments.select(
        "policy_id",
        "payment_date",
        "payment_method",
        amount.alias("original_amount"),
        when(is_blanked, None)
        .when(is_negated, -amount)
        .otherwise(amount)
        .cast(MONEY)
        .alias("amount"),
        is_negated.alias("negated"),
        is_blanked.alias("blanked"),
    )


def add_duplicate_payments(
    payments: DataFrame, seed: int, rates: DefectRates = DEFAULT_RATES
) -> DataFrame:
    """Return all payments plus duplicates of a random subset, resampling each duplicate's payment method."""
    rng = KeyedRandom(seed, *payments.columns)
    copy_flags = when(
        rng.chance("repeat", rates.repeated_payment), lit([False, True])
    ).otherwise(lit([False]))
    resampled_method = rng.choice("method of copy", PAYMENT_METHODS)
    method = when(col("is_copy"), resampled_method).otherwise(col("payment_method"))
    return payments.withColumn("is_copy", explode(copy_flags)).select(
        "policy_id", "payment_date", "amount", method.alias("payment_method"), "is_copy"
    )


def corrupt_claims(
    claims: DataFrame,
    current_policies: DataFrame,
    seed: int,
    rates: DefectRates = DEFAULT_RATES,
) -> DataFrame:
    """Inject three independent defects: negated amounts, loss dates before the issue date, and unknown policy ids."""
    rng = KeyedRandom(seed, *claims.columns)
    is_negated = rng.chance("negate", rates.negated_claim)
    is_backdated = (
        rng.chance("backdate", rates.backdated_claim) & col("issue_date").isNotNull()
    )
    is_orphaned = rng.chance("orphan", rates.orphaned_claim)

    # The maximum policy id plus a suffix sorts after every existing id, so it can't collide with one.
    max_policy_id = current_policies.agg(F.max("policy_id")).scalar()
    unknown_id = concat_ws("-", max_policy_id, F.hex(rng.bits("unknown id")))
    backdated_loss_date = date_sub(
        "issue_date", rng.days("days early", *BACKDATING_DAYS)
    )
    return lookup_join(
        claims, current_policies.select("policy_id", "issue_date"), ["policy_id"]
    ).select(
        "claim_id",
        when(is_orphaned, unknown_id).otherwise(col("policy_id")).alias("policy_id"),
        when(is_backdated, backdated_loss_date)
        .otherwise(col("loss_date"))
        .alias("loss_date"),
        "reported_date",
        when(is_negated, -col("paid_amount"))
        .otherwise(col("paid_amount"))
        .alias("paid_amount"),
        "cause",
        is_negated.alias("negated"),
        is_backdated.alias("backdated"),
        is_orphaned.alias("orphaned"),
    )
