"""Plausibility checks for rows that pass every data quality rule but may need review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from coverbook.functions.money import total
from coverbook.operators.joins import lookup_join
from coverbook.operators.percentiles import exact_percentiles
from coverbook.operators.ranking import ascending_nulls_last, first_per_group
from coverbook.operators.running import running_sum, with_range_blocks
from coverbook.operators.salting import hot_keys_from_counts, salted_lookup_join
from coverbook.staging.rules import clean_rows
from coverbook.storage.scratch import pin
from coverbook.tables import TOTAL


def find_payment_outliers(
    clean_payments: DataFrame, median_multiplier: int = 10, min_payments: int = 6
) -> DataFrame:
    """Return payments above ``median_multiplier`` times the lower median of their policy's positive payments."""
    positive_payments = clean_payments.filter(col("amount") > 0)
    threshold = col("usual_amount") * median_multiplier
    outlier_policies = pin(
        exact_percentiles(
            positive_payments,
            ["policy_id"],
            "amount",
            {"usual_amount": 50, "largest": 100},
        )
        .filter((col("n") >= min_payments) & (col("largest") > threshold))
        .select("policy_id", "usual_amount", col("n").alias("n_payments"))
    )
    hot_keys = hot_keys_from_counts(outlier_policies, "policy_id", col("n_payments"))
    return salted_lookup_join(
        positive_payments, outlier_policies, "policy_id", "inner", hot_keys
    ).filter(col("amount") > threshold)


def claims_over_face_amount(
    current_claims: DataFrame, current_policies: DataFrame
) -> DataFrame:
    """Return policies whose total clean claims exceed the face amount, with the first claim to cross it by report date."""
    claims = clean_rows(current_claims).select(
        "policy_id", "reported_date", "claim_id", "paid_amount"
    )
    over_limit_policies = (
        claims.groupBy("policy_id")
        .agg(count("*").alias("n_claims"), total("paid_amount").alias("claimed"))
        .join(current_policies.select("policy_id", "face_amount"), "policy_id")
        .filter(col("claimed") > col("face_amount"))
        .drop("claimed")
    )
    order = ascending_nulls_last(["reported_date", "claim_id"])
    claims_with_blocks = with_range_blocks(
        lookup_join(claims, over_limit_policies, ["policy_id"], "inner"),
        ["policy_id"],
        order,
    )
    running_totals = running_sum(
        claims_with_blocks,
        ["policy_id"],
        order,
        "paid_amount",
        running="so_far",
        overall="claimed",
    )
    return first_per_group(
        running_totals.filter(col("so_far") > col("face_amount")), ["policy_id"], order
    ).select(
        "policy_id",
        "face_amount",
        "n_claims",
        col("claimed").cast(TOTAL).alias("total_claims"),
        (col("claimed") - col("face_amount")).cast(TOTAL).alias("excess_amount"),
        col("claim_id").alias("crossing_claim_id"),
    )
