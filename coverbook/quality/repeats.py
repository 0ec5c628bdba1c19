"""Reports on duplicate rows that staging does not remove, and how much they inflate the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    struct,
    unix_micros,
    when,
)

from coverbook.functions.money import coalesce_zero
from coverbook.operators.joins import drop_null_rows
from coverbook.tables import PAYMENT_DEDUP_KEYS, POLICY_ATTRIBUTES, TOTAL

_MIN_LOAD_TIME = -(2**62)


def duplicate_payments(clean_payments: DataFrame) -> DataFrame:
    """Find payments with the same policy, date and amount. ``excess_amount`` is the total of all but the first."""
    return (
        drop_null_rows(clean_payments, "policy_id")
        .groupBy(*PAYMENT_DEDUP_KEYS)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("payment_method").alias("n_methods"),
            F.min("ingested_at").alias("first_loaded"),
            F.max("ingested_at").alias("last_loaded"),
        )
        .filter(col("n_rows") > 1)
        .withColumn("excess_amount", (col("amount") * (col("n_rows") - 1)).cast(TOTAL))
    )


def claim_revisions(claims: DataFrame) -> DataFrame:
    """Return the first amount, latest amount and ``change`` for claims loaded with different amounts.

    Rows with a null amount are ignored. A null load time is treated as the oldest, and ties on load time resolve to
    the smaller amount.
    """
    load_time = coalesce(unix_micros("ingested_at"), lit(_MIN_LOAD_TIME))
    first, latest = (
        F.min(struct(sort_key, "paid_amount"))["paid_amount"]
        for sort_key in (load_time, -load_time)
    )
    return (
        drop_null_rows(claims, "claim_id", "paid_amount")
        .groupBy("claim_id")
        .agg(
            _has_multiple_values("paid_amount").alias("revised"),
            count("*").alias("n_rows"),
            F.min("ingested_at").alias("first_loaded"),
            F.max("ingested_at").alias("last_loaded"),
            first.alias("first_amount"),
            latest.alias("latest_amount"),
        )
        .filter("revised")
        .drop("revised")
        .withColumn("change", (col("latest_amount") - col("first_amount")).cast(TOTAL))
    )


def policy_id_conflicts(staged_policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Find policy ids with multiple staged rows, their conflicting columns and the extra claim rows from fan-out."""
    differing_columns = [
        when(_has_multiple_values(name), name)
        for name in [*POLICY_ATTRIBUTES, "ingested_at"]
    ]
    conflicts = (
        drop_null_rows(staged_policies, "policy_id")
        .groupBy("policy_id")
        .agg(
            count("*").alias("n_rows"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter(col("n_rows") > 1)
    )
    return (
        conflicts.join(
            claims.groupBy("policy_id").agg(count("*").alias("n_raw_claims")),
            "policy_id",
            "left",
        )
        .withColumn("n_raw_claims", coalesce_zero("n_raw_claims"))
        .withColumn("extra_claim_rows", col("n_raw_claims") * (col("n_rows") - 1))
    )


def _has_multiple_values(column: str) -> Column:
    """Build an aggregate that checks for more than one distinct value, counting null as a value."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)
