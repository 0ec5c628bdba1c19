"""Orphan payments: clean payments with no matching policy. They appear in the monthly mart but not the policy mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    trim,
    unix_date,
    when,
)

from coverbook.functions.money import (
    INSTALLMENT_DAYS,
    installment,
    coalesce_zero,
    total,
)
from coverbook.functions.text import upper_case
from coverbook.operators.joins import lookup_join, union_all, drop_null_rows
from coverbook.operators.salting import salted_lookup_join
from coverbook.storage.scratch import pin
from coverbook.tables import PAYMENT_DEDUP_KEYS


def orphan_totals(clean_payments: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the count, sum and date range of orphan payments per policy id, with null ids as their own group."""
    totals_by_id = clean_payments.groupBy("policy_id").agg(
        count("*").alias("n_payments"),
        total("amount").alias("total_amount"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
    )
    return totals_by_id.join(
        policies.select("policy_id").distinct(), "policy_id", "anti"
    )


def match_orphans(
    clean_payments: DataFrame, current_policies: DataFrame, tolerance_days: int = 3
) -> DataFrame:
    """Suggest a policy for each distinct orphan payment.

    The 'id' rule matches on the payment's trimmed, upper-cased policy id. As a fallback, the 'schedule' rule counts
    the policies with exactly this amount due within ``tolerance_days`` of the payment. A policy is suggested only if
    it is the sole candidate.
    """
    schedules = pin(
        current_policies.select(
            "policy_id", "issue_date", installment("annual_premium").alias("amount")
        )
    )
    payments = clean_payments.select(*PAYMENT_DEDUP_KEYS)
    unmatched = salted_lookup_join(
        payments, schedules.select("policy_id"), "policy_id", "anti"
    )
    orphans = pin(
        unmatched.groupBy(*PAYMENT_DEDUP_KEYS).agg(count("*").alias("n_payments"))
    )

    id_lookup = schedules.select(
        col("policy_id").alias("repaired_id"), col("policy_id").alias("by_id")
    )
    matched = lookup_join(
        orphans.withColumn("repaired_id", upper_case(trim("policy_id"))),
        id_lookup,
        ["repaired_id"],
    )
    matched = lookup_join(
        matched,
        _schedule_candidates(orphans, schedules, tolerance_days),
        ["amount", "payment_date"],
    )

    has_id_match = col("by_id").isNotNull()
    return matched.select(
        *orphans.columns,
        when(has_id_match, "id").when(col("n_due") > 0, "schedule").alias("match_rule"),
        when(has_id_match, 1).otherwise(coalesce_zero("n_due")).alias("n_candidates"),
        coalesce("by_id", when(col("n_due") == 1, col("by_schedule"))).alias(
            "suggested_policy_id"
        ),
    )


def _schedule_candidates(
    orphans: DataFrame, schedules: DataFrame, tolerance_days: int
) -> DataFrame:
    """Return the candidate policy count (``n_due``) and one candidate id (``by_schedule``) per amount and payment date.

    A policy is due on a date if it was issued on or before it, on the same day of the 30-day cycle. A running count of
    issued policies per amount and cycle day therefore gives the candidates for any date, without joining each payment
    to the many policies that may share its amount.
    """
    issued_counts = (
        drop_null_rows(schedules, "amount", "issue_date")
        .groupBy("amount", unix_date("issue_date").alias("day"))
        .agg(count("*").alias("n_due"), F.min("policy_id").alias("by_schedule"))
    )
    payment_day = unix_date("payment_date")
    candidate_days = explode(
        sequence(payment_day - tolerance_days, payment_day + tolerance_days)
    )
    lookup_days = (
        orphans.select("amount", "payment_date")
        .distinct()
        .withColumn("day", candidate_days)
    )

    cycle_window = Window.partitionBy(
        "amount", pmod("day", lit(INSTALLMENT_DAYS))
    ).orderBy("day")
    running_counts = union_all([issued_counts, lookup_days]).withColumns(
        {
            "n_due": F.sum("n_due").over(cycle_window),
            "by_schedule": F.min("by_schedule").over(cycle_window),
        }
    )
    return (
        drop_null_rows(running_counts, "payment_date", "n_due")
        .groupBy("amount", "payment_date")
        .agg(F.sum("n_due").alias("n_due"), F.min("by_schedule").alias("by_schedule"))
    )
