"""Data quality rules. Invalid rows are flagged rather than dropped, so that they can be inspected and counted.

Each rule set maps an issue label to a SQL condition, in evaluation order. A condition that evaluates to null,
such as a comparison with a missing date, is not a violation.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

PAYMENT_RULES = {
    "missing_amount": "amount IS NULL",
    "negative_amount": "amount < 0",
    "missing_payment_date": "payment_date IS NULL",
}

CLAIM_RULES = {
    "missing_paid_amount": "paid_amount IS NULL",
    "negative_paid_amount": "paid_amount < 0",
    "unknown_policy_id": "policy_known IS NOT TRUE",
    "loss_before_issue": "loss_date < issue_date",
}


def first_violated_rule(rules: Mapping[str, str]) -> Column:
    """Return the label of the first rule the row violates, or null if it passes all rules."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in rules.items()
    )
    return expr(f"CASE {when_clauses} END")


def clean_rows(staged: DataFrame) -> DataFrame:
    """Return the staged rows that pass all rules."""
    return staged.filter(col("dq_issue").isNull())


def flagged_rows(staged: DataFrame) -> DataFrame:
    """Return the staged rows that violate a rule."""
    return staged.filter(col("dq_issue").isNotNull())
