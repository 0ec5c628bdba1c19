"""Reconciliation of raw totals with mart totals.

    raw_total + multiplied_total - flagged_total       = monthly_mart_total
    monthly_mart_total - orphan_total + repeated_total = policy_mart_total

Each total is computed from the table it describes, so a stale or incorrect mart shows up as a discrepancy.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from coverbook.functions.money import total
from coverbook.operators.copies import weighted_amount
from coverbook.operators.joins import union_all, union_labelled
from coverbook.session import create_local_df
from coverbook.tables import TOTAL


class ReconciliationError(Exception):
    """Raised when the marts don't reconcile with their source tables."""


def reconcile(
    *,
    raw_payments: DataFrame,
    raw_claims: DataFrame,
    staged_policies: DataFrame,
    staged_payments: DataFrame,
    staged_claims: DataFrame,
    policy_mart: DataFrame,
    monthly_mart: DataFrame,
) -> DataFrame:
    """Return one row of totals each for 'premiums' and 'claims'. Raises unless both reconcile to the cent."""
    policy_row_counts = staged_policies.groupBy("policy_id").agg(
        count("*").alias("n_rows")
    )
    raw_totals = {
        "premiums": raw_payments.agg(total("amount").alias("raw")),
        "claims": raw_claims.agg(total("paid_amount").alias("raw")),
    }
    staged_totals = {
        "premiums": _staged_totals(staged_payments, "amount", policy_row_counts),
        "claims": _staged_totals(staged_claims, "paid_amount", policy_row_counts),
    }
    layer_totals = [
        union_labelled("dataset", raw_totals),
        union_labelled("dataset", staged_totals),
        _mart_totals(
            "monthly_mart", monthly_mart, premiums="premiums", claims="claims"
        ),
        _mart_totals(
            "policy_mart", policy_mart, premiums="total_premiums", claims="total_claims"
        ),
    ]
    metrics = ("flagged", "monthly_mart", "orphan", "repeated", "policy_mart")
    summary_df = (
        union_all(layer_totals)
        .groupBy("dataset")
        .agg(
            total("raw").alias("raw_total"),
            (total("staged") - total("raw")).cast(TOTAL).alias("multiplied_total"),
            *[total(metric).alias(f"{metric}_total") for metric in metrics],
        )
    )
    summary_rows = [row.asDict() for row in summary_df.collect()]
    if discrepancies := [
        message for totals in summary_rows for message in _find_discrepancies(totals)
    ]:
        raise ReconciliationError("; ".join(discrepancies))
    return create_local_df(summary_df.sparkSession, summary_rows, summary_df.schema)


def _staged_totals(
    staged_df: DataFrame, amount_col: str, policy_row_counts: DataFrame
) -> DataFrame:
    is_clean = col("clean")
    subtotal = col("summed")
    return (
        staged_df.groupBy("policy_id", col("dq_issue").isNull().alias("clean"))
        .agg(total(weighted_amount(staged_df, amount_col)).alias("summed"))
        .join(policy_row_counts, "policy_id", "left")
        .agg(
            total(subtotal).alias("staged"),
            total(when(~is_clean, subtotal)).alias("flagged"),
            total(when(is_clean & col("n_rows").isNull(), subtotal)).alias("orphan"),
            total(when(is_clean, subtotal * (col("n_rows") - 1))).alias("repeated"),
        )
    )


def _mart_totals(mart_name: str, mart: DataFrame, **amount_cols: str) -> DataFrame:
    """Sum each dataset's amount column in a single pass over the mart, returning one row per dataset."""
    totals = mart.agg(
        *[total(column).alias(dataset) for dataset, column in amount_cols.items()]
    )
    return totals.unpivot([], list(amount_cols), "dataset", mart_name)


def _find_discrepancies(totals: dict) -> list[str]:
    expected = {
        "monthly_mart_total": totals["raw_total"]
        + totals["multiplied_total"]
        - totals["flagged_total"],
        "policy_mart_total": totals["monthly_mart_total"]
        - totals["orphan_total"]
        + totals["repeated_total"],
    }
    return [
        f"{totals['dataset']}: {name} is {totals[name]}, but the bridge leads to {value}"
        for name, value in expected.items()
        if totals[name] != value
    ]
