"""Counts and distributions from bounded-size summaries that are built per partition and then merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    xxhash64,
    year,
)

from coverbook.functions.dates import month_start
from coverbook.operators.joins import union_labelled, drop_null_rows
from coverbook.operators.percentiles import exact_percentiles
from coverbook.session import run_concurrently

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_SKETCH_BITS = 14
"""A HyperLogLog sketch of 2**14 registers takes 16 KB at most and has a standard error of 0.8%."""


def monthly_payer_sketches(clean_payments: DataFrame) -> DataFrame:
    """Return each month's payment count and HyperLogLog sketch of policy ids, excluding rows with a null id."""
    # Hash the ids first because the sketch ignores empty strings, which count as ids here.
    payer_sketch = hll_sketch_agg(xxhash64("policy_id"), _SKETCH_BITS)
    return (
        drop_null_rows(clean_payments, "policy_id")
        .groupBy(month_start("payment_date").alias("month"))
        .agg(count("*").alias("n_payments"), payer_sketch.alias("payers"))
    )


def estimate_paying_policies(sketches: DataFrame) -> DataFrame:
    """Estimate distinct paying policies per month, per year and overall by merging the monthly sketches."""
    starts = {
        "month": col("month"),
        "year": trunc("month", "year"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "n_payments", "payers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            hll_sketch_estimate(hll_union_agg("payers")).alias("approx_policies"),
        )
    )


def compute_amount_quantiles(
    clean_payments: DataFrame,
    clean_claims: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute percentiles of payment amounts by year paid, and of claim amounts by year reported.

    Pre-aggregating by amount leaves few enough rows to rank exactly. Spark's quantile sketch would cast the amounts
    to doubles, and couldn't account for a claim's duplicate count.
    """
    percentiles_by_name = {f"p{percentile}": percentile for percentile in percentiles}

    def compute_yearly_percentiles(
        df: DataFrame, date_col: str, amount_col: str
    ) -> DataFrame:
        # Wrap the year in a struct so that a null year still gives a non-null grouping key.
        keyed_df = df.withColumn(
            "period", struct(year(date_col).alias("calendar_year"))
        )
        percentiles_df = exact_percentiles(
            keyed_df, ["period"], amount_col, percentiles_by_name
        )
        return percentiles_df.select(
            "period.calendar_year", "n", array(*percentiles_by_name).alias("amount")
        )

    premiums_df, claims_df = run_concurrently(
        clean_payments.sparkSession,
        lambda: compute_yearly_percentiles(clean_payments, "payment_date", "amount"),
        lambda: compute_yearly_percentiles(
            clean_claims, "reported_date", "paid_amount"
        ),
    )
    return (
        union_labelled("dataset", {"premiums": premiums_df, "claims": claims_df})
        .withColumn("pct", lit(list(percentiles)))
        .select("dataset", "calendar_year", "n", inline(arrays_zip("pct", "amount")))
        .select("dataset", "calendar_year", "pct", "n", "amount")
    )


def find_frequent_policies(payments: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Return the policy ids that account for at least ``1 / one_in_n`` of the payments with a non-null id.

    Map-side aggregation keeps the shuffle small enough to use exact counts.
    """
    counts_df = (
        drop_null_rows(payments, "policy_id")
        .groupBy("policy_id")
        .agg(count("*").alias("approx_payments"))
    )
    return counts_df.filter(
        col("approx_payments") * one_in_n >= payments.agg(count("policy_id")).scalar()
    )
