"""Counts, trends and samples of rows flagged in staging. Claims may be individual rows or weighted by copy count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    desc_nulls_first,
    expr,
    inline,
    lit,
    struct,
    unix_date,
)

from coverbook.functions.dates import utc_day
from coverbook.functions.money import coalesce_zero
from coverbook.operators.copies import COPIES_COL, copies, weighted_count
from coverbook.operators.joins import union_labelled, drop_null_rows
from coverbook.operators.ranking import top_rows
from coverbook.operators.sampling import sample_per_stratum
from coverbook.staging.rules import (
    CLAIM_RULES,
    PAYMENT_RULES,
    first_violated_rule,
    flagged_rows,
)
from coverbook.staging.stage import match_policy_rows

_ISSUE_KEYS = ["dataset", "dq_issue"]


def issue_summary(staged_payments: DataFrame, staged_claims: DataFrame) -> DataFrame:
    """Count flagged rows per dataset and issue, listing each dataset's most frequent issues first."""
    flagged = flagged_rows(_union_datasets(staged_payments, staged_claims))
    return (
        flagged.groupBy(*_ISSUE_KEYS)
        .agg(weighted_count(flagged).alias("n"))
        .orderBy("dataset", desc("n"), "dq_issue")
    )


def get_latest_flagged_rows(staged: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` most recently loaded flagged rows, with null load times first."""
    return top_rows(flagged_rows(staged), desc_nulls_first("ingested_at"), k)


def sample_flagged(
    staged_payments: DataFrame, staged_claims: DataFrame, seed: int, k: int = 25
) -> DataFrame:
    """Sample up to ``k`` random rows per dataset and issue, so that rare issues and old loads are reviewed too."""
    sample = sample_per_stratum(
        flagged_rows(_union_datasets(staged_payments, staged_claims)),
        _ISSUE_KEYS,
        k,
        seed,
    )
    detail_cols = ["policy_id", "claim_id", "event_date", "amount", "ingested_at"]
    return sample.select(
        *_ISSUE_KEYS, "sample_no", col("stratum_size").alias("n_flagged"), *detail_cols
    )


def count_rule_violations(
    payments: DataFrame, claims: DataFrame, policies: DataFrame
) -> DataFrame:
    """For each rule, count the staged rows that violate it and those for which it is the first violated rule."""
    counts = {
        "premiums": _count_violations(payments, PAYMENT_RULES),
        "claims": _count_violations(match_policy_rows(claims, policies), CLAIM_RULES),
    }
    return union_labelled("dataset", counts)


def _count_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    rule_counts = [
        struct(
            lit(label).alias("rule"),
            weighted_count(df).alias("n_rows"),
            weighted_count(df, expr(condition)).alias("n_violations"),
            weighted_count(df, first_violated_rule(rules) == label).alias("n_labelled"),
        )
        for label, condition in rules.items()
    ]
    return df.agg(array(*rule_counts).alias("rules")).select(inline("rules"))


def detect_load_anomalies(
    staged_payments: DataFrame,
    staged_claims: DataFrame,
    baseline_days: int = 28,
    spike_factor: int = 3,
    min_flagged: int = 3,
) -> DataFrame:
    """Alert on daily loads whose flagged rate exceeds ``spike_factor`` times that of the preceding ``baseline_days``."""
    loaded = drop_null_rows(
        _union_datasets(staged_payments, staged_claims), "ingested_at"
    )
    daily_counts = loaded.groupBy(
        "dataset", utc_day("ingested_at").alias("load_date")
    ).agg(
        weighted_count(loaded).alias("n_rows"),
        weighted_count(loaded, col("dq_issue").isNotNull()).alias("n_flagged"),
    )
    baseline_window = (
        Window.partitionBy("dataset")
        .orderBy(unix_date("load_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_counts = {
        f"base_{name}": coalesce_zero(F.sum(f"n_{name}").over(baseline_window))
        for name in ("rows", "flagged")
    }

    # Compare the rates by cross-multiplying. Use decimals because products of row counts can overflow 64 bits.
    current_scaled = col("n_flagged").cast("decimal(38,0)") * col("base_rows")
    baseline_scaled = col("base_flagged").cast("decimal(38,0)") * col("n_rows")
    alert = (col("n_flagged") >= min_flagged) & (
        current_scaled > baseline_scaled * spike_factor
    )
    return daily_counts.withColumns(baseline_counts).withColumn("alert", alert)


def _union_datasets(staged_payments: DataFrame, staged_claims: DataFrame) -> DataFrame:
    """Union payments and claims under common column names."""
    payments = staged_payments.drop("payment_method").withColumnRenamed(
        "payment_date", "event_date"
    )
    claims = staged_claims.drop("reported_date", "cause")
    claims = claims.withColumnsRenamed(
        {"loss_date": "event_date", "paid_amount": "amount"}
    )
    datasets = {"premiums": payments, "claims": claims}
    return union_labelled(
        "dataset",
        {name: df.withColumn(COPIES_COL, copies(df)) for name, df in datasets.items()},
    )
