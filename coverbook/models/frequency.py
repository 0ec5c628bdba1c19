"""Claim frequency model: a Poisson regression of claim counts per policy, with days since issue as exposure."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, exp, lit, log

from coverbook.functions.money import coalesce_zero
from coverbook.models.features import (
    POLICY_SIZE_FEATURES,
    held_out,
    policy_size_features,
)
from coverbook.models.linear import LinearModel
from coverbook.staging.rules import clean_rows


def examples(
    current_policies: DataFrame, current_claims: DataFrame, as_of: date
) -> DataFrame:
    """Build the features and clean claim count for each policy issued before ``as_of``."""
    exposure_days = datediff(lit(as_of), "issue_date")
    return (
        current_policies.filter(col("issue_date") < as_of)
        .join(
            clean_rows(current_claims).groupBy("policy_id").count(), "policy_id", "left"
        )
        .withColumns(policy_size_features())
        .select(
            "policy_id",
            held_out("policy_id").alias("held_out"),
            exposure_days.alias("exposure_days"),
            coalesce_zero("count").alias("n_claims"),
            log(exposure_days).alias("log_exposure"),
            "state",
            "product",
            "status",
            *POLICY_SIZE_FEATURES,
        )
    )


def train(rows: DataFrame) -> LinearModel:
    """Fit on the training split. Exposure is a feature as well as the offset, as terminated policies stop claiming."""
    training = rows.filter(~col("held_out")).withColumns(
        {"label": col("n_claims"), "offset": col("log_exposure")}
    )
    return LinearModel.fit(
        training,
        "poisson",
        ["log_exposure", *POLICY_SIZE_FEATURES],
        ["state", "product", "status"],
    )


def score(rows: DataFrame, model: LinearModel) -> DataFrame:
    """Predict ``expected_claims`` for every example."""
    expected = col("exposure_days") * exp(model.predictor())
    return rows.select(
        "policy_id",
        "held_out",
        "exposure_days",
        "n_claims",
        expected.alias("expected_claims"),
    )


def quality(scores: DataFrame) -> dict[str, float | None]:
    """Return holdout metrics: actual and expected claims, and deviance for the model and a constant-rate baseline."""
    baseline_rate = (
        scores.filter(~col("held_out"))
        .agg(F.sum("n_claims") / F.sum("exposure_days"))
        .scalar()
    )
    metrics = (
        scores.filter("held_out")
        .withColumn("baseline", col("exposure_days") * baseline_rate)
        .agg(
            count("*").alias("n"),
            F.sum("n_claims").alias("actual_claims"),
            F.sum("expected_claims").alias("expected_claims"),
            _poisson_deviance("expected_claims").alias("deviance"),
            _poisson_deviance("baseline").alias("baseline_deviance"),
        )
    )
    return metrics.first().asDict()


def _poisson_deviance(expected: str) -> Column:
    actual = col("n_claims")
    return 2 * F.sum(
        coalesce_zero(actual * (log(actual) - log(expected))) - actual + col(expected)
    )
