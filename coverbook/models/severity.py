"""Claim severity model: a linear regression on the log paid amount, which predicts the typical claim size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, exp, isnull, log, percentile_approx

from coverbook.actuarial.causes import cause_group
from coverbook.models.features import (
    POLICY_SIZE_FEATURES,
    held_out,
    policy_size_features,
)
from coverbook.models.linear import LinearModel
from coverbook.operators.joins import lookup_join


def examples(claims_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Build features for each claim with a matching policy. Clean claims with a positive amount are ``labelled``."""
    joined_df = lookup_join(
        claims_df, policies_df.drop("ingested_at"), ["policy_id"], "inner"
    )
    return joined_df.withColumns(policy_size_features()).select(
        "claim_id",
        held_out("claim_id").alias("held_out"),
        (isnull("dq_issue") & (F.col("paid_amount") > 0)).alias("labelled"),
        "paid_amount",
        cause_group().alias("cause_group"),
        "product",
        *POLICY_SIZE_FEATURES,
    )


def train(rows: DataFrame) -> LinearModel:
    """Fit the model on labelled examples, excluding the holdout set."""
    train_df = rows.filter(F.col("labelled") & ~F.col("held_out")).withColumn(
        "label", log("paid_amount")
    )
    return LinearModel.fit(
        train_df, "gaussian", POLICY_SIZE_FEATURES, ["cause_group", "product"]
    )


def score(rows: DataFrame, model: LinearModel) -> DataFrame:
    """Compute ``predicted_amount`` for every example, including those with a missing or flagged amount."""
    prediction = exp(model.predictor())
    return rows.select(
        "claim_id",
        "held_out",
        "labelled",
        "paid_amount",
        prediction.alias("predicted_amount"),
    )


def quality(scores_df: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute log error on labelled holdout rows, for the model and a training-median baseline."""
    labelled_df = scores_df.filter("labelled")
    train_median = (
        labelled_df.filter(~F.col("held_out"))
        .agg(percentile_approx("paid_amount", 0.5))
        .scalar()
    )
    prediction_cols = {"error": "predicted_amount", "baseline_error": "median"}
    metrics_df = (
        labelled_df.filter("held_out")
        .withColumn("median", train_median)
        .agg(
            count("*").alias("n"),
            *[
                avg(F.abs(log(col) - log("paid_amount"))).alias(metric)
                for metric, col in prediction_cols.items()
            ],
        )
    )
    return metrics_df.first().asDict()
