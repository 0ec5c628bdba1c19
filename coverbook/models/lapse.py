"""Policy lapse model: a logistic regression on policy attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, try_divide, unix_date

from coverbook.models.features import (
    POLICY_SIZE_FEATURES,
    held_out,
    policy_size_features,
)
from coverbook.models.linear import LinearModel
from coverbook.operators.running import running_sum, with_range_blocks


def examples(policies_df: DataFrame) -> DataFrame:
    """Build the features and ``lapsed`` label for each policy. The label is null if the status is missing."""
    return policies_df.withColumns(policy_size_features()).select(
        "policy_id",
        held_out("policy_id").alias("held_out"),
        (col("status") == "Lapsed").alias("lapsed"),
        unix_date("issue_date").alias("issue_day"),
        "state",
        "product",
        *POLICY_SIZE_FEATURES,
    )


def train(rows: DataFrame) -> LinearModel:
    """Fit the model on labelled examples, excluding the holdout set."""
    train_df = rows.filter(
        ~col("held_out") & col("lapsed").isNotNull()
    ).withColumnRenamed("lapsed", "label")
    return LinearModel.fit(
        train_df, "binomial", ["issue_day", *POLICY_SIZE_FEATURES], ["state", "product"]
    )


def score(rows: DataFrame, model: LinearModel) -> DataFrame:
    """Predict ``lapse_probability`` for every example."""
    probability = 1 / (1 + exp(-model.predictor()))
    return rows.select(
        "policy_id", "held_out", "lapsed", probability.alias("lapse_probability")
    )


def quality(scores_df: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC, mean predicted probability and actual lapse rate on the labelled holdout rows."""
    score_counts_df = (
        scores_df.filter(col("held_out") & col("lapsed").isNotNull())
        .groupBy("held_out", col("lapse_probability").alias("score"))
        .agg(
            count_if("lapsed").alias("lapsed"), count_if(~col("lapsed")).alias("stayed")
        )
    )
    cumulative_df = running_sum(
        with_range_blocks(score_counts_df, [], ["score"]),
        ["held_out"],
        ["score"],
        "stayed",
        "so_far",
        "in_all",
    )
    ranked_df = cumulative_df.withColumn("outranked", col("so_far") - col("stayed") / 2)
    n_policies = col("lapsed") + col("stayed")
    n_pairs = F.sum("lapsed").cast("double") * F.sum("stayed")
    metrics_df = ranked_df.agg(
        F.sum(n_policies).alias("n"),
        try_divide(F.sum(col("lapsed") * col("outranked")), n_pairs).alias("roc_area"),
        (F.sum(n_policies * col("score")) / F.sum(n_policies)).alias(
            "mean_probability"
        ),
        (F.sum("lapsed") / F.sum(n_policies)).alias("lapsed_share"),
    )
    return metrics_df.first().asDict()
