"""Model points: a small set of policy clusters that represent the whole book in projections."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    date_from_unix_date,
    exp,
    lit,
    sqrt,
    stddev_pop,
    unix_date,
    when,
)

from coverbook.functions.money import total
from coverbook.storage.scratch import pin

log = logging.getLogger(__name__)

_AXES = range(3)


def cluster_policies(
    policies_df: DataFrame, k: int, seed: int, max_iter: int = 1000
) -> DataFrame:
    """Cluster policies with k-means, adding a feature array ``point`` and a cluster ID ``model_point``.

    Only policies with an issue date and positive amounts are included. The features are issue date, log face amount and
    log annual premium, each standardized. K-means iterates until no centroid moves by more than 0.01 standard
    deviations, and a warning is logged if it reaches ``max_iter``.
    """
    is_valid = (
        col("issue_date").isNotNull()
        & (col("face_amount") > 0)
        & (col("annual_premium") > 0)
    )
    valid_df = pin(
        policies_df.filter(is_valid).select(
            "policy_id", "issue_date", "face_amount", "annual_premium"
        )
    )
    stats = valid_df.agg(
        *[array(avg(feature), _stddev_or_null(feature)) for feature in _coordinates()]
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_coordinates(), stats)
    ]
    points_df = valid_df.withColumn("point", array(*scaled_features))
    if not any(stddev for _, stddev in stats):
        return points_df.withColumn("model_point", lit(0))

    features_df = points_df.withColumn("features", array_to_vector("point"))
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=0.01, predictionCol="model_point"
    ).fit(features_df)
    if model.summary.numIter == max_iter:
        log.warning("the model points were still moving after %d rounds", max_iter)
    return model.transform(features_df).drop("features")


def summarize_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's centroid (``centre``), representative policy attributes, policy count and totals."""
    issue_day, log_face, log_premium = _coordinates()
    return clustered_df.groupBy("model_point").agg(
        array(*[avg(col("point")[axis]) for axis in _AXES]).alias("centre"),
        date_from_unix_date(F.round(avg(issue_day)).cast("int")).alias("issue_date"),
        exp(avg(log_face)).alias("face_amount"),
        exp(avg(log_premium)).alias("annual_premium"),
        count("*").alias("n_policies"),
        total("face_amount").alias("total_face_amount"),
        total("annual_premium").alias("total_annual_premium"),
    )


def compute_centroid_distances(
    clustered_df: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Return each policy's cluster and ``distance`` to its centroid. At most k centroids are broadcast."""
    squared_dist = sum(
        (col("point")[axis] - col("centre")[axis]) ** 2 for axis in _AXES
    )
    centroids_df = broadcast(summary_df.select("model_point", "centre"))
    return clustered_df.join(centroids_df, "model_point").select(
        "policy_id", "model_point", sqrt(squared_dist).alias("distance")
    )


def _coordinates() -> list[Column]:
    return [unix_date("issue_date"), F.log("face_amount"), F.log("annual_premium")]


def _stddev_or_null(value: Column) -> Column:
    """Aggregate to the standard deviation, or null for a constant column, where rounding could make it nonzero."""
    return when(F.min(value) < F.max(value), stddev_pop(value))
