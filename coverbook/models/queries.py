"""Entry points for model runs. Runs that save a model write it to ``target``, or to a new warehouse if it is None."""

import logging
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from coverbook import tables
from coverbook.book import Book
from coverbook.defaults import AS_OF, SEED
from coverbook.models import (
    forecast,
    frequency,
    lapse,
    model_points,
    relativities,
    severity,
    suspicion,
)
from coverbook.models.linear import LinearModel
from coverbook.storage.scratch import pin
from coverbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

FORECAST_START = date(2025, 1, 1)


def lapse_risk_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a lapse model on policy attributes and score every policy."""
    examples_df = lapse.examples(Book.open(spark, data_dir).current_policies)
    return _train_and_score(
        lapse, examples_df, Warehouse.at(spark, target), tables.LAPSE_MODEL
    )


def claim_frequency_model(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Model the expected claim count per policy for actual-versus-expected analysis."""
    book = Book.open(spark, data_dir)
    examples_df = frequency.examples(book.current_policies, book.current_claims, as_of)
    return _train_and_score(
        frequency, examples_df, Warehouse.at(spark, target), tables.FREQUENCY_MODEL
    )


def claim_severity_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a severity model on claim cause and policy attributes, and score every claim with a matching policy."""
    book = Book.open(spark, data_dir)
    examples_df = severity.examples(book.current_claims, book.current_policies)
    return _train_and_score(
        severity, examples_df, Warehouse.at(spark, target), tables.SEVERITY_MODEL
    )


def policy_model_points(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    k: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Build and save at most ``k`` model points, and return each policy's cluster and distance to its centroid."""
    clustered_df = model_points.cluster_policies(
        Book.open(spark, data_dir).current_policies, k, seed
    )
    summary_df = Warehouse.at(spark, target).replace(
        tables.MODEL_POINTS, model_points.summarize_clusters(clustered_df)
    )
    return model_points.compute_centroid_distances(clustered_df, summary_df)


def premium_forecast(
    spark: SparkSession, data_dir: str, first_month: date = FORECAST_START
) -> DataFrame:
    """Return a six-month premium forecast for each product, alongside the actuals."""
    book = Book.open(spark, data_dir)
    forecast_df = pin(
        forecast.forecast_premiums(
            book.clean_payments, book.current_policies, first_month
        )
    )
    log.info(
        "forecast error as a share of actual premiums: %s",
        forecast.compute_forecast_error(forecast_df),
    )
    return forecast_df


def loss_ratio_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of state and product on the loss ratio."""
    return relativities.fit_loss_ratio_relativities(
        Book.open(spark, data_dir).deduplicated_mart
    )


def suspicious_claim_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clean claims by an anomaly score based on amount, timing and payment history."""
    book = Book.open(spark, data_dir)
    return suspicion.rank_suspicious_claims(
        book.current_claims, book.current_policies, book.clean_payments
    )


def _train_and_score(
    model_module: ModuleType, df: DataFrame, warehouse: Warehouse, table: tables.Table
) -> DataFrame:
    """Train and save a model, score the examples with the reloaded model, and log its holdout metrics."""
    df = pin(df)
    model_module.train(df).save(warehouse, table)
    scores_df = model_module.score(df, LinearModel.load(warehouse, table))
    log.info("%s on held-out rows: %s", table.name, model_module.quality(scores_df))
    return scores_df
