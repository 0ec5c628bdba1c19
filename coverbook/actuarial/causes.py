"""Claim severity and reporting delay by cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from coverbook.functions.money import total
from coverbook.operators.copies import (
    COPIES_COL,
    weighted_amount,
    copies,
    weighted_count,
)
from coverbook.operators.percentiles import exact_percentiles
from coverbook.storage.scratch import pin
from coverbook.tables import MONEY

CAUSES = ("Natural", "Accident", "Illness", "Other")


def cause_group(cause_col: str = "cause") -> Column:
    """Normalize the cause to one of ``CAUSES`` or 'Unclassified', ignoring surrounding spaces and ASCII case."""
    matches = [
        when(col(cause_col).rlike(rf"(?i)^ *{name} *\z"), name) for name in CAUSES
    ]
    return coalesce(*matches, lit("Unclassified"))


def compute_cause_statistics(clean_claims: DataFrame) -> DataFrame:
    """Compute the claim count, total paid, and exact median and p95 of amount and reporting delay per cause group."""
    claims = pin(
        clean_claims.select(
            cause_group().alias("cause_group"),
            copies(clean_claims).alias(COPIES_COL),
            col("paid_amount").alias("paid"),
            datediff("reported_date", "loss_date").cast(MONEY).alias("delay_days"),
        )
    )
    measure_types = {"paid": MONEY, "delay_days": "int"}
    percentile_levels = {"median": 50, "p95": 95}
    unpivoted = claims.unpivot(
        ["cause_group", COPIES_COL], list(measure_types), "measure", "value"
    )
    pivot_exprs = [
        F.max(when(col("measure") == measure, col(stat)))
        .cast(dtype)
        .alias(f"{stat}_{measure}")
        for measure, dtype in measure_types.items()
        for stat in percentile_levels
    ]
    percentiles = exact_percentiles(
        unpivoted, ["cause_group", "measure"], "value", percentile_levels
    )
    return (
        claims.groupBy("cause_group")
        .agg(
            weighted_count(claims).alias("n_claims"),
            total(weighted_amount(claims, "paid")).alias("total_claims"),
        )
        .join(percentiles.groupBy("cause_group").agg(*pivot_exprs), "cause_group")
    )
