"""Anomaly ranking of clean claims using empirical tail probabilities (Li et al., TKDE 2022).

Each signal is a numeric feature where higher values are more suspicious. A claim's surprisal on a signal is the
negative log of the fraction of claims with a value at least as high: 0 for the lowest, 6.9 for one in a thousand. The
score is the sum of the surprisals, so it needs no labels or weights, and each component is interpretable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asinh,
    broadcast,
    coalesce,
    col,
    datediff,
    desc,
    desc_nulls_last,
    floor,
    greatest,
    lit,
    log,
    struct,
    when,
)

from coverbook.actuarial.payment_history import with_payments_to_loss
from coverbook.functions.money import INSTALLMENT_DAYS, installment
from coverbook.operators.joins import lookup_join
from coverbook.operators.running import running_sum, with_range_blocks
from coverbook.staging.rules import clean_rows
from coverbook.storage.scratch import pin

SIGNAL_GROUPS = {
    "amount": ("large_amount", "large_share_of_cover"),
    "timing": ("soon_after_issue", "reported_late", "reported_before_loss"),
    "payment": ("long_since_payment", "installments_unpaid"),
}
_SIGNALS = [signal for signals in SIGNAL_GROUPS.values() for signal in signals]

_BINS_PER_LOG_UNIT = 20
"""Signals are compared in log-scale bins 5% wide, which limits each signal to about 2,000 bins."""


def rank_suspicious_claims(
    claims_df: DataFrame, policies_df: DataFrame, clean_payments_df: DataFrame
) -> DataFrame:
    """Return every clean claim with its rank (``place``), total score, three component scores and ``main_reason``."""
    policy_terms_df = policies_df.select(
        "policy_id", "issue_date", "face_amount", "annual_premium"
    )
    joined_df = pin(
        lookup_join(
            clean_rows(claims_df).drop("cause"), policy_terms_df, ["policy_id"], "inner"
        )
    )
    claim_cols = ["claim_id", "policy_id", "loss_date", "paid_amount"]
    bins = [_bin_index(value).alias(name) for name, value in _signal_columns().items()]
    surprisal_df = _bins_to_surprisal(
        pin(
            with_payments_to_loss(joined_df, clean_payments_df).select(
                *claim_cols, *bins
            )
        )
    )

    top_signal = greatest(
        *[
            struct(col(name).alias("surprise"), lit(name).alias("name"))
            for name in _SIGNALS
        ]
    )
    scores_df = surprisal_df.select(
        *claim_cols,
        sum(map(col, _SIGNALS)).alias("suspicion_score"),
        *[
            sum(map(col, signals)).alias(f"{group}_score")
            for group, signals in SIGNAL_GROUPS.items()
        ],
        when(top_signal["surprise"] > 0, top_signal["name"]).alias("main_reason"),
    )
    order_by = [desc("suspicion_score"), asc("claim_id")]
    partitioned_df = with_range_blocks(scores_df, [], order_by).withColumn(
        "one", lit(1)
    )
    return running_sum(
        partitioned_df, [], order_by, "one", running="place", overall="n"
    ).select("place", *scores_df.columns)


def _signal_columns() -> dict[str, Column]:
    policy_age = datediff("loss_date", "issue_date")
    reporting_delay = datediff("reported_date", "loss_date")
    paid_installments = col("premiums_to_loss").cast("double") / _positive_or_null(
        installment("annual_premium")
    )
    overdue_days = coalesce("days_since_payment", policy_age) - INSTALLMENT_DAYS
    return {
        "large_amount": col("paid_amount").cast("double"),
        "large_share_of_cover": 1000
        * col("paid_amount").cast("double")
        / _positive_or_null(col("face_amount")),
        "soon_after_issue": -policy_age,
        "reported_late": reporting_delay,
        "reported_before_loss": _positive_or_null(-reporting_delay),
        "long_since_payment": _positive_or_null(overdue_days),
        "installments_unpaid": _positive_or_null(
            F.round(floor(policy_age / INSTALLMENT_DAYS) - paid_installments)
        ),
    }


def _bins_to_surprisal(binned_df: DataFrame) -> DataFrame:
    """Replace each signal's bin index with its surprisal. Null signals get a surprisal of zero.

    Only the per-bin lookup tables are broadcast, and their size is bounded regardless of the number of claims.
    """
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(desc_nulls_last("band")))
    surprisal_df = pin(
        binned_df.unpivot([], _SIGNALS, "signal", "band")
        .groupBy("signal", "band")
        .count()
        .withColumn("surprise", log(F.sum("count").over(signal_window) / tail_count))
    )
    for name in _SIGNALS:
        lookup_df = surprisal_df.filter(col("signal") == name).select(
            col("band").alias(name), "surprise"
        )
        joined_df = binned_df.join(broadcast(lookup_df), name, "left")
        binned_df = joined_df.withColumn(name, coalesce("surprise", lit(0.0))).drop(
            "surprise"
        )
    return binned_df


def _bin_index(value: Column) -> Column:
    return floor(asinh(value) * _BINS_PER_LOG_UNIT)


def _positive_or_null(value: Column) -> Column:
    return when(value > 0, value)
