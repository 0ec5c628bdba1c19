"""Salted joins for the largest tables, where a single key may account for a third of the rows.

Adaptive query execution (AQE) only splits a partition once it is several times the median size, which still leaves a
straggler task. Here, hot keys are identified up front and salted to spread their rows evenly. The choice of hot keys
does not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, pmod, sequence, when

from coverbook.operators.joins import lookup_join, drop_null_rows
from coverbook.session import shuffle_partitions

HOT_KEY_THRESHOLD = 50_000
"""Approximate row count at which a key is worth salting."""

MAX_HOT_KEYS = 100
"""Maximum number of keys to salt. Any other key has less than 1% of the rows and is left to AQE."""

_SAMPLE_FRACTION = 0.001
_SALTS_PER_PARTITION = 8


def estimate_hot_keys(df: DataFrame, key: str) -> list:
    """Estimate the most frequent values of ``key`` from a sample, reading only that column."""
    counts_df = (
        drop_null_rows(df.select(key), key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
    )
    return hot_keys_from_counts(counts_df, key, col("count") / _SAMPLE_FRACTION)


def hot_keys_from_counts(counts_df: DataFrame, key: str, n_rows: Column) -> list:
    """Return the most frequent values of ``key``, given precomputed per-key row counts in ``n_rows``."""
    hot_keys_df = (
        counts_df.filter(n_rows >= HOT_KEY_THRESHOLD)
        .orderBy(n_rows.desc())
        .limit(MAX_HOT_KEYS)
    )
    return [row[key] for row in hot_keys_df.collect()]


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, hot: Sequence | None = None
) -> DataFrame:
    """Run a ``lookup_join``, salting ``hot`` and null keys to spread their rows across all tasks.

    Each of those rows gets a salt derived from its hash, and the lookup rows for a hot key are replicated for every
    salt value. If ``hot`` is None, the hot keys are estimated from ``df``.
    """
    is_hot = col(key).isin(
        list(estimate_hot_keys(df, key) if hot is None else hot)
    ) | isnull(key)
    n_salts = lit(shuffle_partitions(df.sparkSession) * _SALTS_PER_PARTITION)
    salted_df = df.withColumn(
        "_piece", when(is_hot, pmod(F.hash(*df.columns), n_salts)).otherwise(0)
    )
    salt_values = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    replicated_df = drop_null_rows(lookup_df, key).withColumn(
        "_piece", explode(salt_values)
    )
    return lookup_join(salted_df, replicated_df, [key, "_piece"], how).drop("_piece")
