"""Joins and unions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

SIEVE_WORDS = 2**19
"""Maximum size, in 64-bit words, of the Bloom filter that ``prefilter_by_key`` broadcasts.

It holds millions of keys before the false positive rate becomes significant.
"""


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    provided: Column | None = None,
) -> DataFrame:
    """Join ``df``, which may have skewed join keys, to a ``lookup_df`` with few rows per key.

    Rows match if their ``keys`` are equal and the optional extra join condition ``provided`` holds.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise splits skewed
    partitions across tasks. However, it skips the split when either side shares its shuffle with an aggregate or window
    on the same key, which is how most lookup tables are built. A null-safe comparison shuffles on different key
    expressions, so the split is always allowed.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    if not nulls_match:
        lookup_df = drop_null_rows(lookup_df, *keys)
        df = drop_null_rows(df, *keys) if how in ("inner", "semi") else df
    join_condition = reduce(
        operator.and_,
        [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()],
    )
    if provided is not None:
        join_condition &= provided
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter a large ``df`` to the rows whose keys occur in ``keys_df``, using a null-safe semi join.

    An outer join from a small table to a large one shuffles the entire large table. Filtering it first costs only a
    scan, as long as the keys of ``keys_df`` are small enough for Spark to broadcast.
    """
    return lookup_join(
        df, keys_df.select(*keys).distinct(), keys, "semi", nulls_match=True
    )


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large ``df`` to the rows whose key (including null) occurs in ``keys_df``, allowing false positives.

    The key must have the same type on both sides. The keys are broadcast as a Bloom filter of bounded size, so ``df``
    is never shuffled regardless of key count, and a subsequent exact join has less data to shuffle.
    """
    key_hash = xxhash64(key)
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (52, 58)
    ]
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    word_index = pmod(key_hash, lit(SIEVE_WORDS))
    mask = first_bit.bitwiseOR(second_bit)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return df.join(
        broadcast(bloom_df),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down to the Parquet scan."""
    return df.filter(reduce(operator.and_, [isnotnull(name) for name in columns]))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
