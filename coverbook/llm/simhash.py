"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

The 64 bits are split into blocks. Fingerprints within Hamming distance ``k`` differ in at most ``k`` blocks, so they
share a bucket keyed by some combination of the other blocks. Fingerprints are deduplicated first. Oversized buckets
skip the pairwise self-join: their members are matched by enumerating nearby values instead, which misses no pairs.
"""

from collections.abc import Iterable
from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from coverbook.llm.batches import map_texts
from coverbook.llm.frames import text_digest
from coverbook.operators.components import connected_components
from coverbook.operators.joins import lookup_join
from coverbook.operators.salting import salted_lookup_join
from coverbook.storage.scratch import pin

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

MAX_BUCKET_SIZE = 128
"""Buckets with more distinct fingerprints than this are oversized. The value doesn't affect which pairs are found."""

_HASH_SEED = 42
_BIT_MASKS = (*(1 << bit for bit in range(63)), -(1 << 63))
_MAX_SUPPORTED_DISTANCE = 6
_BUCKET_KEYS = ["mask", "key"]

# At distance 2, a three-block key has 38 bits, so unrelated texts rarely collide, even among 10^11 documents.
_BLOCKS_IN_KEY = 3


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the full text's 64-bit SimHash as a long, by strict majority vote per bit over its shingles' XXH64.

    Words are split on ASCII whitespace, A to Z are lowercased, and every occurrence of a shingle counts. A text shorter
    than a shingle is treated as one shingle. Null text or text without words hashes to zero.
    """
    return map_texts(
        text, partial(_compute_simhashes, shingle_words=shingle_words), "long"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, including the zero fingerprint of
    empty texts. Duplicate rows are preserved. Rows with a null id are grouped too, and a component with only null ids
    has a null ``component_id``. Only ``doc_id`` and ``text`` are read.
    """
    fingerprints = pin(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    min_ids = _compute_component_minimum(fingerprints, col("doc_id"), max_distance)
    return salted_lookup_join(
        fingerprints,
        min_ids.selectExpr("fingerprint", "first AS component_id"),
        "fingerprint",
        "left",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the smallest ``doc_id``, nulls last.

    Ties are broken by a hash of the text, then by a hash of the other columns.
    """
    keys = {
        "no_id": isnull("doc_id"),
        "id": coalesce("doc_id", lit(0)),
        "digest": text_digest(),
    }
    key_cols = [key.alias(name) for name, key in keys.items()]
    fingerprints = pin(
        docs.select(*key_cols, simhash("text", shingle_words).alias("fingerprint"))
    )
    canonical_keys = (
        _compute_component_minimum(fingerprints, struct(*keys), max_distance)
        .filter("holds_first")
        .select("first.*")
    )
    rows = docs.select(*key_cols, struct("*").alias("row"))
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    # Partial aggregation removes duplicate rows before the shuffle, and the join reuses the resulting partitioning.
    deduplicated = rows.groupBy(*keys).agg(min_by("row", tiebreaker).alias("row"))
    return deduplicated.join(canonical_keys, list(keys)).select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits. Pairs may repeat."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"64 bits give selective blocks only for distances from 0 to {_MAX_SUPPORTED_DISTANCE}"
        )
    n_blocks = max_distance + _BLOCKS_IN_KEY
    masks = map(
        sum,
        combinations(
            [sum(_BIT_MASKS[start::n_blocks]) for start in range(n_blocks)],
            _BLOCKS_IN_KEY,
        ),
    )
    bucketed = fingerprints.select(
        "fingerprint", _explode_literals(masks).alias("mask")
    )
    bucketed = bucketed.withColumn("key", expr("fingerprint & mask"))
    oversized = pin(
        bucketed.groupBy(*_BUCKET_KEYS)
        .count()
        .filter(col("count") > max_bucket)
        .select(*_BUCKET_KEYS)
    )
    if oversized.isEmpty():
        return _verify_candidate_pairs(bucketed, max_distance)
    oversized_members = (
        lookup_join(bucketed, oversized, _BUCKET_KEYS, "semi")
        .select("fingerprint")
        .distinct()
    )
    small_bucket_pairs = _verify_candidate_pairs(
        lookup_join(bucketed, oversized, _BUCKET_KEYS, "anti"), max_distance
    )
    return small_bucket_pairs.union(
        _find_pairs_by_bit_flips(oversized_members, max_distance)
    )


def _compute_simhashes(texts: list[str], shingle_words: int) -> np.ndarray:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for bits, text in zip(fingerprint_bits, texts):
        words = text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[start:] for start in range(min(shingle_words, len(words)))]),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[:] = bit_counts > len(hashes) // 2
    return np.packbits(fingerprint_bits).view(np.int64)


def _compute_component_minimum(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with the minimum ``value`` in its connected component as ``first``.

    ``holds_first`` is true if the fingerprint's own minimum equals the component's.
    """
    distinct = pin(fingerprints.groupBy("fingerprint").agg(F.min(value).alias("own")))
    components = connected_components(
        find_near_duplicate_pairs(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = pin(distinct.join(components, "fingerprint"))
    min_by_component = members.groupBy("component").agg(F.min("own").alias("first"))
    min_lookup = salted_lookup_join(
        members, min_by_component, "component", "inner"
    ).select("fingerprint", "first")
    min_value = coalesce("first", "own")
    return distinct.join(min_lookup, "fingerprint", "left").select(
        "fingerprint",
        min_value.alias("first"),
        min_value.eqNullSafe(col("own")).alias("holds_first"),
    )


def _verify_candidate_pairs(bucketed: DataFrame, max_distance: int) -> DataFrame:
    left, right = (bucketed.withColumnRenamed("fingerprint", side) for side in "ab")
    return (
        left.join(right, _BUCKET_KEYS)
        .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
    )


def _find_pairs_by_bit_flips(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs within ``max_distance`` bits with a meet-in-the-middle join.

    Two fingerprints match if and only if flipping up to half that many bits in each can produce the same value.
    """

    def expand_neighbours(side: str, radius: int) -> DataFrame:
        flip_masks = (
            sum(bit_masks)
            for n_bits in range(radius + 1)
            for bit_masks in combinations(_BIT_MASKS, n_bits)
        )
        exploded = fingerprints.select(
            col("fingerprint").alias(side), _explode_literals(flip_masks).alias("flips")
        )
        return exploded.selectExpr(side, f"{side} ^ flips AS halfway")

    left = expand_neighbours("a", max_distance // 2)
    right = expand_neighbours("b", (max_distance + 1) // 2)
    return left.join(right, "halfway").filter("a < b").select("a", "b")


def _explode_literals(values: Iterable[int]) -> Column:
    return explode(expr(f"array({', '.join(f'{value}L' for value in values)})"))
