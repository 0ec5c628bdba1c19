"""Weighted MinHash document fingerprints using improved consistent weighted sampling (Ioffe, ICDM 2010).

A text is treated as a set of words, each weighted by its count times its length. This downweights frequent short
words without requiring corpus statistics, so fingerprints are comparable across runs.

Each sample selects one word and a quantized level of its weight. The probability that two texts select the same pair
equals their generalized Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    lit,
    regexp_extract_all,
    zip_with,
)

from coverbook.llm.arrays import (
    offsets_to_segment_ids,
    reduce_segments,
    find_run_offsets,
    splitmix64_hash,
)
from coverbook.llm.batches import CHUNK_TEXTS, map_texts
from coverbook.llm.words import Words

SAMPLES = 96
"""The standard error of a similarity estimate is at most ``0.5 / sqrt(samples)``."""

_DIGITS_PER_SAMPLE = 4
_TERM_BITS = 64 - CHUNK_TEXTS.bit_length()


def fingerprint(text: Column | str, samples: int = SAMPLES, seed: int = 0) -> Column:
    """Compute the fingerprint of the full text, encoded as four hex digits per sample.

    Identical texts have identical fingerprints. Texts with no words, including null and empty ones, get all zeros.
    """
    return map_texts(
        text,
        partial(_compute_fingerprints, samples=samples, seed=seed),
        "string",
        chunk_chars=2**20,
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    samples = [
        regexp_extract_all(column, lit("." * _DIGITS_PER_SAMPLE), 0)
        for column in (left, right)
    ]
    return array_size(
        array_remove(zip_with(*samples, lambda a, b: a == b), False)
    ) / array_size(samples[0])


def _compute_fingerprints(texts: list[str], samples: int, seed: int) -> list[str]:
    terms, weights, offsets = _compute_term_weights(texts)
    # A (term, weight) pair hashes the same in every text, so deduplicate the pairs and compute each once.
    pair_keys = splitmix64_hash(terms) + weights.view(np.uint64)
    order = pair_keys.argsort()
    run_offsets = find_run_offsets(pair_keys[order])
    pair_ids = np.empty_like(order)
    unique_idx, pair_ids[order] = order[run_offsets[:-1]], offsets_to_segment_ids(
        run_offsets
    )
    terms = terms[unique_idx]
    log_weights = np.log(weights[unique_idx]).astype(np.float32)

    signatures = np.empty((len(texts), samples), ">u2")
    salts = splitmix64_hash(
        np.arange(1, samples + 1, dtype=np.uint64) + np.uint64(seed << 32)
    )
    for sample_idx, salt in enumerate(salts):
        hashes = _compute_weighted_hashes(splitmix64_hash(terms ^ salt), log_weights)
        signatures[:, sample_idx] = (
            reduce_segments(np.minimum, hashes[pair_ids], offsets) & 0xFFFF
        )
    return [signature.tobytes().hex() for signature in signatures]


def _compute_term_weights(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct terms, their weights, and the per-text offsets."""
    words = Words(texts)
    terms = words.hashes() >> (64 - _TERM_BITS)
    keys = offsets_to_segment_ids(words.bounds).view(np.uint64) << _TERM_BITS | terms
    order = keys.argsort()
    run_offsets = find_run_offsets(keys[order])
    unique_idx = order[run_offsets[:-1]]
    return (
        terms[unique_idx],
        np.diff(run_offsets) * words.lengths[unique_idx],
        np.searchsorted(run_offsets, words.bounds),
    )


def _compute_weighted_hashes(
    random_bits: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Compute each term's weighted hash for one sample. The term with the minimum hash is selected.

    The high 32 bits are the sort key, and the low 32 bits identify the term and its weight level.

    Notation follows the paper: ``r`` and ``c`` are Gamma(2, 1), ``beta`` is uniform, and ``t`` is the weight level.
    Each gamma variate is the sum of two exponentials. The first divided by the sum is uniform and independent of it.
    """
    uint16_parts = random_bits.view(np.uint16).reshape(-1, 4).T
    exponentials = -np.log(
        (uint16_parts.astype(np.float32, order="C") + 0.5) * 2.0**-16
    )
    r, c = exponentials[::2] + exponentials[1::2]
    r_beta = exponentials[0]
    t = np.floor((log_weights + r_beta) / r)
    a = c * np.exp(r_beta - r * (t + 1))
    sample_values = (uint16_parts[0] ^ uint16_parts[1]) + t.astype(np.int32)
    return np.column_stack([sample_values, a.view(np.int32)]).view(np.int64)[:, 0]
