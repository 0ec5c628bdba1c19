"""Resample a corpus to target domain weights when documents can belong to several domains.

A document with ``t`` tokens and posterior ``p``, sampled at rate ``r``, contributes an expected ``r * t * p[k]`` tokens
to domain ``k``. The per-document rates minimize the squared error between the domain totals and their targets, subject
to ``0 <= r <= max_rate``. They are found by accelerated projected gradient descent (Beck and Teboulle, 2009).
Each step is one pass over a narrow table, and only the domain totals are collected to the driver.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
)

from coverbook.functions.draws import KeyedRandom
from coverbook.llm.domains import DomainModel, predict_domain_memberships
from coverbook.llm.frames import join_to_documents, text_digest
from coverbook.storage.scratch import pin

_log = logging.getLogger(__name__)

_CHECKPOINT_INTERVAL = 8

# Keep the default token budget slightly below the maximum the scarcest domain allows, so the targets are feasible.
_HEADROOM = 0.97


@dataclass(frozen=True)
class Mixture:
    """Rows from ``predict_domain_memberships`` with a sampling ``rate``, plus target and expected tokens per domain."""

    rates: DataFrame
    target: dict[str, float]
    expected: dict[str, float]


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit sampling rates so that each domain's expected token count is its weighted share of ``total_tokens``.

    A domain without a weight keeps its share of the corpus, and the others divide the rest; weights of unknown domains
    are ignored. By default the mix is nearly as large as ``max_rate`` allows, but no larger than the corpus. Each
    target is met to within ``tolerance * total_tokens``. If that can't be done, the closest rates are returned with a
    warning. If the model has no domains, all rates are equal.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("max_rate must be positive, and no weight negative")
    memberships_df = pin(predict_domain_memberships(docs, model))
    available = _compute_expected_tokens(
        memberships_df.withColumn("rate", lit(1.0)), len(model.domains)
    )
    shares = _compute_target_shares(model.domains, available, weights)
    if total_tokens is None:
        total_tokens = min(
            [
                available.sum(),
                *(_HEADROOM * max_rate * available[shares > 0] / shares[shares > 0]),
            ]
        )
    target = shares * total_tokens
    abs_tol = tolerance * total_tokens

    initial_rate = min(
        total_tokens / available.sum() if available.any() else 1.0, max_rate
    )
    rates_df, expected = _optimize_rates(
        memberships_df, available, target, initial_rate, max_rate, abs_tol, max_steps
    )
    mixture = Mixture(
        rates_df,
        *(dict(zip(model.domains, tokens.tolist())) for tokens in (target, expected))
    )
    if np.any(np.abs(expected - target) > abs_tol):
        _log.warning(
            "the mix is expected to hold %s tokens instead of %s",
            mixture.expected,
            mixture.target,
        )
    return mixture


def build_mixing_plan(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, the ``membership`` by domain, the sampling ``rate`` and the ``n_copies`` that ``mix`` emits."""
    domains = lit(list(mixture.target)).cast("array<string>")
    membership = map_from_arrays(domains, "posterior").alias("membership")
    plan_df = mixture.rates.select(
        "doc_id", "digest", "n_tokens", membership, "rate", _copies(seed)
    )
    return join_to_documents(docs, plan_df, doc_id=col("doc_id"), digest=text_digest())


def mix(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample the rows the mixture was fitted on, stochastically rounding each rate to a number of exact copies.

    The random draw is a hash of id and text, so it is the same across reruns and for duplicate rows. Null and empty
    texts add no tokens, and are sampled at the rate of a text with uniform domain membership.
    """
    copy_counts_df = mixture.rates.select("doc_id", "digest", _copies(seed)).filter(
        "n_copies > 0"
    )
    rows_df = docs.select("doc_id", "text", struct("*").alias("row"))
    sampled_df = join_to_documents(
        rows_df, copy_counts_df, "inner", doc_id=col("doc_id"), digest=text_digest()
    )
    return sampled_df.select("row", explode(sequence(lit(1), "n_copies"))).select(
        "row.*"
    )


def _copies(seed: int) -> Column:
    return (
        floor(col("rate") + KeyedRandom(seed, "doc_id", "digest").uniform("mix"))
        .cast("int")
        .alias("n_copies")
    )


def _compute_target_shares(
    domains: tuple[str, ...], available: np.ndarray, weights: Mapping[str, float]
) -> np.ndarray:
    is_weighted = np.array([domain in weights for domain in domains], bool) & (
        available > 0
    )
    domain_weights = np.array([weights.get(domain, 0.0) for domain in domains], float)[
        is_weighted
    ]
    tokens = available.copy()
    tokens[is_weighted] = (
        available[is_weighted].sum() * domain_weights / (domain_weights.sum() or 1)
    )
    return tokens / (tokens.sum() or 1)


def _compute_expected_tokens(rates_df: DataFrame, n_domains: int) -> np.ndarray:
    tokens = col("rate") * col("rows") * col("n_tokens")
    totals = [
        coalesce(F.sum(tokens * col("posterior")[domain]), lit(0.0))
        for domain in range(n_domains)
    ]
    return np.array(rates_df.agg(count("*"), *totals).first()[1:], float)


def _optimize_rates(
    df: DataFrame,
    available: np.ndarray,
    target: np.ndarray,
    initial_rate: float,
    max_rate: float,
    abs_tol: float,
    max_steps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Update the rates from ``initial_rate`` until the targets are met, progress stalls or ``max_steps`` is reached.

    Residuals are normalized by each domain's available tokens, and each document's gradient by its own token count.
    This scaling bounds the curvature by one, so a unit step never overshoots.
    """
    df = df.withColumns(
        {"rate": lit(float(initial_rate)), "previous": lit(float(initial_rate))}
    )
    expected = prev_expected = available * initial_rate
    stalled_steps = 0
    for step in range(max_steps):
        if np.all(np.abs(expected - target) <= abs_tol) or stalled_steps == 2:
            break
        momentum = step / (step + 3)
        residuals = (
            expected + momentum * (expected - prev_expected) - target
        ) / np.maximum(available, 1)
        gradient = sum(
            col("posterior")[domain] * residual
            for domain, residual in enumerate(residuals.tolist())
        )
        updated_rate = (
            col("rate") + momentum * (col("rate") - col("previous")) - gradient
        )
        projected_rate = least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))
        df = df.withColumns({"rate": projected_rate, "previous": col("rate")})
        if (step + 1) % _CHECKPOINT_INTERVAL == 0:
            df = pin(df)
        prev_expected = expected
        expected = _compute_expected_tokens(df, len(target))
        stalled_steps = (
            stalled_steps + 1
            if np.all(np.abs(expected - prev_expected) <= abs_tol / 100)
            else 0
        )
    return df.drop("previous"), expected
