"""Soft domain classification with multinomial naive Bayes over hashed words, using only built-in Spark functions."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    log,
    pmod,
    split,
    transform,
    when,
)

from coverbook.llm.examples import sample_balanced
from coverbook.llm.frames import coalesce_empty, text_digest
from coverbook.storage.scratch import pin

BUCKETS = 2**16
"""Number of hash buckets. Caps the model's row count regardless of training data, so it can always be broadcast."""

EVIDENCE_WORDS = 8
"""Words aren't independent, so a text's mean per-word log-likelihood is scaled by at most this many words."""

_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainModel:
    """``evidence`` has one row per word ``bucket``, with its log-probability under domain ``i`` in ``log_p_i``."""

    domains: tuple[str, ...]
    evidence: DataFrame


def fit_domains(
    labelled: DataFrame, domain: Column | str, max_examples: int = 8_000, seed: int = 0
) -> DomainModel:
    """Fit the model on at most ``max_examples`` distinct, untruncated texts, balanced across domains.

    Rows with a null domain or no words are ignored. The prior over domains is uniform.
    """
    non_blank = (
        labelled.filter(col("text").rlike(r"\S"))
        .select("text", domain)
        .toDF("text", "label")
    )
    sample = sample_balanced(
        non_blank.withColumn("label", col("label").cast("string")), max_examples, seed
    )
    counts = pin(
        sample.select("label", explode(_hash_words_to_buckets()).alias("bucket"))
        .groupBy("label", "bucket")
        .count()
    )
    totals = sorted(counts.groupBy("label").sum("count").collect())

    def log_probability(label: str, n_words: int) -> Column:
        bucket_count = F.sum(when(col("label") == label, col("count")).otherwise(0))
        return log(bucket_count / n_words + _SMOOTHING / BUCKETS)

    log_prob_cols = [
        log_probability(*total).alias(f"log_p_{index}")
        for index, total in enumerate(totals)
    ]
    return DomainModel(
        tuple(label for label, _ in totals),
        counts.groupBy("bucket").agg(count("*"), *log_prob_cols),
    )


def predict_domain_memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return the row count (``rows``), ``n_tokens`` and domain ``posterior`` per ``doc_id`` and text ``digest``.

    Texts are tokenized on whitespace without truncation. Null text is treated as empty, and a text with no known words
    gets a uniform posterior. Words are aggregated map-side, so only one row per document is shuffled.
    """
    texts = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        _hash_words_to_buckets().alias("buckets"),
    )
    tokens = texts.select(
        "doc_id",
        "digest",
        array_size("buckets").alias("n_tokens"),
        explode_outer("buckets").alias("bucket"),
    )
    domain_cols = [f"log_p_{index}" for index in range(len(model.domains))]
    log_likelihoods = (
        tokens.join(broadcast(model.evidence), "bucket", "left")
        .groupBy("doc_id", "digest", "n_tokens")
        .agg(
            count("*").alias("words"),
            *[F.sum(coalesce(name, lit(0.0))).alias(name) for name in domain_cols],
        )
    )
    max_log_prob = array_max(array(*domain_cols))
    scale = least("n_tokens", lit(EVIDENCE_WORDS)) / col("words")
    odds = log_likelihoods.withColumns(
        {name: exp((col(name) - max_log_prob) * scale) for name in domain_cols}
    )
    normalizer = reduce(operator.add, map(col, domain_cols), lit(0.0))
    return odds.select(
        "doc_id",
        "digest",
        expr("words div greatest(n_tokens, 1)").alias("rows"),
        col("n_tokens").cast("long"),
        array(*[col(name) / normalizer for name in domain_cols])
        .cast("array<double>")
        .alias("posterior"),
    )


def _hash_words_to_buckets() -> Column:
    return transform(
        array_remove(split(coalesce_empty(), r"\s"), ""),
        lambda word: pmod(F.hash(word), BUCKETS),
    )
