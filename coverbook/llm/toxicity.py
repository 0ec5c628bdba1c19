"""Toxicity scoring with a sparse logistic regression over hashed word n-grams and skip-grams.

Features are counted once per text and can only raise its score, so benign content cannot dilute a few abusive words.
Features that also occur in non-toxic text are down-weighted by text length, since longer texts are more likely to
contain them by chance. Features use the full 64-bit hash: L1 regularization leaves few nonzero weights, so collisions
with a weighted feature are negligible.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from coverbook.llm.arrays import (
    offsets_to_segment_ids,
    splitmix64_hash,
    sigmoid,
    unique_counts,
)
from coverbook.llm.batches import map_texts
from coverbook.llm.examples import sample_balanced, collect_texts
from coverbook.llm.frames import coalesce_empty
from coverbook.llm.ftrl import Ftrl
from coverbook.llm.words import Words

THRESHOLD = 0.7

STEM_LETTERS = (3, 4, 5, 6)
"""Prefix lengths for stem features, which let the model generalize from a word to its inflections."""

PAIR_DISTANCES = (1, 2, 3)
"""Word distances for pair features: bigrams, and skip-grams that skip one or two words."""

_PRIOR_OCCURRENCES = 4
_NEGLIGIBLE_RATIO = 0.5

# Minimum log-likelihood ratio for selecting a feature. About one feature in a thousand reaches it by chance.
_MIN_EVIDENCE = 5.0


@dataclass(frozen=True)
class Signs:
    """Features associated with toxic texts, keyed by their sorted ``hashes``.

    ``by_chance`` is each feature's baseline count per character of text length, and ``in_excess`` is its additional
    count in toxic texts. Both are scaled to the size of the training set.
    """

    hashes: np.ndarray
    by_chance: np.ndarray
    in_excess: np.ndarray

    def only(self, mask: np.ndarray) -> "Signs":
        """Return the features selected by a boolean mask."""
        return Signs(self.hashes[mask], self.by_chance[mask], self.in_excess[mask])

    def values(self, indices: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute log-count ratios (Wang and Manning, 2012) for the given feature indices and text lengths."""
        expected = self.by_chance[indices] * lengths + _PRIOR_OCCURRENCES
        return np.maximum(
            np.log1p(self.in_excess[indices] / expected) - _NEGLIGIBLE_RATIO, 0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier that stores only the features with positive weights."""

    signs: Signs
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored by the intercept alone."""
        return map_texts(text, self._scores, "double", chunk_chars=2**17)

    def _scores(self, texts: list[str]) -> np.ndarray:
        hashes, text_ids = _extract_features(texts)
        # Nearly all features have no weight, so prefilter with a lookup table on the weighted hashes' low 16 bits.
        prefilter = np.zeros(2**16, bool)
        prefilter[self.signs.hashes.astype(np.uint16)] = True
        candidates = np.flatnonzero(prefilter.take(hashes.astype(np.uint16)))
        found, indices = _lookup_hashes(self.signs.hashes, hashes[candidates])
        hits, _ = unique_counts(text_ids[candidates[found]] << 32 | indices)
        hit_text_ids = hits >> 32
        indices = hits & 0xFFFFFFFF
        values = self.signs.values(
            indices, np.array([len(text) for text in texts])[hit_text_ids]
        )
        return sigmoid(
            self.intercept
            + np.bincount(hit_text_ids, self.weights[indices] * values, len(texts))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_chars: int = 24_000_000,
    learner: Ftrl = Ftrl(),
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a sample of labeled documents. ``labels`` maps ``doc_id`` to ``toxic`` (0 or 1).

    The sample has at most ``max_examples`` untruncated texts, up to half per class, and collection stops once it
    reaches ``max_chars``. Sampling runs on the labels, so the corpus is scanned but not shuffled. Null ids and labels
    are ignored, and texts are deduplicated. With no training examples, every score is 0.5.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("label")
    )
    sampled_labels = broadcast(sample_balanced(binary_labels, max_examples, seed))
    examples = docs.select("doc_id", coalesce_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    distinct = (
        examples.groupBy("text", "label")
        .agg(F.min("draw").alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
    )
    return _fit(*collect_texts(distinct, max_chars), learner, seed)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 at or above the threshold, else 0), based only on each row's text."""
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(model.score("text") < threshold)


def _extract_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source text index of every word, stem and word pair."""
    words = Words(texts)
    word_hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.bounds)
    hashes = [word_hashes]
    feature_text_ids = [text_ids]
    for stem_length in STEM_LETTERS:
        long_enough = words.lengths >= stem_length
        hashes.append(~words.hashes(stem_length)[long_enough])
        feature_text_ids.append(text_ids[long_enough])
    for distance in PAIR_DISTANCES:
        same_text = text_ids[distance:] == text_ids[:-distance]
        hashes.append(
            splitmix64_hash(
                word_hashes[:-distance] * (2 * distance + 1) + word_hashes[distance:]
            )[same_text]
        )
        feature_text_ids.append(text_ids[distance:][same_text])
    return np.concatenate(hashes), np.concatenate(feature_text_ids)


def _lookup_hashes(
    vocabulary: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the hashes found in the sorted ``vocabulary``, and the vocabulary index of each match."""
    indices = np.searchsorted(vocabulary, hashes)
    found = indices < len(vocabulary)
    found[found] = vocabulary[indices[found]] == hashes[found]
    return found, indices[found]


def _fit(
    texts: list[str], labels: list[bool], learner: Ftrl, seed: int
) -> ToxicityModel:
    features = _select_toxic_features(texts, labels)
    indices_per_text = (
        _lookup_hashes(features.hashes, _extract_distinct_features(text))[1]
        for text in texts
    )
    examples = [
        (indices, features.values(indices, len(text)))
        for indices, text in zip(indices_per_text, texts)
    ]
    weights = learner.fit(examples, labels, len(features.hashes), seed)
    is_positive = weights[:-1] > 0
    return ToxicityModel(
        features.only(is_positive),
        weights[:-1][is_positive],
        intercept=float(weights[-1]),
    )


def _extract_distinct_features(text: str) -> np.ndarray:
    return unique_counts(_extract_features([text])[0])[0]


def _find_shared_features(texts: list[str]) -> np.ndarray:
    """Return the features that occur in at least two texts. Features unique to one text could only overfit."""
    return np.concatenate(
        [_find_shared_features_in_half(texts, high_bit) for high_bit in (0, 1)]
    )


def _find_shared_features_in_half(texts: list[str], high_bit: int) -> np.ndarray:
    """Return the shared features in one half of the hash range.

    Processing one half at a time reduces peak memory, since the features are many times larger than the texts.
    """
    buffer = bytearray()
    for features in map(_extract_distinct_features, texts):
        buffer += features[features >> 63 == high_bit].data
    hashes = np.frombuffer(buffer, np.uint64)
    hashes.sort()
    is_second_occurrence = hashes[1:] == hashes[:-1]
    is_second_occurrence[1:] &= ~is_second_occurrence[:-1]
    return hashes[1:][is_second_occurrence]


def _select_toxic_features(texts: list[str], labels: list[bool]) -> Signs:
    """Select the shared features that are significantly more frequent in toxic texts."""
    hashes = _find_shared_features(texts)
    counts = np.zeros((2, len(hashes)))
    for text, label in zip(texts, labels):
        counts[
            int(label), _lookup_hashes(hashes, _extract_distinct_features(text))[1]
        ] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    clean, toxic = scaled = counts * totals.sum() / totals
    llr = np.sum(counts * np.log(np.maximum(scaled, 1) / counts.sum(axis=0)), axis=0)
    mean_length = max(sum(map(len, texts)), 1) / max(len(texts), 1)
    return Signs(hashes, clean / mean_length, toxic - clean).only(
        (toxic > clean) & (llr >= _MIN_EVIDENCE)
    )
