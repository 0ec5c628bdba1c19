"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit is predicted by a binary logistic regression over hashed character
n-grams. Codewords are well separated, so a few bit errors don't change the prediction. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2010): each bit's loss is weighted by its classifier's validation accuracy per language.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, product
from math import ceil, log2
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coverbook.llm.arrays import (
    offsets_to_segment_ids,
    reduce_segments,
    sigmoid,
    unique_counts,
)
from coverbook.llm.batches import iter_text_chunks, map_texts
from coverbook.llm.examples import sample_balanced, collect_texts
from coverbook.llm.frames import with_struct_fields
from coverbook.llm.words import casefold_texts

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_EPOCHS = 2
_BATCH_SIZE = 32
_LEARNING_RATE = 0.5
_VALIDATE_EVERY = 10


class _NgramProfiles(NamedTuple):
    """Sparse unit vectors in CSR layout, one per text. Values are square roots of relative n-gram frequencies."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``codewords`` (-1 or 1) and ``reliability`` have one row per language. ``weights`` has one row per n-gram bucket.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's weighted mean logistic loss against each codeword, given the bit classifiers' margins."""
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        return sum(
            np.logaddexp(0, -bit * margins) @ (bit_weights * (self.codewords == bit)).T
            for bit in (-1, 1)
        )

    def identify(
        self, texts: list[str], min_lead: float
    ) -> list[tuple[str, float, bool]]:
        """Return each text's predicted language, its probability, and whether it leads by less than ``min_lead``."""
        unknown = (UNDETERMINED, 0.0, True)
        if not self.languages:
            return [unknown] * len(texts)
        losses = (
            self.decode(_compute_margins(_build_ngram_profiles(texts), self.weights))
            * self.codewords.shape[1]
        )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        sorted_probs = np.sort(
            np.pad(
                likelihoods / likelihoods.sum(axis=1, keepdims=True), ((0, 0), (1, 0))
            )
        )
        return [
            (
                (self.languages[label], best, best - second < min_lead)
                if any(map(str.isalpha, text))
                else unknown
            )
            for text, label, (second, best) in zip(
                texts, losses.argmin(axis=1), sorted_probs[:, -2:].tolist()
            )
        ]


def fit_languages(
    labelled_docs: DataFrame,
    max_examples: int = 4_000,
    max_chars: int = 10_000_000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a language classifier on a sample of the rows that have a ``lang`` and a ``text`` containing a letter.

    The sample is balanced across languages, has at most ``max_examples`` distinct untruncated texts, and stops once it
    reaches ``max_chars``. A tenth of it is held out to estimate each bit classifier's reliability.
    """
    valid_df = labelled_docs.filter(col("text").rlike(r"\p{L}")).select(
        "text", col("lang").alias("label")
    )
    texts, label_names = collect_texts(
        sample_balanced(valid_df, max_examples, seed), max_chars
    )
    languages = tuple(sorted(set(label_names)))
    rng = np.random.default_rng(seed)
    codebook = codewords(len(languages), rng)

    training = []
    validation = []
    label_counts = [0] * len(languages)
    for text, label in zip(texts, map(languages.index, label_names)):
        label_counts[label] += 1
        split = training if label_counts[label] % _VALIDATE_EVERY else validation
        split += [(example, label) for example in (text, *_sample_excerpts(text, rng))]
    model = LanguageModel(
        languages,
        codebook,
        np.ones(codebook.shape),
        _fit_bit_classifiers(training, codebook, rng),
    )
    return replace(model, reliability=_estimate_bit_reliability(model, validation))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.8
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``, using only each row's full text.

    A text is ambiguous if its score exceeds the runner-up's by less than ``min_lead``; ties go to the first language
    in alphabetical order. Null texts, texts without letters, and all texts under a model fitted on no data are
    labelled ``und``, score 0 and are ambiguous.
    """
    result_schema = "struct<lang_pred: string, score: double, ambiguous: boolean>"
    return with_struct_fields(
        docs,
        map_texts("text", partial(model.identify, min_lead=min_lead), result_schema),
    )


def codewords(n_classes: int, rng: np.random.Generator) -> np.ndarray:
    """Return an exhaustive code for up to seven classes, otherwise the best separated of many random codes."""
    if n_classes < 2:
        return np.ones((n_classes, 1), int)
    if n_classes <= 7:
        return np.array(
            [(1, *bits) for bits in product((-1, 1), repeat=n_classes - 1)][:-1]
        ).T
    balanced = np.tile(np.resize([-1, 1], (n_classes, 1)), ceil(10 * log2(n_classes)))
    return min(
        (rng.permuted(balanced, axis=0) for _ in range(200)),
        key=lambda code: np.triu(code @ code.T, 1).max(),
    )


def _build_ngram_profiles(texts: list[str]) -> _NgramProfiles:
    """Build feature vectors from the hashed character n-grams within each word, including its boundaries."""
    code_units, offsets = casefold_texts(texts)
    is_letter = code_units != 0
    text_prefix = offsets_to_segment_ids(offsets).astype(np.uint32) << _BUCKET_BITS
    hashes, keys = np.ones(len(code_units) + 1, np.uint32), []
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] + code_units[size - 1 :]) * np.uint32(0x9E3779B1)
        if size <= 2:
            within_word = is_letter[: len(hashes)] | is_letter[size - 1 :]
        else:
            within_word = np.all(
                [is_letter[shift:][: len(hashes)] for shift in range(1, size - 1)],
                axis=0,
            )
        keys.append(
            (text_prefix[: len(hashes)] | hashes >> (32 - _BUCKET_BITS))[within_word]
        )

    keys, counts = unique_counts(np.concatenate(keys))
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    )
    frequencies = counts / np.repeat(
        reduce_segments(np.add, counts, offsets), np.diff(offsets)
    )
    return _NgramProfiles(
        keys & (2**_BUCKET_BITS - 1), np.sqrt(frequencies, dtype=np.float32), offsets
    )


def _compute_margins(profiles: _NgramProfiles, weights: np.ndarray) -> np.ndarray:
    text_spans = map(slice, profiles.bounds, profiles.bounds[1:])
    return np.array(
        [
            profiles.values[span] @ weights.take(profiles.buckets[span], axis=0)
            for span in text_spans
        ]
    )


def _sample_excerpts(text: str, rng: np.random.Generator) -> list[str]:
    """Sample a phrase-length and a sentence-length excerpt, so the classifiers also learn to handle short texts."""
    words = text.split()
    starts = rng.integers(len(words), size=2)
    return [
        " ".join(words[start : start + size]) for start, size in zip(starts, (3, 12))
    ]


def _fit_bit_classifiers(
    examples: list[tuple[str, int]], codebook: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit all bit classifiers simultaneously with AdaGrad."""
    weights = np.zeros((2**_BUCKET_BITS, codebook.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-3)
    for _ in range(_EPOCHS):
        for batch in batched(rng.permutation(len(examples)), _BATCH_SIZE):
            texts, labels = map(list, zip(*[examples[index] for index in batch]))
            profiles = _build_ngram_profiles(texts)
            errors = sigmoid(_compute_margins(profiles, weights)) - (
                codebook[labels] > 0
            )
            active_buckets, inverse = np.unique(profiles.buckets, return_inverse=True)
            grad_terms = (
                errors.T[:, offsets_to_segment_ids(profiles.bounds)] * profiles.values
            )
            gradient = np.column_stack(
                [
                    np.bincount(inverse, terms, len(active_buckets))
                    for terms in grad_terms
                ]
            )
            squared_grad_sum[active_buckets] += gradient**2
            weights[active_buckets] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[active_buckets])
            )
    return weights


def _estimate_bit_reliability(
    model: LanguageModel, examples: list[tuple[str, int]]
) -> np.ndarray:
    """Estimate each bit classifier's accuracy per language, with Laplace smoothing."""
    correct = np.ones(model.codewords.shape)
    total = np.full(model.codewords.shape, 2)
    margins = (
        _compute_margins(_build_ngram_profiles(texts), model.weights)
        for texts in iter_text_chunks(text for text, _ in examples)
    )
    for margin, (_, label) in zip(
        (row for chunk in margins for row in chunk), examples
    ):
        correct[label] += margin * model.codewords[label] > 0
        total[label] += 1
    return correct / total
