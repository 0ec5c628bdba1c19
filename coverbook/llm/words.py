"""Vectorized word tokenization and hashing. A word is a lowercased run of letters and digits in any script."""

import unicodedata

import numpy as np

from coverbook.llm.arrays import sizes_to_offsets, splitmix64_hash

# Maps each UTF-16 code unit to its lowercase form, or to zero for word separators. Surrogates count as letters.
_CASE_FOLD_TABLE = np.array(
    [
        (
            ord(char.lower()[0])
            if unicodedata.category(char).startswith(("L", "M", "N", "Cs"))
            else 0
        )
        for char in map(chr, range(2**16))
    ],
    np.uint16,
)

_HASH_BASE = 0x9E3779B97F4A7C15


def casefold_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code units and the text offsets. Zeros separate words and pad each text."""
    encoded = [f" {text} ".encode("utf-16-le") for text in texts]
    code_units = np.frombuffer(b"".join(encoded), np.uint16)
    return _CASE_FOLD_TABLE.take(code_units, mode="wrap"), sizes_to_offsets(
        [len(text) // 2 for text in encoded]
    )


class Words:
    """A tokenized batch of texts, in reading order. The words of text ``i`` span ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: list[str]):
        code_units, text_offsets = casefold_texts(texts)
        is_word_char = code_units != 0
        word_boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        self._before = word_boundaries[::2]
        self.lengths = word_boundaries[1::2] - self._before
        self.bounds = np.searchsorted(self._before, text_offsets)

        powers = np.broadcast_to(np.uint64(_HASH_BASE), len(code_units)).cumprod()
        self._rescale = powers[::-1][self._before] * np.uint64(
            pow(_HASH_BASE, -len(code_units), 2**64)
        )
        self._sums = np.multiply(powers, code_units, out=powers).cumsum(out=powers)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a position-independent 64-bit polynomial hash of each word, optionally limited to a prefix."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return splitmix64_hash(
            (self._sums[self._before + lengths] - self._sums[self._before])
            * self._rescale
        )

    def buckets(self, bits: int) -> np.ndarray:
        """Return each word's bucket index in a hash table of ``2 ** bits`` entries."""
        return (self.hashes() >> (64 - bits)).view(np.int64)
