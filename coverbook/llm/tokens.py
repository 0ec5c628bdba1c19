"""Batch encoding of texts to token ids using a ``tokenizers`` file."""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from coverbook.llm.arrays import sizes_to_offsets, concat_ranges

# Patterns for a short Latin, Greek or Cyrillic word after one space or newline, and its byte-level pre-tokenization.
_ORDINARY_WORD_PATTERN = r"^[ \n][!-;=-~\x{a1}-\x{4ff}]{1,64}$"
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
)

# A byte-level vocabulary represents printable bytes as themselves and the rest as characters starting at U+0100.
_UNPRINTABLE_BYTE_MAP = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))


class Encoder:
    """Produces exactly the same ids as ``Tokenizer.encode`` without added special tokens, about ten times as fast.

    A plain byte-level BPE never merges across word boundaries, so each distinct word is encoded only once. Ordinary
    words take a fast path that applies the merges with ``tiktoken``, which doesn't track offsets. All other words fall
    back to the original tokenizer. Any other kind of tokenizer encodes the full texts directly.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = _get_ranked_tokens(json.loads(tokenizer_json))
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._merger = (
            Encoding(
                "merges",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            if ranks
            else None
        )
        self._token_bytes = np.array([len(token) for token in tokens])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, untruncated, and the offsets that delimit each text."""
        if not self._merger:
            ids, sizes = self._directly(texts)
            return ids, sizes_to_offsets(sizes)
        words, text_offsets = _words(texts)
        is_ordinary = pc.match_substring_regex(
            words.dictionary, _ORDINARY_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        fast_result = self._merged(words.dictionary.filter(is_ordinary))
        fallback_result = self._directly(
            words.dictionary.filter(~is_ordinary).to_pylist()
        )
        ids, sizes = map(np.concatenate, zip(fast_result, fallback_result))
        index_map = (
            np.where(
                is_ordinary,
                is_ordinary.cumsum(),
                is_ordinary.sum() + (~is_ordinary).cumsum(),
            )
            - 1
        )
        indices = index_map[words.indices.to_numpy()]
        return (
            ids[concat_ranges(sizes_to_offsets(sizes)[indices], sizes[indices])],
            sizes_to_offsets(sizes[indices])[text_offsets],
        )

    def _merged(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        ids = self._merger.encode_to_numpy(
            str(words.buffers()[2][: word_offsets[-1]], "utf-8"), disallowed_special=()
        )
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), word_offsets)
        )

    def _directly(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain(*ids), np.uint32), np.fromiter(map(len, ids), np.int64)


def _words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded words and return them with the offsets that delimit each text.

    Splits occur before each space or newline that is known not to follow other whitespace.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join([*encoded, b"\0\0"]), np.uint8)
    text_offsets = sizes_to_offsets(list(map(len, encoded)))
    is_boundary = (data == ord(" ")) | (data == ord("\n"))
    separator_offsets = np.flatnonzero(is_boundary)
    prev_byte = data[separator_offsets - 1]
    lead_byte = data[separator_offsets - 2]
    # Split only after printable ASCII or a two-byte character at or above U+00C0.
    is_boundary[separator_offsets] = (prev_byte > 0x20) & (prev_byte < 0x7F) | (
        lead_byte >= 0xC3
    ) & (lead_byte < 0xE0)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _get_ranked_tokens(config: dict) -> list[bytes]:
    """Return the tokens in id order for a plain byte-level BPE whose ids follow merge order, else an empty list."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or "merges" not in model
        or (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        != ("ByteLevel", True, False)
        or any(
            added["rstrip"] or not re.fullmatch(r"<\S*", added["content"])
            for added in config["added_tokens"]
        )
    ):
        return []
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    id_to_token = {token_id: token for token, token_id in model["vocab"].items()}
    tokens = [
        id_to_token.get(token_id, "") for token_id in range(256 + len(merged_tokens))
    ]
    if tokens[256:] != merged_tokens or any(len(token) != 1 for token in tokens[:256]):
        return []
    return [
        token.translate(_UNPRINTABLE_BYTE_MAP).encode("latin-1") for token in tokens
    ]
