"""Main text extraction from web pages by sequence labelling (based on Leonhardt et al., WWW 2020).

A page is a sequence of text blocks. Each is encoded as a vector of its tag path, hashed words and layout features. A
bidirectional LSTM labels it as article or boilerplate, using the whole page as context. Extraction needs no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from coverbook.llm import bilstm
from coverbook.llm.arrays import sizes_to_offsets, offsets_to_segment_ids
from coverbook.llm.batches import map_texts
from coverbook.llm.examples import sample_balanced, collect_texts
from coverbook.llm.frames import coalesce_empty
from coverbook.llm.page_blocks import (
    BLOCK_TAGS,
    MARKS,
    PATH_BITS,
    Block,
    parse_page_blocks,
)
from coverbook.llm.page_lessons import SyntheticPageGenerator, labels_from_markup
from coverbook.llm.words import Words

_WORD_BITS = 7
_HIDDEN_SIZE = 32
_BATCH_PAGES = 24
_LEARNING_RATE = 0.02

# Backpropagation spans at most this many blocks, so longer pages are split for training. Inference uses the whole page.
_BLOCKS_PER_EXAMPLE = 96

# In addition to the full tag path, a block's features encode its own tag and its innermost enclosing mark.
_OWN_TAG_BITS = {tag: 1 << bit for bit, tag in enumerate(BLOCK_TAGS, PATH_BITS)}
_INNERMOST_BITS = {
    (mark,): 1 << bit for bit, mark in enumerate(MARKS, PATH_BITS + len(BLOCK_TAGS))
}
_PATH_BYTES = math.ceil((PATH_BITS + len(BLOCK_TAGS) + len(MARKS)) / 8)

_TrainingExample = tuple[np.ndarray, np.ndarray]


def fit_labeller(
    pages: DataFrame,
    max_pages: int = 400,
    max_chars: int = 8_000_000,
    n_synthetic_pages: int = 1_200,
    steps: int = 400,
    seed: int = 0,
) -> bilstm.Network:
    """Train on sampled pages, weakly labelled from their markup, and on synthetic pages generated from their words.

    The sample has at most ``max_pages`` distinct, untruncated pages, and stops once it reaches ``max_chars``. If the
    input is empty, training uses only the synthetic pages.
    """
    candidates = pages.select(
        coalesce_empty("html").alias("text"), lit("page").alias("label")
    )
    sample, _ = collect_texts(sample_balanced(candidates, max_pages, seed), max_chars)
    real_pages = [parse_page_blocks(page) for page in sample]
    labelled = [(blocks, labels_from_markup(blocks)) for blocks in real_pages]

    words = [
        word
        for block in chain(*real_pages)
        for word in block.text.split()
        if len(word) <= 20
    ]
    generator = SyntheticPageGenerator(words, seed)
    for page, article in (generator.compose() for _ in range(n_synthetic_pages)):
        blocks = parse_page_blocks(page)
        labelled.append((blocks, [float(block.text in article) for block in blocks]))

    examples = [
        example
        for blocks, labels in labelled
        if blocks
        for example in _build_training_examples(blocks, labels)
    ]
    rng = np.random.default_rng(seed)
    network = bilstm.init_network(examples[0][0].shape[1], _HIDDEN_SIZE, rng)
    return bilstm.train(
        network,
        _sample_batches(examples, rng),
        np.linspace(_LEARNING_RATE, 0, steps).tolist(),
    )


def extract_main_text(pages: DataFrame, labeller: bilstm.Network) -> DataFrame:
    """Add a ``text`` column with the article blocks of the full ``html``, in page order and joined by newlines.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are removed; see
    ``parse_page_blocks`` for further details. Null or empty HTML and pages without an article yield an empty string.
    Each row is processed independently.
    """
    return pages.withColumn(
        "text",
        map_texts(
            "html", partial(_extract_main_texts, labeller), "string", chunk_chars=2**19
        ),
    )


def _extract_main_texts(labeller: bilstm.Network, pages: list[str]) -> list[str]:
    parsed = [parse_page_blocks(page) for page in pages]
    if not any(parsed):
        return [""] * len(pages)
    offsets = sizes_to_offsets([len(blocks) for blocks in parsed])
    article_masks = np.split(
        bilstm.logits(labeller, _vectorize_blocks(parsed), offsets) > 0, offsets[1:-1]
    )
    return [
        "\n".join(block.text for block in compress(blocks, mask))
        for blocks, mask in zip(parsed, article_masks)
    ]


def _vectorize_blocks(pages: list[list[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block across all pages."""
    blocks = list(chain(*pages))
    paths = np.unpackbits(
        np.frombuffer(b"".join(map(_encode_tag_path, blocks)), np.uint8)
    ).reshape(len(blocks), -1)
    words = Words([block.text for block in blocks])
    term_freqs = np.zeros((len(blocks), 2**_WORD_BITS), np.float32)
    block_ids = offsets_to_segment_ids(words.bounds)
    word_weights = 1 / np.diff(words.bounds)[block_ids].astype(np.float32)
    np.add.at(
        term_freqs.ravel(),
        block_ids << _WORD_BITS | words.buckets(_WORD_BITS),
        word_weights,
    )
    return np.concatenate(
        [
            paths,
            term_freqs,
            [row for page in pages for row in _iter_layout_features(page)],
        ],
        axis=1,
        dtype=np.float32,
    )


def _encode_tag_path(block: Block) -> bytes:
    element = block.element
    bits = (
        element.path
        | _OWN_TAG_BITS[element.holder.tag]
        | _INNERMOST_BITS.get(element.marks[-1:], 0)
    )
    return bits.to_bytes(_PATH_BYTES)


def _iter_layout_features(blocks: list[Block]) -> Iterator[tuple[float, ...]]:
    """Yield per-block features: length, link density, punctuation, and parent and grandparent context in the page."""
    ancestors = [block.family() for block in blocks]
    non_link_lengths = [len(block.text) * (1 - block.link_share) for block in blocks]
    content_scores = Counter()
    for (parent, grandparent), length in zip(ancestors, non_link_lengths):
        content_scores[parent] += length
        content_scores[grandparent] += length / 2
    normalizer = max(content_scores.values(), default=0) + 1
    previous = (None, None)
    for block, (parent, grandparent) in zip(blocks, ancestors):
        yield (
            min(math.log(len(block.text)), 7) / 2 - 2,
            2 * block.link_share,
            block.text[-1] in ".!?。",
            "©" in block.text,
            content_scores[parent] / normalizer,
            content_scores[grandparent] / normalizer,
            parent is previous[0],
            parent is previous[1],
            grandparent is previous[0],
            grandparent is previous[1],
        )
        previous = parent, grandparent


def _build_training_examples(
    blocks: list[Block], labels: list[float]
) -> list[_TrainingExample]:
    split_points = range(_BLOCKS_PER_EXAMPLE, len(blocks), _BLOCKS_PER_EXAMPLE)
    return list(
        zip(
            np.split(_vectorize_blocks([blocks]), split_points),
            np.split(np.array(labels), split_points),
        )
    )


def _sample_batches(
    examples: list[_TrainingExample], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, ...]]:
    while True:
        features, labels = zip(
            *[
                examples[index]
                for index in rng.integers(len(examples), size=_BATCH_PAGES)
            ]
        )
        yield np.concatenate(features), sizes_to_offsets(
            [len(page) for page in labels]
        ), np.concatenate(labels)
