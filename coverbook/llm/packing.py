"""Pack documents into training sequences so that related documents share a context window.

Each window starts with a seed document and is filled with its top unused BM25 neighbours from the whole corpus. A
neighbour that overflows is split at the window boundary, and its remainder becomes a later seed, so every window but
the last is full.

Executors tokenize and score the texts. The driver tracks which texts are still unused, so it holds a few numbers per
distinct text in memory. It writes the pieces incrementally, and executors join them to their ids.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial, reduce
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from coverbook.llm.batches import iter_text_chunks, iter_strings
from coverbook.llm.bm25 import SPLIT_BYTES, CorpusIndex, Ranking, count_terms
from coverbook.llm.frames import coalesce_empty, text_digest
from coverbook.llm.tokens import Encoder
from coverbook.operators.copies import COPIES_COL
from coverbook.session import settings
from coverbook.storage.scratch import pin

SEQUENCE_TOKENS = 1024

SHARD_CHARS = 2**22
"""Characters per tokenization chunk and per shard (the upper half of a ``sequence_id``). Doesn't limit the search."""

DOCUMENT_OVERHEAD = 512
"""Extra characters counted per document when sizing a shard, which bounds the number of documents per shard."""

SEARCH_SEEDS, SEARCH_HITS = 2**12, 2**21
"""Seed and hit budgets per search. A seed whose hits were used by others is retried, so no neighbour is missed."""

HELD_PIECES = 2**16
"""Number of pieces buffered on the driver before they are written."""

# Remainders still pending once all documents are used get no neighbours, so limit how many can be pending at a time.
_TEXTS_PER_SEED = 32
_COPIES_PER_BUNDLE = 128
_TOKEN_ID_DTYPE = np.dtype("<u4")

_SPARK_CONF = {
    # Arrow batches are held off-heap, and a Python worker needs several times a batch's size to process it.
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**22,
    # Without this, shuffle files from every search stay on disk until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Each row group is read by one task, so large row groups would leave some tasks idle in every search.
    "parquet.block.size": SPLIT_BYTES,
    # The default codec barely compresses hashed terms.
    "spark.sql.parquet.compression.codec": "zstd",
}

# Deserialize Arrow rows on the executors instead of embedding them in the query plan as a local relation.
_NO_LOCAL_RELATION_CONF = {"spark.sql.execution.arrow.localRelationThreshold": 0}

_TEXTS_SCHEMA = pa.schema(
    [("doc_ids", pa.list_(pa.int64()))]
    + [
        (name, pa.int64())
        for name in (COPIES_COL, "digest", "chars", "tokens", "words", "n_terms")
    ]
    + [(name, pa.binary()) for name in ("terms", "counts", "ids")]
)

_PIECE_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in (
            "key",
            "copy",
            "start",
            "length",
            "sequence_id",
            "offset",
            "seed_key",
            "seed_copy",
        )
    ]
    + [("score", np.float64)]
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 0,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Split each row's token ids, followed by ``end_id``, into pieces and assign each piece to exactly one sequence.

    A piece has its ``doc_id``, its ``start`` among the document's ``doc_tokens``, its ``length``, its ``offset`` in the
    sequence ``sequence_id``, and its ``ids`` as little-endian unsigned 32-bit integers. If the document was retrieved,
    ``seed_id`` identifies its seed document and ``bm25`` is its score with all of that seed's words as the query.

    A null text is treated as empty and yields only the end id. Duplicate rows are each packed, null ids stay null, and
    score ties go to the text with the lowest id. Other columns aren't read. The result doesn't depend on the input's
    partitioning. The search is exact, so its cost is quadratic in the number of distinct texts.
    """
    if min(sequence_tokens, shard_chars) < 1:
        raise ValueError("sequences and shards must have a positive size")
    tokenize = partial(
        _tokenize_batches, Path(tokenizer_file).read_text("utf-8"), end_id, shard_chars
    )
    doc_ids = sort_array(collect_list(struct(col("doc_id").cast("long").alias("id"))))[
        "id"
    ]
    # Groups come out sorted, so put the digest first to spread texts with a common prefix across search tasks.
    by_text = docs.groupBy(
        text_digest().alias("digest"), coalesce_empty().alias("text")
    )
    distinct_df = by_text.agg(doc_ids.alias("doc_ids"), count("*").alias(COPIES_COL))
    tokenized_df = distinct_df.mapInArrow(tokenize, from_arrow_schema(_TEXTS_SCHEMA))
    with settings(docs.sparkSession, _SPARK_CONF):
        texts_df = pin(tokenized_df.withColumn("key", monotonically_increasing_id()))
        stats_df = texts_df.orderBy(col("doc_ids")[0], "digest").select(
            "key", "n_terms", "tokens", COPIES_COL, "chars"
        )
        keys, n_terms, token_counts, copy_counts, chars = (
            column.to_numpy() for column in stats_df.toArrow().columns
        )
        with closing(CorpusIndex(texts_df, keys, n_terms)) as index:
            spans = _TokenStream(token_counts, copy_counts, sequence_tokens).fill(index)
            pieces = _materialize_pieces(
                docs.sparkSession,
                _split_into_pieces(spans, keys, chars, sequence_tokens, shard_chars),
            )
    return _with_ids(pieces, texts_df)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``n_tokens`` and its ``ids`` padded to full length."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    token_ids = aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(
        token_ids,
        sequence_tokens * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded_ids.alias("ids")
    )


def _tokenize_batches(
    tokenizer: str, end_id: int, chunk_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its token ids and term counts."""
    encoder = Encoder(tokenizer)
    end_bytes = np.array(end_id, _TOKEN_ID_DTYPE).tobytes()
    for batch in batches:
        row_offset = 0
        for texts in iter_text_chunks(iter_strings(batch["text"]), chunk_chars):
            ids, offsets = encoder.encode(texts)
            columns = {
                name: batch[name].slice(row_offset, len(texts))
                for name in ("doc_ids", COPIES_COL, "digest")
            }
            columns |= {
                "chars": list(map(len, texts)),
                "tokens": np.diff(offsets) + 1,
                **count_terms(texts),
            }
            columns["ids"] = [
                tokens.tobytes() + end_bytes
                for tokens in np.split(ids.astype(_TOKEN_ID_DTYPE), offsets[1:-1])
            ]
            row_offset += len(texts)
            yield pa.record_batch(columns, schema=_TEXTS_SCHEMA)


class _TokenSpan(NamedTuple):
    """Consecutive tokens from one copy of a text. A span with a zero score wasn't retrieved and is its own seed."""

    text: int
    copy: int
    start: int
    length: int
    seed_text: int
    seed_copy: int
    score: float


class _TokenStream:
    """Orders rows into one contiguous token stream, given each text's token count and number of copies."""

    def __init__(
        self, token_counts: np.ndarray, copy_counts: np.ndarray, sequence_tokens: int
    ):
        self._sizes = token_counts
        self._copies = copy_counts
        self._unused = copy_counts.copy()
        self._window = sequence_tokens
        self._filled = 0
        self._waiting: list[_TokenSpan] = []

    def fill(self, index: CorpusIndex) -> Iterator[_TokenSpan]:
        """Yield all rows' spans in packing order. Remainders are used as seeds first, then unused texts by index."""
        # This many hits can fill any window, so the first seed of a search is never deferred.
        min_hits = int(np.searchsorted(np.sort(self._sizes).cumsum(), self._window)) + 2
        seed_batch_size = min(SEARCH_SEEDS, len(self._sizes) // _TEXTS_PER_SEED + 1)
        while len(unused := np.flatnonzero(self._unused)):
            seeds = np.concatenate(
                [np.array([span.text for span in self._waiting], np.int64), unused]
            )
            index.narrow(seeds)
            seeds = np.unique(
                seeds if len(seeds) ** 2 < SEARCH_HITS else seeds[:seed_batch_size]
            )
            top_k = min(max(SEARCH_HITS // len(seeds), min_hits), len(unused) + 1)
            yield from self._turns(index.search(seeds, unused, top_k), top_k)
        yield from self._waiting

    def _turns(self, rankings: dict[int, Ranking], top_k: int) -> Iterator[_TokenSpan]:
        """Pack each seed whose ranking is exhaustive or can fill its window. Defer the rest to the next search."""

        def is_ready(text: int, length: int, reserved_copies: int) -> bool:
            if text not in rankings:
                return False
            hits, _ = rankings[text]
            available_tokens = (
                self._unused[hits] - reserved_copies * (hits == text)
            ) @ self._sizes[hits]
            return (
                len(hits) < top_k
                or available_tokens >= -(self._filled + length) % self._window
            )

        remainders, seed_queue, self._waiting = (
            deque(self._waiting),
            deque(rankings),
            [],
        )
        while remainders or seed_queue:
            if remainders:
                seed = remainders.popleft()
                if not is_ready(seed.text, seed.length, 0):
                    self._waiting.append(seed)
                    continue
            elif self._unused[seed_queue[0]] and is_ready(
                seed_queue[0], self._sizes[seed_queue[0]], 1
            ):
                seed = self._take(seed_queue[0])
            else:
                seed_queue.popleft()
                continue
            yield seed
            self._filled += seed.length
            neighbours = self._neighbours(seed, *rankings[seed.text])
            while (free_tokens := -self._filled % self._window) and (
                span := next(neighbours, None)
            ):
                if span.length > free_tokens:
                    remainders.appendleft(
                        span._replace(
                            start=free_tokens, length=span.length - free_tokens
                        )
                    )
                    span = span._replace(length=free_tokens)
                yield span
                self._filled += span.length

    def _neighbours(
        self, seed: _TokenSpan, hits: np.ndarray, scores: np.ndarray
    ) -> Iterator[_TokenSpan]:
        for rank in np.flatnonzero(self._unused[hits]):
            while self._unused[hits[rank]]:
                yield self._take(int(hits[rank]), seed, float(scores[rank]))

    def _take(
        self, text: int, seed: _TokenSpan | None = None, score: float = 0.0
    ) -> _TokenSpan:
        copy_index = int(self._copies[text] - self._unused[text])
        self._unused[text] -= 1
        seed_ref = (seed.text, seed.copy) if seed else (text, copy_index)
        return _TokenSpan(text, copy_index, 0, int(self._sizes[text]), *seed_ref, score)


def _split_into_pieces(
    parts: Iterable[_TokenSpan],
    keys: np.ndarray,
    chars: np.ndarray,
    sequence_tokens: int,
    shard_chars: int,
) -> Iterator[tuple]:
    """Split token spans at sequence boundaries, yielding tuples that match ``_PIECE_DTYPE``."""
    sequence_id, offset, packed_chars = -1, 0, 0
    for text, copy_index, start, remaining, seed_text, seed_copy, score in parts:
        while length := min(remaining, sequence_tokens - offset):
            if not offset:
                sequence_id = max(sequence_id + 1, (packed_chars // shard_chars) << 32)
            if not start:
                packed_chars += int(chars[text]) + DOCUMENT_OVERHEAD
            yield keys[text], copy_index, start, length, sequence_id, offset, keys[
                seed_text
            ], seed_copy, score
            start = start + length
            remaining = remaining - length
            offset = (offset + length) % sequence_tokens


def _materialize_pieces(spark: SparkSession, pieces: Iterator[tuple]) -> DataFrame:
    """Write the pieces to shared scratch storage in bounded batches and return them as one DataFrame."""
    batch_dfs = []
    while (
        len(batch := np.fromiter(islice(pieces, HELD_PIECES), _PIECE_DTYPE))
        or not batch_dfs
    ):
        with settings(spark, _NO_LOCAL_RELATION_CONF):
            batch_dfs.append(
                pin(
                    spark.createDataFrame(
                        pa.table({name: batch[name] for name in _PIECE_DTYPE.names})
                    )
                )
            )
    return reduce(DataFrame.union, batch_dfs)


def _with_ids(pieces: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Look up each piece's document id, its seed's id and its token ids."""
    doc_ids_df = texts_df.select("key", posexplode("doc_ids")).hint("merge")
    resolved_df = pieces.join(doc_ids_df.toDF("key", "copy", "doc_id"), ["key", "copy"])
    resolved_df = resolved_df.join(
        doc_ids_df.toDF("seed_key", "seed_copy", "seed_id"), ["seed_key", "seed_copy"]
    )

    # Salt the join key so that the copies of a heavily duplicated text are written by several tasks.
    salt = explode(
        sequence(lit(0), floor((col(COPIES_COL) - 1) / _COPIES_PER_BUNDLE))
    ).alias("bundle")
    salted_df = resolved_df.withColumn(
        "bundle", floor(col("copy") / _COPIES_PER_BUNDLE)
    ).hint("shuffle_hash")
    joined_df = salted_df.join(
        texts_df.select("key", col("tokens").alias("doc_tokens"), "ids", salt),
        ["key", "bundle"],
    )
    is_retrieved = col("score") > 0
    return joined_df.select(
        *("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"),
        when(is_retrieved, col("seed_id")).alias("seed_id"),
        when(is_retrieved, col("score")).alias("bm25"),
        substring(
            "ids",
            col("start") * _TOKEN_ID_DTYPE.itemsize + 1,
            col("length") * _TOKEN_ID_DTYPE.itemsize,
        ).alias("ids"),
    )
