"""Exact, batched BM25 search over a corpus, using its own texts as queries (seeds).

An inverted index of the seeds' terms is broadcast, each task scores its partition of the texts against it, and the
per-task top hits are merged. Every seed is scored against every candidate using all of its terms, so the cost is
proportional to seeds times candidates. Memory stays bounded: each pass handles a limited number of seed terms, and
each task scores one small block at a time.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from coverbook.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    find_run_offsets,
    unique_counts,
)
from coverbook.llm.batches import iter_text_chunks
from coverbook.llm.words import Words
from coverbook.operators.copies import COPIES_COL
from coverbook.session import settings
from coverbook.storage import files
from coverbook.storage.scratch import new_scratch_path, pin

K1, B = 1.2, 0.75

PASS_TERMS = 2**21
"""Seeds with more terms than this in total are searched in multiple passes. A seed's terms are never truncated."""

SPLIT_BYTES = 2**22
"""Input split size for reading the stored texts. Their row groups should not exceed it."""

Ranking = tuple[np.ndarray, np.ndarray]
"""Text IDs and their scores, in descending score order."""

# Weights are quantized to multiples of this step so that sums do not depend on the order of addition.
_WEIGHT_QUANTIZATION_STEP = 2.0**-32
# A term shared by this fraction of all (seed, text) pairs is scored faster by a matrix product than by its postings.
_COMMON_TERM_FRACTION = 1 / 100
_TABLE_CELLS = 2**21
_BLOCK_CELLS = 2**19
_SIFTED_CELLS = 2**17
# Seeds are clustered on this many frequent terms. Groups below the minimum fraction of all seeds are merged.
_GROUPING_TERMS = 512
_LABELS = 64
_VOTES = 3
_SMALLEST_GROUP = 1 / 16
_POSTINGS_PER_ROW = 8
_SEEDS_PER_ROW = 64
_EXTRA_HITS = 32
# Compact the stored texts once they have this many times the terms of the active ones, unless they are already small.
_NARROWING, _NARROW_TERMS = 3, 2**22
_LAST_NUMBER, _UNSURE = 2**32 - 1, -1
# Each task gets the same number of partitions regardless of size, so file tails must be packed into full partitions.
_FILE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": 2**16,
}


def count_terms(texts: list[str]) -> dict[str, pa.Array]:
    """Return each text's word count (``words``), its ``n_terms`` distinct hashed ``terms``, and their ``counts``."""
    chunks = (
        np.split(words.hashes().view(np.int64), words.bounds[1:-1])
        for words in map(Words, iter_text_chunks(texts))
    )
    terms, counts = zip(
        *(unique_counts(hashes) for chunk in chunks for hashes in chunk)
    )
    return {
        "words": pa.array([text_counts.sum() for text_counts in counts], pa.int64()),
        "n_terms": pa.array(map(len, terms), pa.int64()),
        "terms": pa.array([text_terms.tobytes() for text_terms in terms], pa.binary()),
        "counts": pa.array(
            [text_counts.astype(np.int32).tobytes() for text_counts in counts],
            pa.binary(),
        ),
    }


class CorpusIndex:
    """BM25 index over stored, deduplicated texts, each with a ``key``, ``copies`` and the ``count_terms`` columns.

    A text's ID is its index in ``keys`` and ``n_terms``. Every copy counts as a document in the corpus statistics.
    """

    def __init__(self, texts: DataFrame, keys: np.ndarray, n_terms: np.ndarray):
        self._keys = keys
        self._n_terms = n_terms
        self._own_folder = None
        self._read_from(texts.select("key", "words", "terms", "counts"), n_terms.sum())
        n_docs, n_words = texts.agg(
            F.sum(COPIES_COL), F.sum(col(COPIES_COL) * col("words"))
        ).first()
        self._documents = n_docs
        self._mean_words = (n_words or 1) / (n_docs or 1)
        partial_freqs = texts.select("terms", COPIES_COL).mapInArrow(
            _frequencies, "term long, df long"
        )
        # A term that occurs in only one document cannot match any other document.
        self._frequencies = pin(
            partial_freqs.groupBy("term").agg(F.sum("df").alias("df")).filter("df > 1")
        )

    def search(
        self, seeds: np.ndarray, candidates: np.ndarray, top_k: int
    ) -> dict[int, Ranking]:
        """Return up to ``top_k`` candidates per seed, excluding those that share no term with it.

        Scores are single precision, and ties are broken by the lowest text ID. Seed order is preserved.
        """
        candidates = candidates[self._keys[candidates].argsort()]
        pass_offsets = find_run_offsets(
            sizes_to_offsets(self._n_terms[seeds])[:-1] // PASS_TERMS
        )
        # A task rarely has more than twice its share of a seed's top hits. If it might, retry with the full top_k.
        task_k, rankings = min(2 * top_k // self._tasks + _EXTRA_HITS, top_k), {}
        for pass_seeds in np.split(seeds, pass_offsets[1:-1]):
            rankings |= self._pass(pass_seeds, candidates, top_k, task_k)
            if retry_seeds := [seed for seed in pass_seeds if rankings[seed] is None]:
                rankings |= self._pass(np.array(retry_seeds), candidates, top_k, top_k)
        return rankings

    def narrow(self, text_ids: np.ndarray) -> None:
        """Declare that only these texts will be used as seeds or candidates, so searches can skip scanning the rest."""
        spark = self._texts.sparkSession
        schema = self._texts.schema
        active_terms = self._n_terms[text_ids].sum()
        if self._stored_terms <= max(_NARROWING * active_terms, _NARROW_TERMS):
            return
        keys_bc = spark.sparkContext.broadcast(np.sort(self._keys[text_ids]))
        path = new_scratch_path(spark, "texts")

        def filter_by_key(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(
                    _find_in_sorted(batch["key"].to_numpy(), keys_bc.value)[0]
                )

        # Texts with a common prefix are stored together. Repartition so they don't all end up in one task.
        self._texts.mapInArrow(filter_by_key, schema).repartition("key").write.parquet(
            path
        )
        keys_bc.destroy()
        self.close()
        self._own_folder = path
        self._read_from(spark.read.schema(schema).parquet(path), active_terms)

    def close(self) -> None:
        """Delete the copy of the texts written by ``narrow``."""
        if self._own_folder:
            files.remove(self._texts.sparkSession, self._own_folder)

    def _read_from(self, texts: DataFrame, total_terms: int) -> None:
        self._texts, self._stored_terms = texts, total_terms
        with settings(texts.sparkSession, _FILE_SPLIT_CONF):
            self._tasks = min(
                texts.rdd.getNumPartitions() or 1,
                texts.sparkSession.sparkContext.defaultParallelism,
            )

    def _pass(
        self, seeds: np.ndarray, candidates: np.ndarray, top_k: int, task_k: int
    ) -> dict[int, Ranking | None]:
        """Merge each task's top ``task_k`` hits. A seed maps to None if that limit may have truncated its ranking."""
        sc = self._texts.sparkSession.sparkContext
        search_bc = sc.broadcast(
            (self._queries(seeds), self._keys[candidates], candidates)
        )

        def rank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries, keys, text_ids = search_bc.value
            top_hits = _select_top_hits(
                queries.hits(batches, keys, text_ids), queries.size, task_k
            )
            for start in range(0, queries.size, _SEEDS_PER_ROW):
                rows = queries.rows[start : start + _SEEDS_PER_ROW]
                yield pa.record_batch(
                    {"first": [start], "hits": [top_hits[rows].tobytes()]}
                )

        def merge_hits(rows: pa.Table) -> pa.Table:
            top_hits = _merged(
                [hits.reshape(-1, task_k) for hits in _get_array_views(rows["hits"])],
                top_k,
            )
            return pa.table({"first": rows["first"][:1], "hits": [top_hits.tobytes()]})

        with settings(self._texts.sparkSession, _FILE_SPLIT_CONF):
            ranked = self._texts.coalesce(self._tasks).mapInArrow(
                rank_partition, "first long, hits binary"
            )
            merged = (
                ranked.groupBy("first")
                .applyInArrow(merge_hits, ranked.schema)
                .toArrow()
            )
        search_bc.destroy()
        return {
            int(seeds[seed_idx]): None if hits[0] == _UNSURE else _hits_to_ranking(hits)
            for start, row in sorted(
                zip(merged["first"].to_pylist(), _get_array_views(merged["hits"]))
            )
            for seed_idx, hits in enumerate(row.reshape(-1, top_k), start)
        }

    def _queries(self, seeds: np.ndarray) -> "_Queries":
        spark = self._texts.sparkSession
        seed_keys = spark.createDataFrame(
            pa.table({"key": self._keys[seeds], "place": np.arange(len(seeds))})
        )
        seed_table = (
            self._texts.join(broadcast(seed_keys), "key")
            .select("place", "terms")
            .toArrow()
        )
        terms = _get_array_views(seed_table["terms"])
        vocabulary, doc_freqs = self._known(unique_counts(np.concatenate(terms))[0])
        postings = np.empty(sum(map(len, terms)), np.int64)
        n_postings = 0
        for seed_idx, hashes in zip(seed_table["place"].to_pylist(), terms):
            _, term_ids = _find_in_sorted(hashes, vocabulary)
            postings[n_postings : n_postings + len(term_ids)] = (
                term_ids << 32 | seed_idx
            )
            n_postings += len(term_ids)
        del seed_table, terms, hashes
        postings[:n_postings].sort()
        idf = np.log1p((self._documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return _Queries(
            len(seeds), vocabulary, idf, postings[:n_postings], self._mean_words
        )

    def _known(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the subset of the sorted terms that occur in multiple documents, and their document frequencies."""
        # A broadcast join would leave a hash table many times this size on the driver after every pass.
        terms_bc = self._texts.sparkSession.sparkContext.broadcast(terms)

        def filter_by_term(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            term_index = _Hashes(terms_bc.value)
            for batch in batches:
                yield batch.take(term_index.find(batch["term"].to_numpy())[0])

        matched = self._frequencies.mapInArrow(
            filter_by_term, self._frequencies.schema
        ).toArrow()
        terms_bc.destroy()
        vocabulary, doc_freqs = (column.to_numpy() for column in matched.columns)
        order = vocabulary.argsort()
        return vocabulary[order], doc_freqs[order]


class _SeedGroup(NamedTuple):
    """Seeds with a shared vocabulary, the terms scored by matrix product, and the postings this saves per term."""

    seeds: np.ndarray
    common: np.ndarray
    saved: np.ndarray
    gain: float


class _TermSeedMatrix(NamedTuple):
    """A group's incidence matrix (common terms by seeds), and the slice of all seeds that the group occupies.

    ``lists`` maps each term to the posting list still to be added. List IDs for common terms start at ``first``.
    """

    holders: np.ndarray
    span: slice
    lists: np.ndarray
    first: int


class _Queries:
    """Inverted index of ``size`` seeds. A posting packs a vocabulary index (high bits) and a seed index (low bits).

    Seeds in the same group are contiguous in the hit matrices, and ``rows`` maps each seed to its row.
    """

    def __init__(
        self,
        size: int,
        vocabulary: np.ndarray,
        idf: np.ndarray,
        postings: np.ndarray,
        mean_words: float,
    ):
        self.size = size
        self._vocabulary = vocabulary
        self._idf = idf
        self._mean_words = mean_words
        seeds = postings.astype(np.min_scalar_type(size + _POSTINGS_PER_ROW))
        offsets = np.searchsorted(postings, np.arange(len(vocabulary) + 1) << 32)
        self._groups = _groups(size, seeds, offsets, np.exp(-idf))
        self._common = np.concatenate([group.common for group in self._groups])
        self._spans = _offsets_to_slices(
            sizes_to_offsets([len(group.seeds) for group in self._groups])
        )
        self.rows = (
            np.concatenate([group.seeds for group in self._groups])
            .argsort()
            .astype(seeds.dtype)
        )
        seeds = self.rows[seeds]
        # A matrix covers only its own group, so each of its terms gets a second posting list for the remaining seeds.
        residual_lists = [
            term_seeds[(term_seeds < span.start) | (term_seeds >= span.stop)]
            for group, span in zip(self._groups, self._spans)
            for term_seeds in (
                seeds[offsets[term] : offsets[term + 1]] for term in group.common
            )
        ]
        sizes = np.concatenate(
            [np.diff(offsets), np.fromiter(map(len, residual_lists), np.int64)]
        )
        # Posting lists are read in fixed-width rows. The last row of each is padded with unused seed indices.
        self._bounds = sizes_to_offsets(-(-sizes // _POSTINGS_PER_ROW))
        self._seeds = np.tile(
            np.arange(size, size + _POSTINGS_PER_ROW, dtype=seeds.dtype),
            (self._bounds[-1], 1),
        )
        row_sizes = np.full(len(self._seeds), _POSTINGS_PER_ROW, np.uint8)
        row_sizes[self._bounds[1:][sizes > 0] - 1] = (
            sizes[sizes > 0] - 1
        ) % _POSTINGS_PER_ROW + 1
        self._seeds[np.arange(_POSTINGS_PER_ROW) < row_sizes[:, None]] = np.concatenate(
            [seeds, *residual_lists]
        )

    def hits(
        self, batches: Iterator[pa.RecordBatch], keys: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield hit matrices (seeds by texts) for the texts whose key is in ``keys``.

        A hit packs the score (high bits) and the complement of the text ID (low bits), so larger hits rank higher.
        """
        list_offsets = sizes_to_offsets(
            [len(group.common) for group in self._groups]
        ) + len(self._vocabulary)
        matrices = list(map(self._product, self._groups, self._spans, list_offsets))
        term_groups, savings = np.zeros((2, len(self._vocabulary)), self._seeds.dtype)
        for group_id, group in enumerate(self._groups):
            improved = group.saved > savings[group.common]
            term_groups[group.common[improved]], savings[group.common[improved]] = (
                group_id,
                group.saved[improved],
            )
        vocabulary = _Hashes(self._vocabulary)
        width = self.size + _POSTINGS_PER_ROW
        block_size = _BLOCK_CELLS // max(width, len(self._common)) + 1
        for batch in batches:
            rows, key_indices = _find_in_sorted(batch["key"].to_numpy(), keys)
            terms, weights, offsets = self._weights(batch.take(rows), vocabulary)
            # Scores are the same for every group, so assign each text to the one that saves the most postings.
            cells = offsets_to_segment_ids(offsets) * len(matrices) + term_groups.take(
                terms
            )
            text_groups = np.bincount(
                cells, savings.take(terms), len(rows) * len(matrices)
            )
            text_groups = text_groups.reshape(-1, len(matrices)).argmax(axis=1)
            for group_id, matrix in enumerate(matrices):
                texts = np.flatnonzero(text_groups == group_id)
                for block in (
                    texts[start : start + block_size]
                    for start in range(0, len(texts), block_size)
                ):
                    sizes = offsets[block + 1] - offsets[block]
                    idx = concat_ranges(offsets[block], sizes)
                    hits = np.full(
                        (len(block), width),
                        _LAST_NUMBER - text_ids[key_indices[block], None],
                        "<i8",
                    )
                    self._score(
                        terms[idx],
                        weights[idx],
                        sizes_to_offsets(sizes),
                        matrix,
                        hits.view("<f4")[:, 1::2],
                    )
                    yield hits.T[: self.size]

    def _product(
        self, group: _SeedGroup, span: slice, first_list_id: int
    ) -> _TermSeedMatrix:
        incidence = np.zeros((len(group.common), self.size + _POSTINGS_PER_ROW), bool)
        for row, term in zip(incidence, group.common):
            row[self._seeds[self._bounds[term] : self._bounds[term + 1]]] = True
        list_ids = np.arange(len(self._vocabulary), dtype=np.int32)
        list_ids[group.common] = first_list_id + np.arange(len(group.common))
        return _TermSeedMatrix(
            incidence[:, span].astype(float), span, list_ids, first_list_id
        )

    def _weights(
        self, texts: pa.RecordBatch, vocabulary: "_Hashes"
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' terms that occur in any seed, their BM25 weights, and the per-text offsets."""
        hashes, offsets = _unpack_binary_column(texts["terms"], np.int64)
        found, terms = vocabulary.find(hashes)
        offsets = np.searchsorted(found, offsets)
        counts = _unpack_binary_column(texts["counts"], np.int32)[0].take(found)
        saturation = K1 * (1 - B + B * texts["words"].to_numpy() / self._mean_words)
        weights = (
            self._idf.take(terms)
            * counts
            * (K1 + 1)
            / (counts + saturation.repeat(np.diff(offsets)))
        )
        return (
            terms,
            np.ceil(weights / _WEIGHT_QUANTIZATION_STEP) * _WEIGHT_QUANTIZATION_STEP,
            offsets,
        )

    def _score(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        matrix: _TermSeedMatrix,
        scores: np.ndarray,
    ) -> None:
        list_ids = matrix.lists.take(terms)
        common = np.flatnonzero(list_ids >= matrix.first)
        dense_weights = np.zeros((len(scores), len(matrix.holders)))
        dense_weights[
            offsets_to_segment_ids(offsets)[common], list_ids[common] - matrix.first
        ] = weights[common]
        starts = self._bounds.take(list_ids)
        sizes = self._bounds.take(list_ids + 1) - starts
        repeats = sizes * _POSTINGS_PER_ROW
        row_offsets = sizes_to_offsets(sizes)
        shifts = starts - row_offsets[:-1]
        for row, group_scores, term_span, posting_span in zip(
            scores,
            dense_weights @ matrix.holders,
            _offsets_to_slices(offsets),
            _offsets_to_slices(row_offsets[offsets]),
        ):
            posting_rows = shifts[term_span].repeat(sizes[term_span]) + np.arange(
                posting_span.start, posting_span.stop
            )
            seeds = self._seeds.take(posting_rows, axis=0).ravel()
            sums = np.bincount(
                seeds, weights[term_span].repeat(repeats[term_span]), len(row)
            ).astype(float, copy=False)
            sums[matrix.span] += group_scores
            row[:] = sums


def _groups(
    size: int, seeds: np.ndarray, offsets: np.ndarray, doc_fractions: np.ndarray
) -> list[_SeedGroup]:
    """Cluster the seeds by vocabulary if that saves work. Seeds in different languages share few frequent terms."""
    sizes = np.diff(offsets)
    pair_fractions = sizes / size * doc_fractions
    frequent_terms = np.argsort(-pair_fractions)[:_GROUPING_TERMS]
    incidence = np.zeros((len(frequent_terms), size), np.float32)
    for row, term in zip(incidence, frequent_terms):
        row[seeds[offsets[term] : offsets[term + 1]]] = 1
    # Label propagation: each term takes the most common label of its seeds, then each seed that of its terms.
    labels, one_hot = np.arange(size) % _LABELS, np.eye(_LABELS, dtype=np.float32)
    for _ in range(_VOTES):
        labels = (
            incidence.T @ one_hot[(incidence @ one_hot[labels]).argmax(axis=1)]
        ).argmax(axis=1)
    labels[np.bincount(labels)[labels] < size * _SMALLEST_GROUP] = _LABELS

    def build_group(mask: np.ndarray) -> _SeedGroup:
        savings = (
            sizes
            if mask.all()
            else reduce_segments(np.add, mask.astype(seeds.dtype)[seeds], offsets)
        )
        # Assume that texts similar to these seeds account for the same fraction of a term's occurrences as they do.
        gains = (
            pair_fractions * (savings / sizes) ** 2
            - _COMMON_TERM_FRACTION * mask.mean() ** 2
        )
        common = np.flatnonzero(gains > 0)
        common = common[np.argsort(-gains[common])[: _TABLE_CELLS // size]]
        return _SeedGroup(
            np.flatnonzero(mask), common, savings[common], gains[common].sum()
        )

    plans = [build_group(np.ones(size, bool))], [
        build_group(labels == label) for label in np.unique(labels)
    ]
    return max(plans, key=lambda groups: sum(group.gain for group in groups))


class _Hashes:
    """Index of sorted hashes. They are uniformly distributed, so the leading bits resolve most lookups directly."""

    def __init__(self, ordered: np.ndarray):
        prefix_bits = len(ordered).bit_length() + 1
        self._ordered = ordered
        self._shift = 64 - prefix_bits
        lower_bounds = np.arange(2**prefix_bits) << self._shift
        self._firsts = np.searchsorted(ordered[:-1], lower_bounds).astype(np.int32)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``values`` and in the sorted hashes."""
        if not len(self._ordered):
            return _find_in_sorted(values, self._ordered)
        indices = self._firsts.take(
            (values >> self._shift) & (len(self._firsts) - 1)
        ).astype(np.intp)
        unresolved = np.flatnonzero(self._ordered.take(indices) < values)
        indices[unresolved] += 1
        unresolved = unresolved[
            self._ordered.take(indices[unresolved], mode="clip") < values[unresolved]
        ]
        indices[unresolved] = np.searchsorted(self._ordered[:-1], values[unresolved])
        found = np.flatnonzero(self._ordered.take(indices) == values)
        return found, indices.take(found)


def _select_top_hits(
    tables: Iterable[np.ndarray], n_seeds: int, top_k: int
) -> np.ndarray:
    """Return the ``top_k`` largest hits per seed, unordered and zero-padded."""
    # New hits are buffered in the left half of each row. When it fills up, the top hits of the row move to the right
    # half, and their minimum becomes the threshold that later hits must exceed.
    buffer, (n_buffered, thresholds) = np.zeros(
        (n_seeds, 2 * top_k), np.int64
    ), np.zeros((2, n_seeds), np.int64)
    step = min(top_k, _SIFTED_CELLS // n_seeds + 1)
    for hits in (
        table[:, start : start + step]
        for table in tables
        for start in range(0, table.shape[1], step)
    ):
        above_threshold = hits > thresholds[:, None]
        counts = above_threshold.sum(axis=1, dtype=np.int32)
        full_rows = np.flatnonzero(n_buffered + counts > top_k)
        for row in full_rows.tolist():
            buffer[row].partition(top_k)
        n_buffered[full_rows], thresholds[full_rows] = 0, buffer[full_rows, top_k]
        buffer.ravel()[
            concat_ranges(np.arange(n_seeds) * 2 * top_k + n_buffered, counts)
        ] = hits[above_threshold]
        n_buffered += counts
    buffer.partition(top_k)
    return buffer[:, top_k:]


def _merged(task_hits: list[np.ndarray], top_k: int) -> np.ndarray:
    """Return the ``top_k`` largest hits per seed, or ``_UNSURE`` if a task's hits were truncated above their minimum."""
    top_hits = np.partition(
        np.hstack([np.zeros((len(task_hits[0]), top_k), np.int64), *task_hits]), -top_k
    )[:, -top_k:]
    cutoffs = np.max([hits.min(axis=1) for hits in task_hits], axis=0)
    top_hits[cutoffs > np.maximum(top_hits[:, 0], _LAST_NUMBER)] = _UNSURE
    return top_hits


def _hits_to_ranking(hits: np.ndarray) -> Ranking:
    """Decode the hits with a positive score into text IDs and scores, best first."""
    sorted_hits = np.sort(hits[hits > _LAST_NUMBER])[::-1]
    return (~sorted_hits).astype(np.uint32), (sorted_hits >> 32).astype(np.int32).view(
        np.float32
    )


def _find_in_sorted(
    values: np.ndarray, ordered: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matches in ``values`` and in the sorted array ``ordered``."""
    indices = np.searchsorted(ordered, values)
    in_bounds = np.flatnonzero(indices < len(ordered))
    found = in_bounds[ordered[indices[in_bounds]] == values[in_bounds]]
    return found, indices[found]


def _offsets_to_slices(offsets: np.ndarray) -> list[slice]:
    return list(starmap(slice, pairwise(offsets.tolist())))


def _get_array_views(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Return a zero-copy int64 view of each value in a binary column."""
    return [np.frombuffer(value.as_buffer(), np.int64) for value in column]


def _unpack_binary_column(
    column: pa.Array, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array and per-row offsets."""
    buffers = column.to_pylist()
    return (
        np.frombuffer(b"".join(buffers), dtype),
        sizes_to_offsets(list(map(len, buffers))) // np.dtype(dtype).itemsize,
    )


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, offsets = _unpack_binary_column(batch["terms"], np.int64)
        occurrences = pa.table(
            {"term": terms, "df": batch[COPIES_COL].to_numpy().repeat(np.diff(offsets))}
        )
        doc_freqs = occurrences.group_by("term", use_threads=False).aggregate(
            [("df", "sum")]
        )
        yield from doc_freqs.select(["term", "df_sum"]).rename_columns(
            ["term", "df"]
        ).to_batches()
