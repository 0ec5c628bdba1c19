import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from coverbook.llm import bm25


def test_full_search_has_bounded_memory_per_task():
    rng, n_queries, n_words = Random(20), 4096, 20
    texts = [
        " ".join(f"word{number}" for number in rng.sample(range(500), n_words))
        for _ in range(n_queries)
    ]
    doc_ids = np.arange(n_queries)
    batch = pa.record_batch({"key": doc_ids, **bm25.count_terms(texts)})
    vocabulary, term_indices = np.unique(
        np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int64),
        return_inverse=True,
    )
    postings = np.sort(term_indices << 32 | doc_ids.repeat(n_words))
    queries = bm25._Queries(
        n_queries, vocabulary, np.ones(len(vocabulary)), postings, n_words
    )

    tracemalloc.start()
    try:
        top_hits = bm25._select_top_hits(
            queries.hits([batch], doc_ids, doc_ids), n_queries, 512
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal((~top_hits.max(axis=1)).astype(np.uint32), doc_ids)
    assert peak_bytes < 64 * 2**20


def test_matrix_product_excludes_terms_in_many_queries_but_few_documents():
    terms, query_ids = np.arange(3), np.arange(100)
    postings = (terms[:, None] << 32 | query_ids).ravel()
    queries = bm25._Queries(
        len(query_ids), terms, -np.log([0.001, 0.5, 0.002]), postings, 10
    )
    assert queries._common.tolist() == [1]


def test_per_language_matrix_products_match_reference_scores():
    # Synthetic corpus: two languages sharing one word, some mixed-language texts, and one empty text.
    rng = Random(26)
    languages = [[f"{language}{number}" for number in range(100)] for language in "ab"]
    texts = [["both", *rng.sample(rng.choice(languages), 15)] for _ in range(400)]
    texts += [rng.sample(languages[0] + languages[1], 16) for _ in range(10)] + [[]]
    doc_ids = np.arange(len(texts))
    batch = pa.record_batch(
        {"key": doc_ids, **bm25.count_terms(list(map(" ".join, texts)))}
    )
    terms = np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int64)
    vocabulary, term_indices, doc_freq = np.unique(
        terms, return_inverse=True, return_counts=True
    )
    idf = np.log(len(texts) / doc_freq)
    query_ids = doc_ids.repeat(list(map(len, texts)))
    queries = bm25._Queries(
        len(texts), vocabulary, idf, np.sort(term_indices << 32 | query_ids), 16
    )
    assert len(set(queries._common)) > 180

    doc_term_matrix = np.zeros((len(texts), len(vocabulary)))
    doc_term_matrix[query_ids, term_indices] = 1
    hits = np.hstack(
        list(queries.hits([batch[:0], batch[:150], batch[150:]], doc_ids, doc_ids))
    )[queries.rows]
    hits = np.take_along_axis(hits, (~hits).astype(np.uint32).argsort(), axis=1)
    np.testing.assert_allclose(
        (hits >> 32).astype(np.int32).view(np.float32),
        doc_term_matrix * idf @ doc_term_matrix.T,
        rtol=1e-6,
    )


@pytest.mark.parametrize("depth", [1, 7, 30, 200])
def test_selects_top_hits_across_uneven_batches(depth):
    hits = np.random.default_rng(21).permutation(300).reshape(3, 100) + 1
    top_hits = bm25._select_top_hits(np.split(hits, [1, 1, 8, 60], axis=1), 3, depth)
    assert np.array_equal(
        np.sort(top_hits), np.sort(np.pad(hits, [(0, 0), (0, depth)]))[:, -depth:]
    )


@pytest.mark.parametrize("size", [0, 1, 2, 500])
def test_hash_lookup_handles_prefix_collisions(size):
    rng = np.random.default_rng(22)
    values = np.concatenate(
        [
            rng.integers(-(2**63), 2**63, 500),
            np.arange(-250, 250),
            [-(2**63), 2**63 - 1],
        ]
    )
    known_hashes = np.sort(rng.choice(values, size, replace=False))
    value_indices, hash_indices = bm25._Hashes(known_hashes).find(values)
    assert np.array_equal(value_indices, np.flatnonzero(np.isin(values, known_hashes)))
    assert np.array_equal(known_hashes[hash_indices], values[value_indices])
