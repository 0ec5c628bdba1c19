import math
import os
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import broadcast, collect_list, spark_partition_id
from tokenizers import Tokenizer

from coverbook.llm import packing, queries
from coverbook.llm.bm25 import CorpusIndex, count_terms
from coverbook.llm.packing import pack_documents, build_padded_sequences
from coverbook.llm.tokens import Encoder
from coverbook.operators.copies import COPIES_COL
from coverbook.session import settings
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    deterministic_settings,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.default_tokenizer())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture
def scored_words(spark, monkeypatch) -> list[list[int]]:
    """Capture the document word counts in each partition of the first BM25 search."""
    df_class = type(spark.range(0))
    partition_word_counts = []
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, function, schema):
        if getattr(function, "__name__", None) == "rank" and not partition_word_counts:
            partitions_df = df.groupBy(spark_partition_id()).agg(collect_list("words"))
            partition_word_counts.extend(
                word_counts for _, word_counts in partitions_df.collect()
            )
        return original_map_in_arrow(df, function, schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return partition_word_counts


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, offsets = encoder.encode(texts)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert np.array_equal(ids[start:end], reference_token_ids(tokenizer, text)[:-1])


def sequence_sizes(pieces: list[dict]) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous from offset 0."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sizes[piece["sequence_id"]] and piece["length"] > 0
        sizes[piece["sequence_id"]] += piece["length"]
    return list(sizes.values())


def assert_nearest_neighbours(texts: list[list[str]], pieces_df) -> None:
    """Replay the packing and assert that each retrieved document had the top BM25 score among those still unused."""
    term_counts = list(map(Counter, texts))
    doc_freq = Counter(word for counts in term_counts for word in counts)
    avg_doc_length = np.mean(list(map(len, texts)))
    idf = {
        word: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5))
        for word, n in doc_freq.items()
    }

    def bm25(seed: int, candidate: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(texts[candidate]) / avg_doc_length)
        return sum(
            idf[word] * 2.2 * n / (n + length_norm)
            for word, n in term_counts[candidate].items()
            if word in term_counts[seed]
        )

    unused_ids = set(range(len(texts)))
    packing_order = collect_sorted_tuples(
        pieces_df.filter("start = 0"),
        "sequence_id",
        "offset",
        "doc_id",
        "seed_id",
        "bm25",
    )
    for _, _, doc_id, seed, score in packing_order:
        if seed is not None:
            assert score == pytest.approx(bm25(seed, doc_id), rel=1e-5)
            assert score == pytest.approx(
                max(bm25(seed, candidate) for candidate in unused_ids), rel=1e-5
            )
        unused_ids.remove(doc_id)
    assert (
        not unused_ids
        and sum(seed is None for *_, seed, _ in packing_order) < len(texts) / 8
    )


EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\x1c\u3000'aéж1!",
    "  ",
    "\n\n",
    "'s",
    "The",
    "<|endoftext|>",
]


@deterministic_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_encoder_matches_tokenizer_on_vocabulary_and_common_characters(encoders):
    encoder, tokenizer = encoders
    words = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    pairs = map(str.__add__, words, map(str.strip, Random(0).sample(words, len(words))))
    char_samples = (f"{c} a{c}b 1{c}2 {c}{c}.\n{c}'s" for c in map(chr, range(0x600)))
    assert_same_ids(
        encoder, tokenizer, [" ".join(words), " ".join(pairs), " ".join(char_samples)]
    )


def test_every_token_is_packed_exactly_once(spark, tokenizer):
    rng = Random(15)
    duplicate_text = generate_text(rng, 30)
    rows = [
        (n, generate_text(rng, rng.randint(1, 300), rng.choice([*SYLLABLES])))
        for n in range(150)
    ]
    rows += (
        [(200 + n, duplicate_text) for n in range(100)]
        + [(7, duplicate_text)] * 200
        + edge_case_rows(30_000)
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    pieces_df = pack_documents(
        docs_df, queries.default_tokenizer(), sequence_tokens=256, shard_chars=40_000
    )
    pieces = records(pieces_df)

    packed_tokens = Counter(
        (piece["doc_id"], *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece["ids"]), piece["start"])
    )
    assert packed_tokens == Counter(
        (row[0], *token)
        for row in rows
        for token in enumerate(reference_token_ids(tokenizer, row[1]))
    )
    sizes = sequence_sizes(pieces)
    shards = {piece["sequence_id"] >> 32 for piece in pieces}
    assert (
        max(sizes) == 256 and sum(sizes) > 0.98 * 256 * len(sizes) and len(shards) > 5
    )
    assert (
        len(
            {
                piece["sequence_id"] >> 32
                for piece in pieces
                if 200 <= (piece["doc_id"] or 0) < 300
            }
        )
        > 1
    )
    repacked_df = pack_documents(
        docs_df.repartition(3),
        queries.default_tokenizer(),
        sequence_tokens=256,
        shard_chars=40_000,
    )
    assert collect_sorted_tuples(repacked_df) == collect_sorted_tuples(pieces_df)

    sequences = {
        row["sequence_id"]: row
        for row in records(build_padded_sequences(pieces_df, 9, 256))
    }
    assert all(
        unpack_token_ids(row["ids"])[row["n_tokens"] :] == [9] * (256 - row["n_tokens"])
        for row in sequences.values()
    )
    assert all(
        sequences[row["sequence_id"]]["ids"][4 * row["offset"] :].startswith(row["ids"])
        for row in pieces
    )


def test_each_seed_retrieves_nearest_unused_neighbour(spark):
    rng = Random(16)
    vocabulary = [f"word{n}" for n in range(60)]
    term_counts = [
        Counter(rng.choices(vocabulary, k=rng.randint(2, 14))) for _ in range(80)
    ]
    doc_freq = Counter(word for counts in term_counts for word in counts)
    avg_doc_length = np.mean([counts.total() for counts in term_counts])

    def bm25(seed: int, candidate: int) -> float:
        length_norm = 1.2 * (
            0.25 + 0.75 * term_counts[candidate].total() / avg_doc_length
        )
        idf = {
            word: math.log(1 + (80 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            for word in term_counts[seed]
        }
        return sum(
            weight
            * 2.2
            * term_counts[candidate][word]
            / (term_counts[candidate][word] + length_norm)
            for word, weight in idf.items()
        )

    docs_df = documents(
        spark,
        [(n, " ".join(counts.elements())) for n, counts in enumerate(term_counts)],
    )
    pieces_df = pack_documents(
        docs_df, queries.default_tokenizer(), sequence_tokens=64
    ).filter("start = 0")
    unused_ids = set(range(80))
    packing_order = collect_sorted_tuples(
        pieces_df, "sequence_id", "offset", "doc_id", "seed_id", "bm25"
    )
    for _, _, doc_id, seed, score in packing_order:
        if seed is not None:
            assert score == pytest.approx(bm25(seed, doc_id), rel=1e-5)
            assert score == pytest.approx(
                max(bm25(seed, candidate) for candidate in unused_ids), rel=1e-5
            )
        unused_ids.remove(doc_id)
    assert not unused_ids and sum(seed is None for *_, seed, _ in packing_order) < 10


def test_seed_retrieves_nearest_neighbour_across_shards(spark):
    rng = Random(17)
    texts = [
        [f"word{rng.randrange(60)}" for _ in range(rng.randint(2, 14))]
        for _ in range(200)
    ]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    pieces_df = pack_documents(
        docs_df, queries.default_tokenizer(), sequence_tokens=64, shard_chars=5000
    )
    assert (
        len(
            {
                sequence_id >> 32
                for (sequence_id,) in collect_sorted_tuples(pieces_df, "sequence_id")
            }
        )
        > 15
    )
    assert_nearest_neighbours(texts, pieces_df)


def test_long_seed_query_uses_all_terms(spark):
    rng = Random(18)
    texts = [
        [f"word{rng.randrange(2000)}" for _ in range(rng.randint(100, 400))]
        for _ in range(60)
    ]
    assert min(len(set(text)) for text in texts) > 90
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    assert_nearest_neighbours(
        texts, pack_documents(docs_df, queries.default_tokenizer())
    )


def test_search_is_repeated_when_seed_hits_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr(packing, "SEARCH_HITS", 1)
    texts = [["shared"] * (1 + n % 3) + [f"word{n}"] for n in range(100)]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    assert_nearest_neighbours(
        texts, pack_documents(docs_df, queries.default_tokenizer(), sequence_tokens=100)
    )


def test_seeds_are_processed_in_doc_id_order(spark):
    docs_df = documents(spark, [(n, f"word{n}") for n in range(600)])
    pieces_df = pack_documents(docs_df, queries.default_tokenizer()).filter("start = 0")
    assert [
        doc_id
        for *_, doc_id in collect_sorted_tuples(
            pieces_df, "sequence_id", "offset", "doc_id"
        )
    ] == list(range(600))


def test_limiting_terms_per_search_pass_preserves_result(spark, monkeypatch):
    rng = Random(19)
    texts = [
        [f"word{term_id}" for term_id in rng.sample(range(1000), 100)]
        for _ in range(30)
    ]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    single_pass_result = collect_sorted_tuples(
        pack_documents(docs_df, queries.default_tokenizer())
    )
    original_queries = CorpusIndex._queries
    seeds_per_pass = []

    def spy_queries(index, seeds):
        seeds_per_pass.append(len(seeds))
        return original_queries(index, seeds)

    monkeypatch.setattr(CorpusIndex, "_queries", spy_queries)
    monkeypatch.setattr("coverbook.llm.bm25.PASS_TERMS", 1000)
    assert (
        collect_sorted_tuples(pack_documents(docs_df, queries.default_tokenizer()))
        == single_pass_result
    )
    assert seeds_per_pass == [10, 10, 10]


def test_flushing_pieces_in_batches_preserves_result(spark, monkeypatch):
    rng = Random(23)
    rows = [(n, generate_text(rng, 60)) for n in range(40)] + edge_case_rows(600)
    pack = partial(
        pack_documents, documents(spark, rows), queries.default_tokenizer(), 0, 32, 4000
    )
    single_batch_result = collect_sorted_tuples(pack())
    original_create_df = spark.createDataFrame
    batch_sizes = []

    def spy_create_df(table, *schema):
        batch_sizes.append(len(table))
        return original_create_df(table, *schema)

    monkeypatch.setattr(spark, "createDataFrame", spy_create_df)
    monkeypatch.setattr(packing, "HELD_PIECES", 64, raising=False)
    assert collect_sorted_tuples(pack()) == single_batch_result
    assert max(batch_sizes) == 64 < len(single_batch_result) / 3


def test_building_inverted_query_index_uses_bounded_memory(spark, monkeypatch):
    rng = Random(24)
    n_seeds = 400
    words_per_seed = 1000
    texts = [
        " ".join(
            f"word{term_id}" for term_id in rng.sample(range(5000), words_per_seed)
        )
        for _ in range(n_seeds)
    ]
    original_queries = CorpusIndex._queries
    peak_bytes = []

    def trace_query_memory(index, seeds):
        tracemalloc.start()
        try:
            return original_queries(index, seeds)
        finally:
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

    monkeypatch.setattr(CorpusIndex, "_queries", trace_query_memory)
    pack_documents(
        documents(spark, list(enumerate(texts))), queries.default_tokenizer()
    )
    assert max(peak_bytes) < 28 * n_seeds * words_per_seed


def test_corpus_written_by_one_task_is_searched_in_parallel(spark, monkeypatch):
    rng = Random(25)
    rows = [(n, " ".join(map(str, rng.sample(range(10**6), 800)))) for n in range(1000)]
    original_search = CorpusIndex.search
    partition_sizes = []

    def spy_search(index, *args):
        partition_sizes.extend(
            size
            for _, size in index._texts.groupBy(spark_partition_id()).count().collect()
        )
        return original_search(index, *args)

    monkeypatch.setattr(CorpusIndex, "search", spy_search)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 1, "spark.sql.files.maxPartitionBytes": 2**21},
    ):
        pack_documents(documents(spark, rows), queries.default_tokenizer())
    assert max(partition_sizes) < len(rows) / 2


def test_documents_with_common_prefix_are_spread_across_partitions(
    spark, monkeypatch, scored_words
):
    rng = Random(28)
    rows = [
        (
            n,
            " ".join(
                ["zeta"] * (n % 4 == 0) + [*map(str, rng.sample(range(10**6), 50))]
            ),
        )
        for n in range(1200)
    ]
    monkeypatch.setitem(packing._SPARK_CONF, "parquet.block.size", 2**14)
    with settings(
        spark, {"spark.sql.shuffle.partitions": 1, "spark.sql.files.openCostInBytes": 0}
    ):
        pack_documents(documents(spark, rows), queries.default_tokenizer())
    assert len(scored_words) > 1
    assert all(
        0.15 < word_counts.count(51) / len(word_counts) < 0.35
        for word_counts in scored_words
    )


def test_skewed_file_sizes_produce_balanced_partitions(spark, tmp_path, scored_words):
    rng = Random(29)
    texts = [" ".join(map(str, rng.sample(range(10**6), 100))) for _ in range(3000)]
    keys = np.arange(len(texts))
    term_counts = count_terms(texts)
    table = pa.table({"key": keys, COPIES_COL: np.ones_like(keys), **term_counts})
    for file_index, part in enumerate(
        [table[:10], table[10:20], table[20:30], table[30:]]
    ):
        pq.write_table(part, tmp_path / f"{file_index}.parquet", row_group_size=50)
    index = CorpusIndex(
        spark.read.parquet(str(tmp_path)), keys, term_counts["n_terms"].to_numpy()
    )
    assert index.search(keys[[5]], keys, 1)[5][0].tolist() == [5]
    partition_sizes = list(map(len, scored_words))
    assert sum(partition_sizes) == len(texts) and max(partition_sizes) < 0.6 * len(
        texts
    )


def test_stored_terms_and_token_ids_are_smaller_than_raw_text(
    spark, monkeypatch, tmp_path
):
    rng = Random(30)
    rows = [(n, generate_text(rng, 400)) for n in range(1000)]
    monkeypatch.setattr(
        "coverbook.storage.scratch._shared_folder", lambda _: str(tmp_path)
    )
    pack_documents(documents(spark, rows), queries.default_tokenizer())
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert 0 < stored_bytes < sum(len(text) for _, text in rows)


def test_top_k_is_complete_when_all_hits_are_in_one_partition(spark):
    # Only documents in the first partition contain "rare", and each scores lower on it than the previous one.
    texts = ["rare" + f" own{n}" * n for n in range(200)] + [
        f"other own{n}" for n in range(200, 1200)
    ]
    keys = np.arange(len(texts))
    term_counts = count_terms(texts)
    terms_df = spark.createDataFrame(
        pa.table({"key": keys, COPIES_COL: np.ones_like(keys), **term_counts})
    )
    range_partitioned_df = (
        spark.range(0, len(texts), 1, 6).toDF("key").join(broadcast(terms_df), "key")
    )
    rankings = CorpusIndex(
        range_partitioned_df, keys, term_counts["n_terms"].to_numpy()
    ).search(keys[[5, 300]], keys, 150)
    assert list(rankings) == [5, 300]
    assert rankings[5][0].tolist() == list(range(150)) and rankings[300][
        0
    ].tolist() == list(range(200, 350))


def test_pruning_corpus_between_searches_preserves_result(spark, monkeypatch):
    rng = Random(27)
    texts = [
        " ".join(f"word{term_id}" for term_id in rng.sample(range(300), 20))
        for _ in range(320)
    ]
    pack = partial(
        pack_documents,
        documents(spark, list(enumerate(texts))),
        queries.default_tokenizer(),
        0,
        256,
    )
    monkeypatch.setattr(packing, "SEARCH_HITS", 80**2)
    full_scan_result = collect_sorted_tuples(pack())
    original_search = CorpusIndex.search
    scanned_counts = []
    paths = []

    def spy_search(index, *args):
        scanned_counts.append(index._texts.count())
        paths.append(Path(urlparse(index._texts.inputFiles()[0]).path))
        return original_search(index, *args)

    monkeypatch.setattr(CorpusIndex, "search", spy_search)
    monkeypatch.setattr("coverbook.llm.bm25._NARROW_TERMS", 0, raising=False)
    assert collect_sorted_tuples(pack()) == full_scan_result
    assert scanned_counts[0] == len(texts) and scanned_counts[-1] < len(texts) / 3
    assert [path.exists() for path in paths] == [
        count == len(texts) for count in scanned_counts
    ]


def test_query_returns_token_id_checksum_for_each_piece(spark, data, tokenizer):
    token_ids_by_doc = {
        row["doc_id"]: reference_token_ids(tokenizer, row["text"])
        for row in read_rows(data["sf0.001"], "documents")
    }
    pieces = records(queries.packed_pieces(spark, data["sf0.001"]))
    for piece in pieces:
        token_ids = np.array(token_ids_by_doc[piece["doc_id"]], "<u4")
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]].tobytes()
        )
        assert piece["doc_tokens"] == len(token_ids)
    sizes = sequence_sizes(pieces)
    assert sum(sizes) == sum(map(len, token_ids_by_doc.values())) and len(
        sizes
    ) == math.ceil(sum(sizes) / 1024)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_documents(spark, rows):
    pieces_df = pack_documents(documents(spark, rows), queries.default_tokenizer())
    assert collect_sorted_tuples(pieces_df, "doc_id", "offset", "ids") == [
        (row[0], row[0] - 1, bytes(4)) for row in rows
    ]


def test_duplicate_rows_are_spread_across_shards(spark):
    docs_df = documents(
        spark,
        [(None, "the same row")] * 60_000
        + [(None, "another text"), (1, "the same row")],
    )
    pieces = records(
        pack_documents(docs_df, queries.default_tokenizer(), shard_chars=2**20).drop(
            "ids"
        )
    )
    assert sum(piece["start"] == 0 for piece in pieces) == 60_002
    assert sum(piece["length"] for piece in pieces) == 60_001 * 4 + 3
    shard_sizes = np.bincount([piece["sequence_id"] >> 32 for piece in pieces])
    assert shard_sizes.max() < 0.1 * len(pieces)
