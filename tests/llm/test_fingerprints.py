import math
from collections import Counter
from random import Random

import pytest

from coverbook.llm.fingerprints import SAMPLES, fingerprint, estimate_similarity
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, physical_plan, records, collect_sorted_tuples


def generalized_jaccard(text_a: str, text_b: str) -> float:
    a, b = (
        Counter(word for word in text.split() for _ in word)
        for text in (text_a, text_b)
    )
    return (a & b).total() / (a | b).total()


def test_sample_collision_rate_matches_generalized_jaccard(spark):
    rng, n_samples = Random(1), 4000
    shared = generate_text(rng, 200)
    pairs = [
        ("cat " * 9 + "dog", "cat " + "dog " * 9),
        ("cat", "cat cat"),
        ("cat " * 3000, "cat " * 2000),
        ("cat dog", "bird fish"),
        (shared, shared),
        (shared, f"{shared} {shared} {shared}"),
        *[
            (
                f"{shared} {generate_text(rng, size)}",
                f"{shared} {generate_text(rng, size, 'de')}",
            )
            for size in (10, 100, 900)
        ],
    ]
    texts = create_df(spark, "a string, b string", pairs)
    fingerprints = texts.select(
        *[fingerprint(column, n_samples).alias(column) for column in "ab"]
    )
    for pair, row in zip(
        pairs,
        records(fingerprints.select(estimate_similarity("a", "b").alias("estimate"))),
        strict=True,
    ):
        exact = generalized_jaccard(*pair)
        assert row["estimate"] == pytest.approx(
            exact, abs=4 * math.sqrt(exact * (1 - exact) / n_samples) + 1e-3
        )


def test_fingerprint_depends_only_on_text(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    coalesced_df, repartitioned_df = (
        df.select("text", fingerprint("text"))
        for df in (docs.coalesce(1), docs.repartition(14))
    )
    assert collect_sorted_tuples(coalesced_df) == collect_sorted_tuples(
        repartitioned_df
    )
    fingerprints = dict(collect_sorted_tuples(coalesced_df))
    assert {len(value) for value in fingerprints.values()} == {4 * SAMPLES}
    assert (
        fingerprints[None]
        == fingerprints[""]
        == fingerprints["!!! ??? ..."]
        == "0000" * SAMPLES
        != fingerprints["one"]
    )
    assert "Exchange" not in physical_plan(docs.select(fingerprint("text")))


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(Random(2), 100_000)
    df = create_df(
        spark,
        "a string, b string",
        [(prefix, f"{prefix} {generate_text(Random(3), 100_000, 'ru')}")],
    )
    [(similarity,)] = collect_sorted_tuples(
        df.select(*[fingerprint(column).alias(column) for column in "ab"]).select(
            estimate_similarity("a", "b")
        )
    )
    assert 0.3 < similarity < 0.7


def test_empty_input(spark):
    assert collect_sorted_tuples(documents(spark, []).select(fingerprint("text"))) == []
