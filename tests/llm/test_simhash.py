import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64

from coverbook.llm import queries
from coverbook.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
    simhash,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import (
    create_df,
    in_order,
    physical_plan,
    records,
    collect_sorted_tuples,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    """Return (doc ID, fingerprint, minimum ID in the connected component) per row, by brute force."""
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    hashed_rows = [
        (row[0], fingerprint) for row, fingerprint in zip(rows, fingerprints)
    ]
    rows_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in hashed_rows
        if doc_id is not None
    ]
    return [
        (
            *row,
            min(
                (
                    doc_id
                    for doc_id, fingerprint in rows_with_id
                    if fingerprint in components[row[1]]
                ),
                default=None,
            ),
        )
        for row in hashed_rows
    ]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def drifting() -> list[tuple]:
    """Return near-duplicate chains built from successive edits to one text, plus duplicates and edge-case rows."""
    rng = Random(4)
    words, rows = generate_text(rng, 500).split(), []
    for doc_id in rng.sample(range(500), 60):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "de")
        rows.append((doc_id, " ".join(words), "en", "site"))
    duplicate_text = generate_text(rng, 50)
    return (
        rows
        + [
            (600 + n, duplicate_text.upper() if n % 2 else duplicate_text, "en", "site")
            for n in range(30)
        ]
        + edge_case_rows(20_000)
    )


def test_groups_match_brute_force_reference(spark, drifting):
    expected = reference_groups(drifting)
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(expected, 2)
    )
    groups_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, drifting))
    )
    assert collect_sorted_tuples(groups_df) == in_order(
        (doc_id, to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in expected
    )


def test_query_matches_brute_force_reference(spark, data):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(data["sf0.001"], "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_groups(rows)
    ]
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, data["sf0.001"])
    ) == in_order(expected)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    [(fingerprint, spark_hash)] = collect_sorted_tuples(
        documents(spark, [(1, "grüß dich")]).select(simhash("text"), xxhash64("text"))
    )
    assert fingerprint == spark_hash


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_finds_all_pairs_in_oversized_buckets(spark, distance):
    rng = Random(distance)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [
        rng.sample(range(0, 64, 5 if n % 2 else 1), rng.randint(0, 5))
        for n in range(500)
    ]
    fingerprints = sorted(
        {
            to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    pairs_df = find_near_duplicate_pairs(
        create_df(spark, "fingerprint long", [(value,) for value in fingerprints]),
        distance,
        max_bucket=16,
    )
    assert collect_sorted_tuples(pairs_df.distinct()) == expected
    assert not re.search("Cartesian|NestedLoop", physical_plan(pairs_df))


def test_deduplication_keeps_one_unmodified_row_per_group(spark, drifting):
    docs_df = with_conflicting_columns(documents(spark, drifting))
    deduplicated_rows = records(drop_near_duplicates(docs_df))
    input_rows = records(docs_df)
    assert all(row in input_rows for row in deduplicated_rows)
    # The two documents with ID 900 each form their own group, as does the document with a null ID.
    group_ids = [
        (group_id,)
        for group_id in {group_id for _, _, group_id in reference_groups(drifting)}
    ]
    assert in_order((row["doc_id"],) for row in deduplicated_rows) == in_order(
        [*group_ids, (900,)]
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        collect_sorted_tuples(group_near_duplicates(empty_df))
        == collect_sorted_tuples(drop_near_duplicates(empty_df))
        == []
    )
