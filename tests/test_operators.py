"""Test generic operators against plain Python on skewed inputs, where one key holds a third of the rows."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import col, desc

from coverbook.operators.components import connected_components
from coverbook.operators.joins import lookup_join
from coverbook.operators.percentiles import exact_percentiles
from coverbook.operators.ranking import top_rows
from coverbook.operators.running import BLOCK_COL, running_sum, with_range_blocks
from coverbook.operators.salting import estimate_hot_keys, salted_lookup_join
from coverbook.operators.sampling import sample_per_stratum, sample_exact_fraction
from coverbook.operators.versions import join_version_as_of, build_scd2_versions
from coverbook.session import settings
from tests.support import assert_proportion, create_df, in_order, collect_sorted_tuples


@pytest.fixture
def many_blocks(spark):
    """Disable AQE coalescing, which would collapse small inputs into one partition and therefore one block."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 23,
        },
    ):
        yield


def generate_skewed_key(rng):
    return "hot" if rng.random() < 1 / 3 else f"k{rng.randrange(30)}"


def test_lookup_join_distinguishes_null_and_empty_keys(spark):
    df = create_df(spark, "k string", [("a",), ("",), (None,), ("b",)])
    lookup_df = create_df(
        spark, "k string, v int", [("a", 1), ("a", 2), ("", 3), (None, 4)]
    )
    expected_non_null = [("", 3), ("a", 1), ("a", 2), ("b", None)]
    assert collect_sorted_tuples(lookup_join(df, lookup_df, ["k"])) == [
        *expected_non_null,
        (None, None),
    ]
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, ["k"], nulls_match=True)
    ) == [*expected_non_null, (None, 4)]
    assert collect_sorted_tuples(lookup_join(df, lookup_df, ["k"], "anti")) == [
        ("b",),
        (None,),
    ]
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, ["k"], "inner", provided=col("v") > 1)
    ) == [("", 3), ("a", 2)]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    rng = random.Random(1)
    df = create_df(
        spark,
        "k string, n int",
        [(generate_skewed_key(rng), n % 200) for n in range(600)] + [(None, 1)] * 5,
    )
    lookup_df = create_df(
        spark,
        "k string, v int",
        [("hot", 1), ("hot", 2), ("k1", 3), ("k2", 4), (None, 5)],
    )
    assert collect_sorted_tuples(
        salted_lookup_join(df, lookup_df, "k", how, hot=["hot", "k2", "k3"])
    ) == collect_sorted_tuples(df.join(lookup_df, "k", how))


def test_only_frequent_keys_are_hot(spark):
    df = spark.range(600_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS k"
    )
    assert estimate_hot_keys(df, "k") == [-1]


def test_running_sum_accumulates_across_blocks(spark, many_blocks):
    rng = random.Random(2)
    rows = sorted(
        (generate_skewed_key(rng), ts, rng.randint(-9, 9)) for ts in range(900)
    )
    blocks_df = with_range_blocks(
        create_df(spark, "k string, at int, v long", rows), ["k"], ["at"]
    )
    assert blocks_df.filter("k = 'hot'").select(BLOCK_COL).distinct().count() > 5

    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        sums = list(accumulate(value for *_, value in group))
        expected += [
            (*row, running_total, sums[-1]) for row, running_total in zip(group, sums)
        ]
    assert (
        collect_sorted_tuples(
            running_sum(
                blocks_df, ["k"], ["at"], "v", running="so_far", overall="all"
            ).drop(BLOCK_COL)
        )
        == expected
    )


def test_scd2_versions_and_as_of_join_across_blocks(spark, many_blocks):
    rng = random.Random(3)
    observations = [("steady", ts, "a" if ts < 150 else None) for ts in range(300)]
    observations += [
        (generate_skewed_key(rng), ts, rng.choice(["a", "a", "a", "b", None]))
        for ts in range(0, 900, 2)
    ]
    expected = []
    for key, group in groupby(sorted(observations), key=lambda row: row[0]):
        changes = [next(run) for _, run in groupby(group, key=lambda row: row[2])]
        end_times = [ts for _, ts, _ in changes[1:]] + [None]
        expected += [
            (key, version, value, ts, valid_to)
            for version, ((_, ts, value), valid_to) in enumerate(
                zip(changes, end_times), 1
            )
        ]
    versions_df = build_scd2_versions(
        create_df(spark, "k string, at int, v string", observations), "k", "at", ["v"]
    )
    assert collect_sorted_tuples(versions_df) == expected

    def get_version_as_of(key, ts):
        candidates = [
            version
            for k, version, _, valid_from, _ in expected
            if k == key and ts is not None and valid_from <= ts
        ]
        return max(candidates, default=None)

    lookups = [
        (generate_skewed_key(rng), rng.randrange(-5, 905)) for _ in range(300)
    ] + [("hot", None), (None, 5)]
    joined_df = join_version_as_of(
        create_df(spark, "k string, at int", lookups),
        versions_df,
        "k",
        "at",
        ["version"],
    )
    assert collect_sorted_tuples(joined_df) == in_order(
        (key, ts, get_version_as_of(key, ts)) for key, ts in lookups
    )


def test_percentiles_are_exact_and_weighted_by_copies(spark):
    rng = random.Random(4)
    rows = [
        (generate_skewed_key(rng), rng.randint(-5000, 5000), rng.choice([1, 1, 7]))
        for _ in range(1000)
    ]
    percentiles = {"low": 1, "median": 50, "top": 100}
    expected = []
    for key, group in groupby(sorted(rows), key=lambda row: row[0]):
        values = [value for _, value, copies in group for _ in range(copies)]
        expected.append(
            (
                key,
                len(values),
                *[
                    values[math.ceil(p * len(values) / 100) - 1]
                    for p in percentiles.values()
                ],
            )
        )
    with_nulls_df = create_df(
        spark, "k string, v int, copies long", [*rows, ("hot", None, 5), (None, 1, 1)]
    )
    assert (
        collect_sorted_tuples(exact_percentiles(with_nulls_df, ["k"], "v", percentiles))
        == expected
    )


def test_top_rows_counts_each_copy_toward_limit(spark):
    df = create_df(
        spark,
        "score int, name string, copies long",
        [(9, None, 1), (9, "b", 2), (5, "a", 10**12)],
    )
    actual = [tuple(row) for row in top_rows(df, desc("score"), 5).collect()]
    assert actual == [(9, "b"), (9, "b"), (9, None), (5, "a"), (5, "a")]


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = random.Random(5).sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *[(1000, leaf) for leaf in range(1001, 1300)],
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    nodes_by_component = {}
    for node, component in collect_sorted_tuples(
        connected_components(create_df(spark, "a int, b int", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(400)),
        list(range(1000, 1300)),
        [2000, 2001],
    ]


@pytest.mark.parametrize("n", [0, 9, 10, 25_019])
def test_fraction_sample_has_exact_size_and_contiguous_indices(spark, n):
    sampled_rows = collect_sorted_tuples(
        sample_exact_fraction(spark.range(n), "id", Fraction(1, 10), seed=7)
    )
    assert sorted(index for _, index in sampled_rows) == list(range(n // 10))
    assert len(dict(sampled_rows)) == n // 10


def test_fraction_sample_is_uniform_deterministic_and_independent_across_seeds(spark):
    def sample_ids(df, seed):
        return {
            row_id
            for row_id, _ in collect_sorted_tuples(
                sample_exact_fraction(df, "id", Fraction(1, 10), seed)
            )
        }

    df = spark.range(20_000)
    sample = sample_ids(df, 7)
    assert sample_ids(df.repartition(5), 7) == sample
    assert_proportion(len(sample & sample_ids(df, 8)), len(sample), 0.1)
    for count in Counter(row_id // 2000 for row_id in sample).values():
        assert_proportion(count, 2000, 0.1)


def test_stratified_sample_gives_each_copy_equal_probability(spark):
    population = {"single": 1, "double": 2, "many": 7}
    n_strata = 3000
    k = 3
    rows = [
        (stratum, name, copies)
        for stratum in range(n_strata)
        for name, copies in population.items()
    ]
    sample_df = sample_per_stratum(
        create_df(spark, "stratum int, name string, copies long", rows),
        ["stratum"],
        k,
        seed=7,
    )
    sampled_rows = collect_sorted_tuples(
        sample_df, "stratum", "sample_no", "stratum_size", "name"
    )
    assert [row[:3] for row in sampled_rows] == [
        (stratum, sample_no, 10)
        for stratum in range(n_strata)
        for sample_no in range(1, k + 1)
    ]

    sample_counts = Counter((stratum, name) for stratum, _, _, name in sampled_rows)
    for name, copies in population.items():
        for hits in range(k + 1):
            probability = (
                math.comb(copies, hits)
                * math.comb(10 - copies, k - hits)
                / math.comb(10, k)
            )
            count = sum(
                sample_counts[stratum, name] == hits for stratum in range(n_strata)
            )
            assert_proportion(count, n_strata, probability)
            assert probability or not count
