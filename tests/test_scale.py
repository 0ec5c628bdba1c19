"""Test the query plan properties that determine whether a job scales on a large cluster."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from coverbook.actuarial import causes
from coverbook.book import Book
from coverbook.marts import queries as marts
from coverbook.operators.copies import explode_copies
from coverbook.operators.joins import lookup_join, prefilter_by_key
from coverbook.operators.salting import salted_lookup_join
from coverbook.quality import issues
from coverbook.session import settings
from coverbook.sources import lines
from tests.support import (
    create_book,
    claim,
    executed_plan,
    create_df,
    policy,
    collect_sorted_tuples,
)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 600_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id"
    )


def get_largest_partition_share(df):
    sizes = [
        size
        for _, size in collect_sorted_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_salting_distributes_hot_key_across_partitions(spark, no_broadcast, skewed):
    lookup_df = spark.range(5000).selectExpr("id AS key", "id AS value")
    assert get_largest_partition_share(skewed.join(lookup_df, "key")) > 0.33
    assert (
        get_largest_partition_share(
            salted_lookup_join(skewed, lookup_df, "key", "inner")
        )
        < 0.2
    )


def test_lookup_join_on_aggregate_allows_aqe_skew_join(spark, no_broadcast, skewed):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(joined_df.agg(F.sum("count"), F.sum("id")))


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr("coverbook.operators.joins.SIEVE_WORDS", 64)
    df = spark.range(40_000).selectExpr("string(nullif(id % 20000, 0)) AS key", "id")
    keys_df = df.filter("id % 100 = 0")
    filtered_df = prefilter_by_key(df, keys_df, "key")
    assert collect_sorted_tuples(
        filtered_df.filter("id % 100 = 0")
    ) == collect_sorted_tuples(keys_df)
    assert filtered_df.count() < 2000
    assert not re.search(r"SortMergeJoin|ShuffledHashJoin", executed_plan(filtered_df))


def test_many_to_many_policy_claim_counts_avoid_join_explosion(spark):
    n, start = 50_000, date(2020, 1, 1)
    policies = [
        policy("P1", start + timedelta(i % 1000), holder=f"H{i}") for i in range(n)
    ]
    book = create_book(
        spark,
        policies,
        claims=[claim(f"C{i}", "P1", start + timedelta(249)) for i in range(n)],
    )
    assert book.counted_claims.count() == 2 * n
    assert collect_sorted_tuples(book.policy_totals, "n_claims") == [(n * n // 4,)]
    assert collect_sorted_tuples(
        causes.compute_cause_statistics(book.clean_claims), "n_claims", "median_paid"
    ) == [(n * n // 4, 500)]
    summary_df = issues.issue_summary(book.staged_payments, book.counted_claims)
    assert collect_sorted_tuples(summary_df) == [
        ("claims", "loss_before_issue", n * n * 3 // 4)
    ]


def test_explode_copies_distributes_high_count_row_across_partitions(spark):
    copy_counts = [("few", 3), ("many", 1_000_001), ("one", 1), ("some", 101)]
    exploded_df = explode_copies(
        create_df(spark, "name string, copies long", copy_counts)
    )
    assert collect_sorted_tuples(exploded_df.groupBy("name").count()) == copy_counts
    assert get_largest_partition_share(exploded_df) < 0.2


def test_copy_indices_are_contiguous_across_chunks(spark):
    copy_counts = [("few", 3), ("many", 25_000), ("none", 0)]
    exploded_df = explode_copies(
        create_df(spark, "name string, copies long", copy_counts), "copy"
    )
    assert collect_sorted_tuples(exploded_df) == [
        (name, copy_index) for name, n in copy_counts for copy_index in range(n)
    ]


def test_claims_with_null_policy_id_are_distributed_across_partitions(
    spark, no_broadcast
):
    claims = [claim(f"C{i}", None, amount=i) for i in range(4000)]
    counted_claims_df = create_book(
        spark, [policy("P1"), policy(None)], claims=claims
    ).counted_claims
    assert collect_sorted_tuples(
        counted_claims_df.groupBy("dq_issue").sum("copies")
    ) == [("unknown_policy_id", 4000)]
    assert get_largest_partition_share(counted_claims_df) < 0.2


def test_policy_ranking_scans_each_table_once_without_global_sort(
    spark, data, no_broadcast
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = executed_plan(marts.top_loss_ratio(spark, data["sf0.001"]))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    (payments_scan,) = [line for line in scans if "raw_premium_payments" in line]
    assert len(scans) == 3
    assert (
        "GreaterThanOrEqual(amount,0.00)" in payments_scan
        and "IsNotNull(payment_date)" in payments_scan
    )
    assert "payment_method" not in payments_scan and "ingested_at" not in payments_scan
    assert "TakeOrderedAndProject" in plan
    assert not re.search(
        "rangepartitioning|SinglePartition|Broadcast|Cartesian|Python", plan
    )


def test_current_policies_applies_partial_window_limit_before_shuffle(spark, data):
    assert re.search(
        "WindowGroupLimit .* Partial",
        executed_plan(Book.open(spark, data["sf0.001"]).current_policies),
    )
