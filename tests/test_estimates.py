"""Validate estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from coverbook import tables
from coverbook.estimates import bootstrap, queries, sketches
from coverbook.quality.queries import sample_flagged_rows
from tests.support import (
    create_book,
    claim,
    in_order,
    payment,
    policy,
    records,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def folder(request, data):
    return data[request.param]


def test_paying_policy_counts_are_estimated_from_compact_stored_sketches(
    spark, folder, warehouse
):
    exact_rows = run_sql(
        folder,
        """SELECT grain, if(grain = 'all', NULL, date_trunc(replace(grain, 'all', 'year'), payment_date))::DATE,
            count(*), count(DISTINCT policy_id)
        FROM clean_payments, (VALUES ('month'), ('year'), ('all')) AS grains (grain)
        WHERE policy_id IS NOT NULL GROUP BY ALL""",
    )
    estimates = collect_sorted_tuples(
        queries.approx_paying_policies(spark, folder, warehouse.root)
    )
    for (*period, estimate), (*expected_period, exact_count) in zip(
        estimates, in_order(exact_rows), strict=True
    ):
        assert period == expected_period
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)
    assert all(
        len(row["payers"]) < 20_000
        for row in records(warehouse.read(tables.PAYER_SKETCHES))
    )


def test_quantile_rank_error_is_within_tolerance(spark, folder):
    groups = run_sql(
        folder,
        """SELECT if(is_payment, 'premiums', 'claims'), year(entry_date), list_sort(list(paid_in + paid_out))
        FROM cash_flows GROUP BY ALL""",
    )
    amounts = {(dataset, year): values for dataset, year, values in in_order(groups)}
    estimates = collect_sorted_tuples(queries.approx_amount_quantiles(spark, folder))
    assert [row[:3] for row in estimates] == [
        (*group, percentile) for group in amounts for percentile in sketches.PERCENTILES
    ]
    for dataset, year, percentile, n, amount in estimates:
        values, tolerance = amounts[dataset, year], n / 1000 + 1
        min_rank = bisect_left(values, amount) + 1
        max_rank = bisect_right(values, amount)
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * n / 100 <= max_rank + tolerance


def test_bootstrap_matches_normal_approximation(spark, folder):
    policies = run_sql(
        folder, "FROM deduplicated_policy_performance WHERE total_premiums > 0"
    )
    intervals = records(queries.loss_ratio_intervals(spark, folder))
    assert {row["product"]: row["n_policies"] for row in intervals} == Counter(
        row["product"] for row in policies
    )
    for interval in intervals:
        product_rows = [
            row for row in policies if row["product"] == interval["product"]
        ]
        claims, premiums = (
            [float(row[name]) for row in product_rows]
            for name in ("total_claims", "total_premiums")
        )
        ratio = sum(claims) / sum(premiums)
        standard_error = math.dist(
            claims, [ratio * premium for premium in premiums]
        ) / sum(premiums)
        assert float(interval["loss_ratio"]) == pytest.approx(ratio, abs=0.00005)
        assert 0 <= interval["lower_bound"] <= interval["upper_bound"]
        if sum(amount > 0 for amount in claims) >= 100:
            assert interval["lower_bound"] == pytest.approx(
                ratio - 1.96 * standard_error, abs=standard_error
            )
            assert interval["upper_bound"] == pytest.approx(
                ratio + 1.96 * standard_error, abs=standard_error
            )


def test_bootstrap_interval_is_deterministic_and_has_zero_width_for_single_policy(
    spark,
):
    policy_ids = [f"P{i}" for i in range(30)]
    policies = [
        policy(policy_id, product=None if policy_id == "P0" else "UL")
        for policy_id in policy_ids
    ]
    claims = [
        claim(policy_id, policy_id, amount=f"{i}.07")
        for i, policy_id in enumerate(policy_ids)
    ]
    mart_df = create_book(
        spark,
        policies,
        [payment(policy_id, amount="0.30") for policy_id in policy_ids],
        claims,
    ).policy_mart
    intervals = collect_sorted_tuples(
        bootstrap.compute_loss_ratio_intervals(mart_df, seed=7)
    )
    assert (
        collect_sorted_tuples(
            bootstrap.compute_loss_ratio_intervals(mart_df.repartition(5), seed=7)
        )
        == intervals
    )
    assert intervals[-1][3:] == (7 / 30, 7 / 30)


def test_review_sample_contains_staged_rows_for_every_dq_issue(spark, folder):
    sample_df = sample_flagged_rows(spark, folder)
    summary = in_order(run_sql(folder, "FROM dq_summary"))
    expected_ranks = [
        (dataset, issue, i + 1, n)
        for dataset, issue, n in summary
        for i in range(min(n, 25))
    ]
    sampled_rows = collect_sorted_tuples(sample_df)
    assert [row[:4] for row in sampled_rows] == expected_ranks
    flagged_rows = in_order(
        run_sql(folder, "FROM staged_rows WHERE dq_issue IS NOT NULL")
    )
    assert Counter(row[:2] + row[4:] for row in sampled_rows) <= Counter(flagged_rows)
