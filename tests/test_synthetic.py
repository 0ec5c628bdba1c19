"""Tests for synthetic data and defect injection: invariants hold exactly, and rates within statistical tolerance."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from coverbook import tables
from coverbook.book import Book
from coverbook.defaults import AS_OF
from coverbook.synthetic import defects, delivery, queries
from coverbook.synthetic import records as made_up
from tests.support import (
    assert_proportion,
    assert_uniform,
    in_order,
    records,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, data):
    return data[request.param]


def current_policies(data_dir):
    return {row["policy_id"]: row for row in run_sql(data_dir, "FROM current_policies")}


def assert_even(values, low, high):
    """Assert that values lie in [low, high] and are uniformly distributed across ten equal-width bins."""
    assert low <= min(values) and max(values) <= high
    assert_uniform(
        [min(int((value - low) * 10 / (high - low)), 9) for value in values], range(10)
    )


def test_generated_policies_match_expected_distributions(spark, data):
    rows = records(queries.generate_test_delivery(spark, data["sf0.1"]))
    n = Book.open(spark, data["sf0.1"]).policies.count()
    assert sorted(row["policy_id"] for row in rows) == [
        f"P{100_000 + i}" for i in range(n)
    ]
    assert_uniform([row["state"] for row in rows], made_up.STATES)
    assert_uniform([row["product"] for row in rows], made_up.PRODUCTS)
    assert_uniform([row["face_amount"] for row in rows], made_up.FACE_AMOUNTS)
    assert_even([(AS_OF - row["issue_date"]).days for row in rows], 30, 2190)
    assert_even(
        [row["annual_premium"] / row["face_amount"] for row in rows],
        Decimal("0.004"),
        Decimal("0.02"),
    )
    assert_even(
        [int(row["policyholder_id"].removeprefix("PH")) for row in rows],
        200_000,
        200_000 + n * 4 // 5,
    )
    for status, percent in made_up.STATUS_PERCENTS.items():
        assert_proportion(
            sum(row["status"] == status for row in rows), n, percent / 100
        )


def test_installments_are_consecutive_and_paid_near_due_dates(spark, folder):
    policies = current_policies(folder)
    rows = records(queries.expand_payment_schedule(spark, folder))
    installments_by_policy = defaultdict(list)
    day_offsets = []
    for row in rows:
        policy = policies[row["policy_id"]]
        due_date = policy["issue_date"] + timedelta(30 * row["installment"])
        installments_by_policy[row["policy_id"]].append(row["installment"])
        day_offsets += (
            [(row["payment_date"] - due_date).days]
            if due_date + timedelta(3) < AS_OF
            else []
        )
        assert row["payment_date"] < AS_OF
        assert row["amount"] == (policy["annual_premium"] / 12).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    assert all(
        sorted(series) == list(range(len(series)))
        for series in installments_by_policy.values()
    )
    assert_uniform(day_offsets, range(-3, 4))
    assert_uniform([row["payment_method"] for row in rows], made_up.PAYMENT_METHODS)


def test_untruncated_schedules_have_6_to_48_installments(spark):
    policies = made_up.generate_policies(spark, 10_000, AS_OF, seed=7)
    counts = (
        made_up.generate_payment_schedule(policies, AS_OF + timedelta(9999), seed=7)
        .groupBy("policy_id")
        .count()
    )
    assert_uniform([count for _, count in collect_sorted_tuples(counts)], range(6, 49))


def test_samples_ten_percent_of_current_policies(spark, folder):
    policies = current_policies(folder)
    sample = records(queries.sample_policies(spark, folder))
    assert (
        len(sample) == len({row["policy_id"] for row in sample}) == len(policies) // 10
    )
    assert all(row == policies[row["policy_id"]] for row in sample)


@pytest.mark.parametrize("book", ["sf0.1", "awkward"])
def test_derived_claims_match_constraints_and_distributions(spark, data, book):
    issue_dates = {
        key: row["issue_date"]
        for key, row in current_policies(data[book]).items()
        if row["issue_date"]
    }
    n = sum(issue_date < AS_OF for issue_date in issue_dates.values()) // 10
    rows = records(queries.derive_claims(spark, data[book]))
    assert sorted(row["claim_id"] for row in rows) == [
        f"C{300_000 + i}" for i in range(n)
    ]
    assert len({row["policy_id"] for row in rows}) == n
    assert max(row["loss_date"] for row in rows) < AS_OF
    start_dates = [issue_dates[row["policy_id"]] for row in rows]
    assert_even(
        [
            (row["loss_date"] - start) / (AS_OF - start)
            for row, start in zip(rows, start_dates)
        ],
        0,
        1,
    )
    assert_even([row["paid_amount"] for row in rows], 1000, 250_000)
    assert_uniform(
        [(row["reported_date"] - row["loss_date"]).days for row in rows], range(46)
    )
    assert_uniform([row["cause"] for row in rows], made_up.CAUSES)


def test_payment_defects_modify_only_amount(spark, folder):
    corrupted_df = queries.inject_payment_defects(spark, folder)
    originals = collect_sorted_tuples(
        corrupted_df, "policy_id", "payment_date", "original_amount", "payment_method"
    )
    assert originals == collect_sorted_tuples(
        Book.open(spark, folder).payments, *tables.PAYMENTS.columns
    )
    rows = records(corrupted_df)
    for row in rows:
        expect_null = row["blanked"] or row["original_amount"] is None
        assert row["amount"] == (
            None
            if expect_null
            else row["original_amount"] * (-1 if row["negated"] else 1)
        )
    assert_proportion(sum(row["negated"] for row in rows), len(rows), 0.01)
    assert_proportion(sum(row["blanked"] for row in rows), len(rows), 0.01)
    assert_proportion(
        sum(row["negated"] and row["blanked"] for row in rows), len(rows), 0.0001
    )


def test_duplicate_payments_match_originals_except_payment_method(spark, folder):
    rows = collect_sorted_tuples(queries.inject_duplicate_payments(spark, folder))
    originals, duplicates = (
        [row[:4] for row in rows if row[4] is is_duplicate]
        for is_duplicate in (False, True)
    )
    assert originals == collect_sorted_tuples(
        Book.open(spark, folder).payments, *tables.PAYMENTS.columns
    )
    assert Counter(row[:3] for row in duplicates) <= Counter(
        row[:3] for row in originals
    )
    assert_proportion(len(duplicates), len(originals), 0.01)
    assert_uniform([method for *_, method in duplicates], made_up.PAYMENT_METHODS)


def test_claim_defects_occur_at_expected_rates(spark, data):
    rows = records(queries.inject_claim_defects(spark, data["sf0.1"]))
    claims = records(Book.open(spark, data["sf0.1"]).claims.drop("ingested_at"))
    assert len(rows) == len(claims)
    unflagged_rows = [row[:6] for row in in_order(rows) if not any(row[6:])]
    assert Counter(unflagged_rows) <= Counter(in_order(claims))
    for flag, rate in {"negated": 0.03, "backdated": 0.02, "orphaned": 0.02}.items():
        assert_proportion(sum(row[flag] for row in rows), len(rows), rate)


def test_claim_defects_match_their_flags(spark, data):
    book = Book.open(spark, data["awkward"])
    policies = current_policies(data["awkward"])
    claims = book.current_claims.select(*tables.CLAIMS.columns)
    originals_by_id = {row["claim_id"]: row for row in records(claims)}
    max_rates = defects.DefectRates(
        negated_claim=1, backdated_claim=1, orphaned_claim=1
    )
    for row in records(
        defects.corrupt_claims(claims, book.current_policies, 7, max_rates)
    ):
        original = originals_by_id.pop(row["claim_id"])
        issue_date = policies.get(original["policy_id"], {}).get("issue_date")
        assert row["policy_id"] not in (None, *policies)
        assert row["paid_amount"] == (
            original["paid_amount"] and -original["paid_amount"]
        )
        assert row["backdated"] is (issue_date is not None)
        if issue_date:
            assert 1 <= (issue_date - row["loss_date"]).days <= 365
        else:
            assert row["loss_date"] == original["loss_date"]
    assert not originals_by_id


def test_output_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def generate_outputs(policies, payments, claims, seed):
        results = (
            made_up.generate_payment_schedule(policies, AS_OF, seed),
            made_up.derive_claims(policies, AS_OF, seed),
            defects.corrupt_payments(payments, seed),
            defects.add_duplicate_payments(payments, seed),
            defects.corrupt_claims(claims, policies, seed),
        )
        return [collect_sorted_tuples(df) for df in results]

    inputs = delivery.generate_records(spark, 500, AS_OF, seed=1)
    baseline = generate_outputs(*inputs, seed=7)
    assert generate_outputs(*[df.repartition(3) for df in inputs], seed=7) == baseline
    assert all(
        original != reseeded
        for original, reseeded in zip(baseline, generate_outputs(*inputs, seed=8))
    )
