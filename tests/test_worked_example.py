"""Tests on a dataset small enough to verify by hand, covering every data quality rule and mart edge case."""

from datetime import timedelta

import pytest

from coverbook.marts import rankings
from coverbook.quality import issues
from coverbook.staging import stage
from tests import awkward_book
from tests.support import (
    LOADED_AT,
    create_book,
    claim,
    day,
    in_order,
    money,
    payment,
    policy,
    collect_sorted_tuples,
)

POLICIES = [
    policy("P1", "2024-01-10", "ca", status="INFORCE"),
    policy("P1", "2024-01-10", "CA", status="inforce"),
    policy("P2", "2024-02-01", "tx", status="paid-up"),
    policy("P3", "2024-01-01", "NY", status="Lapsed"),
    policy("P3", "2024-01-01", "NY", status="Lapsed", at=LOADED_AT + timedelta(days=1)),
    policy("P4", None, None, status=None),
    policy("P5", "2024-03-01", "WA", status="Pending"),
    policy("P6", "2024-01-02", "FL"),
]
PAYMENTS = [
    (payment("P1", "2024-01-10", 400), None),
    (payment("P1", "2024-02-09", 300), None),
    (payment("P1", "2024-02-09", 300), None),
    (payment("P1", "2024-03-10", -100), "negative_amount"),
    (payment("P1", None, None), "missing_amount"),
    (payment("P1", None, -5), "negative_amount"),
    (payment("P1", None, 100), "missing_payment_date"),
    (payment("P3", "2024-01-31", 300), None),
    (payment("P4", "2024-03-15", 0), None),
    (payment("P6", "2023-12-31", 50), None),
    (payment("P9", "2024-02-29", 50), None),
]
CLAIMS = [
    (claim("C1", "P1", "2024-01-10", "2024-02-05", "123.45"), None),
    (claim("C2", "P2", "2024-04-20", "2024-05-02", 500), None),
    (claim("C3", "P3", "2024-01-15", "2024-01-20", 100), None),
    (claim("C4", "P9", amount=None), "missing_paid_amount"),
    (claim("C5", "P9", amount=-10), "negative_paid_amount"),
    (claim("C6", "P9"), "unknown_policy_id"),
    (claim("C7", None), "unknown_policy_id"),
    (claim("C8", "P1", "2024-01-09"), "loss_before_issue"),
    (claim("C9", "P4", "2020-01-01", "2024-03-20", 70), None),
    (claim("C10", "P2", None, None, 30), None),
]


@pytest.fixture(scope="module")
def book(spark):
    return create_book(
        spark, POLICIES, [row for row, _ in PAYMENTS], [row for row, _ in CLAIMS]
    )


def test_policies_are_deduplicated_on_all_columns(book):
    assert collect_sorted_tuples(
        book.staged_policies, "policy_id", "state", "status"
    ) == [
        ("P1", "CA", "Inforce"),
        ("P2", "TX", "Paid-Up"),
        ("P3", "NY", "Lapsed"),
        ("P3", "NY", "Lapsed"),
        ("P4", None, None),
        ("P5", "WA", "Pending"),
        ("P6", "FL", "Inforce"),
    ]


def test_payment_staging_preserves_rows_and_flags_first_dq_issue(book):
    assert collect_sorted_tuples(book.staged_payments) == in_order(
        row | {"dq_issue": issue} for row, issue in PAYMENTS
    )
    assert collect_sorted_tuples(book.clean_payments) == in_order(
        row for row, issue in PAYMENTS if issue is None
    )


def test_claim_is_staged_once_per_matching_policy_row(book):
    expected = [(row["claim_id"], issue) for row, issue in CLAIMS] + [("C3", None)]
    assert collect_sorted_tuples(
        book.staged_claims, "claim_id", "dq_issue"
    ) == in_order(expected)


def test_policy_mart_metrics_and_rankings(book):
    columns = [
        "policy_id",
        "total_premiums",
        "n_payments",
        "total_claims",
        "n_claims",
        "loss_ratio",
    ]
    assert [
        tuple(row)
        for row in rankings.top_loss_ratio(book.policy_mart).select(columns).collect()
    ] == [
        ("P3", 300, 1, 200, 2, money("0.6667")),
        ("P3", 300, 1, 200, 2, money("0.6667")),
        ("P1", 1000, 3, money("123.45"), 1, money("0.1235")),
        ("P6", 50, 1, 0, 0, 0),
        ("P2", 0, 0, 530, 2, None),
        ("P4", 0, 1, 70, 1, None),
        ("P5", 0, 0, 0, 0, None),
    ]
    paying_policies = rankings.top_loss_ratio_paying(book.policy_mart).collect()
    assert [row.policy_id for row in paying_policies] == ["P3", "P3", "P1", "P6"]


def test_monthly_mart_includes_orphaned_payments_gaps_and_null_month(book):
    assert [
        tuple(row) for row in rankings.latest_months(book.monthly_mart).collect()
    ] == [
        (None, 0, 30, None),
        (day("2024-05-01"), 0, 500, None),
        (day("2024-03-01"), 0, 70, None),
        (day("2024-02-01"), 650, money("123.45"), money("0.1899")),
        (day("2024-01-01"), 700, 200, money("0.2857")),
        (day("2023-12-01"), 50, 0, 0),
    ]


def test_issue_summary(book):
    assert [
        tuple(row)
        for row in issues.issue_summary(
            book.staged_payments, book.counted_claims
        ).collect()
    ] == [
        ("claims", "unknown_policy_id", 2),
        ("claims", "loss_before_issue", 1),
        ("claims", "missing_paid_amount", 1),
        ("claims", "negative_paid_amount", 1),
        ("premiums", "negative_amount", 2),
        ("premiums", "missing_amount", 1),
        ("premiums", "missing_payment_date", 1),
    ]


def test_counted_claims_expand_to_staged_claims(spark):
    book = create_book(spark, *awkward_book.rows(seed=2))
    counted_rows = collect_sorted_tuples(book.counted_claims)
    assert in_order(
        row for *row, count in counted_rows for _ in range(count)
    ) == collect_sorted_tuples(book.staged_claims)
    assert len(counted_rows) <= 2 * book.claims.count()


def test_policy_staging_is_idempotent(spark):
    staged_df = create_book(spark, *awkward_book.rows(seed=2)).staged_policies
    assert collect_sorted_tuples(
        stage.stage_policies(staged_df.union(staged_df))
    ) == collect_sorted_tuples(staged_df)
