from datetime import timedelta

import pytest

from coverbook import tables
from coverbook.plans import incremental
from tests.support import (
    LOADED_AT,
    create_book,
    claim,
    day,
    payment,
    policy,
    stop_while_writing,
    collect_sorted_tuples,
)

SECOND = LOADED_AT + timedelta(days=1)
THIRD = LOADED_AT + timedelta(days=2)


@pytest.fixture(scope="module")
def book(spark):
    """Build a book where P1 never changes, P2 arrives after its payment and claim, and P3 is loaded twice."""
    return create_book(
        spark,
        [
            policy("P1"),
            policy("P2", at=SECOND),
            policy("P3", at=None),
            policy("P3", at=THIRD),
        ],
        [
            payment("P1"),
            payment("P2"),
            payment("P3", at=SECOND),
            payment("P3", "2024-03-01", 0, at=THIRD),
        ],
        [
            claim("C1", "P1"),
            claim("C2", "P2"),
            claim("C3", "P3"),
            claim("C4", "P3", reported=None, at=SECOND),
        ],
    )


def test_incremental_refresh_matches_full_rebuild_after_partial_failure(
    warehouse, book
):
    incremental.advance_policy_mart(warehouse, book, SECOND)
    assert ("C2", "unknown_policy_id") in collect_sorted_tuples(
        warehouse.read(tables.STG_CLAIMS), "claim_id", "dq_issue"
    )
    with stop_while_writing(tables.STG_CLAIMS):
        incremental.advance_policy_mart(warehouse, book, THIRD)
    incremental.advance_policy_mart(warehouse, book)

    rebuilt_dfs = (
        book.staged_policies,
        book.staged_payments,
        book.staged_claims,
        book.policy_mart,
    )
    for table, expected_df in zip(
        (*tables.STAGING_LAYER, tables.POLICY_MART), rebuilt_dfs
    ):
        assert collect_sorted_tuples(warehouse.read(table)) == collect_sorted_tuples(
            expected_df
        )
    refreshed = dict(
        collect_sorted_tuples(
            warehouse.read(tables.POLICY_MART_WITH_REFRESHED), "policy_id", "refreshed"
        )
    )
    assert refreshed == {"P1": False, "P2": True, "P3": True}

    tags_before_rerun = [warehouse.tags(table) for table in tables.WAREHOUSE_TABLES]
    for cutoff in (SECOND, THIRD, None):
        incremental.advance_policy_mart(warehouse, book, cutoff)
    assert [
        warehouse.tags(table) for table in tables.WAREHOUSE_TABLES
    ] == tags_before_rerun


def test_restatement_is_recorded_exactly_once_and_merged(warehouse, book):
    incremental.advance_monthly_mart(warehouse, book, SECOND)
    with stop_while_writing(tables.MONTHLY_MART):
        incremental.advance_monthly_mart(warehouse, book)
    for _ in range(2):
        incremental.advance_monthly_mart(warehouse, book)

    columns = ["month", "old_premiums", "new_premiums", "old_claims", "new_claims"]
    assert collect_sorted_tuples(warehouse.read(tables.RESTATEMENTS), *columns) == [
        (day("2024-01-01"), 200, 300, 0, 0),
        (day("2024-02-01"), 0, 0, 1000, 2000),
        (day("2024-03-01"), None, 0, None, 0),
        (None, None, 0, None, 1000),
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.MONTHLY_MART)
    ) == collect_sorted_tuples(book.monthly_mart)


def test_interrupted_restatement_completes_before_next_restatement(warehouse, book):
    incremental.advance_monthly_mart(warehouse, book, SECOND)
    with stop_while_writing(tables.MONTHLY_MART):
        incremental.advance_monthly_mart(warehouse, book, THIRD)
    incremental.advance_monthly_mart(warehouse, book)

    february_df = warehouse.read(tables.RESTATEMENTS).filter("month = '2024-02-01'")
    assert collect_sorted_tuples(february_df, "old_claims", "new_claims") == [
        (1000, 1500),
        (1500, 2000),
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.MONTHLY_MART)
    ) == collect_sorted_tuples(book.monthly_mart)
