"""End-to-end ingestion tests. The input files are synthetic, and one file per feed is deliberately malformed."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from coverbook import tables
from coverbook.book import Book
from coverbook.marts.queries import top_loss_ratio
from coverbook.plans import merge
from coverbook.plans.queries import row_count_audit
from coverbook.plans.refresh import full_refresh
from coverbook.plans.standard_reports import build_overview, standard_reports
from coverbook.storage.warehouse import Warehouse
from tests.support import (
    LOADED_AT,
    create_book,
    claim,
    day,
    money,
    payment,
    policy,
    stop_while_writing,
    collect_sorted_tuples,
    write_files,
)

NOW = LOADED_AT + timedelta(days=30)
ALL_LAYERS = (*tables.RAW_LAYER, *tables.STAGING_LAYER, *tables.MART_LAYER)

_CLAIM = dict(
    policy_id="P1",
    loss_date="2024-02-01",
    reported_date="2024-02-10",
    paid_amount=500,
    cause="Illness",
)
FILES = {
    "policies_1.csv": (
        "policy_id,issue_date,state,product,face_amount,annual_premium,policyholder_id,status\n"
        "P1,2024-01-01,ca,UL,100000,1200,H1,INFORCE\n"
        "P1,2024-01-01,CA,UL,100000.00,1200,H1,Inforce\n"
    ),
    "policies_2.csv": "status,policy_id\nlapsed,P2\npending,P3\n",
    "policies_3.csv": "policy_id,agent\nP8,Smith\n",
    "premium_payments_1.csv": (
        "policy_id,payment_date,amount,payment_method\n"
        "P1,2024-01-01,100,Card\nP1,2024-02-01,450,ACH\nP1,2024-02-01,450,Card\n,,NA,ACH\nP2,,5,ACH\n"
    ),
    "premium_payments_2.csv": "policy_id,amount\nP1,7\n\nP1,seven\nP1,7,7\nP1,seven\n",
    "claims_1.json": json.dumps(
        [_CLAIM | {"claim_id": "C1"}, _CLAIM | {"claim_id": "C2", "paid_amount": -1}]
    ),
    "claims_2.jsonl": '{"claim_id": "C3"}\n',
    "claims_3.json": '[{"claim_id": "C8"},',
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("delivery"), FILES)


@pytest.fixture(scope="module")
def refreshed(spark, delivery, tmp_path_factory):
    """Return a warehouse after an uninterrupted full refresh over pre-existing rows."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    warehouse.append(
        tables.RAW_PAYMENTS, create_book(spark, payments=[payment("P1")]).payments
    )
    full_refresh(warehouse, delivery, NOW)
    return warehouse


def snapshot_tables(warehouse):
    return {
        table.name: collect_sorted_tuples(warehouse.read(table))
        for table in (*ALL_LAYERS, tables.LOADED_FILES)
    }


def test_refresh_builds_marts_from_valid_files_only(refreshed):
    columns = [
        "policy_id",
        "status",
        "total_premiums",
        "n_payments",
        "total_claims",
        "loss_ratio",
    ]
    assert collect_sorted_tuples(refreshed.read(tables.POLICY_MART), *columns) == [
        ("P1", "Inforce", 1000, 3, 500, money("0.5")),
        ("P2", "Lapsed", 0, 0, 0, None),
        ("P3", "Pending", 0, 0, 0, None),
    ]
    assert collect_sorted_tuples(refreshed.read(tables.MONTHLY_MART)) == [
        (day("2024-01-01"), 100, 0, 0),
        (day("2024-02-01"), 900, 500, money("0.5556")),
    ]
    assert collect_sorted_tuples(
        refreshed.read(tables.LOADED_FILES).filter("fault IS NOT NULL")
    ) == [
        ("claims", "claims_3.json", None, "bad_json", NOW),
        ("policies", "policies_3.csv", 1, "bad_header", NOW),
        ("premiums", "premium_payments_2.csv", 4, "bad_record", NOW),
    ]


def test_refresh_recovers_from_failure_in_each_layer(warehouse, delivery, refreshed):
    for attempt, table in enumerate(
        [
            tables.RAW_PAYMENTS,
            tables.STG_POLICIES,
            tables.STG_CLAIMS,
            tables.POLICY_MART,
        ]
    ):
        with stop_while_writing(table):
            full_refresh(warehouse, delivery, NOW + timedelta(hours=attempt))
        assert not warehouse.exists(tables.POLICY_MART)
    run = full_refresh(
        Warehouse(warehouse.spark, warehouse.root), delivery, NOW + timedelta(days=1)
    )

    assert snapshot_tables(warehouse) == snapshot_tables(refreshed)
    for table in ALL_LAYERS:
        assert (
            len(list(Path(warehouse.root, table.name).glob(f"*{run.run_id}*/_SUCCESS")))
            == 1
        )


def test_refresh_resumes_run_unless_input_files_change(warehouse, tmp_path):
    input_dir = write_files(tmp_path / "delivery", FILES)
    first_run = full_refresh(warehouse, input_dir, NOW, stop_after="raw")
    assert (
        full_refresh(warehouse, input_dir, NOW + timedelta(days=1), stop_after="raw")
        == first_run
    )
    assert not warehouse.exists(tables.STG_POLICIES)
    write_files(
        tmp_path / "delivery",
        {"policies_3.csv": "policy_id\nP8\n", "claims_4.json": ""},
    )
    second_run = full_refresh(warehouse, input_dir, NOW, stop_after="staging")
    assert second_run.run_id != first_run.run_id
    assert collect_sorted_tuples(warehouse.read(tables.STG_POLICIES), "policy_id") == [
        ("P1",),
        ("P2",),
        ("P3",),
        ("P8",),
    ]
    assert ("claims_4.json", "bad_json") in collect_sorted_tuples(
        warehouse.read(tables.LOADED_FILES), "file_name", "fault"
    )
    with stop_while_writing(tables.REFRESH_RUNS):
        full_refresh(warehouse, input_dir, NOW, start_over=True)


def test_reports_on_refreshed_warehouse_do_not_scan_raw_tables(
    spark, refreshed, warehouse
):
    reports = standard_reports(refreshed)
    assert not any(
        "/raw_" in path
        for report_df in reports.values()
        for path in report_df.inputFiles()
    )
    assert all(
        "/mart_policy_performance/" in path
        for path in top_loss_ratio(spark, refreshed.root).inputFiles()
    )
    assert collect_sorted_tuples(
        build_overview(reports).filter("place = 1").drop("place")
    ) == [
        ("dq_summary", "claims", "missing_paid_amount", 1, None, None, None),
        ("latest_months", "2024-02-01", None, None, 900, 500, money("0.5556")),
        ("recent_flagged_claims", "C2", "negative_paid_amount", None, None, -1, None),
        ("recent_flagged_payments", "P2", "missing_payment_date", None, 5, None, None),
        ("row_counts", "mart_monthly_trends", None, 2, None, None, None),
        ("top_loss_ratio", "P1", None, None, 1000, 500, money("0.5")),
        ("top_loss_ratio_paying", "P1", None, None, 1000, 500, money("0.5")),
    ]
    with pytest.raises(LookupError, match="holds no"):
        standard_reports(warehouse)


def test_audit_in_named_database_reflects_subsequent_loads(spark, warehouse):
    for table in tables.RAW_LAYER:
        warehouse.create(table)
    for expected_count in (1, 2):
        warehouse.append(
            tables.RAW_PAYMENTS, create_book(spark, payments=[payment("P1")]).payments
        )
        assert ("raw_premium_payments", expected_count) in collect_sorted_tuples(
            row_count_audit(spark, warehouse.root, "followed")
        )


def test_nightly_refresh_propagates_merged_policy_and_claim_to_both_marts(
    spark, warehouse, delivery
):
    initial_book = create_book(
        spark, [policy("P2")], [payment("P1")], [claim("C2", "P2")]
    )
    for table in tables.RAW_LAYER:
        warehouse.append(table, initial_book.raw(table))
    merge.store_current_policies(warehouse, initial_book.policies)
    with stop_while_writing(tables.RAW_CLAIMS):
        merge.nightly_refresh(warehouse, delivery, NOW)
    appended_counts = collect_sorted_tuples(
        merge.nightly_refresh(warehouse, delivery, NOW)
    )
    assert appended_counts == [
        ("raw_claims", 3),
        ("raw_policies", 3),
        ("raw_premium_payments", 3),
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.POLICY_MART),
        "policy_id",
        "status",
        "total_premiums",
        "total_claims",
    ) == [
        ("P1", "Inforce", 550, 500),
        ("P2", "Inforce", 0, 1000),
        ("P2", "Lapsed", 0, 1000),
        ("P3", "Pending", 0, 0),
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.MONTHLY_MART), "premiums", "claims"
    ) == [(100, 0), (450, 1500)]
    assert collect_sorted_tuples(
        warehouse.read(tables.CURRENT_POLICIES)
    ) == collect_sorted_tuples(Book(warehouse.read).current_policies)

    snapshot = snapshot_tables(warehouse)
    merge.nightly_refresh(warehouse, delivery, NOW)
    assert snapshot_tables(warehouse) == snapshot
    with pytest.raises(ValueError, match="advanced beyond"):
        merge.merge_delivery(warehouse, delivery, NOW - timedelta(days=1))


def test_policy_upsert_is_atomic_and_idempotent(warehouse, delivery):
    existing_df = create_book(
        warehouse.spark, [policy("P1"), policy("P2"), policy("P4")]
    ).policies
    merge.store_current_policies(warehouse, existing_df)
    with stop_while_writing(tables.CURRENT_POLICIES):
        merge.upsert_policies(warehouse, delivery, NOW)
    assert collect_sorted_tuples(
        warehouse.read(tables.CURRENT_POLICIES)
    ) == collect_sorted_tuples(existing_df)

    merged_df = merge.upsert_policies(warehouse, delivery, NOW)
    assert collect_sorted_tuples(
        merged_df, "policy_id", "state", "status", "ingested_at", "action"
    ) == [
        ("P1", "CA", "Inforce", LOADED_AT, "unchanged"),
        ("P2", None, "Lapsed", NOW, "updated"),
        ("P3", None, "Pending", NOW, "inserted"),
        ("P4", "CA", "Inforce", LOADED_AT, "kept"),
    ]
    rerun_df = merge.upsert_policies(warehouse, delivery, NOW + timedelta(days=1))
    assert collect_sorted_tuples(rerun_df.drop("action")) == collect_sorted_tuples(
        merged_df.drop("action")
    )


def test_claim_upsert_returns_previous_paid_amount(warehouse, delivery):
    existing_claims = [
        claim("C1", "P1"),
        claim("C2", "P1", amount=9, at=None),
        claim("C2", "P1", amount=8),
        claim("C4", None),
    ]
    merge.store_current_claims(
        warehouse, create_book(warehouse.spark, claims=existing_claims).claims
    )
    merged_df = merge.upsert_claims(warehouse, delivery, NOW)
    assert collect_sorted_tuples(
        merged_df, "claim_id", "action", "previous_paid_amount", "paid_amount"
    ) == [
        ("C1", "unchanged", 500, 500),
        ("C2", "updated", 8, -1),
        ("C3", "inserted", None, None),
        ("C4", "kept", 500, 500),
    ]


def test_payment_merge_inserts_only_new_payments(warehouse, delivery):
    existing_payments = [
        payment("P1"),
        payment("P1"),
        payment(None, None, None, "Check"),
    ]
    warehouse.append(
        tables.RAW_PAYMENTS,
        create_book(warehouse.spark, payments=existing_payments).payments,
    )
    assert collect_sorted_tuples(
        merge.merge_new_payments(warehouse, delivery, NOW)
    ) == [
        ("P1", day("2024-02-01"), 450, "ACH", NOW),
        ("P2", None, 5, "ACH", NOW),
    ]
    assert (
        collect_sorted_tuples(merge.merge_new_payments(warehouse, delivery, NOW)) == []
    )
    assert warehouse.read(tables.RAW_PAYMENTS).count() == 5
