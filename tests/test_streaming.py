"""Streaming tests. Each stream is restarted for every input batch and fails once during a micro-batch write."""

import os
import time
from datetime import timedelta
from itertools import count

import pytest

from coverbook import tables
from coverbook.session import settings
from coverbook.staging.rules import flagged_rows
from coverbook.streaming import cover, intake
from coverbook.streaming.jobs import start_stream
from coverbook.streaming.lapses import lapse_alerts
from tests import awkward_book
from tests.support import (
    LOADED_AT,
    create_book,
    claim,
    day,
    payment,
    physical_plan,
    stop_while_writing,
    collect_sorted_tuples,
    write_files,
    write_rows,
)

POLICIES, PAYMENTS, CLAIMS = awkward_book.rows(seed=3)


@pytest.fixture
def arrive(warehouse, tmp_path):
    """Return a helper that lands a batch and runs a stream, first failing one write to ``fail_on`` if given."""
    batch_ids = count()

    def land_and_run(stream_name, payments=(), claims=(), fail_on=None):
        file_name = f"{next(batch_ids)}.parquet"
        write_rows(
            tmp_path / "landing" / tables.RAW_PAYMENTS.name / file_name,
            tables.RAW_PAYMENTS,
            payments,
        )
        write_rows(
            tmp_path / "landing" / tables.RAW_CLAIMS.name / file_name,
            tables.RAW_CLAIMS,
            claims,
        )
        if fail_on:
            with stop_while_writing(fail_on):
                start_stream(
                    stream_name, str(tmp_path / "landing"), warehouse
                ).awaitTermination()
        start_stream(
            stream_name, str(tmp_path / "landing"), warehouse
        ).awaitTermination()

    return land_and_run


@pytest.mark.parametrize(
    ("name", "table", "batch_result"),
    [
        ("stage_claims", tables.STG_CLAIMS, "staged_claims"),
        ("monthly_trends", tables.MONTHLY_MART, "monthly_mart"),
        ("policy_totals", tables.POLICY_TOTALS, "policy_totals"),
    ],
)
def test_stream_output_matches_batch_job(
    spark, warehouse, arrive, name, table, batch_result
):
    book = create_book(spark, POLICIES, PAYMENTS, CLAIMS)
    warehouse.replace(tables.STG_POLICIES, book.staged_policies)
    arrive(name, PAYMENTS[::2], CLAIMS[:100])
    arrive(name, PAYMENTS[1::2], CLAIMS[100:], fail_on=table)
    assert collect_sorted_tuples(warehouse.read(table)) == collect_sorted_tuples(
        getattr(book, batch_result)
    )


def test_failure_between_staging_and_review_writes_creates_no_duplicates(
    spark, warehouse, arrive
):
    arrive("stage_payments", PAYMENTS[::2], fail_on=tables.PAYMENT_REVIEW)
    arrive("stage_payments", PAYMENTS[1::2])
    staged_df = create_book(spark, payments=PAYMENTS).staged_payments
    assert collect_sorted_tuples(
        warehouse.read(tables.STG_PAYMENTS)
    ) == collect_sorted_tuples(staged_df)
    assert collect_sorted_tuples(
        warehouse.read(tables.PAYMENT_REVIEW)
    ) == collect_sorted_tuples(flagged_rows(staged_df))


def test_deduplicates_payments_after_batch_replay(warehouse, arrive, tmp_path):
    arrive(
        "unique_payments",
        [payment("P1"), payment("P1"), payment(None), payment("P2", amount=-1)],
    )
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    (tmp_path / "warehouse/_checkpoints/unique_payments/commits/0").unlink()
    (tmp_path / "warehouse/_checkpoints/unique_payments/commits/.0.crc").unlink()
    arrive(
        "unique_payments",
        [
            payment("P1", method="Card", at=LOADED_AT + timedelta(days=999)),
            payment("p1", at=None),
        ],
    )
    stored_rows = collect_sorted_tuples(
        warehouse.read(tables.UNIQUE_PAYMENTS),
        "policy_id",
        "payment_method",
        "ingested_at",
    )
    assert stored_rows == [("P1", "ACH", LOADED_AT), ("p1", "ACH", None)]


def test_late_rows_are_counted_in_all_seven_sliding_windows(warehouse, arrive):
    arrive(
        "quality_windows",
        [
            payment("P1", amount=None, at=LOADED_AT + timedelta(days=6)),
            payment("P1", at=None),
        ],
    )
    arrive(
        "quality_windows",
        [payment("P1", None, -1), payment("P1", None)],
        fail_on=tables.QUALITY_WINDOWS,
    )
    counts = [(2, 0, 1, 1)] * 6 + [(3, 1, 1, 1)] + [(1, 1, 0, 0)] * 6
    expected = [
        (LOADED_AT.date() + timedelta(days=offset), *row)
        for offset, row in enumerate(counts, -6)
    ]
    assert collect_sorted_tuples(warehouse.read(tables.QUALITY_WINDOWS)) == expected


def test_late_arriving_payment_updates_existing_claim_coverage(warehouse, arrive):
    def read_coverage():
        return collect_sorted_tuples(
            warehouse.read(tables.CLAIM_COVER),
            "claim_id",
            "n_payments",
            "premiums",
            "unpaid_cover",
        )

    loss_date = day("2024-03-01")
    outside_window, inside_window = (
        [payment("P1", loss_date - timedelta(days)) for days in offsets]
        for offsets in ((61, -1), (60, 0, 0))
    )
    arrive(
        "claim_cover_check",
        outside_window,
        [claim("C1", "P1", loss_date), claim(None, "P1", loss_date)],
    )
    assert read_coverage() == [("C1", 0, 0, True)]
    arrive(
        "claim_cover_check",
        inside_window,
        [claim("C1", "P1", loss_date), claim("C2", "P1", loss_date)],
        fail_on=tables.CLAIM_COVER,
    )
    arrive(
        "claim_cover_check",
        [],
        [claim("C3", "P1", loss_date + timedelta(1)), claim("C4", "P2", loss_date)],
    )
    assert read_coverage() == [
        ("C1", 3, 300, False),
        ("C2", 3, 300, False),
        ("C3", 3, 300, False),
        ("C4", 0, 0, True),
    ]


def test_late_arriving_payments_shorten_split_and_retract_lapse_alerts(
    warehouse, arrive
):
    start = day("2024-01-01")

    def make_payments(**offsets_by_policy):
        return [
            payment(policy_id, start + timedelta(offset))
            for policy_id, offsets in offsets_by_policy.items()
            for offset in offsets
        ]

    def get_alerts(as_of_offset):
        rows = collect_sorted_tuples(
            lapse_alerts(warehouse, start + timedelta(as_of_offset))
        )
        return [
            (policy_id, *[date and (date - start).days for date in dates])
            for policy_id, *dates in rows
        ]

    arrive(
        "watch_lapses",
        make_payments(
            shortened=[0, 200],
            split=[0, 200],
            withdrawn=[100, 200],
            steady=[80, 140, 200],
        ),
    )
    assert get_alerts(260) == [
        ("shortened", 0, 61, 200),
        ("split", 0, 61, 200),
        ("withdrawn", 100, 161, 200),
    ]
    arrive(
        "watch_lapses",
        make_payments(shortened=[60], split=[61], withdrawn=[150], stopped=[199]),
        fail_on=tables.LAPSE_WATCH,
    )
    assert get_alerts(260) == [
        ("shortened", 60, 121, 200),
        ("split", 0, 61, 61),
        ("split", 61, 122, 200),
        ("stopped", 199, 260, None),
    ]
    assert get_alerts(121) == [("shortened", 60, 121, None), ("split", 0, 61, 61)]


def test_each_payment_file_is_loaded_once(warehouse, tmp_path):
    def run_stream():
        intake.load_payment_files(
            landing_dir, warehouse, clock=lambda: LOADED_AT
        ).awaitTermination()

    # The files are synthetic, and b.csv is deliberately malformed.
    landing_dir = write_files(
        tmp_path / "landing",
        {"a.csv": "policy_id,amount\nP1,1\nP1,1", "b.csv": "amount\n2\ntwo"},
    )
    run_stream()
    write_files(tmp_path / "landing", {"c.csv": "amount,policy_id\n3,NA"})
    with stop_while_writing(tables.RAW_PAYMENTS):
        run_stream()
    run_stream()
    stored_rows = collect_sorted_tuples(
        warehouse.read(tables.RAW_PAYMENTS_WITH_FILE),
        "file_name",
        "policy_id",
        "amount",
        "ingested_at",
    )
    assert stored_rows == [
        ("a.csv", "P1", 1, LOADED_AT),
        ("a.csv", "P1", 1, LOADED_AT),
        ("c.csv", None, 3, LOADED_AT),
    ]
    validation_results = collect_sorted_tuples(
        warehouse.read(tables.LOADED_FILES), "file_name", "fault"
    )
    assert validation_results == [
        ("a.csv", None),
        ("b.csv", "bad_value"),
        ("c.csv", None),
    ]


def test_claim_validation_raises_when_policy_table_is_missing(arrive):
    with pytest.raises(LookupError, match="stg_policies"):
        arrive("monthly_trends", claims=[claim("C1", "P1")])


def backdate(path, days=400):
    os.utime(path, (time.time() - days * 86400,) * 2)


def test_backdated_parquet_file_is_loaded_once_after_restart(
    warehouse, arrive, tmp_path
):
    arrive("stage_payments", [payment("new")])
    backdated_path = tmp_path / "landing" / tables.RAW_PAYMENTS.name / "old.parquet"
    write_rows(backdated_path, tables.RAW_PAYMENTS, [payment("old")])
    backdate(backdated_path)
    arrive("stage_payments")
    arrive("stage_payments")
    assert collect_sorted_tuples(warehouse.read(tables.STG_PAYMENTS), "policy_id") == [
        ("new",),
        ("old",),
    ]


def test_backdated_csv_files_are_loaded_once_in_bounded_batches(warehouse, tmp_path):
    def run_stream():
        intake.load_payment_files(
            landing_dir, warehouse, max_batch_bytes=15
        ).awaitTermination()

    landing_dir = write_files(tmp_path / "landing", {"new.csv": "policy_id\nP1"})
    run_stream()
    for policy_id in ("P2", "P3"):
        write_files(
            tmp_path / "landing", {f"{policy_id}.csv": f"policy_id\n{policy_id}"}
        )
        backdate(tmp_path / "landing" / f"{policy_id}.csv")
    run_stream()
    run_stream()
    assert collect_sorted_tuples(warehouse.read(tables.RAW_PAYMENTS), "policy_id") == [
        ("P1",),
        ("P2",),
        ("P3",),
    ]
    assert len(warehouse.tags(tables.RAW_PAYMENTS)) == 3


def test_zero_byte_file_is_rejected_once(warehouse, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", {"cut off.csv": "", "sound.csv": "policy_id\nP1"}
    )
    intake.load_payment_files(landing_dir, warehouse).awaitTermination()
    query = intake.load_payment_files(
        landing_dir, warehouse, interval="100 milliseconds"
    )
    write_files(tmp_path / "landing", {"later.csv": ""})
    query.processAllAvailable()
    query.stop()
    validation_results = collect_sorted_tuples(
        warehouse.read(tables.LOADED_FILES), "file_name", "n_records", "fault"
    )
    assert validation_results == [
        ("cut off.csv", 0, "bad_header"),
        ("later.csv", 0, "bad_header"),
        ("sound.csv", 1, None),
    ]


def test_premium_lookup_for_claims_prunes_partitions_and_pushes_down_date_filters(
    spark, warehouse
):
    payment_dates = [
        "1999-12-01",
        "2020-01-01",
        "2023-12-31",
        "2024-01-01",
        "2024-03-01",
        "2024-03-02",
    ]
    claims = [claim("C1", "P1", "2024-03-01"), claim("C2", "P1", "2000-01-01")]
    book = create_book(
        spark,
        payments=[payment("P1", payment_date) for payment_date in payment_dates],
        claims=claims,
    )
    daily_df = book.payments.selectExpr(
        "*",
        "1 AS n_payments",
        "amount AS premiums",
        "year(payment_date) AS payment_year",
    )
    for batch_filter in ("payment_year < 2024", "payment_year = 2024", "false"):
        warehouse.append(tables.DAILY_PREMIUMS, daily_df.filter(batch_filter))
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        premiums_df = cover.read_premiums_for_claims(warehouse, book.claims)
        partition_filters, _, pushed_filters = (
            physical_plan(premiums_df)
            .partition("PartitionFilters")[2]
            .partition("PushedFilters")
        )
    assert (
        "payment_year" in partition_filters
        and "GreaterThanOrEqual(payment_date,2024-01-01)" in pushed_filters
    )
    assert collect_sorted_tuples(premiums_df, "payment_date") == [
        (day(payment_dates[index]),) for index in (0, 3, 4)
    ]
