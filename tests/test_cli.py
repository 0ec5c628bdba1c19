"""End-to-end tests that operate a warehouse through the CLI."""

import re
from typing import get_args

import pytest

from coverbook import cli, tables
from coverbook.reports import discover_queries
from coverbook.storage import scratch
from coverbook.streaming import jobs
from tests.support import payment, write_files, write_rows


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns the printed table rows."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main(list(map(str, args)))
        lines = re.findall(r"(?m)^\|(.*)\|$", capsys.readouterr().out)
        return [[cell.strip() for cell in line.split("|")] for line in lines[1:]]

    return run_command


def test_nightly_loads_keep_marts_up_to_date(run, tmp_path):
    def write_delivery(name, payments):
        # Synthetic test data.
        file_contents = {
            "policies.csv": "policy_id\nP1" if name == "monday" else "policy_id",
            "premium_payments.csv": "policy_id,payment_date,amount\n" + payments,
            "claims.jsonl": "\n",
        }
        return write_files(tmp_path / name, file_contents)

    warehouse = tmp_path / "warehouse"
    run(
        "load",
        write_delivery("monday", "P1,2025-01-06,10"),
        warehouse,
        "--tag",
        "monday",
        "--load-time",
        "2025-01-07",
    )
    run("advance", warehouse)
    assert run(
        "merge",
        write_delivery("tuesday", "P1,2025-01-06,10\nP1,2025-01-07,5"),
        warehouse,
    ) == [
        ["raw_policies", "0"],
        ["raw_premium_payments", "1"],
        ["raw_claims", "0"],
    ]
    assert (
        len(
            run(
                "salvage",
                write_delivery("wednesday", "P1,2025-01-08,1\nP1,yesterday,1"),
                warehouse,
            )
        )
        == 1
    )
    assert run("compact", warehouse)
    run("advance", warehouse)
    marts_sql = "SELECT total_premiums FROM mart_policy_performance UNION ALL SELECT premiums FROM mart_monthly_trends"
    assert run("sql", warehouse, marts_sql) == [["16.00"], ["16.00"]]


def test_report_accepts_options_and_writes_parquet(spark, run, data, tmp_path):
    run(
        "report",
        "claims_triangle",
        data["sf0.001"],
        "--valuation-date",
        "2021-12-31",
        "--out",
        tmp_path / "out",
    )
    assert (
        spark.read.parquet(str(tmp_path / "out"))
        .selectExpr("year(max(loss_quarter))")
        .first()[0]
        == 2021
    )


def test_report_cleans_up_scratch_files(run, data, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: str(tmp_path))
    assert run("report", "policyholder_networks", data["sf0.001"])
    assert not list(tmp_path.iterdir())


def test_stream_processes_available_data_and_terminates(run, tmp_path):
    write_rows(
        tmp_path / "landing/raw_premium_payments/1.parquet",
        tables.RAW_PAYMENTS,
        [payment("P1", amount=-1)],
    )
    run("stream", "stage_payments", tmp_path / "landing", tmp_path / "warehouse")
    assert run("audit", tmp_path / "warehouse") == [
        ["payment_review", "1", "1"],
        ["stg_premium_payments", "1", "1"],
    ]


def test_export_from_missing_warehouse_fails_without_output(run, tmp_path):
    with pytest.raises(LookupError, match="holds no mart_policy_performance"):
        run("export", tmp_path / "warehuose", tmp_path / "export")
    assert not (tmp_path / "export").exists()


@pytest.mark.parametrize(
    ("command", "names"),
    [("report", discover_queries()), ("stream", get_args(jobs.StreamName))],
)
def test_help_lists_all_reports_and_streams(capsys, command, names):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert set(names) <= set(re.findall(r"\w+", capsys.readouterr().out))
