"""Test exports to files and database tables for downstream consumers. The edge-case strings are synthetic."""

import csv
import io

import pytest

from coverbook import tables
from coverbook.sources import exports
from coverbook.sources.feeds import CLAIM_FEED
from tests.support import (
    create_book,
    claim,
    payment,
    collect_sorted_tuples,
    write_files,
)

EDGE_CASE_STRINGS = [
    "#1",
    " a ",
    " ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "NA",
    "null",
    "a\nb",
    "\r",
    "\r\n",
    "\ufeff",
    "\0",
    "😀",
]


def get_marts_by_table(book):
    return {
        tables.POLICY_MART: book.policy_mart,
        tables.MONTHLY_MART: book.monthly_mart,
    }


def read_csv_rows(directory):
    """Return the header and sorted records of a directory's CSV files, parsed as an external consumer would."""
    files = [
        list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
        for path in directory.glob("*.csv")
    ]
    (header,) = {tuple(rows[0]) for rows in files}
    return list(header), sorted(record for rows in files for record in rows[1:])


def test_csv_export_preserves_edge_case_strings_and_overwrites_on_rerun(
    spark, tmp_path
):
    payments_df = create_book(
        spark, payments=[payment(text, method=text) for text in EDGE_CASE_STRINGS]
    ).payments
    (tmp_path / "notes.txt").write_text("not ours")
    for _ in range(2):
        assert exports.write_csv(payments_df, tables.PAYMENTS, str(tmp_path)) == len(
            EDGE_CASE_STRINGS
        )

    assert collect_sorted_tuples(
        exports.read_csv(spark, tables.PAYMENTS, str(tmp_path))
    ) == collect_sorted_tuples(payments_df.drop("ingested_at"))
    expected = sorted(
        [text, "2024-01-01", "100.00", text] for text in EDGE_CASE_STRINGS
    )
    assert read_csv_rows(tmp_path / "premium_payments") == (
        tables.PAYMENTS.columns,
        expected,
    )
    assert (tmp_path / "notes.txt").exists()


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    output_dir = write_files(tmp_path, {"premium_payments/north.csv": "policy_id\nP1"})
    with pytest.raises(FileExistsError, match="north.csv"):
        exports.write_csv(create_book(spark).payments, tables.PAYMENTS, output_dir)
    assert (tmp_path / "premium_payments/north.csv").exists()


def test_json_export_passes_feed_validation(spark, tmp_path):
    rows = [claim(text, "", cause=text) for text in EDGE_CASE_STRINGS] + [
        claim(None, None, None, None, None, None)
    ]
    claims_df = create_book(spark, claims=rows).claims
    for _ in range(2):
        exports.write_json_lines(claims_df, tables.CLAIMS, str(tmp_path))

    assert collect_sorted_tuples(
        exports.read_json_lines(spark, tables.CLAIMS, str(tmp_path))
    ) == collect_sorted_tuples(claims_df.drop("ingested_at"))
    validation_results = collect_sorted_tuples(
        CLAIM_FEED.validate_files(CLAIM_FEED.delivered_files(spark, str(tmp_path)))
    )
    assert {error for *_, error in validation_results} == {None}
    assert sum(n_records for _, n_records, _ in validation_results) == len(rows)
