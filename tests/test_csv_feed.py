"""Test CSV parsing and validation. All files are synthetic, and many are intentionally malformed."""

import csv
import gzip
import io
import random
from datetime import date
from decimal import Decimal

import pytest

from coverbook.session import settings
from coverbook.sources import csv_feed, multiline_csv
from coverbook.sources.feeds import PAYMENT_FEED
from coverbook.tables import PAYMENTS
from tests import plain_loader
from tests.support import assert_same_rows, records, collect_sorted_tuples, write_files

HEADER = "policy_id,payment_date,amount,payment_method\n"
VALID_LINE = "P1,2024-01-31,10.50,ACH\n"

VALIDATION_CASES = {
    "plain": (HEADER + VALID_LINE * 2, 2, None),
    "header_only": (HEADER, 0, None),
    "quoted_header": ('"amount","policy_id"\n1,P1', 1, None),
    "empty_lines": (HEADER + "\n\n" + VALID_LINE + "\n", 1, None),
    "blank_is_a_record": (HEADER + " \n,,,\n", 2, None),
    "short_record": (HEADER + "P1", 1, None),
    "quote_inside_bare_field": (HEADER + 'P"1,,,a"b', 1, None),
    "header_again_as_text": ("policy_id\npolicy_id\nP1\npolicy_id", 3, None),
    "largest_amount": (HEADER + "P1,,9999999999999999.994", 1, None),
    "unknown_column": ("policy_id,branch\nP1,north", 1, "bad_header"),
    "unknown_first_column": ("branch,policy_id\nnorth,P1", 1, "bad_header"),
    "unknown_column_alone": ("branch", 0, "bad_header"),
    "repeated_column": ("amount,amount\n1,1", 1, "bad_header"),
    "padded_column": ("policy_id, amount\nP1,1", 1, "bad_header"),
    "capital_column": ("Policy_Id\nP1", 1, "bad_header"),
    "no_header": (VALID_LINE + HEADER + VALID_LINE, 2, "bad_header"),
    "empty_first_line": ("\n" + HEADER + VALID_LINE, 2, "bad_header"),
    "surplus_field": (HEADER + VALID_LINE + "P1,,,ACH,", 2, "bad_record"),
    "open_quote": (HEADER + 'P1,,,"ACH', 1, "bad_record"),
    "text_after_quote": (HEADER + '"P"1,,,ACH', 1, "bad_record"),
    "record_before_value": (HEADER + "P1,,abc\nP1,,,,\n", 2, "bad_record"),
    "header_again": (HEADER + HEADER, 1, "bad_value"),
    "impossible_day": (HEADER + "P1,2023-02-29", 1, "bad_value"),
    "short_day": (HEADER + "P1,2024-1-5", 1, "bad_value"),
    "day_with_time": (HEADER + "P1,2024-01-05T00:00", 1, "bad_value"),
    "padded_amount": (HEADER + "P1,, 1", 1, "bad_value"),
    "exponent": (HEADER + "P1,,1e3", 1, "bad_value"),
    "bare_point": (HEADER + "P1,,1.", 1, "bad_value"),
    "too_large_once_rounded": (HEADER + "P1,,9999999999999999.995", 1, "bad_value"),
}


@pytest.fixture(params=["files", "lines"])
def parse(request, spark, tmp_path):
    """Provide a parser for each input mode: files in a directory, or the same files as a DataFrame of lines."""

    def parse_contents(file_contents):
        if request.param == "lines":
            return csv_feed.parse_lines(
                plain_loader.create_lines_df(spark, file_contents), PAYMENTS
            )
        return parse_folder(spark, write_files(tmp_path, file_contents))

    return parse_contents


def parse_folder(spark, folder):
    return csv_feed.parse_files(
        PAYMENT_FEED.delivered_files(spark, str(folder)), PAYMENTS
    )


def file_name(label):
    return f"premium_payments_{label}.csv"


def test_validation_reports_record_counts_and_error_codes(parse):
    results_df = csv_feed.check_files(
        parse({file_name(label): case[0] for label, case in VALIDATION_CASES.items()})
    )
    assert collect_sorted_tuples(results_df) == sorted(
        (file_name(label), *case[1:]) for label, case in VALIDATION_CASES.items()
    )


def test_each_file_is_parsed_with_its_own_header(parse):
    file_contents = {
        file_name(1): "amount,payment_method,policy_id\n"
        + '1.005,"a,""b""",007\n-1.005,back\\, p2 \n+3,"NA",na',
        file_name(
            2
        ): "payment_date,policy_id,amount\n0001-01-01,é😀,-0.004\nNULL,#N/A N/A,NaN",
    }
    assert collect_sorted_tuples(
        parse(file_contents).filter("is_record"), *PAYMENTS.columns
    ) == [
        (" p2 ", None, Decimal("-1.01"), "back\\"),
        ("007", None, Decimal("1.01"), 'a,"b"'),
        ("na", None, Decimal("3.00"), None),
        ("é😀", date(1, 1, 1), Decimal("0.00"), None),
        (None, None, None, None),
    ]


def test_long_quoted_field_is_not_truncated(parse):
    long_value = 'x,"' * 200_000
    escaped = long_value.replace('"', '""')
    parsed_df = parse({file_name(1): f'payment_method\n"{escaped}"'})
    assert collect_sorted_tuples(parsed_df.filter("is_record"), "payment_method") == [
        (long_value,)
    ]


def generate_random_file(rng):
    valid_values = {
        "policy_id": ["P1", '"P,2"', "policy_id", " ", "é"],
        "payment_date": ["2024-02-29", '"1970-01-01"'],
        "amount": ["1", "-0.005", '"12.345"', "+007.10"],
        "payment_method": ["ACH", '"say ""hi"""', "\\", 'a"b'],
    }
    columns = rng.sample(PAYMENTS.columns, rng.randint(1, 4))
    rows = [
        [rng.choice([*valid_values[column], "", "NA"]) for column in columns]
        for _ in range(rng.randint(0, 4))
    ]
    text = "\n".join(",".join(fields) for fields in [columns, *rows])
    for _ in range(rng.choice([0, 1, 1, 2])):
        offset = rng.randrange(len(text))
        text = (
            text[:offset]
            + rng.choice(['"', '""', ",", "\n", " ", "9", ""])
            + text[offset + rng.randint(0, 1) :]
        )
    return text


def test_random_files_match_reference_loader(parse):
    rng = random.Random(1)
    file_contents = {file_name(i): generate_random_file(rng) for i in range(400)}
    parsed_df = parse(file_contents)
    expected = plain_loader.verdicts(file_contents, PAYMENTS)
    assert {result["fault"] for result in expected} == {None, *csv_feed.ERROR_CODES}
    assert_same_rows(records(csv_feed.check_files(parsed_df)), expected)

    valid_files = {
        result["file_name"] for result in expected if result["fault"] is None
    }
    rows = [
        row
        for row in records(parsed_df.filter("is_record"))
        if row["file_name"] in valid_files
    ]
    loaded_rows = [{column: row[column] for column in PAYMENTS.columns} for row in rows]
    assert_same_rows(loaded_rows, plain_loader.accepted_rows(file_contents, PAYMENTS))


def test_large_file_is_split_across_partitions_and_preserves_line_order(
    spark, tmp_path
):
    lines = ["amount,policy_id", *[f"{i},P{i}" for i in range(2, 3000)]]
    write_files(tmp_path, {file_name(1): "\n".join(lines)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        source_files = PAYMENT_FEED.delivered_files(spark, str(tmp_path))
        assert source_files.lines.rdd.getNumPartitions() > 10
        assert collect_sorted_tuples(PAYMENT_FEED.validate_files(source_files)) == [
            (file_name(1), 2998, None)
        ]
        assert collect_sorted_tuples(
            source_files.numbered(), "line_no", "line"
        ) == list(enumerate(lines, 1))


def test_reads_crlf_gzip_nested_and_multipart_files(spark, tmp_path):
    folder = tmp_path / "June [100%]"
    file_contents = {
        "premium_payments a+b {é}.csv": "\ufeffamount,policy_id\r\n1,P1\r\n",
        "premium_payments/north/one.csv": "policy_id\nP2",
        "premium_payments/file_name=cut.csv/00": "amount,policy_id\n3,P3\n",
        "premium_payments/file_name=cut.csv/01": "4,P4\n",
        "policies.csv": "policy_id\nanother feed",
    }
    write_files(folder, file_contents)
    (folder / "premium_payments.csv.gz").write_bytes(gzip.compress(b"policy_id\nP5\n"))
    assert collect_sorted_tuples(
        parse_folder(spark, folder).filter("is_record"), "policy_id", "file_name"
    ) == [
        ("P1", "premium_payments a+b {é}.csv"),
        ("P2", "premium_payments/north/one.csv"),
        ("P3", "premium_payments/cut.csv"),
        ("P4", "premium_payments/cut.csv"),
        ("P5", "premium_payments.csv.gz"),
    ]


def test_lowest_numbered_line_is_used_as_header(spark):
    lines_df = plain_loader.create_lines_df(spark, {"a.csv": HEADER + VALID_LINE})
    renumbered_df = lines_df.withColumn("line_no", lines_df.line_no * 10)
    assert collect_sorted_tuples(PAYMENT_FEED.validate_lines(renumbered_df)) == [
        ("a.csv", 1, None)
    ]


def test_validation_results_match_for_files_and_archived_lines(spark, tmp_path):
    file_contents = {
        file_name("no_bytes"): "",
        file_name("windows"): "\ufeffpolicy_id,amount\r\nP1,1\r\n\r\n",
    }
    expected = [
        (file_name("no_bytes"), 0, "bad_header"),
        (file_name("windows"), 1, None),
    ]
    assert (
        collect_sorted_tuples(
            PAYMENT_FEED.validate_lines(
                plain_loader.create_lines_df(spark, file_contents)
            )
        )
        == expected
    )
    source_files = PAYMENT_FEED.delivered_files(
        spark, write_files(tmp_path, file_contents)
    )
    assert collect_sorted_tuples(PAYMENT_FEED.validate_files(source_files)) == expected


def test_parses_multiline_quoted_fields_when_enabled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(multiline_csv, "LINES_PER_BLOCK", 7)
    rng, buffer = random.Random(2), io.StringIO()
    rows = [
        ["".join(rng.choices('"\n\r,x', k=rng.randint(1, 8))) for _ in range(2)]
        for _ in range(300)
    ]
    csv.writer(buffer).writerows([["policy_id", "payment_method"], *rows])
    file_contents = {
        file_name("a"): buffer.getvalue() + 'a"b,"c\n\nd"',
        file_name("b"): 'policy_id\nP1\n"P2\nP3',
    }
    source_files = PAYMENT_FEED.delivered_files(
        spark, write_files(tmp_path, file_contents)
    )
    feed = PAYMENT_FEED.with_quoted_line_breaks()
    parsed_df = feed.format.parse_files(source_files, PAYMENTS)
    assert collect_sorted_tuples(
        feed.verdicts(source_files, parsed_df), "file_name", "fault"
    ) == list(zip(file_contents, [None, "bad_record"]))
    valid_df = parsed_df.filter(
        parsed_df.is_record & (parsed_df.file_name == file_name("a"))
    )
    assert collect_sorted_tuples(valid_df, "policy_id", "payment_method") == sorted(
        [*map(tuple, rows), ('a"b', "c\n\nd")]
    )
