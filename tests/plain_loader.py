"""Simple, unoptimised reference loaders that parse one feed file at a time, used to verify the Spark loaders."""

import json
import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

import pyarrow.parquet as pq

from coverbook.session import create_local_df
from coverbook.sources.csv_feed import NULL_MARKERS
from coverbook.sources.lines import LINE_SCHEMA
from coverbook.tables import DATE, MONEY


class LoadResult(NamedTuple):
    """The validation result for a file, with its parsed rows if it was accepted."""

    n_records: int | None
    fault: str | None
    rows: list[dict]


def load_file(file_name: str, text: str, table) -> LoadResult:
    return (
        _load_csv(text, table)
        if file_name.endswith(".csv")
        else _load_json(file_name, text, table)
    )


def verdicts(file_contents: dict[str, str], table) -> list[dict]:
    results = {
        name: load_file(name, text, table) for name, text in file_contents.items()
    }
    return [
        dict(file_name=name, n_records=result.n_records, fault=result.fault)
        for name, result in results.items()
    ]


def accepted_rows(file_contents: dict[str, str], table, **extra_columns) -> list[dict]:
    return [
        row | extra_columns
        for name, text in file_contents.items()
        for row in load_file(name, text, table).rows
    ]


def read_archived_texts(data_dir: str, feed) -> dict[str, str]:
    """Reconstruct each file's text from the feed's Parquet archive, which stores one row per line."""
    lines_by_file = defaultdict(list)
    for row in (
        pq.read_table(f"{data_dir}/{feed.archive}.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        lines_by_file[row["file_name"]].append(row["line"])
    return {name: "\n".join(lines) for name, lines in lines_by_file.items()}


def create_lines_df(spark, file_contents: dict[str, str]):
    rows = [
        dict(file_name=name, line_no=line_no, line=line)
        for name, text in file_contents.items()
        for line_no, line in enumerate(text.split("\n"), 1)
    ]
    return create_local_df(spark, rows, LINE_SCHEMA).repartition(3)


def validate_csv_records(text: str, table) -> dict[int, dict | str]:
    """Return each record's typed row or fault code, keyed by line number."""
    header, *lines = text.split("\n")
    columns = _header(header, table)
    return {
        line_no: _validate_record(line, columns, table)
        for line_no, line in enumerate(lines, 2)
        if line
    }


def _load_csv(text: str, table) -> LoadResult:
    results = list(validate_csv_records(text, table).values())
    if _header(text.split("\n")[0], table) is None:
        return LoadResult(len(results), "bad_header", [])
    fault = next(
        (fault for fault in ("bad_record", "bad_value") if fault in results), None
    )
    return LoadResult(len(results), fault, [] if fault else results)


def _header(line: str, table) -> list[str] | None:
    columns = _fields(line)
    return (
        columns
        if columns
        and len(set(columns)) == len(columns)
        and set(columns) <= set(table.columns)
        else None
    )


def _validate_record(line: str, columns: list[str] | None, table) -> dict | str:
    fields = _fields(line)
    if columns is None:
        return "bad_header"
    if fields is None or len(fields) > len(columns):
        return "bad_record"
    raw_record = {
        column: field
        for column, field in zip(columns, fields)
        if field not in NULL_MARKERS
    }
    for column, field in raw_record.items():
        if table.types[column] == MONEY and re.fullmatch(
            r"[+-]?[0-9]+(\.[0-9]+)?", field
        ):
            raw_record[column] = Decimal(field)
    try:
        return _cast_record(raw_record, table)
    except ValueError:
        return "bad_value"


def _fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += character.strip('"')
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else fields


def _load_json(file_name: str, text: str, table) -> LoadResult:
    try:
        objects = (
            [_parse_json(line) for line in text.split("\n") if line]
            if file_name.endswith(".jsonl")
            else _parse_json(text)
        )
    except ValueError:
        objects = None
    if not isinstance(objects, list) or not all(
        isinstance(item, dict) for item in objects
    ):
        return LoadResult(None, "bad_json", [])
    if any(set(item) - set(table.columns) for item in objects):
        return LoadResult(len(objects), "unknown_key", [])
    try:
        return LoadResult(
            len(objects), None, [_cast_record(item, table) for item in objects]
        )
    except ValueError:
        return LoadResult(len(objects), "bad_value", [])


def _parse_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
    )


def _cast_record(raw_record: dict, table) -> dict:
    return {
        column: _cast_value(raw_record.get(column), data_type)
        for column, data_type in table.types.items()
    }


def _cast_value(value, data_type):
    if value is None:
        return None
    if not isinstance(value, Decimal if data_type == MONEY else str):
        raise ValueError(value)
    if data_type == MONEY:
        if value.copy_abs() >= Decimal("9999999999999999.995"):
            raise ValueError(value)
        return value.quantize(Decimal("0.01"), ROUND_HALF_UP)
    if data_type == DATE:
        if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            raise ValueError(value)
        return date.fromisoformat(value)
    return value
