"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverbook import definitions, tables
from coverbook.book import Book
from coverbook.session import create_local_df

LOADED_AT = datetime(2024, 6, 1, tzinfo=UTC)


def day(value):
    return date.fromisoformat(value) if isinstance(value, str) else value


def money(value):
    return None if value is None else Decimal(str(value))


def policy(
    policy_id,
    issued="2024-01-01",
    state="CA",
    product="UL",
    face=100_000,
    premium=1200,
    holder="H1",
    status="Inforce",
    at=LOADED_AT,
):
    values = (
        policy_id,
        day(issued),
        state,
        product,
        money(face),
        money(premium),
        holder,
        status,
        at,
    )
    return dict(zip(tables.RAW_POLICIES.columns, values))


def payment(
    policy_id, payment_date="2024-01-01", amount=100, method="ACH", at=LOADED_AT
):
    return dict(
        zip(
            tables.RAW_PAYMENTS.columns,
            (policy_id, day(payment_date), money(amount), method, at),
        )
    )


def claim(
    claim_id,
    policy_id,
    loss="2024-02-01",
    reported="2024-02-10",
    amount=500,
    cause="Illness",
    at=LOADED_AT,
):
    values = (claim_id, policy_id, day(loss), day(reported), money(amount), cause, at)
    return dict(zip(tables.RAW_CLAIMS.columns, values))


def create_df(spark, schema: str, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    return create_local_df(
        spark, [dict(zip(struct.names, row)) for row in rows], struct
    )


def create_book(spark, policies=(), payments=(), claims=()) -> Book:
    table_records = zip(tables.RAW_LAYER, (policies, payments, claims))
    return Book.of(
        *[
            create_local_df(spark, records, table.schema)
            for table, records in table_records
        ]
    )


def write_rows(path: Path, table, records) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(table.schema)), path
    )


def write_book(data_dir: Path, policies=(), payments=(), claims=()) -> str:
    for table, records in zip(tables.RAW_LAYER, (policies, payments, claims)):
        write_rows(data_dir / f"{table.name}.parquet", table, records)
    return str(data_dir)


def write_files(directory: Path, file_contents: dict[str, str]) -> str:
    for name, text in file_contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def records(df) -> list[dict]:
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    return in_order(records(df.select(*columns or "*")))


def in_order(rows) -> list[tuple]:
    values = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]
    return sorted(values, key=lambda row: [(value is None, value) for value in row])


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against a data directory. The query can reference any SQL definition."""
    with duckdb.connect() as connection:
        for table in tables.RAW_LAYER:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        result = connection.sql(definitions.expand_sql(sql))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: list[dict], expected: list[dict], ordered: bool = False
) -> None:
    """Assert that columns and rows match, including duplicates. Only floats are compared with a rounding tolerance."""
    assert len(actual) == len(expected)
    assert [list(row) for row in actual[:1]] == [list(row) for row in expected[:1]]
    normalize = (
        (lambda rows: [tuple(row.values()) for row in rows]) if ordered else in_order
    )
    for actual_row, expected_row in zip(normalize(actual), normalize(expected)):
        assert actual_row == tuple(map(_approx_if_float, expected_row))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-6) if isinstance(value, float) else value
    )


def assert_proportion(count: int, n: int, probability: float) -> None:
    """Assert that the count is within five standard deviations, plus three, of the binomial mean."""
    assert (
        abs(count - n * probability)
        <= 5 * math.sqrt(n * probability * (1 - probability)) + 3
    )


def assert_uniform(values, choices) -> None:
    counts, choices = Counter(values), list(choices)
    assert set(counts) <= set(choices)
    for choice in choices:
        assert_proportion(counts[choice], counts.total(), 1 / len(choices))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_while_writing(table):
    """Fail writes to the table within this context, after the data is written but without a _SUCCESS marker."""
    original_write = DataFrameWriter.parquet

    def write_and_crash(writer, path, *args):
        if f"/{table.name}/" not in path:
            return original_write(writer, path, *args)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"),
            path,
        )
        raise SimulatedCrash(f"stopped in {table.name}")

    with patch.object(DataFrameWriter, "parquet", write_and_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match=f"stopped in {table.name}"
        ):
            yield


def physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]
