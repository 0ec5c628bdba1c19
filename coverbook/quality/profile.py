"""Row counts and column profiling for arbitrary tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructField

from coverbook.functions.dates import utc_day
from coverbook.functions.money import coalesce_zero
from coverbook.operators.joins import union_all, union_labelled
from coverbook.session import create_local_df
from coverbook.tables import DATE, TIMESTAMP, MONEY, TEXT

_VALUE_COLUMN_TYPES = {"text": TEXT, "day": DATE, "moment": TIMESTAMP, "amount": MONEY}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count ``n``, plus its flagged row count if it has a ``dq_issue`` column."""

    def count_rows(df: DataFrame) -> DataFrame:
        flagged_count = (
            count("dq_issue") if "dq_issue" in df.columns else lit(None).cast("long")
        )
        return df.agg(count("*").alias("n"), flagged_count.alias("n_flagged"))

    return union_labelled(
        "table_name", {name: count_rows(df) for name, df in tables.items()}
    ).orderBy("table_name")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, exact distinct and blank counts and ranges for each text, date, timestamp and money column.

    Each table is scanned once. Cells are counted by column and value, so partial aggregation reduces them to distinct
    values before the shuffle. All metrics are derived from those counts.
    """
    group_keys = ["table_name", "column_name"]
    cells = union_labelled(
        "table_name", {name: _unpivot_cells(df) for name, df in tables.items()}
    )
    value_counts = cells.groupBy(*cells.columns).count()
    column_metadata = create_local_df(
        cells.sparkSession,
        [
            dict(
                table_name=name,
                column_name=field.name,
                is_text=field.dataType == TEXT,
                count=0,
            )
            for name, df in tables.items()
            for field in _get_profiled_fields(df)
        ],
        "table_name string, column_name string, is_text boolean, count bigint",
    )
    has_value = greatest(
        *[col(value_col).isNotNull() for value_col in _VALUE_COLUMN_TYPES]
    )
    date_value = coalesce("day", utc_day("moment"))
    return (
        union_all([value_counts, column_metadata])
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_rows"),
            _count_cells_where(~has_value).alias("n_null"),
            count_if(has_value).alias("n_distinct"),
            when(bool_or("is_text"), _count_cells_where(trim("text") == "")).alias(
                "n_blank"
            ),
            F.max(length("text")).alias("max_length"),
            F.min(date_value).alias("min_date"),
            F.max(date_value).alias("max_date"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def _get_profiled_fields(df: DataFrame) -> list[StructField]:
    return [
        field for field in df.schema if field.dataType in _VALUE_COLUMN_TYPES.values()
    ]


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, storing each value in the value column for its data type."""

    def build_cell_struct(field: StructField) -> Column:
        values = [
            col(field.name) if dtype == field.dataType else lit(None).cast(dtype)
            for dtype in _VALUE_COLUMN_TYPES.values()
        ]
        return struct(
            *[value.alias(name) for value, name in zip(values, _VALUE_COLUMN_TYPES)]
        ).alias(field.name)

    wide_df = df.select(*map(build_cell_struct, _get_profiled_fields(df)))
    return wide_df.unpivot([], wide_df.columns, "column_name", "cell").select(
        "column_name", "cell.*"
    )


def _count_cells_where(condition: Column) -> Column:
    return coalesce_zero(F.sum(when(condition, col("count"))))
