"""Parser for CSV feeds: a header followed by one record per non-empty line.

Spark's CSV reader applies one schema to all files by position, and can't distinguish too few fields from too many,
or a malformed amount from a missing one. This parser maps columns using each file's header and validates every line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from coverbook.operators.joins import lookup_join, union_all
from coverbook.sources.lines import SPLIT_KEYS, TextFiles, broadcast_if_small
from coverbook.sources.values import parse_amount, parse_date, highest_priority_error
from coverbook.storage.scratch import pin
from coverbook.tables import DATE, MONEY, Table

ERROR_CODES = ("bad_header", "bad_record", "bad_value")

# Strings that spreadsheets and data tools write for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_PARSERS = {DATE: parse_date, MONEY: parse_amount}

# Matches a quoted, unquoted or empty field. Possessive quantifiers prevent regex stack overflow on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse numbered lines, adding ``is_record``, ``fault`` (null if valid) and the typed columns of ``table``."""
    candidates = lines.groupBy(
        "file_name", _header_candidate_or_null(table).alias("header")
    ).agg(F.min("line_no").alias("line_no"))
    headers = candidates.groupBy("file_name").agg(
        min_by("header", "line_no").alias("header"), F.min("line_no").alias("header_no")
    )
    joined_df = lookup_join(
        lines, broadcast_if_small(pin(_with_layout(headers, table))), ["file_name"]
    )
    return _parse_lines(
        joined_df.withColumn("is_header", col("line_no") == col("header_no")),
        table,
        lines.columns,
    )


def parse_files(text: TextFiles, table: Table) -> DataFrame:
    """Parse like ``parse_lines``, but directly from files, without numbering, materializing or shuffling records.

    A first pass extracts the few header candidates and their positions, since order matters only for those lines.
    All other lines are parsed in the task that reads them.
    """
    candidate_counts = pin(_count_header_candidates(text, table))
    headers = candidate_counts.groupBy("file_name").agg(
        min_by("line", "at").alias("header"),
        F.min("at").alias("header_at"),
        collect_set("path").alias("path"),
    )
    layouts = _with_layout(headers, table).withColumn("path", explode("path"))

    occurrences = sequence(lit(1), when(col("line") != "", col("times")).otherwise(1))
    candidates = candidate_counts.filter(isnotnull("line")).select(
        "path", "line", "at", explode(occurrences).alias("repeat")
    )
    data_lines = text.lines.filter(_header_candidate_or_null(table).isNull()).select(
        "path", "line"
    )
    is_header = col("at").eqNullSafe(col("header_at")) & (col("repeat") == 1)
    joined_df = lookup_join(
        union_all([data_lines, candidates]), broadcast_if_small(layouts), ["path"]
    )
    return _parse_lines(
        joined_df.withColumn("is_header", is_header), table, ["file_name"]
    )


def check_files(parsed: DataFrame) -> DataFrame:
    """Return each file's ``n_records`` and ``fault``. A null ``fault`` means the file can be loaded."""
    # A first line that isn't a header candidate may not be marked as the header, but must not count as a record.
    unmarked_header = (~bool_or("is_header")).cast("int")
    n_records = count_if("is_record") - coalesce(unmarked_header, lit(0))
    error_code = when(count("is_header") == 0, "bad_header").otherwise(
        highest_priority_error(ERROR_CODES)
    )
    return parsed.groupBy("file_name").agg(
        n_records.alias("n_records"), error_code.alias("fault")
    )


def _count_header_candidates(text: TextFiles, table: Table) -> DataFrame:
    """Return the count (``times``) and first position (``at``) of each header candidate per split.

    All other lines in a split are aggregated into one row with a null ``line``.
    """
    return (
        text.lines.withColumn("order", monotonically_increasing_id())
        .groupBy(*SPLIT_KEYS, _header_candidate_or_null(table).alias("line"))
        .agg(count("*").alias("times"), F.min("order").alias("order"))
        .select(
            "path",
            text.file_name().alias("file_name"),
            "line",
            "times",
            struct(*SPLIT_KEYS, "order").alias("at"),
        )
    )


def _header_candidate_or_null(table: Table) -> Column:
    """Return the line if it is empty or its first field is a column name, otherwise null."""
    column_pattern = "|".join(table.columns)
    return when(
        col("line").rlike(rf'^(?:"?(?:{column_pattern})"?(?:,|\z)|\z)'), col("line")
    )


def _with_layout(headers: DataFrame, table: Table) -> DataFrame:
    """Replace ``header`` with a validity flag, its field count and the index of each column (-1 if absent)."""
    header_names = col("names")
    known_names = array_intersect(header_names, lit(table.columns))
    return headers.withColumn(
        "names", transform(_split_fields(col("header")), _unquote)
    ).select(
        *headers.drop("header").columns,
        (header_names.isNotNull() & (size(known_names) == size(header_names))).alias(
            "header_ok"
        ),
        size(header_names).alias("width"),
        *[
            (array_position(header_names, name) - 1).cast("int").alias(f"{name}_at")
            for name in table.columns
        ],
    )


def _parse_lines(df: DataFrame, table: Table, kept: list[str]) -> DataFrame:
    """Split each line into fields, map them to columns using the file's layout, and convert them to their types."""
    fields = col("fields")
    raw_cols = {name: col(f"{name}_text") for name in table.columns}
    typed_cols = {
        name: _PARSERS[dtype](raw_cols[name]) if dtype in _PARSERS else raw_cols[name]
        for name, dtype in table.types.items()
    }
    parse_failures = [
        raw_cols[name].isNotNull() & isnull(name)
        for name, dtype in table.types.items()
        if dtype in _PARSERS
    ]
    error_code = (
        when(~col("header_ok"), "bad_header")
        .when(~col("is_record"), None)
        .when(fields.isNull() | (size(fields) > col("width")), "bad_record")
        .when(array_contains(array(*parse_failures), True), "bad_value")
    )
    has_value = {
        name: expr(f"{name}_text NOT IN {NULL_MARKERS}") for name in table.columns
    }
    return (
        df.withColumns(
            {
                "is_record": expr("NOT is_header AND line != ''"),
                "fields": _split_fields(col("line")),
            }
        )
        .withColumns(
            {
                f"{name}_text": _unquote(get(fields, f"{name}_at"))
                for name in table.columns
            }
        )
        .withColumns(
            {
                f"{name}_text": when(has_value[name], raw_cols[name])
                for name in table.columns
            }
        )
        .withColumns(typed_cols)
        .select(
            *kept, "is_header", "is_record", error_code.alias("fault"), *table.columns
        )
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quoted field doesn't end with its closing quote."""
    is_well_formed = line.rlike(rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({FIELD_PATTERN})")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
