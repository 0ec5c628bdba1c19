"""Parser for CSV feeds with line breaks in quoted fields. Lines are merged into records, then parsed by ``csv_feed``.

Whether a line starts inside quotes depends on all preceding lines, so Spark's reader uses a single task per file.
However, a line can only preserve the quote state, toggle it, or reset it to a fixed value. The state therefore follows
from the last reset and the number of toggles since, which two running aggregates can compute across multiple tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from coverbook.operators.running import BLOCK_COL, running_max, running_sum
from coverbook.sources import csv_feed
from coverbook.sources.lines import TextFiles
from coverbook.storage.scratch import pin
from coverbook.tables import Table

LINES_PER_BLOCK = 50_000

check_files = csv_feed.check_files

_FILE, _ORDER = ["file_name"], ["line_no"]


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse like ``csv_feed.parse_lines``, returning each record as one row numbered by its first line."""
    return csv_feed.parse_lines(pin(_assemble_records(lines)), table)


def parse_files(text: TextFiles, table: Table) -> DataFrame:
    """Number the lines of each file and parse them with ``parse_lines``."""
    return parse_lines(text.numbered("had_return"), table)


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Merge consecutive lines into records, each terminated by a line that ends outside quotes.

    If a quote is never closed, there is no terminating line. The remaining lines stay unmerged, and the line that
    opens the quote causes the file to be rejected.
    """
    negated_end_line = when(~col("inside"), -col("line_no"))
    reversed_blocks = _with_quote_state(lines).withColumn(BLOCK_COL, -col(BLOCK_COL))
    line_break = (
        when(~col("inside"), "").when(col("had_return"), "\r\n").otherwise("\n")
    )
    parts = sort_array(
        collect_list(struct("line_no", concat("line", line_break).alias("text")))
    )
    return (
        running_max(
            reversed_blocks, _FILE, [desc("line_no")], negated_end_line, "last_line"
        )
        .groupBy("file_name", coalesce(-col("last_line"), "line_no").alias("record"))
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(parts["text"], "").alias("line"),
        )
        .drop("record")
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add an ``inside`` column indicating whether each line ends inside quotes."""
    opens_quote = col("opens")
    stays_open = col("stays_open")
    transitions = lines.withColumns(
        {
            BLOCK_COL: floor(col("line_no") / LINES_PER_BLOCK),
            "opens": _ends_in_quotes(col("line")),
            "stays_open": _ends_in_quotes(concat(lit('"'), "line")),
        }
    )
    toggles = transitions.withColumn("flip", (opens_quote & ~stays_open).cast("int"))
    toggle_counts = pin(
        running_sum(
            toggles, _FILE, _ORDER, "flip", running="flips", overall="all_flips"
        )
    )
    reset = when(
        opens_quote == stays_open,
        struct("line_no", (col("flips") + opens_quote.cast("int")).alias("flips")),
    )
    in_quotes = (col("flips") + coalesce("settled.flips", lit(0))) % 2 == 1
    with_last_reset = running_max(toggle_counts, _FILE, _ORDER, reset, "settled")
    return pin(
        with_last_reset.select(*lines.columns, BLOCK_COL, in_quotes.alias("inside"))
    )


def _ends_in_quotes(line: Column) -> Column:
    return line.rlike(rf'^(?:{csv_feed.FIELD_PATTERN},)*+"[^"]*+(?:""[^"]*+)*+\z')
