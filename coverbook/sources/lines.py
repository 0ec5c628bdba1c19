"""Read delivered files as lines of text, the input to both feed formats.

Files of any size are split across tasks like any other text input. A file can also arrive in parts split at line
boundaries: everything under a ``file_name=NAME`` directory is treated, in path order, as the single file NAME.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from coverbook.operators.running import rows_through_current
from coverbook.session import create_local_df
from coverbook.storage import files
from coverbook.storage.scratch import pin

LINE_SCHEMA = "file_name string, line_no bigint, line string"
SPLIT_KEYS = ["path", "split"]

MAX_BROADCAST_FILES = 1_000_000
"""At a few hundred bytes each, this many rows fit in executor memory and cover over 100 TB with 128 MB splits."""


def broadcast_if_small(df: DataFrame, row_count_bound: int | None = None) -> DataFrame:
    """Add a broadcast hint to a DataFrame with one row per file or split, unless it has too many rows.

    Spark's auto-broadcast threshold is much lower, and above it the join shuffles every line of the delivery. Pass a
    known upper bound as ``row_count_bound`` to avoid counting the rows.
    """
    row_count = df.count() if row_count_bound is None else row_count_bound
    return broadcast(df) if row_count <= MAX_BROADCAST_FILES else df


def scan_text(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read each ``line`` with its file ``path`` and the offset of its input ``split``.

    Lines are delimited by line feeds; ``had_return`` indicates that a trailing carriage return was stripped. A
    byte-order mark at the start of a file is excluded from the first line.
    """
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        _strip_carriage_return(col("value")).alias("line"),
        col("value").endswith("\r").alias("had_return"),
    )


def to_scan_format(lines: DataFrame) -> DataFrame:
    """Strip byte-order marks and trailing carriage returns from archived lines to match ``scan_text``."""
    line = col("line")
    has_bom = (col("line_no") == 1) & line.startswith("\ufeff")
    without_bom = when(has_bom, substr(line, lit(2))).otherwise(line)
    return lines.withColumns(
        {"line": _strip_carriage_return(without_bom), "had_return": line.endswith("\r")}
    )


@dataclass(frozen=True)
class TextFiles:
    """The ``lines`` read by ``scan_text`` from some or all of the files under ``folder``."""

    lines: DataFrame
    folder: str

    def file_name(self) -> Column:
        """Return the file name used in reports: the row's ``path`` relative to the folder."""
        depth = files.depth(self.lines.sparkSession, self.folder)
        rel_path = _percent_decode(
            regexp_replace("path", rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/", "")
        )
        multipart_regex = r"(?s)^(.*/|)file_name=([^/]+)/"
        subfolder, name = (
            regexp_extract(rel_path, multipart_regex, group) for group in (1, 2)
        )
        return when(
            rel_path.rlike(multipart_regex), concat(subfolder, _percent_decode(name))
        ).otherwise(rel_path)

    def names(self) -> DataFrame:
        """Return the ``file_name`` of every listed file or part, even if empty. Micro-batches have no file listing."""
        paths = [{"path": path} for path in files.inputs(self.lines)]
        return create_local_df(self.lines.sparkSession, paths, "path string").select(
            self.file_name().alias("file_name")
        )

    def numbered(self, *extra_cols: str) -> DataFrame:
        """Return each ``line`` with its ``file_name``, 1-based ``line_no`` and any ``extra_cols``.

        Line order is only known within a task. That order is materialized and combined with a per-split offset based
        on the file's preceding lines, so no file has to be moved to a single partition or sorted.
        """
        indexed_df = pin(self.lines.withColumn("order", monotonically_increasing_id()))
        running_count = F.sum("size").over(
            rows_through_current(Window.partitionBy("file_name").orderBy(*SPLIT_KEYS))
        )
        offsets = pin(
            indexed_df.groupBy(*SPLIT_KEYS)
            .agg(count("*").alias("size"), F.max("order").alias("last"))
            .withColumn("file_name", self.file_name())
            .select(
                *SPLIT_KEYS, "file_name", (running_count - col("last")).alias("shift")
            )
        )
        line_no = (col("order") + col("shift")).alias("line_no")
        return indexed_df.join(broadcast_if_small(offsets), SPLIT_KEYS).select(
            "file_name", line_no, "line", *extra_cols
        )


def find_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each zero-byte file under the folder. Spark lists these but skips them in scans."""
    listing = spark.read.load(
        files.escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    text_files = TextFiles(
        listing.select(col("_metadata.file_path").alias("path")), folder
    )
    return text_files.names().subtract(text_files.lines.select(text_files.file_name()))


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes. Plus signs are preserved because they don't represent spaces in paths."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
