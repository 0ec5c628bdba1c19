"""Definitions of the policy, payment and claim feeds in a delivery.

A delivery is a directory. A file belongs to a feed if its name or its subdirectory's name starts with the feed name:
``policies.csv``, ``premium_payments_00017.csv`` or ``claims/north.jsonl``.
"""

from dataclasses import dataclass, replace
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from coverbook import tables
from coverbook.operators.joins import union_all
from coverbook.sources import csv_feed, json_feed, multiline_csv
from coverbook.sources.lines import LINE_SCHEMA, TextFiles, to_scan_format, scan_text
from coverbook.storage import files
from coverbook.tables import Table


class FileFormat(Protocol):
    """Interface implemented by each file format module."""

    def parse_lines(self, lines: DataFrame, table: Table) -> DataFrame:
        """Parse numbered lines into rows with ``file_name``, ``is_record``, ``fault`` and the table's typed columns."""

    def parse_files(self, text: TextFiles, table: Table) -> DataFrame:
        """Parse like ``parse_lines``, but directly from files."""

    def check_files(self, parsed: DataFrame) -> DataFrame:
        """Return ``n_records`` and ``fault`` per ``file_name``. Rows with only a file name don't count as lines."""


@dataclass(frozen=True)
class Feed:
    """A feed definition: report label, file format, record schema, target raw table and line archive."""

    dataset: str
    format: FileFormat
    records: Table
    raw: Table
    archive: str

    def with_quoted_line_breaks(self) -> Self:
        """Return this feed with multiline parsing enabled if it is CSV. This requires a shuffle of its lines."""
        return replace(self, format=multiline_csv) if self.format is csv_feed else self

    def delivered_files(self, spark: SparkSession, delivery_dir: str) -> TextFiles:
        """Return this feed's files in a delivery. Raises FileNotFoundError if the feed is missing."""
        paths = files.matching(
            spark, files.join(files.escape_glob(delivery_dir), f"{self.records.name}*")
        )
        if not paths:
            raise FileNotFoundError(
                f"{delivery_dir} holds no file or folder whose name starts with {self.records.name}"
            )
        return TextFiles(
            scan_text(spark.read, [files.escape_glob(path) for path in paths]),
            delivery_dir,
        )

    def archived_lines(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this feed's numbered lines from its archive table in ``data_dir``."""
        return spark.read.schema(LINE_SCHEMA).parquet(
            files.table_path(data_dir, self.archive)
        )

    def parse_archived(self, lines: DataFrame) -> DataFrame:
        """Parse numbered lines exactly as their source files would be parsed."""
        return self.format.parse_lines(to_scan_format(lines), self.records)

    def verdicts(self, text: TextFiles, parsed: DataFrame) -> DataFrame:
        """Return the record count and error code for each file, including zero-byte files."""
        return self.format.check_files(union_all([parsed, text.names()]))

    def validate_files(self, text: TextFiles) -> DataFrame:
        """Parse the files and return a validation result for each."""
        return self.verdicts(text, self.format.parse_files(text, self.records))

    def validate_lines(self, lines: DataFrame) -> DataFrame:
        """Parse numbered lines and return a validation result for each file."""
        return self.format.check_files(self.parse_archived(lines))


POLICY_FEED = Feed(
    "policies", csv_feed, tables.POLICIES, tables.RAW_POLICIES, "policy_file_lines"
)
PAYMENT_FEED = Feed(
    "premiums", csv_feed, tables.PAYMENTS, tables.RAW_PAYMENTS, "payment_file_lines"
)
CLAIM_FEED = Feed(
    "claims", json_feed, tables.CLAIMS, tables.RAW_CLAIMS, "claim_file_lines"
)

CSV_FEEDS = (POLICY_FEED, PAYMENT_FEED)
FEEDS = (*CSV_FEEDS, CLAIM_FEED)


def delivery_digest(spark: SparkSession, delivery_dir: str) -> str | None:
    """Hash a delivery's file paths, sizes and modification times, or return None if it has no files.

    Only metadata is read; no file is opened.
    """
    patterns = [
        files.join(files.escape_glob(delivery_dir), f"{feed.records.name}*")
        for feed in FEEDS
    ]
    paths = [
        files.escape_glob(path)
        for pattern in patterns
        for path in files.matching(spark, pattern)
    ]
    if not paths:
        return None
    listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = listing.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]
    return f"{len(files.inputs(listing))}-{digest}"
