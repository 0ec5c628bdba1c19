"""Write pages to WARC archives with payload deduplication, and read archives into DataFrames."""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    length,
    octet_length,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from coverbook.llm.frames import join_to_documents, coalesce_empty
from coverbook.llm.warc_records import (
    END_OF_HEADERS,
    Record,
    compress_record,
    read_records,
    sha1_base32,
    parse_int64,
)
from coverbook.storage import files
from coverbook.storage.scratch import pin, temporary_pins

ARCHIVE_BYTES = 2**26
"""Approximate uncompressed size of each archive."""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_BYTES = 1024
_BATCH_BYTES = 2**23

# At or above this size, the last byte of a record's gzip member is nonzero.
_LARGE_RECORD_BYTES = 2**24

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row to a new directory, with the UTF-8 ``html`` as its payload (empty if null).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is
    written as a response record and the others as revisit records. Duplicates of that row are also written as
    responses, and null ids rank lowest. Whitespace and control characters in ``url`` are percent-encoded. Other
    columns are ignored.

    Archives are written with Spark's built-in writer, so failed tasks leave no partial output. The files are renamed
    to ``.warc.gz`` once all are complete.
    """
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce_empty("html").cast("binary").alias("payload"),
    )
    digest = unhex(sha2("payload", 256))
    size = (
        length("payload").cast("long")
        + 3 * octet_length(coalesce_empty("url"))
        + _HEADER_BYTES
    )
    with temporary_pins(pages.sparkSession):
        payload_stats = pin(
            rows.groupBy(digest.alias("digest"), length("payload").alias("bytes")).agg(
                F.max("page_id").alias("original"),
                count("*").alias("pages"),
                F.max(size).alias("size"),
            )
        )
        mean_size, max_size = payload_stats.agg(avg("size"), F.max("size")).first()
        duplicates = payload_stats.where(
            (col("pages") > 1) & (col("bytes") >= min_revisit_bytes)
        )
        records = join_to_documents(
            rows, pin(duplicates.select("digest", "original")), digest=digest
        )

        regular_members = records.where(size < _LARGE_RECORD_BYTES).select(
            _build_gzip_member(captured_at)
        )
        _write_members(
            regular_members, path, 0, "error", archive_bytes // (mean_size or 1)
        )
        if (max_size or 0) >= _LARGE_RECORD_BYTES:
            large_members = pin(
                records.where(size >= _LARGE_RECORD_BYTES).select(
                    _build_gzip_member(captured_at)
                )
            )
            last_byte_col = substring("member", -1, 1)
            for (last_byte,) in (
                large_members.select(last_byte_col).distinct().collect()
            ):
                _write_members(
                    large_members.where(last_byte_col == last_byte),
                    path,
                    last_byte[0],
                    "append",
                    1,
                )
    files.change_suffix(pages.sparkSession, path, ".txt", ".warc.gz")


def read_archives(spark: SparkSession, path: str, streamed: bool = False) -> DataFrame:
    """Read the gzipped WARC files at a path or glob pattern, one row per record. Each file is read by a single task.

    Each row has the record's ``archive``, ``offset``, ``record_type``, ``record_id``, ``url`` and ``payload``. For
    revisit records, ``payload_digest`` and ``payload_bytes`` describe the referenced payload. ``page_id`` and
    ``refers_to`` (the page id of the referenced response) are populated for archives written by ``write_archives``.
    A corrupt record produces a row with ``fault`` set (see ``read_records``), and an empty file produces no rows.

    By default, Spark loads each compressed file in full from any storage it supports. With ``streamed``, tasks open
    the files through Arrow's file systems and hold only one record in memory, which suits large archives.
    """
    archives = spark.read.format("binaryFile").load(path)
    return archives.select("path", *[] if streamed else ["content"]).mapInArrow(
        _read_archive_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def _build_gzip_member(captured_at: datetime) -> Column:
    utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    compress = partial(_compress_page, f"{utc:%Y-%m-%dT%H:%M:%SZ}")

    def compress_batch(
        page_ids: pa.Array, urls: pa.Array, payloads: pa.Array, original_ids: pa.Array
    ) -> pa.Array:
        rows = zip(
            page_ids.to_pylist(),
            urls.to_pylist(),
            (p.as_py() for p in payloads),
            original_ids.to_pylist(),
        )
        return pa.array([compress(*row) for row in rows], pa.binary())

    return arrow_udf(compress_batch, "binary")(
        "page_id", "url", "payload", "original"
    ).alias("member")


def _compress_page(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = sha1_base32(payload)
    is_revisit = original not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, digest)
        headers["Refers-To-Page-ID"] = original
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    return compress_record(
        headers,
        http_headers.encode() + END_OF_HEADERS + (b"" if is_revisit else payload),
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _write_members(
    members: DataFrame, path: str, last_byte: int, mode: str, records_per_file: float
) -> None:
    """Concatenate gzip members that share the same last byte into output files.

    Spark has no raw binary writer. Its text writer passes bytes through unchanged but appends a line separator to
    each row, so each member's last byte is stripped and used as that separator.
    """
    trimmed = members.select(
        substring("member", 1, length("member") - 1).cast("string")
    )
    writer = trimmed.write.mode(mode).option(
        "maxRecordsPerFile", max(int(records_per_file), 1)
    )
    writer.text(path, compression="none", lineSep=chr(last_byte))


def _read_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for path, archive in _open_archives(batches):
        with io.BufferedReader(archive, 2**20) as reader:
            for record in read_records(reader):
                rows.append(_record_to_row(path, record))
                size += len(record.payload or b"") + _HEADER_BYTES
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.NativeFile]]:
    for batch in batches:
        for index, path in enumerate(batch["path"].to_pylist()):
            if "content" in batch.column_names:
                yield path, pa.BufferReader(batch["content"][index].as_buffer())
            else:
                filesystem, file_path = FileSystem.from_uri(quote(path, safe=":/@"))
                yield path, filesystem.open_input_file(file_path)


def _record_to_row(path: str, record: Record) -> dict:
    headers = record.headers
    digest = record.headers.get("warc-payload-digest")
    if headers.get("warc-type") == "revisit" or record.payload is None:
        size = parse_int64(record.http_headers.get("content-length"))
    else:
        size = len(record.payload)
    return {
        "archive": path,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "page_id": parse_int64(headers.get("page-id")),
        "refers_to": parse_int64(headers.get("refers-to-page-id")),
        "payload_digest": digest and digest.rpartition(":")[2],
        "payload_bytes": size,
        "payload": record.payload,
        "fault": record.fault,
    }
