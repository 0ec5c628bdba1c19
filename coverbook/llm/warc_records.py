"""Serialize and parse WARC 1.1 records. Each is a separate gzip member, so reads can start or resume at any record."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

END_OF_HEADERS = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**13
_MAX_HEADER_BYTES = 2**24

# The largest block that fits in a Spark row.
_MAX_BLOCK_BYTES = 2**31 - 2**25


class Record(NamedTuple):
    """A parsed record and its archive ``offset``. Header names are lowercase. If ``fault`` is set, payload is None."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    fault: str | None


class _CorruptMemberError(Exception):
    """Raised when a gzip member is unreadable, which leaves the next member's offset unknown."""


def sha1_base32(data: bytes) -> str:
    """Return the base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding the block digest and length. Headers set to None are omitted."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return gzip.compress(
        END_OF_HEADERS.join(["\r\n".join(lines).encode(), block, b""]),
        compresslevel=4,
        mtime=0,
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable archive in order, holding one in memory at a time.

    Corrupt members are reported with a ``bad_gzip``, ``truncated`` or ``bad_framing`` fault, and reading resumes at
    the next valid member. Digest mismatches are reported as ``bad_block_digest`` or ``bad_payload_digest``.
    """
    end = archive.seek(0, io.SEEK_END)
    offset, resyncing = archive.seek(0), False
    while offset < end:
        try:
            headers, block = _parse_record(
                io.BufferedReader(_GzipMemberReader(archive))
            )
        except _CorruptMemberError as error:
            if not resyncing:
                yield Record(offset, {}, {}, None, str(error))
            offset, resyncing = _seek_member(archive, offset + 1), True
        else:
            yield _verify_record(offset, headers, block)
            offset, resyncing = archive.tell(), False


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the archive's current position."""

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read(
                _READ_BYTES
            )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise _CorruptMemberError("bad_gzip") from error
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not data and not compressed:
                raise _CorruptMemberError("truncated")
        buffer[: len(data)] = data
        return len(data)


def _parse_record(member: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Parse the headers and a block of Content-Length bytes. Only the record terminator may follow the block."""
    lines, remaining_bytes = [], _MAX_HEADER_BYTES
    while (line := member.readline(remaining_bytes)).strip(b"\r\n"):
        lines.append(line)
        remaining_bytes -= len(line)
    headers = _fields(lines[1:])
    length = parse_int64(headers.get("content-length"))
    if (
        not lines
        or not lines[0].startswith(b"WARC/")
        or length is None
        or not 0 <= length <= _MAX_BLOCK_BYTES
    ):
        raise _CorruptMemberError("bad_framing")
    block = member.read(length)
    if member.read(len(END_OF_HEADERS) + 1) != END_OF_HEADERS:
        raise _CorruptMemberError("bad_framing")
    return headers, block


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer. Return None if it is missing, invalid or out of range."""
    digits = (value or "").removeprefix("-")
    number = int(value) if digits.isdecimal() and len(digits) < 20 else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in (line.decode(errors="replace") for line in lines):
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
    return fields


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    http_headers, payload, fault = {}, block, None
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(END_OF_HEADERS)
        http_headers = _fields(raw_http_headers.splitlines()[1:])
    # Revisit and crawler-truncated records lack the full payload, so their payload digest can't be verified.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    if _has_digest_mismatch(headers.get("warc-block-digest"), block):
        fault = "bad_block_digest"
    elif has_full_payload and _has_digest_mismatch(
        headers.get("warc-payload-digest"), payload
    ):
        fault = "bad_payload_digest"
    return Record(offset, headers, http_headers, None if fault else payload, fault)


def _has_digest_mismatch(expected_digest: str | None, data: bytes) -> bool:
    """Return True if a base32 or hex digest doesn't match the data. Ignore missing digests and unknown algorithms."""
    algorithm, _, value = (
        (expected_digest or "").upper().replace("-", "").partition(":")
    )
    if algorithm not in ("MD5", "SHA1", "SHA256", "SHA512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") not in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )


def _seek_member(archive: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic bytes, or to the end of the archive if there are none."""
    archive.seek(offset)
    while len(chunk := archive.read(_READ_BYTES)) >= len(_GZIP_MAGIC):
        if (index := chunk.find(_GZIP_MAGIC)) >= 0:
            return archive.seek(offset + index)
        offset = archive.seek(offset + len(chunk) - len(_GZIP_MAGIC) + 1)
    return archive.seek(0, io.SEEK_END)
