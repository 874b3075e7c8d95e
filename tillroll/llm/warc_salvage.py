"""Corruption-tolerant parsing of plain or gzipped WARC files.

A gzip member must decompress and match its checksum. A record must have a version line, the
mandatory fields, its declared length, its trailing CRLFs and a matching block digest, if it declares
one. When validation fails, the parser resynchronizes at the next member or version line that passes
every check, and reports the skipped bytes as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_MEMBER_OR_VERSION_LINE = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_FIELD = re.compile(rb"([!-9;-~]++):([^\r\n]*+(?:\r\n[ \t][^\r\n]*+)*+)\r\n")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_CHUNK_BYTES = 16 << 10
# Spark's maximum row size. The limit also guards against decompression bombs.
_MAX_MEMBER_BYTES = 2 << 30
# Fail fast on false start markers, or a file full of them would be scanned to EOF from each one.
_MAX_GZIP_TEXT_BYTES = 4096
_MAX_VERSIONS_IN_HEADER = 8
# Flag bits for the optional gzip header fields.
_HAS_EXTRA, _HAS_NAME, _HAS_COMMENT = 4, 8, 16


class Record(NamedTuple):
    """A valid record with lowercase field names. Gzipped records use their member's offsets."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range containing no valid record, and the first validation error in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def salvage(data: bytes, inflate: bool = True) -> Iterator[Record | Gap]:
    """Yield every valid record and every gap, in file order."""
    start_pattern = _MEMBER_OR_VERSION_LINE if inflate else _VERSION_LINE
    offset, gap = 0, None
    while offset < len(data):
        try:
            if inflate and data.startswith(_GZIP_MAGIC, offset):
                member, end = _inflate(data, offset)
                items = [
                    item._replace(start=offset, end=end)
                    for item in salvage(member, False)
                ]
            else:
                items = [_parse_record(data, offset)]
                end = items[0].end
        except _CorruptRecordError as error:
            next_match = start_pattern.search(data, offset + 1)
            end = next_match.start() if next_match else len(data)
            gap = gap._replace(end=end) if gap else Gap(offset, end, str(error))
        else:
            yield from [gap, *items] if gap else items
            gap = None
        offset = end
    if gap:
        yield gap


def _check_gzip_header(data: bytes, start: int) -> None:
    flags = int.from_bytes(data[start + 3 : start + 4])
    offset = start + 10
    if flags & _HAS_EXTRA:
        offset += 2 + int.from_bytes(data[offset : offset + 2], "little")
    for flag in _HAS_NAME, _HAS_COMMENT:
        if flags & flag:
            offset = data.find(b"\0", offset, offset + _MAX_GZIP_TEXT_BYTES) + 1
            if not offset:
                raise _CorruptRecordError("unfinished gzip header")


def _inflate(data: bytes, start: int) -> tuple[bytes, int]:
    _check_gzip_header(data, start)
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    size = 0
    offset = start
    while not decompressor.eof:
        chunk = data[offset : offset + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _CorruptRecordError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        offset = offset + len(chunk)
        size = size + len(parts[-1])
        if size > _MAX_MEMBER_BYTES:
            raise _CorruptRecordError("oversized gzip member")
    return b"".join(parts), offset - len(decompressor.unused_data)


def _parse_record(data: bytes, start: int) -> Record:
    version_match = _VERSION_LINE.match(data, start)
    if not version_match:
        raise _CorruptRecordError("no version line")
    fields, block_start = _parse_fields(data, version_match.end())
    if not all(name in fields for name in _MANDATORY_FIELDS):
        raise _CorruptRecordError("missing field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong length")
    block_end = block_start + int(fields["content-length"])
    if not data.startswith(_BLANK_LINE, block_end):
        raise _CorruptRecordError("wrong length")
    block = data[block_start:block_end]
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    return Record(start, block_end + len(_BLANK_LINE), fields, block)


def _parse_fields(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    fields: dict[str, str] = {}
    num_versions = 0
    while line := _FIELD.match(data, offset):
        name = line[1].decode().lower()
        offset = line.end()
        num_versions += bool(_VERSION_LINE.search(line[0]))
        # A truncated header runs into the next record's header, producing duplicate fields.
        if (
            name in fields and name in _MANDATORY_FIELDS
        ) or num_versions > _MAX_VERSIONS_IN_HEADER:
            raise _CorruptRecordError("malformed header")
        fields[name] = line[2].replace(b"\r\n", b"").strip().decode(errors="replace")
    if not data.startswith(b"\r\n", offset):
        raise _CorruptRecordError("malformed header")
    return fields, offset + 2


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Check a hex, base32 or base64 digest. Unknown algorithms pass without verification."""
    algorithm, _, value = expected_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    value = value.rstrip("=")
    return (
        value.lower() == digest.hex()
        or value.upper() == base64.b32encode(digest).decode().rstrip("=")
        or value == base64.b64encode(digest).decode().rstrip("=")
    )
