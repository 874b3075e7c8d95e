"""Write pages to WARC archives with payload deduplication, and read archives back.

All I/O goes through Spark's built-in reader and writer, so archives can be on any storage that
Spark supports, and task retries leave no orphaned files.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.columns import null_to_empty
from tillroll.llm.joins import lookup_join
from tillroll.llm.warc_salvage import Gap, Record, salvage
from tillroll.plans.scratch import materialize
from tillroll.schemas import as_struct

RESPONSE = "response"
REVISIT = "revisit"
GAP = "gap"

_ENTRY_SCHEMA = """file string, start long, end long, record_type string, damage string, record_id string,
    page_id long, url string, refers_to long, payload_digest string, payload_bytes long,
    payload binary"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one gzipped WARC 1.1 record per row of `pages` (page_id, url, html) to a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
    written as a response, and its duplicates as revisits that refer to it. Each file holds about
    `archive_bytes` before compression. Spark names the files `part-*.txt`, but they are in
    `.warc.gz` format.

    Null html becomes an empty payload, and a null url becomes `about:blank`. Spaces and control
    characters in a url are percent-encoded. Rows that tie for the smallest id are all responses.
    Null ids sort last and are never referenced. Other columns are ignored. Empty input produces an
    empty archive.
    """
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    metadata = materialize(
        captures.select("page_id", "digest", F.length("payload").alias("size"))
    )
    originals = (
        metadata.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    captures = lookup_join(captures, originals, ["digest"], "left")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    mean_size = metadata.select(F.avg("size")).first()[0] or 1
    (
        captures.select(
            _build_unterminated_gzip_member(F.struct("*"), date).cast("string")
        )
        .write.option(
            "maxRecordsPerFile", max(1, int(archive_bytes / (mean_size + 512)))
        )
        .text(path, compression="none", lineSep="\0")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC archives into one row per valid record and one per corrupt byte range.

    Every row has its source `file` and `start` and `end` byte offsets. A corrupt range has
    `record_type` `gap`, the failed check in `damage` and its raw bytes in `payload`, so it can be
    quarantined. A record's `payload` is its HTTP body, or its whole block if it is not an HTTP
    message. A revisit has a null `payload`; its `payload_bytes` and `payload_digest` describe the
    original payload.

    Each task loads a whole file into memory, and Spark rejects files larger than 2 GB.
    """
    schema = as_struct(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for entries in _iter_entry_batches(file_path, content.as_py()):
                    yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content").mapInArrow(parse_files, schema)


def restore_pages(entries: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` for every response and revisit in `read_warc` output.

    A revisit takes its payload from any response with the same digest, in any file. If all such
    responses were corrupt, its html is null. Invalid UTF-8 bytes become replacement characters.
    Gaps and other record types are dropped.
    """
    captures = materialize(
        entries.where(F.col("record_type").isin(RESPONSE, REVISIT)).select(
            "record_type", "page_id", "url", "payload_digest", "payload"
        )
    )
    join_keys = ["payload_digest"]
    responses = captures.where(F.col("record_type") == RESPONSE)
    revisits = captures.where(F.col("record_type") == REVISIT).drop("payload")
    referenced = lookup_join(
        responses, revisits.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    originals = referenced.select(*join_keys, "payload").dropDuplicates(join_keys)
    restored = responses.unionByName(
        lookup_join(revisits, originals, join_keys, "left")
    )
    return restored.selectExpr(
        "page_id", "url", "make_valid_utf8(string(payload)) AS html"
    )


def _build_unterminated_gzip_member(capture: Column, date: str) -> Column:
    """Build a record's gzip member without its trailing zero byte, which the text writer appends.

    That byte is the most significant byte of the uncompressed length. It is nonzero for records of
    16 MB or more, so those are followed by an empty member that ends in zero.
    """

    def compress_record(row: dict) -> bytes:
        compressed = zlib.compress(
            _serialize_record(date=date, **row), level=4, wbits=31
        )
        return (
            compressed + zlib.compress(b"", wbits=31) if compressed[-1] else compressed
        )[:-1]

    def compress_batch(captures: pa.Array) -> pa.Array:
        return pa.array([compress_record(row.as_py()) for row in captures], pa.binary())

    return F.arrow_udf(compress_batch, "binary")(capture)


def _serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
    date: str,
) -> bytes:
    is_revisit = original not in (None, page_id)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\0- \x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page_id,
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original, digest)
        fields["Refers-To-Page-ID"] = original
    return _serialize_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _iter_entry_batches(file_path: str, data: bytes) -> Iterator[list[dict]]:
    """Yield one file's rows in batches of about `_BATCH_BYTES`."""
    entries, batch_bytes = [], 0
    for item in salvage(data):
        if isinstance(item, Gap):
            corrupt_bytes = data[item.start : item.end]
            entry = {
                "record_type": GAP,
                "damage": item.reason,
                "payload": corrupt_bytes,
            }
        else:
            entry = _record_to_entry(item)
        entries.append(
            {"file": file_path, "start": item.start, "end": item.end, **entry}
        )
        batch_bytes += 512 + len(entry["payload"] or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield entries
            entries, batch_bytes = [], 0
    if entries:
        yield entries


def _record_to_entry(record: Record) -> dict:
    fields = record.fields
    http_headers = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(b"\r\n\r\n")
    size = len(payload)
    if fields["warc-type"] == REVISIT:
        length_match = re.search(rb"(?im)^content-length: *([0-9]+)", http_headers)
        payload = None
        size = _try_parse_int(length_match[1].decode()) if length_match else None
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": _try_parse_int(fields.get("page-id", "")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _try_parse_int(fields.get("refers-to-page-id", "")),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": size,
        "payload": payload,
    }


def _try_parse_int(text: str) -> int | None:
    is_int64 = re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None
