"""Tests for WARC round trips and corruption recovery. All corruption here is deliberate."""

import base64
import gzip
import hashlib
import io
import time
from datetime import UTC, datetime
from itertools import accumulate
from random import Random

import pytest

from tests.llm.corpus import (
    TABLE_SCHEMAS,
    connect_duckdb,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, make_df, rows
from tillroll.llm import queries
from tillroll.llm.warc import read_warc, restore_pages, write_warc
from tillroll.llm.warc_salvage import Gap, Record, salvage

EDGE_CASE_PAGES = [
    *((page_id, "http://a/", "é" * 50) for page_id in (7, 3, 3, 9, None)),
    *((page_id, None, "x" * 99) for page_id in (10, 11)),
    *(
        (page_id, "", html)
        for page_id, html in ((12, None), (13, ""), (-(2**63), "\0\r\n\r\n"))
    ),
    (
        14,
        "http://b/\r\nWARC-Type: forged",
        "WARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08",
    ),
    *[(None, "http://c/", "no id " * 30)] * 2,
    (15, "http://long/", "a page of over 16 megabytes " * 620_000),
]


def make_warc_record(record_id, block=None):
    block = prose(record_id).encode() if block is None else block
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n"
        f"WARC-Date: 2025-01-01T00:00:00Z\r\nNote: folded\r\n over two lines\r\n"
        f"WARC-Block-Digest: sha1:{digest}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def summarize_salvage(data):
    return [
        (
            entry.reason
            if isinstance(entry, Gap)
            else int(entry.fields["warc-record-id"][7:-1])
        )
        for entry in salvage(data)
    ]


def test_edge_case_pages_match_sql(spark, tmp_path, either_join):
    data_dir = write_corpus(tmp_path, pages=EDGE_CASE_PAGES)
    expected = rows(
        connect_duckdb(data_dir).sql(queries.equivalent_sql("archived_pages"))
    )
    assert {row[0] for row in expected if row[3:] == ("revisit", 3)} == {7, 9, None}
    assert_rows_equal(queries.archived_pages(spark, data_dir), expected)


def test_sample_pages_match_sql(spark, sample):
    expected = rows(
        connect_duckdb(sample).sql(queries.equivalent_sql("archived_pages"))
    )
    assert_rows_equal(queries.archived_pages(spark, sample), expected)


def test_files_are_standard_gzipped_archives_of_bounded_size(spark, tmp_path):
    pages = [
        (page_id, f"http://a/{page_id} b", prose(page_id % 30)) for page_id in range(40)
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, pages, TABLE_SCHEMAS["pages"]), "payload", "digest"
    ).coalesce(1)
    write_warc(
        pages_df,
        str(tmp_path / "out"),
        datetime(2025, 1, 2, tzinfo=UTC),
        archive_bytes=10_000,
    )
    archives = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/part-*")
    ]
    assert len(archives) == 4 and all(
        archive.startswith(b"WARC/1.1\r\n") for archive in archives
    )
    assert b"".join(archives).count(b"WARC-Date: 2025-01-02T00:00:00Z\r\n") == 40

    fields = {
        int(r.fields["page-id"]): r.fields
        for archive in archives
        for r in salvage(archive)
    }
    assert fields[35]["warc-refers-to"] == fields[5]["warc-record-id"]
    expected = [
        (n, f"http://a/{n}%20b", html.encode() if n < 30 else None)
        for n, _, html in pages
    ]
    assert_rows_equal(
        read_warc(spark, str(tmp_path / "out")).select("page_id", "url", "payload"),
        expected,
    )


def test_restores_revisit_html_unless_response_is_missing(spark, tmp_path, either_join):
    pages = [
        (page_id, f"http://a/{page_id}", prose(page_id % 3)) for page_id in range(12)
    ]
    pages += [(None, "http://b/", prose(0)), (12, "http://c/", "")]
    write_warc(make_df(spark, pages, TABLE_SCHEMAS["pages"]), str(tmp_path / "out"))
    entries_df = read_warc(spark, str(tmp_path / "out")).filter(
        "page_id IS DISTINCT FROM 1"
    )
    expected = [
        (n, url, None if html == prose(1) else html) for n, url, html in pages if n != 1
    ]
    assert_rows_equal(restore_pages(entries_df), expected)


def test_validation_failure_skips_only_corrupt_record():
    valid = make_warc_record(1)
    compressed = gzip.compress(make_warc_record(1))
    cases = {
        "no version line": b"junk WARC/ junk",
        "malformed header": valid[:60],
        "missing field": valid.replace(b"WARC-Date", b"Some-Date"),
        "wrong length": valid[:-30],
        "wrong block digest": valid[:-10] + b"#" + valid[-9:],
        "corrupt gzip member": compressed[:-8] + bytes(4) + compressed[-4:],
    }
    for reason, corrupt in cases.items():
        assert summarize_salvage(
            make_warc_record(0) + corrupt + make_warc_record(2) + compressed
        ) == [0, reason, 2, 1]
    assert summarize_salvage(compressed + compressed[:-20]) == [
        1,
        "truncated gzip member",
    ]
    assert summarize_salvage(
        gzip.compress(valid + valid[:-30] + make_warc_record(2))
    ) == [1, "wrong length", 2]
    assert summarize_salvage(make_warc_record(0, valid + compressed)) == [0]
    assert summarize_salvage(b"") == []


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_recovers_intact_records_and_accounts_for_all_bytes_after_random_corruption(
    pack,
):
    records = [pack(make_warc_record(record_id)) for record_id in range(12)]
    offsets = list(accumulate(map(len, records), initial=0))
    for seed in range(300):
        rng = Random(seed)
        start = rng.randrange(offsets[-1])
        end = start + rng.choice([0, 1, 50, 900])
        archive = b"".join(records)
        corrupt = (
            archive[:start] + rng.randbytes(rng.choice([0, 1, 200])) + archive[end:]
        )
        entries = list(salvage(corrupt))
        assert [0, *(entry.end for entry in entries)] == [
            *(entry.start for entry in entries),
            len(corrupt),
        ]
        recovered_blocks = {
            entry.block.decode() for entry in entries if isinstance(entry, Record)
        }
        intact_blocks = {
            prose(n) for n in range(12) if offsets[n + 1] <= start or offsets[n] >= end
        }
        assert intact_blocks <= recovered_blocks <= {prose(n) for n in range(12)}


@pytest.mark.parametrize(
    "false_start", [b"\x1f\x8b\x08", b"\x1f\x8b\x08\x08", b"WARC/1.0\r\nA: "]
)
def test_repeated_false_start_markers_are_skipped_quickly_as_one_gap(false_start):
    start_time = time.process_time()
    first, gap, last = summarize_salvage(
        make_warc_record(0) + false_start * 100_000 + make_warc_record(2)
    )
    assert (first, last) == (0, 2) and isinstance(gap, str)
    assert time.process_time() - start_time < 15


def test_accepts_named_gzip_member_with_field_ending_in_version_string():
    buffer = io.BytesIO()
    with gzip.GzipFile("crawl.warc", "wb", fileobj=buffer) as member:
        member.write(make_warc_record(1).replace(b"two lines", b"WARC/1.0"))
    assert summarize_salvage(buffer.getvalue()) == [1]


def test_gaps_are_quarantined_with_raw_bytes(spark, tmp_path):
    first_member = gzip.compress(make_warc_record(1))
    (tmp_path / "damaged.warc.gz").write_bytes(
        first_member + b"\xffjunk" + gzip.compress(make_warc_record(2))
    )
    (tmp_path / "empty.warc").touch()
    entries_df = read_warc(spark, str(tmp_path))
    assert rows(entries_df.select("record_type")) == [
        ("gap",),
        ("resource",),
        ("resource",),
    ]
    gaps_df = entries_df.filter("record_type = 'gap'").select(
        "start", "end", "damage", "payload"
    )
    assert rows(gaps_df) == [
        (len(first_member), len(first_member) + 5, "no version line", b"\xffjunk")
    ]
