"""Tests for lossless WARC round trips and corrupt record handling. All records and corruption are synthetic."""

import gzip
import hashlib
import io
import random
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from cardlake.llm.warc.reader import read_warc, with_revisited_payloads
from cardlake.llm.warc.records import build_gzip_member, read_records, sha1_digest
from cardlake.llm.warc.writer import write_warc
from cardlake.sources.literals import create_local_df
from tests.llm.corpus import sorted_rows, generate_text
from tests.support import collect_rows

CAPTURE_TIME = datetime(2024, 5, 1, tzinfo=timezone.utc)
EMBEDDED_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
PAGES = [
    (5, "http://a.example/5", "<p>é😀</p>"),
    (3, "http://a.example/3", "<p>é😀</p>"),
    (None, "http://a.example/none", "<p>é😀</p>"),
    (7, None, None),
    (8, "http://a.example/x y\r\nWARC-Type: forged", ""),
    (9, "http://a.example/9", EMBEDDED_RECORD),
    (9, "http://a.example/9", EMBEDDED_RECORD),
    (-10, "http://a.example/long", generate_text("long", 400_000)),
]


def make_pages(spark, rows):
    pages_df = create_local_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)
    return pages_df.withColumns(
        {name: lit(0) for name in ("payload", "size", "identity", "_place")}
    )


def member(payload: bytes, **headers) -> bytes:
    return build_gzip_member({"WARC-Type": "resource", **headers}, payload, 6)


def read_payloads_or_errors(archive: bytes):
    return [
        record.problem or record.payload for record in read_records(io.BytesIO(archive))
    ]


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    folder = str(tmp_path / "odd name 100%")
    assert sum(
        row.n_records
        for row in write_warc(make_pages(spark, PAGES), folder, CAPTURE_TIME).collect()
    ) == len(PAGES)
    records_df = read_warc(spark, folder)
    assert collect_rows(records_df, "page_id", "record_type", "refers_to_page") == [
        (None, "revisit", 3),
        (-10, "response", None),
        (3, "response", None),
        (5, "revisit", 3),
        (7, "response", None),
        (8, "revisit", 7),
        (9, "response", None),
        (9, "revisit", 9),
    ]
    resolved_rows = with_revisited_payloads(records_df).collect()
    bodies = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert sorted_rows(
        (row.page_id, row.payload, row.payload_bytes, row.payload_digest)
        for row in resolved_rows
    ) == (
        sorted_rows(
            (page_id, body, len(body), sha1_digest(body)) for page_id, body in bodies
        )
    )
    assert len({row.record_id for row in resolved_rows}) == len(PAGES)
    urls = {row.page_id: row.url for row in resolved_rows}
    assert (urls[7], urls[8]) == (
        None,
        "http://a.example/x%20y%0D%0AWARC-Type:%20forged",
    )
    for row in resolved_rows:
        gzip_member = next(tmp_path.rglob(row.file.rsplit("/", 1)[1])).read_bytes()[
            row.offset : row.offset + row.size
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_warc(
        make_pages(spark, PAGES[:7]), str(tmp_path), CAPTURE_TIME, min_revisit_bytes=20
    )
    assert collect_rows(
        read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'"), "page_id"
    ) == [(9,)]


def test_reads_gzip_members_across_buffer_boundaries():
    rng = random.Random(0)
    payloads = [
        rng.randbytes(size)
        for size in (0, 1, 8000, 8192, 1 << 20, 3 << 20, *range(7900, 8100))
    ]
    assert read_payloads_or_errors(b"".join(map(member, payloads))) == payloads


@pytest.mark.parametrize(
    "damaged",
    [
        b"junk \x1f\x8b\x08 more junk" * 1000,
        member(generate_text(1, 500).encode())[:-300],
        member(b"checksum")[:-8] + bytes(8),
        gzip.compress(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n"),
        gzip.compress(b"WARC/1.0\r\nContent-Length: 2\r\n\r\ntoo long\r\n\r\n"),
        gzip.compress(b"WARC/1.0\r\nContent-Length: -4\r\n\r\n"),
        gzip.compress(b"HTTP/1.1 200 OK\r\nContent-Length: 0\r\n\r\n\r\n\r\n"),
        gzip.compress(
            gzip.decompress(member(b"original")).replace(b"original", b"tampered")
        ),
        member(b"payload", **{"WARC-Payload-Digest": sha1_digest(b"another")}),
    ],
    ids="junk cut checksum short long negative no-warc block-digest payload-digest".split(),
)
def test_reports_corruption_once_and_resumes_at_next_record(damaged):
    first, error, last = read_payloads_or_errors(
        member(b"first") + damaged + member(b"last")
    )
    assert (first, type(error), last) == (b"first", str, b"last")
    assert [
        type(result) for result in read_payloads_or_errors(member(b"first") + damaged)
    ] == [bytes, str]


def test_parses_headers_from_other_warc_writers():
    header = f"WARC/1.0\r\nwarc-block-digest: SHA-256:{hashlib.sha256(b'ab').hexdigest()}\r\nNote: one\r\n\ttwo\r\n"
    (record,) = read_records(
        io.BytesIO(
            gzip.compress(header.encode() + b"content-length:2\r\n\r\nab\r\n\r\n")
        )
    )
    assert (record.problem, record.payload, record.headers["note"]) == (
        None,
        b"ab",
        "one two",
    )


def test_corrupt_record_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(member(b"whole") + member(b"cut off")[:-5])
    lenient_df = read_warc(spark, str(tmp_path), strict=False)
    assert collect_rows(lenient_df, "problem") == [
        (None,),
        ("the file ends inside a record",),
    ]
    with pytest.raises(PythonException, match="cut.warc.gz at byte"):
        read_warc(spark, str(tmp_path)).collect()


def test_reads_archives_from_filesystem_accessible_only_through_spark(spark, tmp_path):
    (tmp_path / "one.warc.gz").write_bytes(member(b"first") + member(b"second"))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./in", tmp_path.as_uri()
    )
    assert collect_rows(read_warc(spark, "viewfs://archives/in"), "payload") == [
        (b"first",),
        (b"second",),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_warc(make_pages(spark, []), str(tmp_path), CAPTURE_TIME).collect() == []
    )
    assert read_warc(spark, str(tmp_path)).collect() == []
