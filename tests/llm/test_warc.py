"""All archives below are synthetic, and some records are intentionally corrupted."""

import base64
import gzip
import hashlib
import json
import zlib
from email.parser import BytesHeaderParser

import pyarrow as pa
import pytest

from barmill.llm import http_messages
from barmill.llm.warc_derivatives import derive_records
from barmill.llm.warc_files import read_warc, write_warc
from tests.builders import make_df, write_files
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import add_conflicting_columns

PAGE_HTML = """<title>Caf&eacute;</title><meta name="robots" content="all"><script src="a.js">x</script>
<h1>Größe</h1><p>One <a href="/two?a=1&amp;b=2">two</a>\r\n\r\nWARC/1.1</p>"""
PAGE_TEXT = "Größe\nOne two WARC/1.1"


def digest(content):
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def record(record_number, block, warc_type="response", more=""):
    header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{record_number:02}>\r\n"
        f"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://a.example/{record_number}\r\n"
        f"{more}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block


def response(record_number, body, http_headers="Content-Type: text/html", more=""):
    return record(
        record_number,
        f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body,
        more=more,
    )


def parse_warc_record(content):
    """Parse a record's headers and block with the stdlib parser, verifying length and digest."""
    raw_headers, _, block = bytes(content).partition(b"\r\n\r\n")
    headers = BytesHeaderParser().parsebytes(raw_headers.partition(b"\r\n")[2])
    assert headers["Content-Length"] == str(len(block))
    assert headers["WARC-Block-Digest"] == digest(block)
    return headers, block.decode()


def derived(spark, *records):
    records_df = add_conflicting_columns(
        make_df(spark, "record binary", [(raw_record,) for raw_record in records])
    )
    return derive_records(records_df).orderBy("refers_to", "warc_type").collect()


def test_derived_records_reference_source_response_and_preserve_headers(spark):
    body = PAGE_HTML.encode()
    http_headers = (
        "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b;\r\n folded"
    )
    source = response(1, body, http_headers, f"WARC-Payload-Digest: {digest(body)}\r\n")
    conversion, metadata = derived(spark, source)
    for row in (conversion, metadata):
        headers, _ = parse_warc_record(row.record)
        assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == (
            row.warc_type,
            row.record_id,
        )
        assert headers["WARC-Refers-To"] == row.refers_to == "<urn:test:01>"
        assert headers["WARC-Target-URI"] == row.target_uri == "http://a.example/1"
        assert headers["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert (row.source_digest, row.problem) == (digest(body), None)
    assert (
        conversion.record_id != metadata.record_id
        and parse_warc_record(conversion.record)[1] == PAGE_TEXT
    )

    parsed_metadata = json.loads(parse_warc_record(metadata.record)[1])
    assert ["WARC-Payload-Digest", digest(body)] in parsed_metadata["warc"]["fields"]
    assert parsed_metadata["http"]["fields"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b; folded"],
    ]
    assert parsed_metadata["html"] == {
        "title": "Café",
        "metas": [{"name": "robots", "content": "all"}],
        "links": [
            {"element": "script", "url": "a.js"},
            {"element": "a", "url": "/two?a=1&b=2"},
        ],
    }


def test_extracts_same_text_across_encodings(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    content_type = "Content-Type: text/html"
    chunked_body = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (gzipped[:9], gzipped[9:], b"")
    )
    cases = [
        (PAGE_HTML.encode("latin-1"), f"{content_type}; charset=ISO-8859-1"),
        (b'<meta charset="cp850">' + PAGE_HTML.encode("cp850"), content_type),
        (PAGE_HTML.encode("utf-16"), content_type),
        (PAGE_HTML.encode(), f"{content_type}; charset=hex"),
        (
            zlib.compress(PAGE_HTML.encode(), wbits=-15),
            f"{content_type}\r\nContent-Encoding: deflate",
        ),
        (
            chunked_body,
            f"{content_type}\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked",
        ),
        (
            pa.compress(PAGE_HTML.encode(), "brotli", asbytes=True),
            f"{content_type}\r\nContent-Encoding: br",
        ),
        (
            pa.compress(PAGE_HTML.encode(), "zstd", asbytes=True),
            f"{content_type}\r\nContent-Encoding: zstd",
        ),
        (
            pa.compress(gzipped, "brotli", asbytes=True),
            f"{content_type}\r\nContent-Encoding: gzip, BR",
        ),
    ]
    rows = derived(spark, *(response(n, *case) for n, case in enumerate(cases)))
    assert [parse_warc_record(row.record)[1] for row in rows[::2]] == [PAGE_TEXT] * len(
        cases
    )


@pytest.mark.parametrize(
    ("coding", "codec"), [("gzip", "gzip"), ("br", "brotli"), ("zstd", "zstd")]
)
def test_rejects_corrupt_bodies_and_decompression_bombs(monkeypatch, coding, codec):
    def decode_body(body):
        raw_headers = f"HTTP/1.1 200 OK\r\nContent-Encoding: {coding}\r\n\r\n".encode()
        return http_messages.decode_response_body(
            http_messages.HttpMessage(raw_headers + body)
        )

    monkeypatch.setattr(http_messages, "MAX_UNPACKED_BYTES", 1_000_000)
    valid_body, oversized_body = (
        pa.compress(b"ab" * n, codec, asbytes=True) for n in (400_000, 4_000_000)
    )
    assert (decode_body(valid_body), decode_body(b"")) == ("ab" * 400_000, "")
    for body in (valid_body[:-4], oversized_body, b"never packed"):
        with pytest.raises(ValueError, match="cannot be undone"):
            decode_body(body)


def test_handles_malformed_and_unsupported_records(spark):
    rows = derived(
        spark,
        None,
        response(1, b"\x89PNG", "Content-Type: image/png"),
        response(2, b"cut off")[:-3],
        record(3, b"GET / HTTP/1.1", "request"),
        response(4, b"x", "Content-Type: text/plain\r\nContent-Encoding: gzip"),
        response(5, b"", more=f"WARC-Payload-Digest: {digest(b'other')}\r\n"),
        record(6, b"a.example. IN A 192.0.2.1"),
    )
    assert [(row.refers_to, row.warc_type, row.problem) for row in rows] == [
        (None, None, "not a WARC record"),
        ("<urn:test:01>", "metadata", None),
        ("<urn:test:02>", None, "block is not of the stated length"),
        ("<urn:test:04>", "metadata", "content coding gzip cannot be undone"),
        ("<urn:test:05>", "conversion", "wrong warc-payload-digest"),
        ("<urn:test:05>", "metadata", "wrong warc-payload-digest"),
        ("<urn:test:06>", "metadata", None),
    ]


def test_handles_large_duplicate_responses_and_empty_input(spark):
    source = response(1, b"<p>line" * 100_000)
    first, second, *_ = derived(spark, source, source)
    assert (
        first == second and parse_warc_record(first.record)[1].count("line") == 100_000
    )
    assert derived(spark) == []


@pytest.mark.parametrize("compress", [True, False])
def test_write_read_round_trip_preserves_records(spark, tmp_path, compress):
    records = [
        (response(n, PAGE_HTML.encode() + bytes(range(256)) * n),) for n in range(70)
    ]
    write_warc(
        make_df(spark, "record binary", [*records, (None,)]),
        str(tmp_path / "out"),
        compress,
    )
    assert (
        collect_sorted_rows(read_warc(spark, str(tmp_path / "out")).select("record"))
        == records
    )


def test_reads_multi_member_gzip_up_to_truncation(spark, tmp_path):
    records = [response(n, PAGE_HTML.encode()) for n in range(3)]
    members = b"".join(
        gzip.compress(raw_record + b"\r\n\r\n") for raw_record in records
    )
    result = read_warc(spark, write_files(tmp_path, {"crawl.warc.gz": members[:-60]}))
    assert collect_sorted_rows(result.drop("filename")) == [
        (0, records[0]),
        (1, records[1]),
        (2, None),
    ]


def test_reads_archives_regardless_of_name_or_size(spark, tmp_path):
    small_record = response(1, b"short")
    large_records = [response(n, bytes([n]) * 3_000_000) for n in range(3)]
    files = {
        "_late/.a.warc": gzip.compress(small_record),
        "not packed at 09:00.gz": small_record,
        "long.warc": b"\r\n\r\n".join(large_records),
        "notes.txt": b"no archive",
    }
    source_dir = write_files(tmp_path, files)
    assert collect_sorted_rows(read_warc(spark, source_dir)) == [
        ("_late/.a.warc", 0, small_record),
        *(("long.warc", n, raw_record) for n, raw_record in enumerate(large_records)),
        ("not packed at 09:00.gz", 0, small_record),
    ]
    assert read_warc(spark, source_dir, prefix="_late/").count() == 1
    assert read_warc(spark, source_dir, prefix="absent").isEmpty()
