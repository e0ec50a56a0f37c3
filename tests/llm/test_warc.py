"""Tests for WARC I/O and derived records. Inputs are synthetic; some are deliberately corrupted."""

import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest
import zstandard

from playmart.llm.warc import Record, compute_digest, read_warc, write_warc
from playmart.llm.warc_derivatives import derive_records
from tests.helpers import collect_sorted
from tests.llm.made_up import make_df, collect_sorted_by, prose

PAGE = "<title>Café</title><base href='/a/'><nav><a href='b?x&amp;y'>Up</a></nav><p>One  two"
TEXT = "Café\nUp\nOne two"
HTML = "Content-Type: text/html"


def make_response_record(body=PAGE.encode(), headers=HTML, **fields):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    fields = {
        "Type": "response",
        "Record-ID": "<urn:uuid:00000000-0000-4000-8000-000000000001>",
        "Date": "2025-01-02T03:04:05Z",
        "Target-URI": "https://example.org/page",
        "Block-Digest": compute_digest(block),
        "Payload-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
    } | fields
    warc_headers = [(f"WARC-{name}", value) for name, value in fields.items() if value]
    return Record(warc_headers, block).to_bytes()


def make_records_df(spark, records):
    return make_df(spark, enumerate(records), "n int, record binary").coalesce(2)


def collect_derived_records(spark, *records):
    return collect_sorted_by(
        derive_records(make_records_df(spark, records), max_unpacked_bytes=10_000), "n"
    )


def test_derived_records_reference_response_and_preserve_headers_and_digests(spark):
    response = make_response_record(headers=f"{HTML}\r\nVary: a\r\nVary: b,\r\n c")
    source, (row, duplicate_row) = Record.parse(response), collect_derived_records(
        spark, response, response
    )
    assert duplicate_row == row | {"n": 1}
    metadata, conversion = (
        Record.parse(row[f"{k}_record"]) for k in ("metadata", "conversion")
    )
    for record_type, record in (("metadata", metadata), ("conversion", conversion)):
        assert (record["WARC-Type"], record["WARC-Record-ID"]) == (
            record_type,
            row[f"{record_type}_id"],
        )
        assert (
            record["WARC-Refers-To"] == source["WARC-Record-ID"] == row["response_id"]
        )
        assert all(
            record[name] == source[name] for name in ("WARC-Date", "WARC-Target-URI")
        )
        assert record["WARC-Block-Digest"] == compute_digest(record.block)
    assert conversion.block.decode() == TEXT

    envelope = json.loads(metadata.block)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert dict(source.fields).items() < envelope["WARC-Header-Metadata"].items()
    assert (
        envelope["Conversion-Record-ID"] == row["conversion_id"] != row["metadata_id"]
    )
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Vary": ["a", "b, c"],
    }
    assert (
        http_metadata["Entity-Digest"]
        == row["payload_digest"]
        == compute_digest(PAGE.encode())
    )
    assert http_metadata["HTML-Metadata"]["Head"]["Base"] == "https://example.org/a/"
    assert http_metadata["HTML-Metadata"]["Links"] == [
        {"path": "A@/href", "url": "b?x&y"}
    ]


def test_digest_of_empty_input_matches_known_value():
    assert compute_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_decodes_chunked_encoding_compression_and_charsets(spark):
    gzipped = gzip.compress(PAGE.encode())
    chunked = b"5;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    actual = collect_derived_records(
        spark,
        make_response_record(
            chunked, f"{HTML}\r\nTransfer-Encoding: chunked\r\nContent-Encoding: GZIP"
        ),
        make_response_record(headers=f"{HTML}\r\nTransfer-Encoding: chunked"),
        make_response_record(
            zstandard.compress(PAGE.encode()), f"{HTML}\r\nContent-Encoding: zstd"
        ),
        make_response_record(PAGE.encode("latin-1"), f"{HTML}; charset=ISO-8859-1"),
        make_response_record(
            f"<meta charset='cp850'>{PAGE}".encode("cp850"), f"{HTML}; charset=base64"
        ),
        make_response_record(PAGE.encode("utf-16")),
        make_response_record(headers="Server: none"),
    )
    assert [
        Record.parse(row["conversion_record"]).block.decode() for row in actual
    ] == [TEXT] * 7
    assert all(row["digests_match"] for row in actual)


def test_assigns_status_and_derives_only_applicable_records(spark):
    gzip_headers = f"{HTML}\r\nContent-Encoding: gzip"
    expected = {
        make_response_record(b""): ("converted", True, True, True),
        make_response_record(f"<p>{prose(1, 600_000)}".encode()): (
            "converted",
            True,
            True,
            True,
        ),
        make_response_record().replace(b"One", b"Two"): (
            "converted",
            False,
            True,
            True,
        ),
        make_response_record(b"\x89PNG", "Content-Type: image/png"): (
            "not_text",
            True,
            True,
            False,
        ),
        make_response_record(b"no gzip", gzip_headers): (
            "unreadable_body",
            True,
            True,
            False,
        ),
        make_response_record(gzip.compress(bytes(10**6)), gzip_headers): (
            "oversized_body",
            True,
            True,
            False,
        ),
        make_response_record(Type="request"): ("not_a_response", None, False, False),
    }
    malformed = [
        None,
        b"junk",
        make_response_record()[:-9],
        make_response_record(Date=None),
        make_response_record() * 2,
    ]
    expected |= dict.fromkeys(malformed, ("malformed", None, False, False))
    actual = [
        (
            r["status"],
            r["digests_match"],
            bool(r["metadata_record"]),
            bool(r["conversion_record"]),
        )
        for r in collect_derived_records(spark, *expected)
    ]
    assert actual == list(expected.values())


def test_converts_large_compressed_body_without_truncation(spark):
    body = f"<!--{'x' * 2**26}-->{PAGE}".encode()
    compressors = {
        "gzip": gzip.compress,
        "deflate": zlib.compress,
        "zstd": zstandard.compress,
    }
    records = [
        make_response_record(f(body), f"{HTML}\r\nContent-Encoding: {c}")
        for c, f in compressors.items()
    ]
    actual = collect_sorted_by(derive_records(make_records_df(spark, records)), "n")
    assert [row["status"] for row in actual] == ["converted"] * 3
    assert [
        Record.parse(row["conversion_record"]).block.decode() for row in actual
    ] == [TEXT] * 3
    assert all(b"HTML-Metadata" in row["metadata_record"] for row in actual)


def test_records_round_trip_and_support_random_access(spark, tmp_path):
    records = [
        make_response_record(f"{prose(n)}\r\n\r\nWARC/1.1\r\n".encode())
        for n in range(30)
    ]
    output_dir = str(tmp_path / "crawl data")
    index = write_warc(
        make_records_df(spark, [*records, None]), output_dir, file_bytes=3000
    ).collect()
    assert len({entry.file for entry in index}) > 2
    gzip_members = (
        Path(output_dir, e.file).read_bytes()[e.offset :][: e.length] for e in index
    )
    assert sorted(map(gzip.decompress, gzip_members)) == sorted(records)
    assert sorted(
        row[2] for row in collect_sorted(read_warc(spark, output_dir))
    ) == sorted(records)
    with pytest.raises(FileExistsError):
        write_warc(make_records_df(spark, records), output_dir)


def test_corrupt_file_yields_valid_records_then_null(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_response_record() + make_response_record()[:-30]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_response_record())
        + gzip.compress(make_response_record())[:60]
    )
    bad_length_header = b"WARC/1.1\r\nContent-Length: 99999999999\r\n\r\n"
    (tmp_path / "c.warc").write_bytes(make_response_record() + bad_length_header)
    actual = [row[1:] for row in collect_sorted(read_warc(spark, str(tmp_path)))]
    assert actual == [(1, make_response_record()), (2, None)] * 3
