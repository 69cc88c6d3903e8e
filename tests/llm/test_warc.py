import gzip
import random

import pytest

from countyscope.llm.warc import read_warc, resolve_revisits, write_warc
from countyscope.llm.warc_format import (
    DamagedRecordError,
    format_chunked_response,
    format_record,
    format_segments,
    extract_response_payload,
)
from tests.llm.corpus import make_df, with_conflicting_columns, words
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def test_round_trip_with_segments_chunks_and_revisits(spark, tmp_path):
    # Synthetic pages; one payload mimics WARC and HTTP chunk framing.
    duplicate_html, short_html = "é" * 50, "x" * 99
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\0\r"
    long_html = " ".join(words(random.Random(3), 150_000))
    pages = [
        (7, "http://a.test/7", duplicate_html, "revisit", 2),
        (2, "http://a.test/a b\r\nWARC-Type: x", duplicate_html, "response", None),
        (2, "http://a.test/a b\r\nWARC-Type: x", duplicate_html, "revisit", 2),
        (None, None, duplicate_html, "revisit", 2),
        *[(3, "http://a.test/3", short_html, "response", None)] * 2,
        (4, "", None, "response", None),
        (-5, "http://a.test/é", framing, "response", None),
        (8, "http://a.test/8", long_html, "response", None),
        (9, "http://a.test/9", long_html, "revisit", 8),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [page[:3] for page in pages], PAGES_SCHEMA)
    )
    write_warc(pages_df, str(tmp_path / "crawl"), segment_bytes=150, chunk_bytes=33)
    records = resolve_revisits(read_warc(spark, str(tmp_path / "crawl")))
    assert_same_rows(
        records.select("page_id", "payload", "record_type", "refers_to", "problem"),
        [
            (n, (html or "").encode(), kind, ref_id, None)
            for n, _, html, kind, ref_id in pages
        ],
    )
    assert records.filter("page_id = -5").first().url == "http://a.test/%C3%A9"
    archives = tmp_path.glob("crawl/*.warc.gz")
    warc_bytes = b"".join(gzip.decompress(archive.read_bytes()) for archive in archives)
    assert (
        warc_bytes.startswith(b"WARC/1.1\r\n")
        and warc_bytes.count(b"WARC-Type: revisit") == 4
    )


def _make_segments(record_id: str, payload: bytes) -> list[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2020-01-01T00:00:00Z",
        "WARC-Target-URI": "http://a.test/",
        "Content-Type": "application/http; msgtype=response",
    }
    return list(format_segments(headers, format_chunked_response(payload, 10), 40))


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    # Synthetic archives with deliberately corrupted records.
    payload = bytes(range(256)) * 2
    complete, gapped, unterminated, bad_length = (
        _make_segments(record_id, payload) for record_id in "abcd"
    )
    bad_length[-1] = bad_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    conflicting = _make_segments("e", payload) + _make_segments("e", payload[::-1])[5:6]
    resource = format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "\r\n f"}, b"plain"
    )
    records = (
        complete
        + complete[2:4]
        + gapped[:3]
        + gapped[4:]
        + unterminated[:-1]
        + bad_length
        + conflicting
        + [resource]
    )
    random.Random(4).shuffle(records)
    truncated = format_record(
        {"WARC-Type": "response", "WARC-Record-ID": "g"}, payload
    )[:-40]
    (tmp_path / "one.warc").write_bytes(
        b"stray line\r\n".join(records[::2]) + truncated
    )
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("a", payload, None),
            ("b", None, "missing segment"),
            ("c", None, "missing segment"),
            ("d", None, "wrong total length"),
            ("e", None, "conflicting segments"),
            ("f", b"plain", None),
            ("g", None, "truncated"),
        ],
    )


def test_segments_without_record_id_are_not_merged(spark, tmp_path):
    # Synthetic segments from two different records, with IDs deliberately omitted.
    first = format_record({"WARC-Type": "resource", "WARC-Segment-Number": 1}, b"one")
    last = {
        "WARC-Type": "continuation",
        "WARC-Segment-Number": 2,
        "WARC-Segment-Total-Length": 8,
    }
    (tmp_path / "nameless.warc").write_bytes(first + format_record(last, b"other"))
    result = read_warc(spark, str(tmp_path)).select("payload", "problem")
    assert_same_rows(result, [(None, "missing segment")] * 2)


def test_payload_excludes_chunk_extensions_and_trailers():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    assert extract_response_payload(
        headers + b"A;x=1\r\n0123456789\r\n2\r\n\r\n\r\n0\r\nT: 1\r\n\r\n"
    ) == (b"0123456789\r\n")
    assert (
        extract_response_payload(b"HTTP/1.1 200 OK\r\n\r\n2\r\nas is") == b"2\r\nas is"
    )
    for malformed_body in (b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"xyz"):
        with pytest.raises(DamagedRecordError):
            extract_response_payload(headers + malformed_body)


def test_empty_input_returns_no_records(spark, tmp_path):
    write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "crawl"))
    assert resolve_revisits(read_warc(spark, str(tmp_path / "crawl"))).collect() == []
