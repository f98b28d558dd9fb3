"""Tests for WARC processing. All records and pages, including malformed ones, are synthetic."""

import gzip
import json
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyspan.llm import warc, web_content
from tallyspan.llm.warc_derivatives import build_derivatives, derive_records
from tallyspan.llm.web_content import parse_html
from tests.llm.support import assert_keeps_other_columns, documents
from tests.support.frames import get_physical_plan

SCHEMA = "page_id bigint, record binary"
PAGE = """<!DOCTYPE html><title>A &amp; B</title><META name=robots content='none'>
<script src="/s.js">var t = "</p>";</script><style>p {}</style><!-- <p>hidden</p> -->
<h1>Caf\u00e9</h1><p>one <b>bold</b>ly
 said, 1 < 2<br><a title="a > b" href="/x?a=1&amp;b=2">next</a>"""


def make_response_record(body, *http_headers, kind="response", **header_overrides):
    http_head = "\r\n".join(
        ["HTTP/1.1 200 OK", *(http_headers or ["Content-Type: text/html"])]
    )
    block = http_head.encode() + b"\r\n\r\n" + body
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": "<urn:uuid:00000000-0000-4000-8000-000000000001>",
        "WARC-Date": "2025-03-03T00:00:00Z",
        "WARC-Target-URI": "https://example.org/",
        "WARC-Block-Digest": warc.digest(block),
        "WARC-Payload-Digest": warc.digest(body),
    }
    return warc.format_record((headers | header_overrides).items(), block)


def extract_text(record):
    return warc.parse_record(build_derivatives(record)[1].record)[1].decode()


def test_derivatives_preserve_source_links_headers_and_digests():
    source = make_response_record(
        PAGE.encode(), "Content-Type: text/html", "X-Tag: a", "x-tag: b\r\n  folded"
    )
    source_headers = warc.parse_record(source)[0]
    (wat_headers, metadata), (wet_headers, text) = (
        warc.parse_record(d.record) for d in build_derivatives(source)
    )
    for headers, block, sibling_headers in (
        (wat_headers, metadata, wet_headers),
        (wet_headers, text, wat_headers),
    ):
        assert headers.get("WARC-Refers-To") == source_headers.get("WARC-Record-ID")
        assert headers.get("WARC-Target-URI") == source_headers.get("WARC-Target-URI")
        assert headers.get("WARC-Refers-To-Payload-Digest") == source_headers.get(
            "WARC-Payload-Digest"
        )
        assert headers.get("WARC-Concurrent-To") == sibling_headers.get(
            "WARC-Record-ID"
        )
        assert warc.digest_matches(headers.get("WARC-Block-Digest"), block)
    assert (wat_headers.get("WARC-Type"), wet_headers.get("WARC-Type")) == (
        "metadata",
        "conversion",
    )
    assert text.decode() == "Caf\u00e9\none boldly said, 1 < 2\nnext"
    envelope = json.loads(metadata)
    assert list(map(tuple, envelope["WARC-Headers"])) == source_headers
    assert envelope["HTTP-Headers"][1:] == [["X-Tag", "a"], ["x-tag", "b folded"]]
    assert (envelope["Status"], envelope["Title"], envelope["Problems"]) == (
        200,
        "A & B",
        [],
    )
    assert envelope["Metas"] == [{"name": "robots", "content": "none"}]
    assert [link["url"] for link in envelope["Links"]] == ["/s.js", "/x?a=1&b=2"]


def test_decodes_chunked_encoding_gzip_and_charsets():
    compressed = gzip.compress("d\u00e9j\u00e0".encode("latin-1"))
    chunked = b"3\r\n%b\r\n%x;x=y\r\n%b\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    encoding_headers = "Transfer-Encoding: chunked", "Content-Encoding: gzip"
    latin1_record = make_response_record(
        chunked, "Content-Type: text/plain; charset=ISO-8859-1", *encoding_headers
    )
    assert extract_text(latin1_record) == "d\u00e9j\u00e0"
    assert extract_text(make_response_record(b"<meta charset=cp1252>\x80")) == "\u20ac"
    assert extract_text(make_response_record("\u00e9".encode("utf-16"))) == "\u00e9"
    assert (
        extract_text(
            make_response_record(b"\xff", "Content-Type: text/html; charset=hex")
        )
        == "\ufffd"
    )


def test_reports_errors_alongside_partial_results(monkeypatch):
    def get_problems(record):
        return [(row.warc_type, row.problem) for row in build_derivatives(record)]

    bad_digest_record = make_response_record(b"x", **{"WARC-Payload-Digest": "sha1:00"})
    assert {problem for _, problem in get_problems(bad_digest_record)} == {
        "wrong WARC-Payload-Digest"
    }
    assert get_problems(make_response_record(b"x", "Content-Type: image/png")) == [
        ("metadata", None)
    ]
    monkeypatch.setattr(web_content, "MAX_INFLATED_BYTES", 100)
    gzip_bomb = make_response_record(
        gzip.compress(bytes(9999)), "Content-Type: text/html", "Content-Encoding: gzip"
    )
    assert get_problems(gzip_bomb) == [
        ("metadata", "the body inflates to over 100 bytes")
    ]


@given(st.integers(0, 600), st.binary(max_size=8))
def test_corrupt_records_do_not_raise(offset, noise):
    record = make_response_record(PAGE.encode())
    for row in build_derivatives(
        record[:offset] + noise + record[offset + len(noise) :]
    ):
        assert row.problem or warc.parse_record(row.record)


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", "<!--", "<script>", "<title", "&#", "= "]
)
def test_parses_pathological_html_in_linear_time(piece):
    start = time.process_time()
    parse_html("<meta " + piece * 100_000)
    parse_html(piece * 100_000)
    assert time.process_time() - start < 5


def test_handles_null_malformed_duplicate_and_large_records(spark):
    valid_record = make_response_record(b"<p>text")
    records = [
        None,
        b"",
        valid_record[:-20],
        valid_record,
        valid_record,
        make_response_record(b""),
        make_response_record(b"<p>long" * 200_000),
    ]
    records += [
        make_response_record(b"x", kind="request"),
        make_response_record(b"x", **{"WARC-Record-ID": None}),
    ]
    rows = derive_records(
        documents(spark, records, SCHEMA).selectExpr("*", "1 problem")
    ).collect()
    rows_by_page = [
        [row for row in rows if row.page_id == page_id]
        for page_id in range(len(records))
    ]
    assert list(map(len, rows_by_page)) == [1, 1, 1, 2, 2, 2, 2, 0, 1]
    assert all((row.record is None) == (row.problem is not None) for row in rows)
    assert [row.record for row in rows_by_page[3]] == [
        row.record for row in rows_by_page[4]
    ]
    assert [len(warc.parse_record(rows_by_page[i][1].record)[1]) for i in (5, 6)] == [
        0,
        999_999,
    ]
    assert_keeps_other_columns(rows)
    assert derive_records(documents(spark, [], SCHEMA)).collect() == []


def test_derive_records_uses_one_python_udf_and_no_shuffle(spark):
    plan = get_physical_plan(
        derive_records(spark.range(2).selectExpr("binary(string(id)) as record"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("compress", [False, True])
def test_archive_round_trip_preserves_bytes(spark, tmp_path, compress):
    records = [
        make_response_record(bytes(range(256))),
        make_response_record(make_response_record(b"within a record")),
        make_response_record(b""),
    ]
    warc.write_archives(
        documents(spark, [*records, None], SCHEMA), str(tmp_path / "out"), compress
    )
    rows = warc.read_archives(spark, str(tmp_path / "out")).collect()
    assert sorted(row.record for row in rows) == sorted(records)


def test_split_archive_resumes_after_invalid_bytes_and_marks_truncation():
    record = make_response_record(b"x")
    segments = list(warc.split_archive(b"stray\n" + record + record[:-9]))
    assert segments == [(0, b"stray\n"), (6, record), (6 + len(record), record[:-9])]
    gzip_members = gzip.compress(record) * 2
    assert [segment for _, segment in warc.split_archive(gzip_members[:-40])] == [
        record,
        None,
    ]
