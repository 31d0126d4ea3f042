"""Tests for WARC spec compliance, payload deduplication and page round trips. All pages are synthetic."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from porchlight.llm import queries
from porchlight.llm.warc import (
    deduplicate_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from porchlight.llm.warc_records import payload_digest
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES

PAGES_SCHEMA = "page_id bigint, url string, html string"


def members(data: bytes) -> list[bytes]:
    decompressed = []
    while data:
        decompressor = zlib.decompressobj(31)
        decompressed.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    return decompressed


def record(block: bytes, **headers: str) -> bytes:
    header_lines = "".join(
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    return (
        f"WARC/1.0\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def read_resolved_records(spark, path):
    return resolve_revisits(read_records(spark, path, payloads=True))


def test_query_matches_reference_sql(any_corpus):
    any_corpus.assert_matches(
        any_corpus.run(queries.archived_pages), queries.ARCHIVED_PAGES_SQL
    )


def test_archives_conform_to_warc_spec(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(2, "http://b.example/", "héllo"), (1, "http://a.example/", "héllo")],
    )
    write_archives(
        pages_df, tmp_path / "out", captured_at=datetime(2024, 3, 1, tzinfo=UTC)
    )
    records_by_type = {}
    for file in (tmp_path / "out").glob("*.warc.gz"):
        warcinfo, *captures = members(file.read_bytes())
        assert b"WARC-Type: warcinfo" in warcinfo
        for capture in captures:
            raw_headers, _, content = capture.partition(b"\r\n\r\n")
            version, *header_lines = raw_headers.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in header_lines)
            assert (
                version == "WARC/1.1"
                and content[int(headers["Content-Length"]) :] == b"\r\n\r\n"
            )
            records_by_type[headers["WARC-Type"]] = headers, content
    (response, body), (revisit, http_headers) = (
        records_by_type["response"],
        records_by_type["revisit"],
    )
    assert (
        body.endswith("Content-Length: 6\r\n\r\nhéllo\r\n\r\n".encode())
        and b"llo" not in http_headers
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == response["WARC-Target-URI"]
        == "http://a.example/"
    )
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]
    assert revisit["WARC-Date"] == "2024-03-01T00:00:00Z"
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, tmp_path / "out")


def test_hot_payload_is_deduplicated_and_restored_across_archives(
    spark, all_tables_large, tmp_path
):
    payloads = [
        (bytes(range(n % 256)) + b"%d" % n, b"hot" * 50, b"ab")[n % 3]
        for n in range(600)
    ]
    pages_df = make_df(
        spark, "page_id bigint, html binary", enumerate(payloads)
    ).withColumn("url", F.lit("u"))
    write_archives(pages_df, tmp_path / "out", min_bytes=3, archive_bytes=5000)
    assert len(list((tmp_path / "out").glob("*.warc.gz"))) > 30
    expected = [
        (n, payload, len(payload), 1 if n % 3 == 1 < n else None)
        for n, payload in enumerate(payloads)
    ]
    assert_rows_equal(
        read_resolved_records(spark, tmp_path / "out").select(
            "page_id", "payload", "payload_bytes", "refers_to"
        ),
        expected,
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_html = "x" * (17 << 20)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nWARC-Type: é", warc_like_html),
        (None, "u", "lost"),
        (4, "u", large_html),
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, rows + rows[:3]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )
    write_archives(pages_df, tmp_path / "out", archive_bytes=1)
    assert all(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("*.gz")
    )
    assert_rows_equal(
        read_resolved_records(spark, tmp_path / "out").selectExpr(
            "page_id", "url", "string(payload)", "refers_to"
        ),
        [
            (1, "about:blank", "", None),
            (2, "about:blank", "", 1),
            (3, "a%20b%0D%0AWARC-Type:%20%C3%A9", warc_like_html, None),
            (4, "u", large_html, None),
        ],
    )


def test_third_party_revisits_are_resolved_by_digest(spark, tmp_path):
    known_digest, unknown_digest = (
        f"sha1:{payload_digest(payload)}" for payload in (b"body", b"gone")
    )
    archive = record(b"GET /", WARC_Type="request") + record(
        b"body", WARC_Type="response", WARC_Record_ID="<a>"
    )
    for record_id, digest in (("<b>", known_digest), ("<c>", unknown_digest)):
        archive += record(
            b"",
            warc_type="revisit",
            WARC_Record_ID=record_id,
            WARC_Payload_Digest=digest,
        )
    (tmp_path / "crawl.warc").write_bytes(archive)
    actual_df = read_resolved_records(spark, tmp_path).select(
        "record_id", "original_id", "payload"
    )
    assert_rows_equal(
        actual_df,
        [("<a>", None, b"body"), ("<b>", "<a>", b"body"), ("<c>", None, None)],
    )


def test_merging_crawls_deduplicates_payloads_and_preserves_captures(
    spark, all_tables_large, tmp_path
):
    rng, first_captures, expected = Random(0), {}, []
    for day, crawl_name in enumerate(["b", "a"], 1):
        pages = [
            (n, f"u{n}", rng.choice(["hot page", "ab", f"page {n % 30}"]))
            for n in range(-100 * day, 0, day)
        ]
        write_archives(
            make_df(spark, PAGES_SCHEMA, pages),
            tmp_path / "in" / crawl_name,
            3,
            datetime(2024, 3, day, tzinfo=UTC),
        )
        for page_id, url, html in pages:
            first_capture = first_captures.setdefault(html, (day, page_id))
            refers_to = (
                first_capture[1]
                if len(html) >= 3 and first_capture != (day, page_id)
                else None
            )
            expected.append(
                (page_id, url, f"2024-03-0{day}T00:00:00Z", html, refers_to)
            )
    deduplicate_archives(
        spark,
        tmp_path / "in" / "*",
        tmp_path / "out",
        min_bytes=3,
        archive_bytes=20_000,
    )
    actual_df = read_resolved_records(spark, tmp_path / "out").selectExpr(
        "page_id", "url", "date", "string(payload)", "refers_to"
    )
    assert_rows_equal(actual_df, expected)


def test_merging_preserves_headers_of_third_party_edge_case_records(spark, tmp_path):
    response_headers = {
        "WARC_Type": "response",
        "Content_Type": "application/http; msgtype=response",
    }
    hex_digest = f"sha1:{hashlib.sha1(b'body').hexdigest()}"
    archive = [
        record(
            b"HTTP/1.0 404 Gone\n\nbody",
            WARC_Target_URI="undated",
            WARC_Record_ID="<a>",
            **response_headers,
        ),
        record(
            b"HTTP/1.1 200 OK\r\n\r\nbody",
            WARC_Target_URI="later",
            WARC_Date="2024-03-01T00:00:00.5Z",
            **response_headers,
        ),
        record(
            b"body",
            WARC_Type="response",
            WARC_Target_URI="first",
            WARC_Date="2024-03-01T00:00:00Z",
        ),
        record(b"", WARC_Type="revisit", WARC_Target_URI="by-id", WARC_Refers_To="<a>"),
        record(
            b"",
            WARC_Type="revisit",
            WARC_Target_URI="by-digest",
            WARC_Payload_Digest=hex_digest,
        ),
        record(
            b"",
            WARC_Type="revisit",
            WARC_Target_URI="orphan",
            WARC_Refers_To="<elsewhere>",
        ),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(archive))
    deduplicate_archives(spark, tmp_path / "crawl.warc", tmp_path / "out")

    records_by_url = {
        row.url: row for row in read_resolved_records(spark, tmp_path / "out").collect()
    }
    first_capture = records_by_url.pop("first")
    orphan = records_by_url.pop("orphan")
    assert (first_capture.record_type, orphan.original_id, orphan.payload) == (
        "response",
        "<elsewhere>",
        None,
    )
    revisits = [
        (row.record_type, row.original_id, row.payload)
        for row in records_by_url.values()
    ]
    assert revisits == [("revisit", first_capture.record_id, b"body")] * 4
    output_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("*.gz")
    )
    assert (
        output_bytes.count(b"body") == 1
        and b"HTTP/1.0 404 Gone\n\n" in output_bytes
        and b"<a>" not in output_bytes
    )


def test_merging_empty_input_produces_empty_output(spark, tmp_path):
    (tmp_path / "in").mkdir()
    deduplicate_archives(spark, tmp_path / "in", tmp_path / "out")
    assert read_records(spark, tmp_path / "out").isEmpty()


@pytest.mark.parametrize(
    "damaged",
    [
        b"<html>",
        record(b"body", WARC_Type="response")[:-6],
        record(b"body", WARC_Type="response", WARC_Payload_Digest="sha1:AAAA"),
    ],
    ids=["foreign", "cut", "altered"],
)
def test_corrupt_archive_error_includes_filename(spark, tmp_path, damaged):
    # The corruption is synthetic.
    (tmp_path / "bad.warc").write_bytes(damaged)
    with pytest.raises(PythonException, match="bad.warc"):
        read_records(spark, tmp_path).collect()
