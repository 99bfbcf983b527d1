"""All pages, URLs and corrupt archives in this module are synthetic test data."""

import gzip
from pathlib import Path

import pyarrow as pa
import pytest

from panelcast.llm import queries, warc, warc_format
from tests.llm.support import (
    collect_by_id,
    random_text,
    collect_sorted,
    run_duckdb_query,
    table,
    with_conflicting_columns,
    without_broadcasts,
)

ADVERSARIAL_PAYLOAD = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\n\n\0" * 5
PAGES = [
    (1, "http://example.org/a?b#c", None),
    (2, None, ""),
    (3, "http://example.org/line\r\nWARC-Type: evil", "x" * 99),
    (4, "", "x" * 99),
    (6, "http://example.org/é", "é" * 50),
    (5, "not a url", "é" * 50),
    (7, "http://example.org/tricky", ADVERSARIAL_PAYLOAD),
    (8, "http://example.org/long", random_text("long", 400_000)),
    *(
        (page_id, "http://example.org/copy", ADVERSARIAL_PAYLOAD)
        for page_id in range(-40, 0)
    ),
]


def pages_table(spark, rows):
    ids, urls, texts = zip(*rows) if rows else ((), (), ())
    return table(
        spark,
        page_id=(pa.int64(), ids),
        url=(pa.string(), urls),
        html=(pa.string(), texts),
    )


def make_external_record(record_type, record_id, *headers, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *([f"WARC-Record-ID: <urn:{record_id}>"] if record_id else []),
        *headers,
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def read(spark, folder, **files):
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return warc.read_records(
        table(spark, path=(pa.string(), [f"file:{folder / name}" for name in files]))
    )


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd pages", "no pages"])
def test_round_trip_matches_sql(spark, tmp_path, rows):
    invalid_rows = [*rows[:1], (None, "http://example.org/", "no id")]
    with_conflicting_columns(pages_table(spark, rows + invalid_rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    with without_broadcasts(spark):
        actual = collect_sorted(queries.archive_round_trip(spark, str(tmp_path)))
    assert actual == run_duckdb_query(
        queries.ARCHIVE_ROUND_TRIP_SQL, pages=pages_table(spark, rows)
    )


def test_job_matches_sql(spark, corpus):
    expected = run_duckdb_query(
        queries.ARCHIVE_ROUND_TRIP_SQL,
        pages=spark.read.parquet(f"{corpus}/pages.parquet"),
    )
    assert collect_sorted(queries.archive_round_trip(spark, corpus)) == expected


def test_files_roll_over_and_preserve_payloads(spark, tmp_path):
    files = warc.write_archives(
        pages_table(spark, PAGES), str(tmp_path), file_bytes=4000
    )
    paths = [Path(row.path.removeprefix("file:")) for row in files.collect()]
    assert len(paths) > 3 and sorted(paths) == sorted(tmp_path.iterdir())
    assert all(
        gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        for path in paths
    )

    captures = warc.assemble_captures(warc.read_records(files))
    captures_by_page = collect_by_id(
        captures.select(warc.metadata_field(captures.metadata, "page-id"), "*")
    )
    payloads = {
        int(page_id): (row.original or row).response.payload.decode()
        for page_id, row in captures_by_page.items()
    }
    assert payloads == {page_id: html or "" for page_id, _, html in PAGES}
    assert captures_by_page["1"].request.start_line == "GET /a?b HTTP/1.1"
    assert [captures_by_page[page_id].target_uri for page_id in "236"] == [
        "about:blank",
        "http://example.org/line%0D%0AWARC-Type:%20evil",
        "http://example.org/é",
    ]


def test_assembles_captures_across_files_and_reference_directions(spark, tmp_path):
    content_type = "Content-Type: application/http;\r\n msgtype=response"
    chunked_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    plain_records = [
        make_external_record("request", "q1", "WARC-Concurrent-To: <urn:r1>"),
        make_external_record(
            "response",
            "r2",
            "WARC-Concurrent-To: <urn:q2>",
            "WARC-Concurrent-To: <urn:m2>",
        ),
        make_external_record("metadata", "m1", "WARC-Concurrent-To: <urn:q1>"),
        make_external_record(
            "metadata",
            "m3",
            "WARC-Concurrent-To: <urn:r1>",
            "WARC-Concurrent-To: <urn:q1>",
        ),
        make_external_record("revisit", "r3", "WARC-Refers-To: <urn:r1>"),
        make_external_record("revisit", "r4", "WARC-Refers-To: <urn:lost>"),
    ]
    gzip_records = [
        make_external_record("warcinfo", "info"),
        make_external_record("response", "r1", content_type, block=chunked_response),
        make_external_record("request", "q2"),
        make_external_record("metadata", "m2"),
        make_external_record("request", "q5", "WARC-Concurrent-To: <urn:lost>"),
        make_external_record("resource", None),
        plain_records[0],
    ]
    records = read(
        spark,
        tmp_path,
        plain=b"".join(plain_records),
        packed=gzip.compress(b"".join(gzip_records)),
    )
    captures = {
        row.capture_id.rpartition("/")[2]: row
        for row in warc.assemble_captures(records).collect()
    }
    summary = {
        capture_id: (
            row.request and row.request.record_id,
            row.n_requests,
            [record.record_id for record in row.metadata],
        )
        for capture_id, row in captures.items()
    }
    assert summary == {
        "urn:r1": ("urn:q1", 1, ["urn:m1", "urn:m3"]),
        "urn:r2": ("urn:q2", 1, ["urn:m2"]),
        "urn:r3": (None, 0, []),
        "urn:r4": (None, 0, []),
        "urn:q5": ("urn:q5", 1, []),
        "packed#5": (None, 0, []),
    }
    assert (
        captures["urn:r1"].response.payload
        == captures["urn:r3"].original.response.payload
        == b"abc"
    )
    assert captures["urn:r4"].original is None and captures["urn:q5"].response is None


def test_reports_corruption_after_valid_records(spark, tmp_path):
    valid_record = make_external_record("resource", "good", block=b"payload")
    corrupt_files = {
        "cut": valid_record + valid_record[:-8],
        "cut_gzip": gzip.compress(valid_record) + gzip.compress(valid_record)[:30],
        "garbage": valid_record + b"garbage",
        "huge": valid_record
        + valid_record.replace(b"Length: 7", b"Length: 99999999999999"),
        "no_length": valid_record + valid_record.replace(b"Length: 7", b"Length: -7"),
    }
    rows = collect_sorted(
        read(spark, tmp_path, empty=b"", **corrupt_files).selectExpr(
            "path", "record_no", "error IS NULL"
        )
    )
    assert rows == [
        (f"file:{tmp_path / name}", record_no, record_no == 0)
        for name in corrupt_files
        for record_no in (0, 1)
    ]


def test_parse_http_handles_bare_line_feeds_and_stale_chunked_header():
    assert (
        warc_format.parse_http(b"HTTP/1.0 200 OK\nA: b\n\nx\r\n\r\ny").payload
        == b"x\r\n\r\ny"
    )
    assert (
        warc_format.parse_http(
            b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n<p>\r\n"
        ).payload
        == b"<p>\r\n"
    )
