"""Tests for lossless WARC round trips and for assembling records from other crawlers. All records are synthetic."""

import gzip
import io
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from tests.llm.support import (
    sort_rows,
    generate_random_text,
    table,
    add_conflicting_columns,
)
from tests.support import values
from wardlens.llm.archives import (
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from wardlens.llm.queries import archive_round_trip
from wardlens.llm.warc_format import parse_records

HTTP_REQUEST = "GET / HTTP/1.1\r\n\r\n"


def create_fetched_pages(spark, rows):
    pages_df = add_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string"),
        "payload",
        "original",
    )
    return pages_df.withColumns(
        {"fetched_at": timestamp_seconds(lit(86_400)), "request": lit(HTTP_REQUEST)}
    )


def build_raw_record(record_type, record_id, *extra_headers, block=""):
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", block, "", ""]).encode()


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits(either):
    html_by_id = {1: "é" * 50, 2: "é" * 50, 3: "x" * 99, 4: "x" * 99, 5: None, 6: ""}
    html_by_id |= dict.fromkeys(range(10, 50), "y" * 200)
    rows = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in html_by_id.items()
    ]
    rows += [rows[0], rows[1], (None, None, "é" * 50), (None, None, None)]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = {"é" * 50: 1, "y" * 200: 10}.get(html, page_id)
        type_and_original = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_original, 3)
        )
    assert sort_rows(
        values(archive_round_trip(create_fetched_pages(either, rows)))
    ) == sort_rows(expected)


def test_round_trip_preserves_payload_bytes(strained, tmp_path):
    embedded_record = (
        "\r\n\r\n" + build_raw_record("response", "inner", block="\x00😀").decode()
    )
    payloads = [
        embedded_record,
        generate_random_text(1, 400_000),
        generate_random_text(1, 400_000),
        "\n",
    ]
    pages_df = create_fetched_pages(
        strained,
        [
            (n, "http://a.test/\r\nWARC-Type: forged", html)
            for n, html in enumerate(payloads)
        ],
    )
    output_dir = tmp_path / "with space"
    assert sum(values(write_archives(pages_df, str(output_dir)), "n_pages")) == 4
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.iterdir()
    )
    captures = resolve_revisits(
        assemble_captures(read_records(strained, str(output_dir)))
    ).collect()
    assert sorted(
        (row.original or row).response.payload.decode() for row in captures
    ) == sorted(payloads)
    assert {
        (row.response.target_uri, row.response.date, row.requests[0].http_head)
        for row in captures
    } == {
        (
            "http://a.test/%0D%0AWARC-Type: forged",
            "1970-01-02T00:00:00Z",
            "GET / HTTP/1.1",
        )
    }
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))


def test_resolves_record_links_in_both_directions_and_across_files(spark, tmp_path):
    first_file_records = [
        build_raw_record("warcinfo", "info"),
        build_raw_record("request", "ask1"),
        build_raw_record("request", "ask2", "WARC-Concurrent-To: <got2>"),
        build_raw_record("request", "unanswered", "WARC-Concurrent-To: <lost>"),
        build_raw_record("revisit", "again", "WARC-Refers-To: <lost>"),
    ]
    second_file_records = [
        build_raw_record("response", "got1", "WARC-Concurrent-To: <ask1>"),
        build_raw_record("response", "got2"),
        build_raw_record("metadata", "note1", "WARC-Concurrent-To: <ask1>"),
        *[
            build_raw_record(
                "metadata",
                "note2",
                "WARC-Concurrent-To: <ask2>",
                "WARC-Concurrent-To: <got2>",
            )
        ]
        * 2,
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_file_records))
    )
    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path)))
    )
    actual = values(
        captures_df,
        "capture_id",
        "response.record_type",
        "requests.record_id",
        "metadata.record_id",
    )
    assert sorted(actual) == [
        ("<again>", "revisit", [], []),
        ("<got1>", "response", ["<ask1>"], ["<note1>"]),
        ("<got2>", "response", ["<ask2>"], ["<note2>"]),
        ("<unanswered>", None, ["<unanswered>"], []),
    ]


def test_parses_folded_headers_and_rejects_malformed_records():
    valid_record = build_raw_record(
        "metadata", "note", "Comment: two", "\tlines", block="content"
    )
    assert [
        (record.all("comment"), record.block)
        for record in parse_records(io.BytesIO(valid_record))
    ] == [(["two lines"], b"content")]
    for malformed_record in (
        valid_record[:-8],
        valid_record[:30],
        b"junk\r\n" + valid_record,
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(malformed_record)))


def test_empty_table(spark):
    assert archive_round_trip(create_fetched_pages(spark, [])).collect() == []
