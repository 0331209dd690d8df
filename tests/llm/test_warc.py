"""Round-trip tests for WARC archives, read through the index or with a plain gzip reader."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from keelwatch.llm import queries
from keelwatch.llm.warc import coalesce_reads, read_index, read_records, write_archives
from tests.llm.support import (
    read_column_by_id,
    random_text,
    table,
    with_conflicting_columns,
)

NOON = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)

# Synthetic pages; the URL and payload of page 7 mimic WARC headers and record delimiters.
PAGES = [
    (1, "http://a.example/1", "copy"),
    (2, "http://a.example/é", "copy"),
    (2, "http://a.example/é", "copy"),
    (None, "http://a.example/none", "copy"),
    (4, None, None),
    (5, "", ""),
    (6, "http://a.example/long", random_text(1, 1000) * 700),
    (
        7,
        "http://a.example/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("warc") / "Zoë's crawl"
    write_archives(
        make_pages(spark, PAGES).coalesce(2), str(crawl_dir), NOON, archive_bytes=700
    )
    return crawl_dir


def test_sample_pages_round_trip(spark, sample_data):
    html_by_id = read_column_by_id(sample_data, "pages", "page_id", "html")
    assert sorted(queries.warc_round_trip(spark, sample_data).collect()) == [
        (page_id, len(html.encode()), digest(html.encode()), "response", None)
        for page_id, html in sorted(html_by_id.items())
    ]


def test_edge_case_pages_round_trip(spark, crawl):
    actual = read_records(read_index(spark, str(crawl)), str(crawl)).collect()
    expected = []
    for (page_id, url, html), refers_to in zip(
        PAGES, (2, None, None, 2, 5, None, None, None)
    ):
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (
                page_id,
                url,
                record_type,
                refers_to,
                digest(payload),
                len(payload),
                payload,
            )
        )
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_revisit_resolves_payload_when_its_response_is_filtered_out(spark, crawl):
    filtered_index = read_index(spark, str(crawl)).filter("page_id = 1")
    (record,) = read_records(filtered_index, str(crawl)).collect()
    assert (record.record_type, record.refers_to, record.payload) == (
        "revisit",
        2,
        b"copy",
    )


def test_archives_can_be_read_sequentially_without_index(crawl):
    records = []
    archives = list(crawl.glob("archives/*.warc.gz"))
    for archive in archives:
        data = gzip.decompress(archive.read_bytes())
        while data:
            header, _, rest = data.partition(b"\r\n\r\n")
            records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            end = int(records[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[end : end + 4] == b"\r\n\r\n"
            )
            data = rest[end + 4 :]
    response_ids = {
        rec["WARC-Record-ID"] for rec in records if rec["WARC-Type"] == "response"
    }
    referenced_ids = [
        rec["WARC-Refers-To"] for rec in records if rec["WARC-Type"] == "revisit"
    ]
    assert len(records) == len(PAGES) and len(archives) > 2
    assert len(referenced_ids) == 3 and set(referenced_ids) <= response_ids
    assert {rec["WARC-Date"] for rec in records} == {"2025-06-01T12:00:00Z"}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    index = write_archives(
        make_pages(spark, PAGES[:6]), str(tmp_path), NOON, min_revisit_bytes=1
    )
    assert {
        row.page_id for row in index.filter("record_type = 'revisit'").collect()
    } == {1, None}


def test_coalesces_nearby_ranges_in_same_archive():
    byte_ranges = [
        ("b", 0, 9),
        ("a", 500, 9),
        ("a", 0, 100),
        ("a", 110, 9),
        ("a", 0, 100),
    ]
    expected = [[("a", 0, 100), ("a", 110, 9)], [("a", 500, 9)], [("b", 0, 9)]]
    assert list(coalesce_reads(byte_ranges, max_gap=10)) == expected


def test_decodes_only_selected_ranges_and_detects_corruption(spark, tmp_path):
    pages_df = make_pages(spark, [(1, "", "a"), (2, "", "b")]).coalesce(1)
    index = write_archives(pages_df, str(tmp_path), NOON)
    (archive,) = tmp_path.glob("archives/*")
    # Deliberately corrupt the last record.
    archive.write_bytes(archive.read_bytes()[:-12] + bytes(12))
    assert (
        read_records(index.filter("page_id = 1"), str(tmp_path)).first().payload == b"a"
    )
    with pytest.raises(PythonException):
        read_records(index, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    index = write_archives(make_pages(spark, []), str(tmp_path), NOON)
    assert read_records(index, str(tmp_path)).collect() == []
