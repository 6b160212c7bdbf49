"""Tests for the content-addressed WARC archive. All pages and records, valid or corrupt, are synthetic."""

import base64
import gzip
import hashlib
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from daybook.llm import queries
from daybook.llm.warc.archive import archive_pages, archive_records, read_archive
from daybook.llm.warc.files import read_warc_files, write_warc_files
from tests.helpers import create_arrow_table, create_df
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    read_sample_rows,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2025, 1, 6, 12, tzinfo=UTC)
EDGE_CASE_PAGES = [
    (-1, None, None),
    (-2, "", ""),
    (-3, "http://a.test/ x\r\nWARC-Type: forged", "<p>é😀</p>\r\n\r\nWARC/1.1\r\n"),
    (-4, "http://b.test/", "<p>é😀</p>\r\n\r\nWARC/1.1\r\n"),
    (-5, "http://c.test/", LONG_TEXT),
    *[(-n, "http://hot.test/", "<p>hot</p>") for n in range(10, 200)],
]


def round_trip_archive(spark, folder, rows, **options):
    archive_pages(
        with_clashing_columns(create_df(spark, PAGES_SCHEMA, rows)),
        str(folder),
        NOON,
        **options,
    )
    return read_archive(spark, str(folder))


def test_query_matches_brute_force(spark, sample_dir, tmp_path):
    rows = (
        read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
        + EDGE_CASE_PAGES
    )
    pq.write_table(create_arrow_table(PAGES_SCHEMA, rows), tmp_path / "pages.parquet")
    ids_by_payload = defaultdict(list)
    expected = Counter()
    for page_id, _, html in rows:
        ids_by_payload[(html or "").encode()].append(page_id)
    for payload, ids in ids_by_payload.items():
        metadata = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        *revisit_ids, response_id = sorted(ids)
        expected.update([(response_id, *metadata, "response", None)])
        expected.update(
            (page_id, *metadata, "revisit", response_id) for page_id in revisit_ids
        )
    actual = queries.warc_archive(spark, str(tmp_path))
    assert collect_multiset(actual, *actual.columns[:5]) == expected


def test_records_are_well_formed_and_payloads_deduplicated(spark, tmp_path):
    rows = EDGE_CASE_PAGES + [
        (page_id, "http://d.test/", html) for page_id, html in EDGE_CASE_ROWS
    ]
    records = round_trip_archive(spark, tmp_path / "my archive", rows).collect()
    assert len(records) == len(set(rows))
    for record, _, payload in records:
        header, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        body = rest[:-4].partition(b"\r\n\r\n")[2]
        assert body == {"response": payload, "revisit": b""}[fields["WARC-Type"]]
    stored_payloads = pq.read_table(tmp_path / "my archive/payloads")[
        "payload"
    ].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {(html or "").encode() for *_, html in rows}
    )


def test_no_revisit_records_below_min_revisit_bytes(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    headers = [
        row.head
        for row in round_trip_archive(
            spark, tmp_path, rows, min_revisit_bytes=3
        ).collect()
    ]
    assert [
        re.search(rb"page:(\d)", header)[1]
        for header in headers
        if b"revisit" in header
    ] == [b"3"]


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    def build_record(content_type, block):
        fields = f"warc-type:\tresponse\r\ncontent-type: {content_type}\r\nCONTENT-LENGTH:{len(block)}"
        return b"WARC/1.0\r\nX-Odd: \xff\r\n%s\r\n\r\n%s\r\n\r\n" % (
            fields.encode(),
            block,
        )

    binary_payload = bytes(range(256)) * 3
    records = [
        build_record("application/http", b"HTTP/1.0 200 OK\r\n\r\n" + binary_payload),
        build_record(
            "application/http", b"HTTP/1.0 404 Gone\r\nA:  b\r\n\r\n" + binary_payload
        ),
        *[build_record("text/plain", b"")] * 2,
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1:])))
    (tmp_path / "in/b.warc").write_bytes(records[0])

    archive_records(
        read_warc_files(spark, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 2
    write_warc_files(
        read_archive(spark, str(tmp_path / "archive")), str(tmp_path / "out"), 1
    )
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("part-*")
    ]
    assert sorted(filter(None, file_contents)) == sorted(records)


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")
    with pytest.raises(PySparkException, match="malformed WARC record"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_detects_corrupt_payload(spark, tmp_path):
    round_trip_archive(spark, tmp_path, [(1, "u", "genuine")])
    for path in list((tmp_path / "payloads").glob("part-*")):
        table = pq.read_table(path)
        corrupt_table = table.set_column(
            1, "payload", pa.array([b"forged"] * len(table), pa.binary())
        )
        pq.write_table(corrupt_table, path.with_name(f"copy-{path.name}"))
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert round_trip_archive(spark, tmp_path, []).isEmpty()
    with pytest.raises(PySparkException, match="already exists"):
        round_trip_archive(spark, tmp_path, [])
