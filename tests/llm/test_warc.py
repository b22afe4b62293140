"""Test WARC round trips and reading of handwritten archives, including corrupt ones."""

import base64
import gzip
import hashlib
import io
from random import Random

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from gradeworks.llm import queries
from gradeworks.llm.warc import archive_pages, read_records, restore_pages
from gradeworks.llm.warc_format import (
    CorruptArchiveError,
    RecordReader,
    serialise_record,
)
from gradeworks.llm.warc_source import WarcReader, WarcWriter
from tests.llm.samples import with_conflicting_columns
from tests.support.frames import arrow_table, assert_rows, make_df, read_table_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
DATE = "2025-01-31T12:00:00Z"
CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
HANDWRITTEN_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI:\r\n http://a.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    % (len(CHUNKED_RESPONSE), CHUNKED_RESPONSE),
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: file:b\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def read_directly(path, *filters, **options):
    schema = StructType(
        [StructField("record_type", StringType()), StructField("payload", BinaryType())]
    )
    reader = WarcReader({"path": str(path), "pushdown": "true", **options}, schema)
    assert not reader.pushFilters(list(filters))
    partitions = [
        [row for batch in reader.read(partition) for row in batch.to_pylist()]
        for partition in reader.partitions()
    ]
    return [[tuple(row.values()) for row in rows] for rows in partitions]


def test_round_trips_edge_case_pages_and_deduplicates_payloads(spark, tmp_path, capsys):
    warc_like_html = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"
    long_html = Random(0).randbytes(1_500_000).hex()
    rows = [
        (5, "a", warc_like_html),
        (3, "b\r\nX: y", warc_like_html),
        (3, "c", warc_like_html),
        (None, None, warc_like_html),
        (7, "d", long_html),
    ]
    rows += [(8, "e", None), (9, "f", "")]
    archive_dir = tmp_path / "a b%20"
    archive_pages(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA), "payload", "sha1"),
        str(archive_dir),
        DATE,
        min_revisit_bytes=1,
    )
    expected = [
        (5, "a", "revisit", 3, warc_like_html),
        (None, "about:blank", "revisit", 3, warc_like_html),
    ]
    responses = [
        (3, "b%0D%0AX: y", warc_like_html),
        (3, "c", warc_like_html),
        (7, "d", long_html),
        (8, "e", ""),
        (9, "f", ""),
    ]
    expected += [
        (page_id, url, "response", None, html) for page_id, url, html in responses
    ]
    assert_rows(restore_pages(spark, str(archive_dir)), expected)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert decompressed.count(warc_like_html.encode()) == 2
    assert (
        decompressed.count(
            b"WARC-Payload-Digest: sha1:"
            + base64.b32encode(hashlib.sha1(warc_like_html.encode()).digest())
        )
        == 4
    )

    revisits_df = read_records(
        spark,
        str(archive_dir),
        where="record_type = 'revisit' AND headers['page-id'] = '5'",
    )
    revisits_df.explain("formatted")
    assert "EqualTo(record_type,revisit)" in capsys.readouterr().out
    assert_rows(revisits_df.select("target_uri", "date", "payload"), [("a", DATE, b"")])


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(HANDWRITTEN_RECORDS))
    records_df = read_records(
        spark, str(tmp_path), "record_type", where="record_type <> 'warcinfo'"
    )
    union_df = records_df.filter("record_type = 'response'").union(
        records_df.filter("record_type = 'resource'")
    )
    for df in (union_df, records_df):
        assert_rows(df, [("response",), ("resource",)])


def test_round_trips_empty_table(spark, tmp_path):
    archive_pages(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new"), DATE)
    assert restore_pages(spark, str(tmp_path / "new")).isEmpty()


def test_round_trip_query_on_sample_table(spark, small_dir):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read_table_rows(small_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = page["html"].encode()
        record_fields = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *record_fields))
    assert_rows(queries.warc_round_trip(spark, small_dir), expected)


@pytest.mark.parametrize(
    "content",
    [
        b"".join(HANDWRITTEN_RECORDS),
        b"".join(map(gzip.compress, HANDWRITTEN_RECORDS)),
        gzip.compress(b"".join(HANDWRITTEN_RECORDS)),
    ],
    ids=["plain", "gzip per record", "one gzip stream"],
)
def test_reads_third_party_archives(tmp_path, content):
    (tmp_path / "crawl.warc.gz").write_bytes(content)
    assert read_directly(tmp_path) == [
        [("warcinfo", b"info"), ("response", b"abc"), ("resource", b"")]
    ]


@pytest.mark.parametrize(
    "condition, expected",
    [
        (ds.In(("record_type",), ("resource", "warcinfo")), ["warcinfo", "resource"]),
        (ds.Not(ds.In(("record_type",), ("resource", None))), []),
        (ds.Not(ds.StringStartsWith(("target_uri",), "http")), ["resource"]),
        (ds.IsNull(("target_uri",)), ["warcinfo"]),
        (ds.GreaterThan(("content_length",), 4), ["response"]),
    ],
)
def test_filter_pushdown_follows_sql_semantics(tmp_path, condition, expected):
    (tmp_path / "crawl.warc").write_bytes(b"".join(HANDWRITTEN_RECORDS))
    assert [
        record_type
        for record_type, _ in read_directly(tmp_path / "crawl.warc", condition)[0]
    ] == expected


@pytest.mark.parametrize("compress", [False, True])
def test_header_only_scan_skips_payloads(compress):
    class CountingFile(io.BytesIO):
        bytes_read = 0

        def read(self, size):
            self.bytes_read += size
            return super().read(size)

    payload = Random(0).randbytes(200_000)
    content = b"".join(
        serialise_record({"N": str(index)}, payload, compress) for index in range(9)
    )
    file = CountingFile(content)
    assert [headers["n"] for headers in RecordReader(file, 0, len(content))] == list(
        "012345678"
    )
    assert file.bytes_read < len(content) / 50


def test_splits_written_archives_and_ignores_uncommitted_files(tmp_path):
    rows = [("resource", Random(seed).randbytes(500)) for seed in range(100)]
    writer = WarcWriter(
        {"path": str(tmp_path), "fileBytes": "30000", "splitBytes": "3000"}
    )
    _, retry_message = (
        writer.write(arrow_table(rows, "record_type string, block binary").to_batches())
        for _ in range(2)
    )
    writer.commit([retry_message])
    partitions = read_directly(tmp_path, partitionBytes="8000")
    assert (
        len(retry_message.splits) == 2
        and len(partitions) > 6
        and sum(partitions, []) == rows
    )


@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize(
    "damage", [lambda record: record[:-2000], lambda record: b"noise\r\n\r\n" + record]
)
def test_corrupt_archive_raises_unless_ignore_corrupt_is_set(
    tmp_path, compress, damage
):
    payload = Random(0).randbytes(5000)
    record = serialise_record({"WARC-Type": "resource"}, payload, compress)
    (tmp_path / "damaged.warc").write_bytes(record + damage(record))
    for filters in ([], [ds.EqualTo(("record_type",), "response")]):
        with pytest.raises(CorruptArchiveError, match="damaged.warc"):
            read_directly(tmp_path, *filters)
    assert read_directly(tmp_path, ignoreCorrupt="true") == [[("resource", payload)]]
