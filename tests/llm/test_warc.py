"""Tests for reading and writing WARC files. All pages, archives and corrupt copies are synthetic."""

import gzip
import io
import random

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from tallyhouse.llm.queries import page_archive, read_table
from tallyhouse.llm.specs import PAGE_ARCHIVE_SQL
from tallyhouse.llm.warc_format import (
    MalformedArchiveError,
    compress_record,
    read_records,
)
from tallyhouse.llm.warc_pages import archive_pages, read_archived_pages
from tallyhouse.llm.warc_source import WarcReader, read_warc, register_warc
from tallyhouse.session import configured
from tests.llm.corpus import (
    assert_matches_sql,
    random_text,
    make_df,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, get_query_plan, shown

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_CONTENT_TYPE = b"Content-Type: application/http;\r\n msgtype=response\r\n"
BLOCKS = [
    (b"warcinfo", b"", b"software: by hand\r\n\r\n"),
    (
        b"response",
        HTTP_CONTENT_TYPE + b"warc-target-uri: http://a.example/\r\n",
        b"HTTP/1.1 200 OK\r\n\r\nA",
    ),
    (
        b"response",
        HTTP_CONTENT_TYPE,
        b"HTTP/1.0 404 Gone\nContent-Type: text/plain\n\n" + b"B" * 200_000,
    ),
    (b"resource", b"WARC-Target-URI: ftp://b.example/\r\n", b""),
]
RECORDS = [
    b"WARC/1.0\r\nWARC-Type: %b\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n"
    % (record_type, headers, len(block), block)
    for record_type, headers, block in BLOCKS
]
ARCHIVES = {
    "plain.warc": b"".join(RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
}


@pytest.fixture
def folder(tmp_path):
    for name, content in {
        **ARCHIVES,
        "_unfinished.warc.gz": b"x",
        "notes.txt": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "_temporary" / "half.warc.gz").write_bytes(b"x")
    return tmp_path


def test_page_archive_matches_reference_sql(spark, small):
    pages = read_table(spark, small, "pages")
    assert_matches_sql(page_archive(spark, small), PAGE_ARCHIVE_SQL, pages=pages)


def test_edge_case_pages_round_trip_exactly(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é🍇\r\n"
    htmls = [
        None,
        "",
        warc_like_html,
        warc_like_html,
        random_text(random.Random(0), 300_000),
        *["copy"] * 300,
    ]
    rows = [
        (n - 3, f"http://a.example/é{n}" if n else None, html)
        for n, html in enumerate(htmls)
    ]
    pages = make_df(spark, PAGES_SCHEMA, [*rows, rows[3]])
    path = tmp_path / "an archive"
    with configured(spark, NO_BROADCAST_CONF):
        archive_pages(with_conflicting_columns(pages), str(path))
    restored_df = read_archived_pages(spark, str(path))
    assert_matches_sql(restored_df.drop("html"), PAGE_ARCHIVE_SQL, pages=pages)
    assert {html for html, in shown(restored_df, "html")} == set(htmls)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in path.iterdir()
    )
    assert (
        decompressed.count(b"\r\n\r\ncopy") == 1
        and decompressed.count(b"WARC-Type: revisit") == 301
    )


def test_handles_small_payloads_null_ids_and_empty_input(spark, tmp_path):
    rows = [
        (1, "a\r\nb", "tiny"),
        (2, None, "tiny"),
        (None, None, "longer"),
        (3, None, "longer"),
    ]
    pages = make_df(spark, PAGES_SCHEMA, rows)
    archive_pages(pages.limit(0), str(tmp_path))
    assert read_archived_pages(spark, str(tmp_path)).collect() == []
    archive_pages(pages, str(tmp_path), min_revisit_bytes=5)
    assert shown(
        read_archived_pages(spark, str(tmp_path)), "page_id record_type refers_to url"
    ) == [
        (None, "revisit", 3, None),
        (1, "response", None, "a%0D%0Ab"),
        (2, "response", None, None),
        (3, "response", None, None),
    ]


@pytest.mark.parametrize("name", ARCHIVES)
@pytest.mark.parametrize("wanted", [{0, 1, 2, 3}, {3}, {1}])
def test_reads_or_skips_records_in_third_party_archives(name, wanted):
    records = enumerate(read_records(io.BytesIO(ARCHIVES[name])))
    blocks = {index: record.read_rest() for index, record in records if index in wanted}
    assert blocks == {index: BLOCKS[index][2] for index in wanted}


@pytest.mark.parametrize("name", ARCHIVES)
def test_truncated_archive_raises(name):
    with pytest.raises(MalformedArchiveError):
        list(read_records(io.BytesIO(ARCHIVES[name][:-150])))


def test_predicate_pushdown_skips_decompressing_excluded_payloads(spark, tmp_path):
    corrupt_record = bytearray(
        compress_record({"WARC-Type": "resource"}, random.randbytes(90_000), 1)
    )
    corrupt_record[-20_000:-8] = bytes(19_992)
    valid_record = compress_record({"WARC-Type": "response"}, b"sound", 1)
    (tmp_path / "a.warc.gz").write_bytes(valid_record + corrupt_record + valid_record)
    schema = StructType.fromDDL("payload binary")

    def read_payloads(*filters, **options) -> list[bytes]:
        reader = WarcReader(
            schema, {"path": str(tmp_path), "pushFilters": "true", **options}
        )
        assert not reader.pushFilters(list(filters))
        batches = [
            batch
            for partition in reader.partitions()
            for batch in reader.read(partition)
        ]
        return [
            payload for batch in batches for payload in batch["payload"].to_pylist()
        ]

    assert read_payloads(api.EqualTo(("record_type",), "response")) == [b"sound"] * 2
    assert read_payloads(ignoreCorruptFiles="true")[0] == b"sound"
    with pytest.raises(MalformedArchiveError, match="a.warc.gz"):
        read_payloads()


def test_pushed_predicates_match_sql_semantics(spark, folder):
    def read_metadata(predicate: str = "true"):
        return read_warc(spark, str(folder), predicate, payload=False)

    columns = "file record_type target_uri http_status media_type payload_length"
    unfiltered_df = spark.createDataFrame(
        read_metadata().select(*columns.split()).toArrow()
    )
    assert unfiltered_df.count() == 12 and "payload" not in read_metadata().columns
    for condition in [
        "record_type IN ('response', 'resource') AND target_uri NOT LIKE 'ftp%'",
        "http_status >= 400 AND media_type LIKE '%plain' AND file LIKE '%whole%'",
        "NOT (target_uri <=> 'http://a.example/') AND (payload_length = 0 OR http_status = 404)",
    ]:
        expected = shown(unfiltered_df.filter(condition))
        assert expected and shown(read_metadata(condition), columns) == expected
    assert "EqualTo(http_status,404)" in get_query_plan(
        read_metadata("http_status = 404")
    )


def test_filters_do_not_leak_between_queries(spark, folder):
    register_warc(spark)
    for records_df, expected_count in [
        (spark.read.format("warc").load(str(folder)), 12),
        (read_warc(spark, str(folder), "record_type <> 'warcinfo'"), 9),
    ]:
        assert records_df.filter("record_type = 'response'").count() == 6
        assert records_df.count() == expected_count


def test_decoding_is_opt_in_and_keeps_raw_payload_on_error(spark, tmp_path):
    compressed = gzip.compress(b"page")
    warc_headers = {"Content-Type": "application/http"}
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n"
    records = (
        compress_record(warc_headers, http_headers + body, 1)
        for body in (compressed, compressed[:-9])
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    raw_rows = read_warc(spark, str(tmp_path)).collect()
    assert [row.payload for row in raw_rows] == [compressed, compressed[:-9]]
    decoded_df = read_warc(spark, str(tmp_path), decode=True).select(
        "payload", "decode_error"
    )
    assert decoded_df.collect() == [
        (b"page", None),
        (compressed[:-9], "the stream breaks off"),
    ]


def test_files_are_packed_into_partitions_by_size(spark, folder):
    def count_files(partition_bytes: int) -> list[int]:
        options = {"path": f"file://{folder}", "partitionBytes": partition_bytes}
        return [
            len(partition.value)
            for partition in WarcReader(StructType(), options).partitions()
        ]

    assert (count_files(1), count_files(10_000), count_files(1_000_000)) == (
        [1, 1, 1],
        [1, 2],
        [3],
    )
