"""Tests for WARC write/read round trips and conformance to the container format."""

import base64
import hashlib
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from tablewright.llm import jobs, warc
from tests.helpers import assert_same_rows, read_pandas

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_records_support_random_access_with_embedded_dictionary(
    spark, medium_data, tmp_path
):
    pages = read_pandas(medium_data, "pages").set_index("page_id")
    settings = warc.WarcSettings(archive_bytes=150_000)
    index = warc.write_warc(
        spark.read.parquet(f"{medium_data}/pages.parquet"), str(tmp_path), settings
    ).collect()
    assert len(index) == len(pages) and len({entry.archive for entry in index}) > 1
    bytes_without_dictionary = 0
    for entry in index:
        archive = (tmp_path / "archives" / entry.archive).read_bytes()
        magic, size = struct.unpack("<II", archive[:8])
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        frame = archive[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(
            b"\r\n\r\n" + pages.html[entry.page_id].encode() + b"\r\n\r\n"
        )
        bytes_without_dictionary += len(zstandard.compress(record))
    assert sum(entry.length for entry in index) < 0.75 * bytes_without_dictionary


def test_job_round_trips_all_pages(spark, small_data):
    pages = read_pandas(small_data, "pages").itertuples()
    expected = [
        (
            p.page_id,
            len(p.html.encode()),
            digest(p.html.encode()),
            "response",
            None,
            p.url,
        )
        for p in pages
    ]
    assert_same_rows(jobs.archive_pages(spark, small_data), expected)


def test_edge_case_pages_round_trip(spark, table, tmp_path, as_if_large):
    # The URL and payload that mimic record headers are synthetic header injection cases.
    injected = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_html = "<p>long</p>" * 1_000_000
    pages = table(
        f"{PAGES_SCHEMA}, payload int, content int",
        *[
            (5, "http://a/ b\r\nX: y", injected, 0, 0),
            (3, None, injected, 0, 0),
            (3, None, injected, 0, 0),
        ],
        *[
            (None, "u", injected, 0, 0),
            (7, "u", None, 0, 0),
            (8, "u", "", 0, 0),
            (None, "u", long_html, 0, 0),
        ],
    )
    warc.write_warc(pages, str(tmp_path))
    length_and_digest = (len(injected.encode()), digest(injected.encode()))
    expected = [
        (5, "http://a/%20b%0D%0AX:%20y", "revisit", 3, *length_and_digest, None),
        *[(3, None, "response", None, *length_and_digest, injected.encode())] * 2,
        (None, "u", "revisit", 3, *length_and_digest, None),
        (7, "u", "response", None, 0, digest(b""), b""),
        (8, "u", "revisit", 7, 0, digest(b""), None),
        (
            None,
            "u",
            "response",
            None,
            len(long_html),
            digest(long_html.encode()),
            long_html.encode(),
        ),
    ]
    assert_same_rows(warc.read_warc(spark, str(tmp_path)), expected)


def test_payloads_below_revisit_threshold_are_not_deduplicated(table, tmp_path):
    pages = table(
        PAGES_SCHEMA, (1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")
    )
    index = warc.write_warc(
        pages, str(tmp_path), warc.WarcSettings(revisit_from_bytes=3)
    )
    assert_same_rows(index.filter("record_type = 'revisit'").select("page_id"), [(4,)])


def test_orphaned_archives_are_ignored_and_truncated_archives_raise(
    spark, table, tmp_path
):
    entry = warc.write_warc(
        table(PAGES_SCHEMA, (1, "u", "text")), str(tmp_path)
    ).first()
    archive = tmp_path / "archives" / entry.archive
    archive.with_name("from-a-lost-task.warc.zst").write_bytes(archive.read_bytes())
    assert warc.read_warc(spark, str(tmp_path)).count() == 1
    # Truncate the archive to simulate corruption.
    archive.write_bytes(archive.read_bytes()[: entry.offset])
    with pytest.raises(PythonException, match="holds 0 of its 1 records"):
        warc.read_warc(spark, str(tmp_path)).count()


def test_empty_input_produces_no_records(spark, table, tmp_path):
    warc.write_warc(table(PAGES_SCHEMA), str(tmp_path))
    assert warc.read_warc(spark, str(tmp_path)).count() == 0
