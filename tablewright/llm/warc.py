"""Read and write dictionary-compressed WARC archives.

Each record is a separate Zstandard frame, which allows random access to a page by offset. Small frames
compress poorly on their own, so they share a dictionary that is trained on a sample of the records and
embedded at the start of every archive.
"""

from __future__ import annotations

import base64
import itertools
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.files import StoragePath
from tablewright.functions.hashing import uniform
from tablewright.functions.sql import aliased_columns
from tablewright.llm.batches import Batches, map_batches
from tablewright.llm.dictionaries import (
    make_compressor,
    sample_chunks,
    train_dictionary,
)
from tablewright.llm.kernels.warc_records import (
    WarcRecord,
    base32_sha1,
    build_dictionary_frame,
    format_record,
    read_records,
)
from tablewright.operators.joins import join_group_stats
from tablewright.workspace import Store, scratch_tables, get_parallelism

INDEX_SCHEMA = (
    "page_id bigint, record_type string, archive string, offset bigint, length bigint"
)
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)

# WARC 1.1 profile for a revisit record whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MISSING_URL_URI = "urn:x-page:no-url"
_PAYLOAD_BYTES_PER_BATCH = 8 * 2**20


@dataclass(frozen=True)
class WarcSettings:
    """Settings for writing WARC archives.

    Attributes:
        revisit_from_bytes: minimum payload size for deduplication.
        archive_bytes: size at which a task rolls over to a new archive.
        dictionary_bytes: maximum dictionary size.
        sample_records: maximum number of records sampled to train the dictionary.
        sample_bytes: maximum size of the payload chunk in each sampled record.
        level: Zstandard compression level.
    """

    revisit_from_bytes: int = 0
    archive_bytes: int = 2**30
    dictionary_bytes: int = 112_640
    sample_records: int = 2_000
    sample_bytes: int = 16_384
    level: int = 3


def write_warc(
    pages: DataFrame,
    folder: str,
    settings: WarcSettings = WarcSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to WARC archives in a new folder, and return the record index.

    Identical payloads are deduplicated: the page with the smallest id becomes a response record and the rest
    become revisit records. Archives are written to ``<folder>/archives/*.warc.zst`` and the Parquet index to
    ``<folder>/index``. Spark commits the index and only archives listed in it are read, so orphan files from
    failed or speculative tasks are ignored. The folder must be on a filesystem that PyArrow supports.

    Null html is written as an empty payload, and payloads are never truncated. Null ids sort last.
    Duplicate rows each get a record, and rows that share both the smallest id and the payload are all
    responses. Whitespace and control characters in URLs are percent-encoded. Other columns are
    ignored, and empty input gives an empty index and no archives.

    Args:
        captured_at: capture timestamp of the records. Defaults to the current time.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with scratch_tables(spark) as store:
        records_df = _with_revisit_references(pages, settings.revisit_from_bytes, store)
        write_partition = partial(
            _write_archives,
            folder=StoragePath(spark, f"{folder}/archives").uri(),
            dictionary=_train_archive_dictionary(
                records_df, pages.count(), date, settings
            ),
            date=date,
            settings=settings,
        )
        map_batches(records_df, write_partition, INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which gives each record's archive, frame offset and frame length."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's archives as one row per record, streaming them rather than loading them into memory.

    Revisit records have a null ``payload`` but include its size, its digest and the id of the original page.
    Reading fails if a payload does not match its digest or an archive is missing records.
    """
    archives = (
        read_index(spark, folder)
        .groupBy("archive")
        .count()
        .repartition(get_parallelism(spark))
    )
    read_partition = partial(
        _read_archives,
        folder=StoragePath(spark, f"{folder}/archives").uri(),
        schema=to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA)),
    )
    return map_batches(archives, read_partition, RECORD_SCHEMA)


def _with_revisit_references(
    pages: DataFrame, revisit_from_bytes: int, store: Store
) -> DataFrame:
    """Replace duplicate payloads with a reference to the original page. Finding duplicates shuffles digests, not payloads."""
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    # Deduplicate on SHA-256, because SHA-1 is vulnerable to collision attacks.
    hashed_df = payloads.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    payload_groups = (
        hashed_df.filter(f"length(payload) >= {revisit_from_bytes}")
        .groupBy("content")
        .agg(
            *aliased_columns(
                original="min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL)",
                copies="count(*)",
            )
        )
    )
    originals = store(
        payload_groups.filter("copies > 1 AND original IS NOT NULL").drop("copies")
    )
    return join_group_stats(hashed_df, originals, ["content"], "left").selectExpr(
        "page_id",
        "url",
        "nullif(original.page_id, page_id) AS refers_to",
        "original.url AS original_url",
        "bigint(length(payload)) AS payload_bytes",
        "unhex(sha1(payload)) AS sha1",
        "if(nullif(original.page_id, page_id) IS NULL, payload, X'') AS payload",
    )


def _train_archive_dictionary(
    records_df: DataFrame, num_pages: int, date: str, settings: WarcSettings
) -> bytes:
    """Train the compression dictionary on a sample of records.

    Pages are sampled before their chunks are ranked. Otherwise every task would send a full-size sample.
    """
    sampled_df = records_df.filter(
        f"{uniform('page_id', 'url')} * {num_pages} < {settings.sample_records}"
    )
    sample = sample_chunks(
        sampled_df, "payload", settings.sample_bytes, settings.sample_records
    ).collect()
    records = [_format_page_record(page.asDict(), date) for page in sample]
    return train_dictionary(records, settings.dictionary_bytes, settings.level)


def _format_page_record(page: Mapping[str, Any], date: str) -> bytes:
    fields = {
        "WARC-Type": _record_type(page),
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is not None:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To-Target-URI"] = _target(page["original_url"])
        fields["WARC-Refers-To-Date"] = date
        fields["Refers-To-Page-ID"] = page["refers_to"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    return format_record(fields, f"{http_headers}\r\n\r\n".encode() + page["payload"])


def _record_type(page: Mapping[str, Any]) -> str:
    return "response" if page["refers_to"] is None else "revisit"


def _target(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7F]", lambda match: f"%{ord(match[0]):02X}", url)
        if url
        else _MISSING_URL_URI
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_archives(
    batches: Batches, folder: str, dictionary: bytes, date: str, settings: WarcSettings
) -> Batches:
    """Write one partition's pages to archives and yield their index rows."""
    fs, path = _resolve_filesystem(folder)
    compressor = make_compressor(dictionary, settings.level, write_checksum=True)
    pages = (page for batch in batches for page in batch.to_pylist())

    def write_records() -> Iterator[tuple]:
        for first_page in pages:
            name = f"{uuid.uuid4().hex}.warc.zst"
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{name}.open", compression=None
            ) as archive:
                offset = archive.write(build_dictionary_frame(dictionary))
                for page in itertools.chain([first_page], pages):
                    length = archive.write(
                        compressor.compress(_format_page_record(page, date))
                    )
                    yield page["page_id"], _record_type(page), name, offset, length
                    offset += length
                    if offset >= settings.archive_bytes:
                        break
            fs.move(f"{path}/{name}.open", f"{path}/{name}")

    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    for rows in itertools.batched(write_records(), 10_000):
        columns = [
            pa.array(values, data_type) for values, data_type in zip(zip(*rows), types)
        ]
        yield pa.record_batch(
            columns, ["page_id", "record_type", "archive", "offset", "length"]
        )


def _read_archives(batches: Batches, folder: str, schema: pa.Schema) -> Batches:
    fs, path = _resolve_filesystem(folder)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        rows, buffered_bytes, num_records = [], 0, 0
        with fs.open_input_file(f"{path}/{entry['archive']}") as archive:
            for record in read_records(archive):
                rows.append(_record_to_row(record))
                buffered_bytes, num_records = (
                    buffered_bytes + len(record.block),
                    num_records + 1,
                )
                if buffered_bytes >= _PAYLOAD_BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if num_records != entry["count"]:
            raise ValueError(
                f"{entry['archive']} holds {num_records} of its {entry['count']} records"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(record: WarcRecord) -> dict[str, Any]:
    fields = record.fields
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "revisit":
        payload = None
        size = int(re.search(rb"\r\nContent-Length: (\d+)", record.block)[1])
    else:
        payload = record.payload
        size = len(payload)
        if base32_sha1(payload) != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": (
            None
            if fields["warc-target-uri"] == _MISSING_URL_URI
            else fields["warc-target-uri"]
        ),
        "record_type": fields["warc-type"],
        "refers_to": (
            int(fields["refers-to-page-id"]) if "refers-to-page-id" in fields else None
        ),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
