"""Read and write WARC archives, deduplicating repeated payloads on write.

Tasks stream the files through PyArrow, so the directory must be on storage that PyArrow supports
and every executor can access: a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    sha2,
    spark_partition_id,
    struct,
    substring_index,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weekahead.llm import warc_records
from weekahead.llm.batches import null_to_empty, split_batches
from weekahead.llm.groups import with_group_aggregates
from weekahead.operators.joins import salted_join
from weekahead.sources.storage import join_path, exists

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30

_BATCH_BYTES = 4 << 20
_MANIFEST = "manifest"
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the largest
    id is written as a response record and the others as revisit records. Each task attempt writes
    uniquely named files, and a manifest committed by Spark lists only those from successful
    attempts, so losing an executor cannot cause partial or duplicate records.

    Null html is treated as empty. A null url becomes ``urn:page:<id>``, and unsafe characters in a
    url are percent-encoded. A page without an id is always a response record. Duplicate rows are
    all written, and other columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("long"),
        coalesce("url", format_string("urn:page:%s", "page_id")).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
        # Salt with the input partition id: it spreads rows with the same id and is stable on retry.
        xxhash64("page_id", spark_partition_id()).alias("lot"),
    )
    with_latest_df = with_group_aggregates(
        hashed_df, ["content"], "lot", latest=F.max(struct("page_id", "url"))
    )
    is_large = length("payload") >= min_revisit_bytes
    original = when(is_large & (col("page_id") < col("latest.page_id")), col("latest"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in split_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        members = (_build_gzip_member(warc_date, **page) for page in pages)
        for first_member in members:
            path = join_path(output_dir, f"pages-{uuid.uuid4().hex}.warc.gz")
            n_records, n_bytes = _write_file(path, first_member, members, archive_bytes)
            yield pa.record_batch(
                {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    records_df = with_latest_df.select(
        "page_id", "url", "payload", original.alias("original")
    )
    manifest_df = records_df.mapInArrow(
        write_partition, "path string, n_records long, n_bytes long"
    )
    manifest_df.write.parquet(join_path(output_dir, _MANIFEST))


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ``path`` of each archive in the manifest, falling back to all ``*.warc.gz`` files."""
    if exists(spark, join_path(archive_dir, _MANIFEST)):
        file_name = substring_index("path", "/", -1)
        manifest_df = spark.read.parquet(join_path(archive_dir, _MANIFEST))
        return manifest_df.select(
            concat(lit(join_path(archive_dir, "")), file_name).alias("path")
        )
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    return spark.read.load(archive_dir, "binaryFile", **options).select("path")


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per WARC record, reading each archive sequentially in a single task.

    Framing and digests are validated. A corrupt record produces a row with ``problem`` set, and
    later records are still read. A revisit record has no ``payload``, but its ``payload_bytes`` and
    hex ``payload_digest`` describe the original, and ``refers_to`` holds the response's page id.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_system, fs_path = _resolve_filesystem(path)
            with file_system.open_input_file(fs_path) as stream:
                for record in warc_records.read_records(stream):
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += 1000 + len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    archives_df = list_archives(spark, archive_dir)
    repartitioned_df = archives_df.repartitionByRange(
        max(archives_df.count(), 1), "path"
    )
    return repartitioned_df.mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def with_revisited_payloads(records_df: DataFrame) -> DataFrame:
    """Fill in each revisit record's ``payload`` from the response it references, if present."""
    is_revisit = col("refers_to_record").isNotNull() & col("payload").isNull()
    non_revisits_df = records_df.where(~is_revisit)
    payloads_df = non_revisits_df.groupBy(
        col("record_id").alias("refers_to_record")
    ).agg(F.max("payload").alias("payload"))
    revisits_df = records_df.where(is_revisit).drop("payload")
    return non_revisits_df.unionByName(
        salted_join(revisits_df, payloads_df, ["refers_to_record"], "left")
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _write_file(
    path: str, first_member: bytes, members: Iterator[bytes], max_bytes: int
) -> tuple[int, int]:
    """Write gzip members until the file reaches ``max_bytes``; return the record and byte counts."""
    file_system, fs_path = _resolve_filesystem(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    with file_system.open_output_stream(fs_path, None, _BATCH_BYTES) as stream:
        n_records, n_bytes = 1, stream.write(first_member)
        while n_bytes < max_bytes and (member := next(members, None)):
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
    return n_records, n_bytes


def _build_gzip_member(
    warc_date: str, page_id: int | None, url: str, payload: bytes, original: dict | None
) -> bytes:
    digest = warc_records.labelled_digest(payload)

    def build_record_id(target_page_id: int | None, target_url: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_url} {target_page_id} {digest} {warc_date}').urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url, string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header_bytes = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if not original:
        return warc_records.compress_record(headers, http_header_bytes + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To": build_record_id(original["page_id"], original["url"]),
        "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return warc_records.compress_record(headers | revisit_headers, http_header_bytes)


def _record_to_row(path: str, record: warc_records.WarcRecord) -> dict:
    get_header = record.headers.get
    parse_int = warc_records.whole_number
    if record.payload is None:
        payload_size = parse_int(record.http_headers.get("content-length"))
        digest = warc_records.digest_as_hex(get_header("warc-payload-digest", ""))
    else:
        payload_size = len(record.payload)
        digest = hashlib.sha1(record.payload).hexdigest()
    return {
        "path": path,
        "offset": record.offset,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "page_id": parse_int(get_header("warc-page-id")),
        "url": get_header("warc-target-uri"),
        "payload": record.payload,
        "payload_bytes": payload_size,
        "payload_digest": digest,
        "refers_to": parse_int(get_header("warc-refers-to-page-id")),
        "refers_to_record": get_header("warc-refers-to"),
        "problem": record.problem,
    }
