"""Tests for WARC round trips and corruption reporting, using synthetic pages and corruption."""

import base64
import gzip
import hashlib
import io
import random
import shutil

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_sample_data_dir
from weekahead.llm import queries, warc_records
from weekahead.llm.warc import read_archives, with_revisited_payloads, write_archives
from weekahead.llm.warc_records import compress_record, read_records
from weekahead.sources.tables import create_small_df, table_path

PAGES_SCHEMA = "page_id long, url string, html string"


def make_page_rows():
    htmls = ["é" * 500] * 260 + ["x" * 999] * 2
    htmls += [None, "", "\r\n\r\nWARC/1.1\r\n", generate_text(0, 200_000)]
    return [(n, f"https://example.com/{n}", html) for n, html in enumerate(htmls, -3)]


def test_report_matches_reference_sql_on_sample_and_duplicate_pages(
    spark, tmp_path, as_if_large
):
    create_small_df(spark, make_page_rows(), PAGES_SCHEMA).write.parquet(
        table_path(str(tmp_path), "pages")
    )
    for data_dir in (get_sample_data_dir("sf0.01"), str(tmp_path)):
        with duckdb.connect() as conn:
            conn.register(
                "pages", queries.read_corpus_table(spark, data_dir, "pages").toArrow()
            )
            expected = pa.table(conn.sql(queries.ARCHIVED_PAGES_SQL))
        assert_same_rows(queries.archived_pages(spark, data_dir), expected)


def test_round_trips_payloads_and_ignores_files_from_failed_attempts(spark, tmp_path):
    rows = make_page_rows() + [
        (None, None, "é" * 500),
        *[(900, "a b\r\nWARC-Type: x", "y" * 2000)] * 2,
    ]
    archive_dir = tmp_path / "with space"
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, PAGES_SCHEMA), "payload content original"
    )
    write_archives(pages_df, f"file://{archive_dir}", archive_bytes=20_000)
    files = sorted(archive_dir.glob("*.warc.gz"))
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert len(files) > 3 and decompressed.count(b"\r\nWARC-Type: ") == len(rows)
    assert decompressed.count("é".encode() * 500) == 2
    shutil.copy(files[0], archive_dir / "pages-of-a-lost-attempt.warc.gz")

    records = with_revisited_payloads(read_archives(spark, str(archive_dir))).collect()
    actual = [(record.page_id, bytes(record.payload).decode()) for record in records]
    assert sorted(actual, key=repr) == sorted(
        ((n, html or "") for n, _, html in rows), key=repr
    )
    assert {"urn:page:null", "a%20b%0D%0AWARC-Type:%20x"} < {
        record.url for record in records
    }
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages_df, str(archive_dir))


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(create_small_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("page_id", [1, None])
def test_skewed_duplicate_rows_are_written_by_multiple_tasks(
    spark, as_if_large, tmp_path, page_id
):
    pages_df = spark.range(400, numPartitions=8).select(
        lit(page_id).cast("long").alias("page_id"),
        lit("https://example.org/").alias("url"),
        lit(generate_text(1, 300)).alias("html"),
    )
    write_archives(pages_df, str(tmp_path))
    records = read_archives(spark, str(tmp_path)).collect()
    assert [(row.page_id, row.record_type) for row in records] == [
        (page_id, "response")
    ] * 400
    assert len({row.path for row in records}) > 1


def test_reads_third_party_archives_without_manifest(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha256(b"hello").digest()).decode().rstrip("=")
    record = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n\tfile:///a\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(record.encode()))
    (row,) = read_archives(spark, str(tmp_path)).collect()
    assert (row.record_type, row.url, row.payload) == (
        "resource",
        "file:///a",
        b"hello",
    )
    assert row.problem is None and row.page_id is None


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_corrupt_records_are_reported_without_affecting_valid_records(
    monkeypatch, chunk_bytes
):
    monkeypatch.setattr(warc_records, "CHUNK_BYTES", chunk_bytes)
    valid_member = compress_record({"WARC-Type": "resource"}, b"hello")
    decompressed = gzip.decompress(valid_member)
    corrupt_members = {
        "bad gzip": valid_member[:-8] + b"\0\0\0\0" + valid_member[-4:],
        "not a record": gzip.compress(b"<html>"),
        "bad length": gzip.compress(decompressed.replace(b"Length: 5", b"Length: 4")),
        "bad block digest": gzip.compress(decompressed.replace(b"hello", b"jello")),
        "bad payload digest": compress_record(
            {"WARC-Payload-Digest": "sha1:" + "0" * 40}, b"a"
        ),
        "too large": compress_record({}, random.Random(0).randbytes(2000)),
        "cut off": valid_member[:-3],
    }
    archive = b"".join(valid_member + member for member in corrupt_members.values())
    records = list(read_records(io.BytesIO(archive), max_record_bytes=1000))
    assert [record.problem for record in records[1::2]] == list(corrupt_members)
    for record in records[::2]:
        assert (record.problem, record.payload) == (None, b"hello")
        assert archive[record.offset :].startswith(valid_member)
