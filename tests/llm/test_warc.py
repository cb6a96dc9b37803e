"""Tests for reading and writing WARC archives. All URLs are fictional."""

import gzip
import hashlib
import random
import re
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.llm.support import (
    sorted_rows,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import values
from wearmart.llm import warc
from wearmart.llm.warc.records import compress_record, read_records
from wearmart.llm.warc.source import WarcReader
from wearmart.operators.frames import create_literal_df
from wearmart.schemas import LONG, TEXT, nullable_fields

PAGES = StructType(nullable_fields(page_id=LONG, url=TEXT, html=TEXT))
LARGE, SMALL = "é" * 500, "x" * 999


def make_headers(record_type, uri):
    content_type = "text/plain" if record_type == "metadata" else "application/http"
    return [
        ("WARC-Type", record_type),
        ("WARC-Target-URI", uri),
        ("Content-Type", content_type),
    ]


RECORDS = [
    (
        make_headers("response", "http://a.example/"),
        b"HTTP/1.1 200 OK\r\nServer: a\r\n b\r\n\r\nhi",
    ),
    (
        make_headers("response", "http://b.example/"),
        b"HTTP/1.1 404 Gone\r\n\r\nWARC/1.1\r\n\r\n",
    ),
    (make_headers("request", "http://a.example/"), b"GET / HTTP/1.1\r\n\r\n"),
    (make_headers("metadata", None), b"note"),
]
COMPRESSED_RECORDS = b"".join(compress_record(*record, level=6) for record in RECORDS)
PAYLOADS = [b"hi", b"WARC/1.1\r\n\r\n", b"", b"note"]


def test_edge_case_pages_round_trip(spark, tmp_path, split_hot_keys):
    cases = [
        ((1, "http://a.example/\r\nWARC-Type: x", LARGE), "revisit", 9),
        ((None, None, LARGE), "revisit", 9),
        *[((9, "http://ü.example/", LARGE), "response", None)] * 2,
        ((3, "", SMALL), "response", None),
        ((4, "u", SMALL), "response", None),
        ((5, "u", None), "response", None),
        ((None, "u", "\r\n\r\nWARC/1.1\r\n"), "response", None),
        ((7, "u", generate_prose(300_000, 7)), "response", None),
    ]
    pages_df = create_literal_df(spark, [page for page, _, _ in cases], PAGES).coalesce(
        2
    )
    pages_df = with_conflicting_columns(pages_df, "payload digest copies")
    warc.write_pages(pages_df, tmp_path.as_uri(), fetched_at=datetime(2024, 1, 2))
    # Simulate an uncommitted file left by a lost task attempt.
    shutil.copy(next(tmp_path.iterdir()), tmp_path / "_pending-part-lost.warc.gz")

    payloads = [(page[2] or "").encode() for page, _, _ in cases]
    assert sorted_rows(warc.list_pages(spark, str(tmp_path)).collect()) == sorted_rows(
        (
            page[0],
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
        )
        for (page, record_type, refers_to), payload in zip(cases, payloads, strict=True)
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("part-*")
    )
    assert archive_bytes.count(LARGE.encode()) == 2
    assert archive_bytes.count(b"WARC-Date: 2024-01-02T00:00:00Z\r\n") == len(cases)
    (response_id,) = set(re.findall(rb"WARC-Refers-To: (\S+)", archive_bytes))
    assert b"WARC-Record-ID: " + response_id in archive_bytes


def test_empty_write_from_worker_thread_produces_no_records(spark, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            warc.write_pages, create_literal_df(spark, [], PAGES), str(tmp_path / "new")
        ).result()
    assert warc.list_pages(spark, str(tmp_path / "new")).collect() == []


def test_reads_third_party_archives(spark, tmp_path):
    uncompressed = gzip.decompress(COMPRESSED_RECORDS)
    (tmp_path / "plain.warc").write_bytes(uncompressed)
    (tmp_path / "members.warc.gz").write_bytes(gzip.compress(uncompressed) * 2)
    (tmp_path / "notes.txt").write_text("no archive")
    records_df = warc.read_warc(spark, str(tmp_path), col("record_type") != "request")
    assert values(records_df, "payload") == sorted(filter(None, PAYLOADS * 3))


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        ("record_type IN ('request', 'metadata')", [2, 3]),
        ("target_uri NOT LIKE '%a.example%'", [1]),
        ("target_uri IS NULL AND media_type = 'text/plain'", [3]),
        (
            "http_status < 400 AND payload_length = 2 AND http_headers['server'] = 'a b'",
            [0],
        ),
    ],
)
def test_filter_pushdown_follows_sql_semantics(spark, tmp_path, condition, expected):
    (tmp_path / "a.warc.gz").write_bytes(COMPRESSED_RECORDS)
    records_df = warc.read_warc(spark, str(tmp_path), condition)
    assert not re.search(
        r"Filter .*(record_type|target_uri|http_status)", get_physical_plan(records_df)
    )
    assert values(records_df, "payload") == sorted(PAYLOADS[i] for i in expected)


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(COMPRESSED_RECORDS)
    records_df = warc.read_warc(spark, str(tmp_path))
    union_df = records_df.filter("http_status = 200").union(
        records_df.filter("record_type = 'metadata'")
    )
    assert values(union_df, "payload") == [b"hi", b"note"]
    assert records_df.count() == len(RECORDS)


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    # Deliberately corrupt the end of this record.
    gzip_member = compress_record(
        make_headers("metadata", None), random.Random(0).randbytes(200_000), 6
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip_member[:5000].ljust(len(gzip_member), b"\xff") + COMPRESSED_RECORDS
    )
    assert warc.read_warc(spark, str(tmp_path), "record_type = 'response'").count() == 2
    assert warc.read_warc(spark, str(tmp_path), payloads=False).count() == 5
    with pytest.raises(PySparkException, match="a.warc.gz is damaged"):
        warc.read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "whole",
    [COMPRESSED_RECORDS, gzip.decompress(COMPRESSED_RECORDS)],
    ids=["gzip", "plain"],
)
def test_detects_truncated_file_when_skipping_payloads(tmp_path, whole):
    (tmp_path / "cut").write_bytes(whole[:-6])
    with open(tmp_path / "cut", "rb") as file, pytest.raises(EOFError):
        list(read_records(file))


def test_small_files_share_a_partition(tmp_path):
    for name, size in {"a": 150, "b": 60, "c": 40, "d": 10}.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    reader = WarcReader({"path": str(tmp_path), "partitionBytes": "100"}, PAGES)
    assert [
        "".join(path[-6] for path in partition.value)
        for partition in reader.partitions()
    ] == [
        "a",
        "bc",
        "d",
    ]
