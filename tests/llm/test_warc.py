"""Tests for writing, normalising and reading WARC archives. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from meterlab.llm import warc

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_WITH_WARC_HEADER = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>"
EDGE_CASE_PAGES = [
    (7, "https://a.example/1", "<p>été</p>"),
    (3, "https://a.example/line\r\nWARC-Type: forged", "<p>été</p>"),
    (3, "https://a.example/again", "<p>été</p>"),
    (None, "https://a.example/no-id", "<p>été</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "https://a.example/nested", HTML_WITH_WARC_HEADER),
    (8, "https://a.example/long", "<i>long</i>" * 300_000),
]


def reference_warc_records(pages, min_revisit_bytes=0):
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        is_revisit = page_id != first_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if is_revisit else "response",
                first_id if is_revisit else None,
            )
        )
    return Counter(rows)


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, min_revisit_bytes):
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "first_id": lit("x")}
    )
    archives_df = warc.write_archives(
        pages_df, f"{tmp_path}/written", min_revisit_bytes, archive_bytes=1000
    )
    records = warc.read_archives(
        warc.normalise_archives(archives_df, f"{tmp_path}/indexed", split_bytes=300)
    ).collect()
    actual = [
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in records
    ]
    assert Counter(actual) == reference_warc_records(EDGE_CASE_PAGES, min_revisit_bytes)
    assert (
        next(row.payload for row in records if row.page_id == 6)
        == HTML_WITH_WARC_HEADER.encode()
    )


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    archives_df = warc.write_archives(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA).coalesce(1),
        f"{tmp_path}/written",
    )
    edge_case_paths_df = archives_df.union(archives_df).union(
        spark.createDataFrame([(None,)], "path string")
    )
    manifest = warc.normalise_archives(
        edge_case_paths_df, f"{tmp_path}/indexed"
    ).collect()
    assert sum(archive.n_records for archive in manifest) == len(EDGE_CASE_PAGES)
    for archive in manifest:
        decompressor = zlib.decompressobj(31)
        decompressed = decompressor.decompress(Path(archive.source).read_bytes())
        assert decompressor.eof and not decompressor.unused_data
        data = Path(archive.path).read_bytes()
        index = [
            json.loads(line)
            for line in Path(archive.index_path).read_text().splitlines()
        ]
        members = [
            gzip.decompress(data[entry["offset"] : entry["offset"] + entry["length"]])
            for entry in index
        ]
        assert b"".join(members) == decompressed and all(
            member.startswith(b"WARC/1.1\r\n") for member in members
        )


def test_truncated_archive_is_reported_and_keeps_complete_records(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record + record[:-7]))
    archives_df = spark.createDataFrame([(f"{tmp_path}/cut.warc.gz",)], "path string")
    manifest_df = warc.normalise_archives(archives_df, f"{tmp_path}/indexed")
    with pytest.raises(ValueError, match="cut short"):
        warc.read_archives(manifest_df)
    assert [
        row.payload
        for row in warc.read_archives(manifest_df, allow_damaged=True).collect()
    ] == [b"hello"]


def test_empty_input_returns_no_records(spark, tmp_path):
    archives_df = warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/written"
    )
    assert (
        warc.read_archives(
            warc.normalise_archives(archives_df, f"{tmp_path}/indexed")
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_pages(spark, data_dir):
    pages = [
        tuple(page.values())
        for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    ]
    assert Counter(
        map(tuple, warc.warc_round_trip(spark, data_dir).collect())
    ) == reference_warc_records(pages)
