"""Tests for writing WARC files, normalizing whole-file gzip and reading records through the sidecar index."""

from __future__ import annotations

import gzip
import json
import random
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sparecast.llm import warc
from sparecast.llm.task_files import resolve_filesystem, publish
from sparecast.llm.warc import (
    list_archives,
    normalize_archives,
    read_archives,
    write_archives,
)
from tests.llm.corpora import to_multiset, create_documents_df

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic records that mimic the output of a third-party crawler.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 14\r\nX-Note: folded\r\n line\r\n\r\nsoftware: test\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://example.org/\r\nContent-Type: application/http\r\n"
    b"Content-Length: 34\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\r\n\r\nWARC/1.0\r\n\xff\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def run_normalization(spark, tmp_path: Path, files: dict[str, bytes], **options):
    for name, content in files.items():
        (tmp_path / "in put" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in put" / name).write_bytes(content)
    archives_df = list_archives(spark, str(tmp_path / "in put"))
    return sorted(
        normalize_archives(archives_df, str(tmp_path / "out put"), **options).collect()
    )


def test_each_record_becomes_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    uncompressed = b"".join(THIRD_PARTY_RECORDS)
    misaligned_gzip = gzip.compress(uncompressed[:100]) + gzip.compress(
        uncompressed[100:]
    )
    files = {
        "a/crawl.warc.gz": gzip.compress(uncompressed),
        "b/crawl.warc.gz": misaligned_gzip,
    }
    reports = run_normalization(spark, tmp_path, files)
    assert [(report.records, report.damage) for report in reports] == [(3, None)] * 2
    for report in reports:
        data = (tmp_path / "out put" / report.archive).read_bytes()
        index = map(
            json.loads,
            (tmp_path / "out put" / f"{report.archive}.idx").read_text().splitlines(),
        )
        indexed_records = [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in index
        ]
        assert indexed_records == split_gzip_members(data) == THIRD_PARTY_RECORDS

    assert run_normalization(spark, tmp_path, files) == reports
    responses_df = read_archives(
        spark, str(tmp_path / "out put"), where=F.col("record_type") == "response"
    )
    assert to_multiset(responses_df.select("url", "payload")) == to_multiset(
        [("http://example.org/", b"\r\n\r\nWARC/1.0\r\n\xff")] * 2
    )


def test_corrupt_archives_raise_unless_salvage_is_enabled(spark, tmp_path):
    # Deliberately corrupted files.
    files = {
        "block.warc.gz": gzip.compress(
            THIRD_PARTY_RECORDS[0] + THIRD_PARTY_RECORDS[1][:-10]
        ),
        "empty.warc.gz": gzip.compress(b""),
        "junk.warc.gz": gzip.compress(
            THIRD_PARTY_RECORDS[0] + THIRD_PARTY_RECORDS[1] + b"junk"
        ),
        "plain.warc.gz": THIRD_PARTY_RECORDS[0],
    }
    with pytest.raises(Exception, match="DamagedArchive"):
        run_normalization(spark, tmp_path, files)
    reports = run_normalization(spark, tmp_path, files, salvage=True)
    assert [(row.records, bool(row.damage)) for row in reports] == [
        (1, True),
        (0, False),
        (2, True),
        (0, True),
    ]
    assert read_archives(spark, str(tmp_path / "out put")).count() == 3


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_pages_round_trip_and_revisits_reference_the_original_response(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(warc, "MAX_BROADCAST_BYTES", broadcast_bytes)
    large_payload = random.Random(5).randbytes(1_500_000).hex()
    rows = [
        (1, "http://a/é", large_payload),
        (2, None, large_payload),
        (None, "http://c", large_payload),
    ]
    rows += [(3, "", "tiny"), (4, "", "tiny"), (5, "", None)]
    files_df = write_archives(
        create_documents_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "whole"),
        min_revisit_bytes=5,
    )
    assert all(
        len(split_gzip_members(Path(resolve_filesystem(path)[1]).read_bytes())) == 1
        for (path,) in files_df.collect()
    )
    normalize_archives(files_df, str(tmp_path / "indexed"))
    records = {
        row.page_id: row
        for row in read_archives(
            spark, str(tmp_path / "indexed"), split_bytes=100
        ).collect()
    }

    assert {
        page_id: (row.url, row.payload, row.payload_bytes, row.refers_to)
        for page_id, row in records.items()
    } == {
        1: ("http://a/%C3%A9", large_payload.encode(), len(large_payload), None),
        2: (None, None, len(large_payload), 1),
        None: ("http://c", None, len(large_payload), 1),
        3: ("", b"tiny", 4, None),
        4: ("", b"tiny", 4, None),
        5: ("", b"", 0, None),
    }
    assert records[2].refers_to_record == records[1].record_id
    with pytest.raises(FileExistsError):
        write_archives(
            create_documents_df(spark, rows, PAGES_SCHEMA), str(tmp_path / "whole")
        )


def test_failed_publish_preserves_existing_file_and_removes_temp_file(tmp_path):
    with publish(str(tmp_path / "archive")) as file:
        file.write(b"whole")
    with pytest.raises(RuntimeError), publish(str(tmp_path / "archive")) as file:
        file.write(b"ha")
        raise RuntimeError
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "archive": b"whole"
    }
