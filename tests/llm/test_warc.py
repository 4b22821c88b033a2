"""Tests that each WARC record is read exactly once, regardless of split boundaries."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from genemelt.llm import jobs
from genemelt.llm.warc import read_warc, write_warc
from genemelt.llm.warc_records import (
    GZIP_MAGIC,
    ArchiveReader,
    CorruptArchiveError,
    gzip_record,
)
from tests.compare import to_multiset
from tests.llm.corpus import prose, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def member(block, level=0):
    return gzip_record({"WARC-Type": "resource"}, block, level)


def read_blocks_by_range(data, split_size, skip_damaged=False):
    reader = ArchiveReader(pa.BufferReader(data), "test")
    return [
        record.block
        for start in range(0, len(data), split_size)
        for record in reader.records(start, start + split_size, skip_damaged)
    ]


def build_expected_records(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_ref


@pytest.mark.parametrize("size", [1, 7, 100, 10_000])
def test_range_reads_do_not_parse_nested_archives(size):
    nested_archive = member(b"inner") + member(b"also inner", 6)
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        nested_archive,
        gzip.compress(b"no record"),
        b"\r\n\r\nWARC/1.1",
        nested_archive,
    ]
    assert read_blocks_by_range(b"".join(map(member, blocks)), size) == blocks


def test_reads_record_with_large_nested_archive_across_splits():
    nested_archive = b"".join(
        member(random.Random(seed).randbytes(900)) for seed in range(300)
    )
    blocks = [b"first", nested_archive, b"last"]
    assert read_blocks_by_range(b"".join(map(member, blocks)), 30_000) == blocks


@pytest.mark.parametrize("size", [9_000, 50_000, 1_000_000])
def test_corrupt_records_raise_or_are_skipped_individually(size):
    blocks = [random.Random(seed).randbytes(2000) for seed in range(100)]
    members = list(map(member, blocks))
    # Deliberately corrupt one record and truncate the last.
    members[50], members[-1] = (
        members[50][:500] + b"?" + members[50][501:],
        members[-1][:-9],
    )
    with pytest.raises(
        CorruptArchiveError, match=f"byte {50 * len(members[0])} of test"
    ):
        read_blocks_by_range(b"".join(members), size)
    recovered_blocks = read_blocks_by_range(b"".join(members), size, skip_damaged=True)
    assert recovered_blocks == blocks[:50] + blocks[51:-1]


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, any_size):
    pages = [(i, f"http://a.example/{i}", prose(i % 7)) for i in range(20)]
    pages += [
        pages[0],
        pages[8],
        (None, None, prose(0)),
        (None, "x", "nameless"),
        (3, "é", "shared id"),
    ]
    pages += [
        (30, None, None),
        (31, "a\r\nWARC-Type: forged", ""),
        (32, "", prose(9, 300_000)),
    ]
    add_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual_df = jobs.warc_round_trip(
        spark, str(tmp_path), str(tmp_path / "web archive %41")
    )
    assert to_multiset(actual_df) == to_multiset(build_expected_records(pages))


def test_writes_standard_gzip_with_revisits_referencing_original_response(
    spark, folder
):
    pages = [
        (1, "u1", prose(1)),
        (2, "u2", prose(1)),
        (3, "u3", "é\r\n\r\n"),
        (4, "u4", "é\r\n\r\n"),
    ]
    assert (
        write_warc(
            spark.createDataFrame(pages, PAGES_SCHEMA), folder, min_revisit_bytes=10
        )
        == 4
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(folder).iterdir()
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == 4
        and decompressed.count(prose(1).encode()) == 1
    )

    records = {
        row.url: row for row in read_warc(spark, folder, split_bytes=300).collect()
    }
    assert {url: row.payload.decode() for url, row in records.items()} == {
        url: "" if url == "u2" else html for _, url, html in pages
    }
    assert (
        records["u2"].headers["warc-refers-to"]
        == records["u1"].headers["warc-record-id"]
    )
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(pages, PAGES_SCHEMA), folder)


def test_empty_input_writes_no_records(spark, folder):
    assert write_warc(spark.createDataFrame([], PAGES_SCHEMA), folder) == 0
    assert read_warc(spark, folder).isEmpty()


def test_round_trip_job_returns_every_page(spark, corpus_dir):
    pages = pd.read_parquet(f"{corpus_dir}/pages.parquet").to_numpy().tolist()
    assert to_multiset(jobs.warc_round_trip(spark, corpus_dir)) == to_multiset(
        build_expected_records(pages)
    )
