"""Tests for sharding by extendible hashing, compared with a recursive bucket-splitting reference."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from genemelt.llm import jobs
from genemelt.llm.sharding import assign_shards, write_shards
from tests.compare import to_multiset
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_documents_df,
    prose,
    build_rows_with_edge_cases,
)


def split(entries, max_bytes, shard_id=1, depth=0):
    """Split oversized buckets, yielding (hash, shard ID, depth, shard size) per (hash, size) entry."""
    shard_bytes = sum(n_bytes for _, n_bytes in entries)
    if shard_bytes <= max_bytes or len({row_hash for row_hash, _ in entries}) == 1:
        yield from ((row_hash, shard_id, depth, shard_bytes) for row_hash, _ in entries)
        return
    for bit in (0, 1):
        child_entries = [
            entry for entry in entries if entry[0] >> (63 - depth) & 1 == bit
        ]
        yield from split(child_entries, max_bytes, 2 * shard_id + bit, depth + 1)


def test_splits_only_oversized_buckets(spark, any_size):
    rows = build_rows_with_edge_cases(prose(seed, seed % 90) for seed in range(300))
    rows += [(1000 + i, "a copy " * 40) for i in range(100)]
    rows += [(7, prose(seed)) for seed in range(50)]
    rows += [(2000, prose(0, 50_000))] + [(2001, prose(1))] * 9
    sharded_df = assign_shards(
        create_documents_df(spark, rows).withColumn("shard_id", F.lit("old")), 3000
    )
    actual = sharded_df.withColumn("bits", F.xxhash64("doc_id", "text")).collect()

    assert to_multiset(row[:2] for row in actual) == to_multiset(
        rows
    ) and conflicting_columns_preserved(actual)
    expected = split(
        [(row.bits, len((row.text or "").encode())) for row in actual], 3000
    )
    assert to_multiset(
        (r.bits, r.shard_id, r.shard_depth, r.shard_bytes) for r in actual
    ) == to_multiset(expected)
    assert {row.doc_id for row in actual if row.shard_bytes > 3000} == {2000, 2001}


def test_adding_documents_only_splits_existing_shards(spark):
    def get_shard_prefixes(n_docs):
        docs = create_documents_df(spark, enumerate(map(prose, range(n_docs))))
        return dict(
            assign_shards(docs, 9000).select("doc_id", F.bin("shard_id")).collect()
        )

    before = get_shard_prefixes(100)
    after = get_shard_prefixes(130)
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())
    assert set(before.values()) & set(after.values())


def test_writes_one_file_per_shard(spark, folder):
    sharded_df = assign_shards(
        create_documents_df(spark, enumerate(map(prose, range(40)))), 9000
    )
    write_shards(sharded_df, folder)
    assert {
        len(list(shard.glob("*.parquet"))) for shard in Path(folder).glob("shard_id=*")
    } == {1}
    columns = ["doc_id", "text", "shard_id"]
    assert to_multiset(spark.read.parquet(folder).select(columns)) == to_multiset(
        sharded_df.select(columns)
    )


def test_handles_empty_input_and_rejects_zero_size_limit(spark):
    assert assign_shards(create_documents_df(spark, []), 10).isEmpty()
    with pytest.raises(ValueError, match="at least one byte"):
        assign_shards(create_documents_df(spark, []), 0)


def test_job_respects_shard_size_limit(spark, corpus_dir):
    actual = jobs.document_shards(spark, corpus_dir, max_bytes=100_000).toPandas()
    assert actual.doc_id.is_unique and actual.shard_depth.nunique() > 1
    assert actual.shard_bytes.equals(
        actual.groupby("shard_id").n_bytes.transform("sum")
    )
    assert actual.shard_bytes.max() <= 100_000


@pytest.mark.parametrize(
    "rows",
    [[], build_rows_with_edge_cases(map(prose, range(40)))],
    ids=["empty", "odd"],
)
def test_job_writes_all_documents_and_returns_matching_manifest(spark, tmp_path, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    manifest_df = jobs.document_shards(spark, str(tmp_path), max_bytes=9000)
    files = manifest_df.inputFiles()
    manifest_rows = manifest_df.collect()
    shard_dirs = sorted({f"shard_id={row.shard_id}" for row in manifest_rows})
    assert sorted(Path(file).parent.name for file in files) == shard_dirs
    assert to_multiset(spark.read.schema(docs.schema).parquet(*files)) == to_multiset(
        rows
    )
    expected_sizes = [(doc_id, len((text or "").encode())) for doc_id, text in rows]
    assert to_multiset(row[:2] for row in manifest_rows) == to_multiset(expected_sizes)
