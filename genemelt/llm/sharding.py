"""Assign documents to size-bounded shards by extendible hashing, using built-in Spark functions.

A shard holds the documents that share a hash prefix. Only a bucket over the size limit is split,
on its next bit, so all other shards stay stable as the corpus grows. A bucket's id is its prefix
with a leading 1 bit: bucket 1 holds everything and splits into 2 and 3.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genemelt.functions.names import unused_column_name
from genemelt.llm.columns import encode_utf8, with_struct_fields, with_lookup_columns
from genemelt.operators.joins import join_lookup
from genemelt.sources.scratch import checkpoint, checkpoint_with_metrics

HASH_BITS = 62

_BITS_PER_PASS = 8


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``shard_id``, ``shard_depth`` (prefix length in bits) and ``shard_bytes`` to each row.

    A row's size is the UTF-8 byte length of its ``text``; null text adds nothing. Rows are hashed
    on both ``doc_id`` and ``text``, so duplicates in either column alone do not cause skew. A shard
    exceeds ``max_bytes`` only if no hash bit can split it: it holds a single oversized document, or
    duplicates of a single row.
    """
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    sizes_df = docs.select(
        _shard_hash().alias("path"), F.octet_length(encode_utf8("text")).alias("bytes")
    )
    entries_df, metrics = checkpoint_with_metrics(
        sizes_df, bytes=F.sum("bytes"), rows=F.count("*")
    )
    depth = min((metrics["bytes"] or 0) // max_bytes, metrics["rows"]).bit_length()
    directory_df = _build_shard_directory(
        _split_buckets(entries_df, max_bytes, depth), depth
    )

    hash_col = unused_column_name(docs.columns, "path")
    shard_col = unused_column_name(docs.columns, "shard")

    def select_matching_shard(shards: Column) -> dict[str, Column]:
        matches = F.filter(
            shards,
            lambda s: _bucket_at_depth(F.col(hash_col), s["shard_depth"])
            == s["shard_id"],
        )
        return {shard_col: matches[0]}

    slot = _bucket_at_depth(F.col(hash_col), F.lit(depth))
    assigned_df = with_lookup_columns(
        docs.withColumn(hash_col, _shard_hash()),
        slot,
        directory_df,
        select_matching_shard,
    )
    return with_struct_fields(assigned_df, F.col(shard_col)).drop(hash_col, shard_col)


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write one Parquet file per shard under ``shard_id=N``. ``output_dir`` must not exist yet."""
    assigned_df.repartition("shard_id").write.parquet(
        output_dir, partitionBy="shard_id"
    )


def _shard_hash() -> Column:
    """Return a row's bucket id at the maximum depth."""
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    return bits.bitwiseOR(1 << HASH_BITS)


def _bucket_at_depth(shard_hash: Column, depth: Column) -> Column:
    return F.call_function("shiftright", shard_hash, HASH_BITS - depth)


def _split_buckets(
    entries_df: DataFrame, max_bytes: int, expected_depth: int
) -> DataFrame:
    """Split oversized buckets and return the leaf buckets.

    Each pass computes bucket sizes at several depths, for rows not yet assigned to a shard.
    """
    shard_dfs = []
    min_depth = 0
    max_depth = expected_depth + 2
    while True:
        max_depth = min(max_depth, HASH_BITS)
        buckets_df, metrics = checkpoint_with_metrics(
            _compute_bucket_sizes(entries_df, min_depth, max_depth, max_bytes),
            unfinished=F.count_if(
                F.col("splits") & (F.col("shard_depth") == max_depth)
            ),
        )
        shard_dfs.append(buckets_df.where(~F.col("splits")).drop("splits"))
        if not metrics["unfinished"]:
            return reduce(DataFrame.union, shard_dfs)
        assigned_df = entries_df.withColumn(
            "shard_id", _bucket_at_depth(F.col("path"), F.lit(max_depth))
        )
        oversized_df = buckets_df.where("splits").select("shard_id")
        entries_df = checkpoint(
            join_lookup(assigned_df, oversized_df, "shard_id", "semi")
        )
        min_depth = max_depth + 1
        max_depth = max_depth + _BITS_PER_PASS


def _compute_bucket_sizes(
    entries_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Compute sizes of the reachable buckets in an inclusive depth range and flag those to split."""
    aggs = F.sum("bytes"), F.min("lowest"), F.max("highest")
    aliased_aggs = [
        agg.alias(name) for agg, name in zip(aggs, ("bytes", "lowest", "highest"))
    ]

    def should_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash < max_hash)

    hash_bounds_df = entries_df.withColumns(
        {"lowest": F.col("path"), "highest": F.col("path")}
    )
    deepest_buckets_df = hash_bounds_df.groupBy(
        _bucket_at_depth(F.col("path"), F.lit(max_depth))
    ).agg(*aliased_aggs)
    exploded_df = deepest_buckets_df.withColumn(
        "shard_depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    shard_id = _bucket_at_depth(F.col("lowest"), F.col("shard_depth")).alias("shard_id")
    buckets_df = exploded_df.groupBy(shard_id, "shard_depth").agg(*aliased_aggs)
    sibling_window = Window.partitionBy(F.shiftright("shard_id", 1))
    is_reachable = (F.col("shard_depth") == 0) | should_split(
        *(agg.over(sibling_window) for agg in aggs)
    )
    return (
        buckets_df.withColumn("reached", is_reachable)
        .where("reached")
        .select(
            "shard_id",
            "shard_depth",
            F.col("bytes").alias("shard_bytes"),
            should_split(F.col("bytes"), F.col("lowest"), F.col("highest")).alias(
                "splits"
            ),
        )
    )


def _build_shard_directory(shards_df: DataFrame, depth: int) -> DataFrame:
    """Build a lookup table from each ``depth``-bit directory slot to its shards.

    A shallower shard spans several slots. Deeper shards share a slot, so that a few hashes with a
    long common prefix cannot repeatedly double the directory size.
    """
    depth_diff = depth - F.col("shard_depth")
    shard_id = F.col("shard_id")
    spanned_slots = F.sequence(
        F.call_function("shiftleft", shard_id, depth_diff),
        F.call_function("shiftleft", shard_id + 1, depth_diff) - 1,
    )
    shared_slot = F.array(F.call_function("shiftright", shard_id, -depth_diff))
    slots_df = shards_df.withColumn(
        "key", F.explode(F.when(depth_diff >= 0, spanned_slots).otherwise(shared_slot))
    )
    return slots_df.groupBy("key").agg(
        F.collect_list(F.struct(*shards_df.columns)).alias("value")
    )
