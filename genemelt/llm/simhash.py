"""Near-duplicate detection by SimHash, with pigeonring filtering (Qin and Xiao 2018).

The 64 bits are split into a ring of ``max_distance + 1`` segments. If two fingerprints are within
that Hamming distance, there is a starting segment from which every chain of consecutive segments
stays within its proportional share of the distance. The first two segments of the chain form the
blocking key for candidate generation; longer chains prune candidates before all bits are compared.
The filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from genemelt.functions.names import quoted, unused_column_name
from genemelt.llm.batches import map_texts
from genemelt.llm.columns import document_key, with_lookup_columns
from genemelt.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from genemelt.operators.buckets import (
    partition_into_tiles,
    iter_tile_pairs,
    rebatch_by_key,
)
from genemelt.operators.joins import join_lookup
from genemelt.sources.scratch import checkpoint

SHINGLE_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def compute_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the 64-bit SimHash fingerprint of a text.

    A bit is set if it is set in the XXH64 of more than half the shingles, counting duplicates.
    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is one shingle, and
    a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for batch in batched(map(b" ".join, shingles), _SHINGLES_PER_BATCH):
        hashes = np.fromiter(
            map(xxh64_intdigest, batch, repeat(SHINGLE_SEED)), "<u8", len(batch)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


@dataclass(frozen=True)
class SegmentRing:
    """The segment layout of a fingerprint and the index tables used for pigeonring filtering.

    A one-segment chain must match exactly, and a two-segment chain may differ in at most one bit.
    That bit lies in one of the second segment's ``parts``, so each table is keyed by both segments
    with one part masked out. More parts mean more tables and fewer false positives in each.
    """

    max_distance: int = 3
    parts: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 32 or self.parts < 1:
            raise ValueError(
                "the distance must be from 0 to 31 bits, and parts at least 1"
            )

    @property
    def size(self) -> int:
        return max(2, self.max_distance + 1)

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of ``length`` consecutive segments beginning at ``start``."""
        return sum(_bitmask(self._bits(start + offset)) for offset in range(length))

    def key_masks(self) -> list[int]:
        """Return each table's key mask. Table ``t`` indexes chains that start at ``t // parts``."""
        return [
            self.chain(start, 2) - _bitmask(part)
            for start in range(self.size)
            for part in np.array_split(self._bits(start + 1), self.parts)
        ]

    def chain_budgets(self) -> list[tuple[np.ndarray, int]]:
        """Return the masks by start segment and the distance limit for each chain length from 2.

        The last chain covers the whole ring, so it is the full Hamming distance check.
        """
        return [
            (
                np.array(
                    [self.chain(start, length) for start in range(self.size)], np.uint64
                ),
                length * self.max_distance // self.size,
            )
            for length in range(2, self.size + 1)
        ]

    def _bits(self, segment: int) -> np.ndarray:
        return np.array_split(np.arange(64), self.size)[segment % self.size]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: SegmentRing = SegmentRing(),
    block_size: int = 1024,
) -> DataFrame:
    """Return the ``doc_id``, signed ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component of near-duplicates;
    it is null only if all those ids are null. Null and empty texts have fingerprint zero and are
    matched like any other. Fingerprints are deduplicated before the search.
    """
    return _assign_duplicate_groups(docs, shingle_words, ring, block_size).select(
        "document.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: SegmentRing = SegmentRing(),
    block_size: int = 1024,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Null ids sort last and the text hash breaks ties. Any remaining tie is broken arbitrarily.
    """
    is_canonical = F.col("first") == F.col("document")
    keep_flags_df = (
        _assign_duplicate_groups(docs, shingle_words, ring, block_size)
        .where("shared")
        .groupBy(F.col("document").alias("key"), is_canonical.alias("value"))
        .count()
        .where(~F.col("value") | (F.col("count") > 1))
    )
    keep_col = unused_column_name(docs.columns, "stays")
    flagged_df = with_lookup_columns(
        docs, document_key(), keep_flags_df, lambda value: {keep_col: value}
    )
    columns = list(map(quoted, docs.columns))
    unique_df = flagged_df.where(F.col(keep_col).isNull()).select(*columns)
    if keep_flags_df.where("value").isEmpty():
        return unique_df
    return unique_df.union(
        flagged_df.where(keep_col).dropDuplicates(["doc_id", "text"]).select(*columns)
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    ring: SegmentRing = SegmentRing(),
    block_size: int = 1024,
) -> DataFrame:
    """Return edges that connect near-duplicates among distinct ``fingerprint`` values.

    A bucket with more than ``block_size`` rows is split into blocks, and each pair of blocks is
    compared in its own tile. Tasks return spanning forests rather than all matching pairs, which
    gives the same connected components.
    """
    masks = F.array(
        *(F.lit(_to_signed_int64(mask)).cast("long") for mask in ring.key_masks())
    )
    entries_df = fingerprints_df.select(
        "fingerprint", F.posexplode(masks).alias("table", "mask")
    ).select(
        F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
        F.floor(F.col("table") / ring.parts).cast("byte").alias("start"),
        "fingerprint",
    )
    tiled_df = partition_into_tiles(entries_df, block_size)
    return tiled_df.mapInArrow(
        lambda batches: _find_tile_edges(batches, ring), EDGE_SCHEMA
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, ring: SegmentRing, block_size: int
) -> DataFrame:
    """Fingerprint each row and assign it to a near-duplicate group.

    ``first`` is the group's canonical document, and ``shared`` flags groups with multiple rows.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _to_signed_int64(compute_fingerprint(text, shingle_words))
                for text in texts.to_pylist()
            ]
        )

    fingerprint = map_texts(compute_fingerprints, pa.int64()).alias("fingerprint")
    fingerprints_df = checkpoint(
        docs.select(document_key().alias("document"), fingerprint)
    )
    by_fingerprint = fingerprints_df.groupBy("fingerprint")
    distinct_df = checkpoint(
        by_fingerprint.agg(F.min("document").alias("first"), F.count("*").alias("rows"))
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, ring, block_size)
    ).toDF("fingerprint", "root")
    with_root_df = join_lookup(distinct_df, roots_df, "fingerprint", "left")
    with_root_df = with_root_df.withColumn("root", F.coalesce("root", "fingerprint"))
    groups_df = with_root_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    duplicate_groups_df = groups_df.where(F.col("rows") > 1).drop("rows")
    canonical_df = join_lookup(
        with_root_df.select("fingerprint", "root"), duplicate_groups_df, "root"
    ).drop("root")
    return join_lookup(
        fingerprints_df, canonical_df, "fingerprint", "left"
    ).withColumns(
        {"shared": F.col("first").isNotNull(), "first": F.coalesce("first", "document")}
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], ring: SegmentRing
) -> Iterator[pa.RecordBatch]:
    """Filter each tile's candidate pairs by chain distance and yield spanning forest edges."""
    budgets = ring.chain_budgets()
    for batch in rebatch_by_key(batches):
        tiles, starts, fingerprints = (column.to_numpy() for column in batch.columns)
        bits = fingerprints.view(np.uint64)
        union_find = UnionFind(fingerprints)
        for left, right in iter_tile_pairs(tiles):
            for masks, budget in budgets:
                differing_bits = (bits[left] ^ bits[right]) & masks[starts[left]]
                within_budget = np.bitwise_count(differing_bits) <= budget
                left = left[within_budget]
                right = right[within_budget]
            union_find.link(left, right)
        yield union_find.links()


def _bitmask(bits: np.ndarray) -> int:
    return sum(1 << bit for bit in bits.tolist())


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)
