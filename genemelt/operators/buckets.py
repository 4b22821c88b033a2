"""Skew-tolerant pairwise comparison of rows that share a hash bucket."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.operators.joins import join_lookup


def partition_into_tiles(df: DataFrame, block_size: int) -> DataFrame:
    """Replace ``bucket`` with a leading ``tile`` column, then repartition and sort by it.

    Any two rows of a bucket share a tile. Buckets with more than ``block_size`` rows are salted
    into blocks of about that size, and each pair of blocks forms its own tile.
    """
    block_counts = df.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    joined_df = join_lookup(
        df, block_counts.where(F.col("blocks") > 1), "bucket", "left"
    )
    salt = F.pmod(F.xxhash64(*df.columns), F.col("blocks"))
    tiles = F.transform(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), salt),
        lambda other: F.xxhash64(
            "bucket", F.least(salt, other), F.greatest(salt, other)
        ),
    )
    tile = F.explode(
        F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(tiles)
    )
    tiled_df = joined_df.select(tile.alias("tile"), *df.drop("bucket").columns)
    return tiled_df.repartition("tile").sortWithinPartitions("tile")


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], min_rows: int = 200_000
) -> Iterator[pa.Table]:
    """Rebatch input sorted by its first column (the key) so that no key spans two batches."""
    buffer, num_rows = [], 0
    for batch in batches:
        keys = batch.column(0).to_numpy()
        num_rows += len(keys)
        if num_rows >= min_rows and (
            split_index := int(np.searchsorted(keys, keys[-1]))
        ):
            yield pa.Table.from_batches([*buffer, batch[:split_index]])
            buffer = []
            num_rows = len(keys) - split_index
            batch = batch[split_index:]
        buffer.append(batch)
    if num_rows:
        yield pa.Table.from_batches(buffer)


def iter_tile_pairs(tiles: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays for all row pairs within a tile, at offset 1, then 2, and so on.

    ``tiles`` must be sorted.
    """
    tile_ends = np.searchsorted(tiles, tiles, "right")
    indices = np.arange(len(tiles))
    offset = 1
    while len(indices := indices[indices + offset < tile_ends[indices]]):
        yield indices, indices + offset
        offset += 1
