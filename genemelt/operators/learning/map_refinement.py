"""Refine a t-SNE embedding of any size with tiled gradient descent.

Each round partitions the embedding into bounded-size tiles of nearby samples. A task runs many
steps on a tile, with each sample attracted to its neighbours and repelled by all other samples.
Samples in other tiles are held fixed, and their repulsion is approximated by point masses on a
coarse grid. The partitioning axes are rotated every round.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genemelt.functions.arrays import double_array
from genemelt.operators.blocks import Block
from genemelt.operators.buckets import rebatch_by_key
from genemelt.operators.joins import join_lookup
from genemelt.sources.scratch import checkpoint, checkpoint_with_metrics

_SAMPLES_PER_TILE = 600
_GRID_SIDE = 32
_NUM_ROUNDS = 4
_NUM_STEPS = 400
_STEPS_PER_FAR_FIELD = 4
_MOMENTUM = 0.8
_LEARNING_RATE = 0.5
_GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))

# Cap each sample's edges at this multiple of the neighbour count to bound the degree of hubs.
_EDGES_PER_NEIGHBOUR = 4


def refine_embedding(
    embedding_df: DataFrame, knn_df: DataFrame, num_samples: int, num_neighbours: int
) -> DataFrame:
    """Refine ``sample_id, x, y`` using a kNN graph with ``neighbour_id`` and ``neighbour_rank``."""
    affinities_df = checkpoint(_build_symmetric_affinities(knn_df, num_neighbours))
    num_rounds = _NUM_ROUNDS if num_samples > _SAMPLES_PER_TILE else 1
    num_strips = math.ceil(math.sqrt(num_samples / _SAMPLES_PER_TILE))
    # Add deterministic jitter, since repulsion cannot separate samples with identical coordinates.
    embedding_df = embedding_df.withColumns(
        {a: F.col(a) + F.hash("sample_id", F.lit(a)) / 2**36 for a in "xy"}
    )
    for round_index in range(num_rounds):
        embedding_df, metrics = checkpoint_with_metrics(
            embedding_df, radius=F.max(F.hypot("x", "y"))
        )
        angle = round_index * _GOLDEN_ANGLE
        cell_size = 2 * metrics["radius"] / _GRID_SIDE
        x, y = F.col("x"), F.col("y")
        rotated_df = embedding_df.withColumns(
            {
                "across": math.cos(angle) * x + math.sin(angle) * y,
                "along": math.cos(angle) * y - math.sin(angle) * x,
                "square": F.floor(x / cell_size) * 2 * _GRID_SIDE
                + F.floor(y / cell_size),
            }
        )
        sums = (
            F.sum(value).alias(name)
            for name, value in {"n": F.lit(1), "x": x, "y": y}.items()
        )
        grid = rotated_df.groupBy("square").agg(*sums).toArrow().sort_by("square")
        optimize = partial(
            _optimize_tiles,
            grid=grid,
            blur=cell_size**2 / 6,
            steps=_NUM_STEPS // num_rounds,
        )
        embedding_df = _partition_into_strips(
            rotated_df, affinities_df, num_strips
        ).mapInArrow(optimize, embedding_df.schema)
    return checkpoint(embedding_df)


def _build_symmetric_affinities(knn_df: DataFrame, num_neighbours: int) -> DataFrame:
    """Build symmetric edge weights that decay with rank and sum to about 1 per sample."""
    raw_weight = 2 * num_neighbours - F.col("neighbour_rank")
    weight = (raw_weight / (3 * num_neighbours**2 - num_neighbours)).alias("weight")
    edges_df = knn_df.select("sample_id", "neighbour_id", weight)
    edges_df = edges_df.union(edges_df.select("neighbour_id", "sample_id", "weight"))
    affinities_df = edges_df.groupBy("sample_id", "neighbour_id").agg(
        F.sum("weight").alias("weight")
    )
    weight_window = Window.partitionBy("sample_id").orderBy(
        F.desc("weight"), "neighbour_id"
    )
    ranked_df = affinities_df.withColumn("rank", F.row_number().over(weight_window))
    return ranked_df.where(F.col("rank") <= _EDGES_PER_NEIGHBOUR * num_neighbours).drop(
        "rank"
    )


def _partition_into_strips(
    embedding_df: DataFrame, affinities_df: DataFrame, num_strips: int
) -> DataFrame:
    """Partition samples into strips of roughly equal row count, each sorted by ``along``.

    Each row includes its neighbours' edge weights and coordinates.
    """
    neighbours_df = embedding_df.select(
        F.col("sample_id").alias("neighbour_id"), "x", "y"
    )
    edge_list = F.sort_array(
        F.collect_list(F.struct("neighbour_id", "weight", "x", "y"))
    )
    by_sample = join_lookup(affinities_df, neighbours_df, "neighbour_id").groupBy(
        "sample_id"
    )
    adjacency_df = by_sample.agg(edge_list.alias("pulls"))
    probabilities = [i / num_strips for i in range(num_strips)]
    boundaries = embedding_df.approxQuantile(
        "across", probabilities, 0.05 / num_strips
    )[1:]
    strip_id = F.size(
        F.filter(double_array(boundaries), lambda boundary: boundary < F.col("across"))
    )
    strips_df = embedding_df.join(adjacency_df, "sample_id").select(
        strip_id.alias("strip"), "*"
    )
    return strips_df.repartitionById(num_strips, "strip").sortWithinPartitions(
        "strip", "along", "sample_id"
    )


def _optimize_tiles(
    batches: Iterator[pa.RecordBatch], grid: pa.Table, blur: float, steps: int
) -> Iterator[pa.RecordBatch]:
    for strip in rebatch_by_key(batches, min_rows=1):
        tile_size = math.ceil(len(strip) / math.ceil(len(strip) / _SAMPLES_PER_TILE))
        for tile in strip.combine_chunks().to_batches(tile_size):
            x, y = _run_gradient_descent(
                tile, *_compute_far_field(Block(tile), Block(grid)), blur, steps
            ).T
            yield pa.record_batch({"sample_id": tile["sample_id"], "x": x, "y": y})


def _compute_far_field(tile: Block, grid: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and sample count of each grid cell, excluding this tile's samples."""
    sums = np.column_stack([grid["x"], grid["y"], grid["n"]])
    tile_contributions = np.column_stack([tile["x"], tile["y"], np.ones(len(tile))])
    np.subtract.at(
        sums, np.searchsorted(grid["square"], tile["square"]), tile_contributions
    )
    sums = sums[sums[:, 2] > 0]
    return sums[:, :2] / sums[:, 2:], sums[:, 2]


def _run_gradient_descent(
    tile: pa.RecordBatch,
    centroids: np.ndarray,
    masses: np.ndarray,
    blur: float,
    steps: int,
) -> np.ndarray:
    coords = np.column_stack([tile["x"], tile["y"]])
    edges = tile["pulls"].flatten()
    sample_indices = pc.list_parent_indices(tile["pulls"]).to_numpy()
    neighbour_indices = (
        pc.index_in(edges.field("neighbour_id"), tile["sample_id"])
        .fill_null(-1)
        .to_numpy()
    )
    fixed_coords = np.column_stack([edges.field("x"), edges.field("y")])
    weights = edges.field("weight").to_numpy()
    velocity = np.zeros(coords.shape)
    for step in range(steps):
        if step % _STEPS_PER_FAR_FIELD == 0:
            far_repulsion, far_kernel_sums = _compute_repulsion(
                coords, centroids, masses, blur
            )
        repulsion, kernel_sums = _compute_repulsion(
            coords, coords, np.ones(len(coords)), 0
        )
        force = (repulsion + far_repulsion) / max(
            (kernel_sums - 1 + far_kernel_sums).mean(), 1e-6
        )
        deltas = (
            np.where(
                neighbour_indices[:, None] >= 0, coords[neighbour_indices], fixed_coords
            )
            - coords[sample_indices]
        )
        attraction = weights / (1 + deltas[:, 0] ** 2 + deltas[:, 1] ** 2)
        for axis, delta in enumerate(deltas.T):
            force[:, axis] += np.bincount(
                sample_indices, attraction * delta, len(coords)
            )
        velocity = _MOMENTUM * velocity + _LEARNING_RATE * force
        coords = coords + velocity
    return coords


def _compute_repulsion(
    coords: np.ndarray, source_coords: np.ndarray, masses: np.ndarray, blur: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's repulsive force and Student-t kernel sum over ``source_coords``."""
    origin = coords.mean(axis=0)
    masses = masses.astype(np.float32)
    targets, sources = (
        (points - origin).astype(np.float32) for points in (coords, source_coords)
    )
    kernel = targets @ (-2 * sources.T)
    kernel += (targets**2).sum(axis=1, keepdims=True) + np.float32(1 + blur)
    kernel += (sources**2).sum(axis=1)
    np.reciprocal(np.maximum(kernel, 1, out=kernel), out=kernel)
    kernel_sums = kernel @ masses
    np.square(kernel, out=kernel)
    moments = kernel @ np.column_stack([masses, masses[:, None] * sources])
    return moments[:, :1] * targets - moments[:, 1:], kernel_sums
