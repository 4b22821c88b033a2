"""Two-dimensional t-SNE embedding of the samples (van der Maaten and Hinton, 2008).

A few hundred landmarks (k-means centroids of all samples) set the global structure and each
sample's initial position. ``map_refinement`` then moves each sample towards its nearest neighbours.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.operators.blocks import Block
from genemelt.operators.joins import Lookup, join_lookup
from genemelt.operators.learning.kmeans import rough_centres, squared_distances
from genemelt.operators.learning.map_refinement import refine_embedding
from genemelt.operators.learning.neighbours import find_nearest_by_distance
from genemelt.operators.learning.pca import compute_principal_axes
from genemelt.operators.profiles import Profiles

_NUM_COMPONENTS = 48
_MAX_LANDMARKS = 400
_NEIGHBOUR_RECALL = 0.95

# Effective number of neighbouring landmarks for a landmark and for a sample.
_LANDMARK_NEIGHBOURS = 5
_SAMPLE_NEIGHBOURS = 3

# (gradient descent steps, exaggeration factor) for each phase.
_LAYOUT_PHASES = ((80, 4.0), (220, 1.0))
_INITIAL_SPREAD = 0.01
_MOMENTUM = 0.8
_PLACEMENT_STEPS = 10


def embed_samples(
    profiles: Profiles, num_neighbours: int = 10, seed: int = 0
) -> DataFrame:
    """Return coordinates ``x, y`` with the sample metadata, which does not affect the embedding.

    Duplicate profiles are embedded once and share the same coordinates.
    """
    samples = (
        profiles.zero_filled().stored().with_column("copy", F.hex(F.xxhash64("levels")))
    )
    points = _deduplicate_profiles(samples)
    embedding = _initialize_embedding(points, seed)
    if points.samples > 2:
        knn_graph = find_nearest_by_distance(
            points, num_neighbours, _NEIGHBOUR_RECALL, seed
        )
        embedding = refine_embedding(
            embedding, knn_graph, points.samples, num_neighbours
        )
    positions_by_hash = embedding.select(F.col("sample_id").alias("copy"), "x", "y")
    return join_lookup(samples.frame.drop("levels"), positions_by_hash, "copy").drop(
        "copy"
    )


def _deduplicate_profiles(samples: Profiles) -> Profiles:
    """Keep one stored profile per ``copy`` hash, used as its id. Duplicates are skipped on read."""
    numbered = samples.frame.select(
        "copy", "levels", F.monotonically_increasing_id().alias("row")
    )
    groups = numbered.groupBy("copy").agg(
        F.min("row").alias("first"), F.count("*").alias("size")
    )
    duplicates = Lookup.of(groups.where("size > 1"))
    first_rows = numbered.join(duplicates.side, "copy", "left").where(
        "row = COALESCE(first, row)"
    )
    deduplicated = first_rows.selectExpr(
        "copy AS sample_id", "levels", "TRUE AS findable"
    )
    if not duplicates.is_small:
        return Profiles(deduplicated, samples.genes).stored()
    (num_dropped,) = duplicates.stored.selectExpr("SUM(size - 1)").first()
    return replace(
        samples, frame=deduplicated, samples=samples.samples - (num_dropped or 0)
    )


def _initialize_embedding(profiles: Profiles, seed: int) -> DataFrame:
    points = (
        compute_principal_axes(profiles, _NUM_COMPONENTS, tolerance=1e-3)
        .project(profiles)
        .stored_anew()
    )
    landmarks = landmark_positions = None
    if points.samples:
        num_landmarks = min(_MAX_LANDMARKS, max(points.samples // 3, 12))
        landmarks, _ = rough_centres(points, num_landmarks, seed, passes=3)
        landmark_positions = _run_exact_tsne(landmarks)

    def embed_block(block: Block) -> np.ndarray:
        # Down-weight distant landmarks so a sample lands in one cluster rather than between two.
        distances = squared_distances(block.levels, landmarks)
        affinities = _compute_affinities(distances, _SAMPLE_NEIGHBOURS)
        positions = landmark_positions[distances.argmin(axis=1)]
        for _ in range(_PLACEMENT_STEPS):
            weights = affinities / (
                1 + squared_distances(positions, landmark_positions)
            )
            positions = (
                weights @ landmark_positions / weights.sum(axis=1, keepdims=True)
            )
        return positions.T

    # Scale the embedding with the sample count to avoid crowding.
    scale = max(points.samples / _MAX_LANDMARKS, 1) ** 0.25
    embedding = points.map(embed_block, "x double, y double")
    return embedding.select(
        "sample_id", *((scale * F.col(axis)).alias(axis) for axis in "xy")
    )


def _compute_affinities(distances: np.ndarray, num_neighbours: float) -> np.ndarray:
    """Return row-normalized Gaussian weights tuned to ``num_neighbours`` effective neighbours.

    The target is capped at a third of the landmarks, as uniform weights would collapse the points.
    """
    num_neighbours = min(num_neighbours, distances.shape[1] / 3)
    excess = distances - distances.min(axis=1, keepdims=True)
    log_precision = np.zeros((len(distances), 1))
    for step in 16 / 2 ** np.arange(12):
        weights = np.exp(-excess * np.exp(log_precision))
        weights /= weights.sum(axis=1, keepdims=True)
        too_wide = (weights**2).sum(axis=1, keepdims=True) < 1 / num_neighbours
        log_precision += np.where(too_wide, step, -step)
    return weights


def _run_exact_tsne(landmarks: np.ndarray) -> np.ndarray:
    """Run exact t-SNE, initialized from the first two principal components."""
    positions = np.pad(landmarks, ((0, 0), (0, 2)))[:, :2]
    if len(landmarks) < 3:
        return positions
    distances = squared_distances(landmarks, landmarks)
    np.fill_diagonal(distances, np.inf)
    affinities = _compute_affinities(distances, _LANDMARK_NEIGHBOURS)
    joint_probabilities = (affinities + affinities.T) / (2 * len(landmarks))

    positions = _INITIAL_SPREAD * (positions - positions.mean(axis=0)) / positions.std()
    velocity = 0
    for steps, exaggeration in _LAYOUT_PHASES:
        positions = positions * max(1, _INITIAL_SPREAD / positions.std())
        for _ in range(steps):
            kernel = 1 / (1 + squared_distances(positions, positions))
            np.fill_diagonal(kernel, 0)
            forces = (
                exaggeration * joint_probabilities - kernel / kernel.sum()
            ) * kernel
            negative_gradient = (
                forces @ positions - forces.sum(axis=1, keepdims=True) * positions
            )
            velocity = _MOMENTUM * velocity + len(landmarks) / 4 * negative_gradient
            positions = positions + velocity
    return positions
