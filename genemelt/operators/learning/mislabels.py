"""Detect potentially mislabelled samples with nearest-centroid classification."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.functions.arrays import string_array
from genemelt.operators.blocks import Block
from genemelt.operators.profiles import Profiles
from genemelt.sources.client import collect_bounded

# Maximum entries (cancers x genes) in the centroid matrix held by every task: 128 MB.
_MAX_CENTROID_LEVELS = 16_000_000


def flag_mislabelled(profiles: Profiles, min_samples: int = 5) -> DataFrame:
    """Return the samples closer to another cancer's centroid than to their labelled cancer's.

    Only cancers with at least ``min_samples`` samples are considered.
    """
    profiles = profiles.zero_filled().stored()
    eligible_df = profiles.moments("cancer").where(
        F.col("samples") >= max(min_samples, 2)
    )
    means = collect_bounded(
        eligible_df.select("cancer", "position", "samples", "mean"),
        _MAX_CENTROID_LEVELS,
        "centre levels",
    )
    means = Block(means.sort_by([("cancer", "ascending"), ("position", "ascending")]))
    num_genes = max(len(profiles.genes), 1)
    centroids = means["mean"].reshape(-1, num_genes)
    class_sizes = means["samples"][::num_genes]
    cancers = string_array(means["cancer"][::num_genes])

    def compute_distances(block: Block) -> list[np.ndarray]:
        distances = np.column_stack(
            [np.linalg.norm(block.levels - c, axis=1) for c in centroids]
        )
        label_indices = np.arange(len(block)), block["cancer_no"]
        # Leave-one-out: excluding a sample from a mean of n scales its distance by n / (n - 1).
        own_distance = (
            distances[label_indices]
            * (class_sizes / (class_sizes - 1))[block["cancer_no"]]
        )
        distances[label_indices] = np.inf
        return [distances.argmin(axis=1), own_distance, distances.min(axis=1)]

    cancer_index = F.array_position(cancers, F.col("cancer")) - 1
    eligible_profiles = profiles.with_column("cancer_no", cancer_index).where(
        cancer_index >= 0
    )
    distances_df = eligible_profiles.map(
        compute_distances, "nearest int, own_distance double, nearest_distance double"
    )
    return distances_df.where(
        distances_df.nearest_distance < distances_df.own_distance
    ).select(
        "sample_id",
        "cancer",
        cancers[distances_df.nearest].alias("nearest_cancer"),
        "own_distance",
        "nearest_distance",
    )
