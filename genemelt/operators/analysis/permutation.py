"""Permutation test vectorized across all genes.

Permutations are never materialized. Each sample's identity is hashed once per permutation, and a
permutation selects the samples whose hash is below a threshold. Each task can therefore derive its
part of every permutation locally, task retries are deterministic, and the permuted sums take one
matrix product per block.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.functions.hashing import tickets
from genemelt.operators.blocks import Block
from genemelt.operators.profiles import Profiles

# Limit on permutations times genes per pass, which keeps a task's partial aggregate at 32 MB.
_SUMS_PER_PASS = 4_000_000
_DIGIT_BITS = 8


def permutation_test(
    profiles: Profiles, cancer: str, picks: int = 1000, seed: int = 0
) -> DataFrame:
    """Return each gene's mean difference between ``cancer`` and the rest, with a two-sided p-value."""
    profiles = (
        profiles.zero_filled()
        .with_column("identity", F.xxhash64(F.lit(seed), "sample_id", "cancer"))
        .with_column("inside", F.col("cancer") == cancer)
        .stored()
    )
    spark = profiles.spark
    schema = "gene string, mean_difference double, p_value double"
    group_size = profiles.frame.where("inside").count()
    rest_size = profiles.samples - group_size
    if not (group_size and rest_size):
        return spark.createDataFrame([], schema)

    group_sums, total_sums, abs_sums = profiles.fold(_observed_sums)

    def compute_mean_difference(sums: np.ndarray) -> np.ndarray:
        return sums / group_size - (total_sums - sums) / rest_size

    observed = compute_mean_difference(group_sums)
    # Count permutations that tie with the observed difference, even if rounding puts them just below.
    threshold = abs(observed) - 1e-12 * abs_sums / min(group_size, rest_size)
    extreme_counts = np.zeros(len(observed))
    batch_size = max(1, _SUMS_PER_PASS // len(observed))
    for start in range(0, picks, batch_size):
        sums = _permuted_sums(
            profiles, np.arange(start, min(start + batch_size, picks)), group_size
        )
        extreme_counts += (abs(compute_mean_difference(sums)) >= threshold).sum(axis=0)
    p_values = (1 + extreme_counts) / (1 + picks)
    result = {"gene": profiles.genes, "mean_difference": observed, "p_value": p_values}
    return spark.createDataFrame(pa.table(result), schema)


def find_hash_thresholds(
    profiles: Profiles, picks: np.ndarray, group_size: int
) -> np.ndarray:
    """Use radix selection to find a threshold per permutation with exactly ``group_size`` hashes below it."""
    identities = replace(profiles, frame=profiles.frame.select("identity"))
    thresholds, remaining = np.zeros(len(picks), dtype=np.uint64), np.full(
        len(picks), group_size
    )
    radix = 1 << _DIGIT_BITS
    for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS):

        def count_digits(block: Block) -> np.ndarray:
            digit = (tickets(block["identity"], picks) ^ thresholds) >> np.uint64(shift)
            sample, permutation = np.nonzero(digit < radix)
            bins = permutation * radix + digit[sample, permutation].astype(np.int64)
            return np.bincount(bins, minlength=len(picks) * radix).reshape(-1, radix)

        counts = identities.fold(count_digits)
        below_threshold = counts.cumsum(axis=1) <= remaining[:, None]
        remaining = remaining - (counts * below_threshold).sum(axis=1)
        thresholds = thresholds | (
            below_threshold.sum(axis=1).astype(np.uint64) << np.uint64(shift)
        )
        if not remaining.any():
            break
    return thresholds


def _observed_sums(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        block["inside"] @ block.levels,
        block.levels.sum(axis=0),
        abs(block.levels).sum(axis=0),
    )


def _permuted_sums(
    profiles: Profiles, picks: np.ndarray, group_size: int
) -> np.ndarray:
    thresholds = find_hash_thresholds(profiles, picks, group_size)
    return profiles.fold(
        lambda block: (tickets(block["identity"], picks) < thresholds).T @ block.levels
    )
