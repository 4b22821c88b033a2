"""Near-duplicate detection by random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002).

Near-duplicates are sample pairs whose correlation reaches a threshold. Each signature bit records
which side of a random hyperplane a profile lies on, so the probability that two profiles differ in
a bit depends only on their correlation. Samples that match on a whole band of bits share a bucket,
where their signatures are compared. Profiles are fetched only for pairs with a small Hamming
distance. Band width is chosen to keep buckets small, and band count to meet the target recall at
the threshold.

When unrelated samples are almost as similar as near-duplicates, as within one cancer type, the
number of bands and of profiles fetched per sample keeps growing. Such data falls back to an exact
search that compares nearby clusters of profiles. It shuffles each profile only a few times, but the
number of comparisons is quadratic in the number of similar samples.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.functions.hashing import tickets
from genemelt.operators.blocks import Block, as_matrix
from genemelt.operators.buckets import (
    partition_into_tiles,
    iter_tile_pairs,
    rebatch_by_key,
)
from genemelt.operators.joins import join_lookup
from genemelt.operators.learning.kmeans import lowest_hashed
from genemelt.operators.learning.neighbours import (
    find_pairs_within_distance,
    normalize_profiles,
)
from genemelt.operators.profiles import Profiles
from genemelt.sources.scratch import checkpoint

log = logging.getLogger(__name__)

_SIGNATURE_BITS = 512
_CALIBRATION_SAMPLES = 256
_BLOCK_SAMPLES = 1024

# Target limits on a sample's false positives: a count per bucket, and a rate over all its buckets.
_FALSE_POSITIVES_PER_BUCKET = 64
_FALSE_POSITIVE_RATE = 0.03

# Fall back to the exact search above this many bands or fetched pairs per sample. The limits are
# high enough to use LSH on unclustered profiles, where the exact search would compare all pairs.
_MAX_BANDS = 320
_MAX_FETCHES = 2

_PAIR_IDS_SCHEMA = "sample_a string, sample_b string"


@dataclass(frozen=True)
class Bands:
    """LSH parameters: a signature bitmask per band and the maximum Hamming distance for a match."""

    masks: np.ndarray
    max_differing: int

    @classmethod
    def plan(
        cls, normalized: Profiles, threshold: float, recall: float, seed: int
    ) -> "Bands | None":
        """Choose bands so that a pair exactly at the threshold is found with probability ``recall``.

        Bands are widened until false positives are rare, as estimated from the correlations of
        random samples. Returns None if LSH cannot separate near-duplicates from unrelated samples
        at a fixed cost per sample.
        """
        distances = np.arange(_SIGNATURE_BITS + 1)
        flip_prob = _bit_flip_probability(threshold)
        binomials = np.array(
            [float(math.comb(_SIGNATURE_BITS, bits)) for bits in distances]
        )
        distance_pmf = (
            binomials * flip_prob**distances * (1 - flip_prob) ** distances[::-1]
        )
        max_distance = min(
            int(np.searchsorted(np.cumsum(distance_pmf), (1 + recall) / 2)),
            _SIGNATURE_BITS - 1,
        )

        calibration = lowest_hashed(normalized, _CALIBRATION_SAMPLES, seed)
        correlations = (calibration @ calibration.T)[
            np.triu_indices(len(calibration), 1)
        ]
        pair_flip_probs = _bit_flip_probability(correlations)[:, None]
        accepted = distances[: max_distance + 1]
        match_probs = (
            pair_flip_probs**accepted
            * (1 - pair_flip_probs) ** (_SIGNATURE_BITS - accepted)
        ) @ binomials[: max_distance + 1]
        if normalized.samples / 2 * match_probs.sum() > _MAX_FETCHES * len(
            correlations
        ):
            return None
        same_bit_probs = 1 - _bit_flip_probability(
            correlations[correlations < threshold]
        )
        num_bands = 1
        for width in count(1):
            band_miss_probs = (
                1 - (1 - distances[: max_distance + 1] / _SIGNATURE_BITS) ** width
            )
            while (
                distance_pmf[: max_distance + 1] @ band_miss_probs**num_bands
                > (1 - recall) / 2
            ):
                num_bands += 1
            if num_bands > _MAX_BANDS:
                return None
            false_positives = (
                normalized.samples
                * (same_bit_probs**width).sum()
                / max(len(correlations), 1)
            )
            budget_per_band = _FALSE_POSITIVE_RATE * normalized.samples / num_bands
            if false_positives <= np.clip(
                budget_per_band, 1, _FALSE_POSITIVES_PER_BUCKET
            ):
                break

        masks = np.zeros((num_bands, _SIGNATURE_BITS), bool)
        bits = np.random.default_rng(seed).integers(
            _SIGNATURE_BITS, size=(num_bands, width)
        )
        np.put_along_axis(masks, bits, True, axis=1)
        log.info(
            "%d samples are hashed in %d bands of %d bits",
            normalized.samples,
            num_bands,
            width,
        )
        return cls(_pack_bits(masks), max_distance)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature to one bucket per band."""
        hashes = np.tile(
            np.arange(len(self.masks), dtype=np.uint64), (len(signatures), 1)
        )
        for words, masks in zip(signatures.T, self.masks.T):
            mixed = tickets(hashes.ravel(), np.zeros(1)).reshape(hashes.shape)
            hashes = mixed ^ (words[:, None] & masks)
        return hashes.view(np.int64)


def find_near_duplicates(
    profiles: Profiles, threshold: float, recall: float = 0.995, seed: int = 0
) -> DataFrame:
    """Return sample pairs and their Pearson correlation, where it is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``. More strongly correlated
    pairs are found with higher probability.
    """
    if not (0 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be from 0 to 1, and the recall between those"
        )
    normalized = normalize_profiles(profiles).select("sample_id")
    if normalized.samples < 2:
        return normalized.spark.createDataFrame(
            [], f"{_PAIR_IDS_SCHEMA}, correlation double"
        )
    if bands := Bands.plan(normalized, threshold, recall, seed):
        pairs_df = _find_pairs_lsh(normalized, bands, seed)
    else:
        pairs_df = _find_pairs_exact(normalized, threshold, seed)
    return pairs_df.where(F.col("correlation") >= threshold)


def _find_pairs_exact(normalized: Profiles, threshold: float, seed: int) -> DataFrame:
    pairs_df = find_pairs_within_distance(normalized, 2 * (1 - threshold), seed)
    id_cols = ("sample_id", "neighbour_id")
    by_pair = pairs_df.groupBy(
        F.least(*id_cols).alias("sample_a"), F.greatest(*id_cols).alias("sample_b")
    )
    return by_pair.agg((1 - F.min("distance") / 2).alias("correlation"))


def _find_pairs_lsh(normalized: Profiles, bands: Bands, seed: int) -> DataFrame:
    pairs_df = checkpoint(find_candidate_pairs(normalized, bands, seed))
    candidate_ids_df = pairs_df.select(
        F.explode(F.array(*pairs_df.columns)).alias("sample_id")
    ).distinct()
    profiles_df = checkpoint(
        join_lookup(normalized.frame, candidate_ids_df, "sample_id", "semi")
    )
    for id_col in pairs_df.columns:
        pairs_df = join_lookup(
            pairs_df, profiles_df.toDF(id_col, f"{id_col}_levels"), id_col
        )
    products = F.zip_with("sample_a_levels", "sample_b_levels", lambda a, b: a * b)
    dot = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return pairs_df.select(
        "sample_a", "sample_b", F.least(dot, F.lit(1.0)).alias("correlation")
    )


def find_candidate_pairs(normalized: Profiles, bands: Bands, seed: int) -> DataFrame:
    """Return the ``sample_a, sample_b`` pairs that share a bucket and have similar signatures."""
    tiled_df = partition_into_tiles(
        assign_lsh_buckets(normalized, bands, seed), _BLOCK_SAMPLES
    )
    pairs_df = tiled_df.mapInArrow(
        lambda batches: _match_signatures(batches, bands), _PAIR_IDS_SCHEMA
    )
    ordered_ids = F.least(*pairs_df.columns), F.greatest(*pairs_df.columns)
    return pairs_df.select(*ordered_ids).toDF(*pairs_df.columns).distinct()


def assign_lsh_buckets(normalized: Profiles, bands: Bands, seed: int) -> DataFrame:
    """Return one row per ``sample_id`` and ``band``, with its ``signature`` and ``bucket``."""
    num_genes = len(normalized.genes)

    def hash_block(block: Block) -> list[np.ndarray]:
        normals = np.random.default_rng(seed).standard_normal(
            (num_genes, _SIGNATURE_BITS), np.float32
        )
        signatures = _pack_bits(block.levels @ normals > 0)
        return [signatures.view(np.int64), bands.buckets(signatures)]

    hashed_df = checkpoint(
        normalized.map(hash_block, "signature array<bigint>, buckets array<bigint>")
    )
    return hashed_df.select(
        "sample_id", "signature", F.posexplode("buckets").alias("band", "bucket")
    )


def _match_signatures(
    batches: Iterator[pa.RecordBatch], bands: Bands
) -> Iterator[pa.RecordBatch]:
    """Yield pairs within the Hamming distance limit, only from the first band they collide in."""
    for batch in rebatch_by_key(batches):
        signatures = as_matrix(batch["signature"]).view(np.uint64)
        block = Block(batch)
        ids = batch["sample_id"].combine_chunks()
        band = block["band"]
        for left, right in iter_tile_pairs(block["tile"]):
            diff_bits = signatures[left] ^ signatures[right]
            (matches,) = np.nonzero(
                np.bitwise_count(diff_bits).sum(axis=1) <= bands.max_differing
            )
            for band_index, mask in enumerate(
                bands.masks[: band[left[matches]].max(initial=0)]
            ):
                matches = matches[
                    (diff_bits[matches] & mask).any(axis=1)
                    | (band[left[matches]] <= band_index)
                ]
            if len(matches):
                pairs = {
                    "sample_a": ids.take(left[matches]),
                    "sample_b": ids.take(right[matches]),
                }
                yield pa.record_batch(pairs)


def _bit_flip_probability(correlation: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(correlation, -1, 1)) / np.pi


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
