"""Tests for sample similarity search against a brute-force, all-pairs comparison."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from genemelt.model import long_schema
from genemelt.operators.learning import neighbours, twins
from genemelt.operators.profiles import build_profiles
from tests.brute_force import create_profiles
from tests.compare import to_multiset


@pytest.fixture
def crowded_cells(monkeypatch):
    """Lower the size limits so clusters of about ten or more samples are split across tasks."""
    monkeypatch.setattr(neighbours, "_PART_LEVELS", 2000)
    monkeypatch.setattr(neighbours, "_LANE_SAMPLES", 25)
    monkeypatch.setattr(twins, "_BLOCK_SAMPLES", 4)


def test_lsh_finds_near_duplicates_in_unclustered_data_with_few_comparisons(
    spark, full_batches
):
    rng = np.random.default_rng(0)
    num_samples = 20_000
    # All profiles share the same gene means, so even unrelated samples correlate at about 0.8.
    levels = rng.normal(0, 2, 100) + rng.normal(0, 1, (num_samples, 100))
    levels[1:600:2] = levels[:600:2] + rng.normal(0, 0.5, (300, 100))
    expected = {
        i for i in range(0, 600, 2) if np.corrcoef(levels[i : i + 2])[0, 1] >= 0.97
    }
    profiles = create_profiles(spark, levels)
    actual = {
        int(a)
        for a, b, _ in twins.find_near_duplicates(profiles, 0.97).collect()
        if int(b) == int(a) + 1
    }
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 200

    unit_vectors = neighbours.normalize_profiles(profiles)
    bucketed_df = twins.assign_lsh_buckets(
        unit_vectors, twins.Bands.plan(unit_vectors, 0.97, 0.995, 0), 0
    )
    (num_comparisons,) = (
        bucketed_df.groupBy("bucket")
        .count()
        .selectExpr("SUM(count * (count - 1))")
        .first()
    )
    assert num_comparisons < 0.05 * num_samples * (num_samples - 1)


@pytest.mark.parametrize("part_levels", [2000, 32_000_000])
def test_finds_all_near_duplicates_in_tight_clusters_without_materializing_candidate_pairs(
    spark, full_batches, stored_frames, monkeypatch, part_levels
):
    rng, num_samples = np.random.default_rng(0), 1500
    # Non-duplicates within a group correlate at about 0.95, so their LSH signatures also collide.
    group_means = rng.normal(0, 4, 100) + rng.normal(0, 1, (3, 100))
    levels = group_means.repeat(num_samples // 3, axis=0) + rng.normal(
        0, 0.9, (num_samples, 100)
    )
    levels[1:4] = levels[0]
    monkeypatch.setattr(neighbours, "_PART_LEVELS", part_levels)
    actual = twins.find_near_duplicates(create_profiles(spark, levels), 0.97).collect()
    assert max(df.count() for df in stored_frames) <= num_samples
    exact_corr = np.triu(np.corrcoef(levels), 1)
    expected = {(a, b): exact_corr[a, b] for a, b in np.argwhere(exact_corr >= 0.97)}
    assert len(actual) == len(expected) > 6
    assert {(int(a), int(b)): value for a, b, value in actual} == pytest.approx(
        expected, abs=1e-11
    )


def test_full_profiles_are_shuffled_only_to_clusters_shortlisted_by_sketches(
    spark, full_batches, monkeypatch
):
    rng = np.random.default_rng(0)
    assignments = []
    assign = neighbours._seat
    levels = rng.normal(size=(3000, 30)) @ rng.normal(size=(30, 500))
    monkeypatch.setattr(neighbours, "_CELL_SAMPLES", 50)
    monkeypatch.setattr(
        neighbours,
        "_seat",
        lambda *args: assignments.append(assign(*args)) or assignments[-1],
    )
    actual = neighbours.find_nearest_neighbours(
        create_profiles(spark, levels), 5
    ).toPandas()
    top5_threshold = np.sort(np.corrcoef(levels), axis=1)[:, -6]
    assert len(actual) == 15_000
    assert (
        actual.correlation >= top5_threshold[actual.sample_id.astype(int)] - 1e-9
    ).mean() >= 0.93
    sketch_probes, full_probes = (df.where("is_visitor").count() for df in assignments)
    assert full_probes < sketch_probes / 3


@pytest.mark.parametrize("part_levels", [12_000, 32_000_000])
def test_profile_is_shuffled_once_per_region_not_per_cluster(
    spark, full_batches, monkeypatch, part_levels
):
    rng = np.random.default_rng(0)
    assignments = []
    assign = neighbours._seat
    levels = rng.normal(0, 2, (10, 60)).repeat(300, axis=0) + rng.normal(
        size=(3000, 60)
    )
    monkeypatch.setattr(neighbours, "_CELL_SAMPLES", 15)
    monkeypatch.setattr(neighbours, "_PART_LEVELS", part_levels)
    monkeypatch.setattr(
        neighbours,
        "_seat",
        lambda *args: assignments.append(assign(*args)) or assignments[-1],
    )
    actual = neighbours.find_nearest_neighbours(
        create_profiles(spark, levels), 5
    ).toPandas()
    assert sum(df.count() for df in assignments) < 2 * len(levels)
    exact_corr = np.corrcoef(levels)
    sample_ids = actual.sample_id.astype(int)
    assert len(actual) == 15_000
    assert_allclose(
        actual.correlation,
        exact_corr[sample_ids, actual.neighbour_id.astype(int)],
        0,
        1e-9,
    )
    assert (
        actual.correlation >= np.sort(exact_corr, axis=1)[sample_ids, -6] - 1e-9
    ).mean() >= 0.93


def test_returns_all_valid_neighbours_when_k_exceeds_sample_count(spark):
    profiles = {
        "a": (1, 2, 4),
        "b": (4, 2, 1),
        "c": (1, 3, 4),
        "flat": (2, 2, 2),
        None: (1, 2, 3),
    }
    rows = [
        (sample_id, None, None, f"g{i}", float(level))
        for sample_id, levels in profiles.items()
        for i, level in enumerate(levels)
    ]
    long_df = spark.createDataFrame(rows, long_schema())
    actual = neighbours.find_nearest_neighbours(build_profiles(long_df), 10)
    rankings = {"a": "cb", "b": "ac", "c": "ab"}
    expected = [
        (query_id, *ranked)
        for query_id, ids in rankings.items()
        for ranked in enumerate(ids, 1)
    ]
    assert to_multiset(actual.drop("correlation")) == to_multiset(expected)


@pytest.mark.parametrize("sample_id", ["unknown", "ALL-ZERO-2"])
def test_unknown_or_constant_sample_has_no_similar_samples(stored_profiles, sample_id):
    assert neighbours.find_similar_samples(stored_profiles, sample_id, 20).isEmpty()
