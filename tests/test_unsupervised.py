"""Tests for PCA, gene program factorization and sample embedding."""

import pickle

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from genemelt.model import long_schema
from genemelt.operators.learning import programs
from genemelt.operators.learning.pca import compute_principal_axes, compute_pca_scores
from genemelt.operators.learning.programs import factorize
from genemelt.operators.learning.sample_map import embed_samples
from genemelt.operators.profiles import cancer_profiles
from tests.brute_force import build_expression_matrix, read_finite_rows, create_profiles
from tests.compare import to_multiset


@pytest.fixture(scope="module")
def three_profiles(spark):
    """Create 30 samples by repeating three distinct profiles that span a plane."""
    profiles = [(1.0, 2.0, 3.0, 4.0), (4.0, 4.0, 1.0, 1.0), (9.0, 1.0, 9.0, 1.0)]
    rows = [
        (f"S{i}", "VORN", None, f"g{gene}", level)
        for i in range(30)
        for gene, level in enumerate(profiles[i % 3])
    ]
    return cancer_profiles(spark.createDataFrame(rows, long_schema())).stored()


def reference_pca(matrix, count):
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(), full_matrices=False
    )
    signs = np.sign([axis[abs(axis).argmax()] for axis in axes[:count]])
    return (
        axes[:count].T * signs,
        singular_values[:count] ** 2 / (singular_values**2).sum(),
    )


def test_pca_without_covariance_matrix_matches_reference(study, stored_profiles):
    actual = compute_principal_axes(stored_profiles.zero_filled(), 3, max_dense_genes=0)
    axes, variance_ratios = reference_pca(
        build_expression_matrix(read_finite_rows(study.folder)), 3
    )
    assert_allclose(actual.vectors, axes, atol=1e-8)
    assert_allclose(actual.squares / actual.total_squares, variance_ratios)


def test_pca_drops_zero_variance_components(three_profiles, folder):
    scores_df = compute_pca_scores(three_profiles, 5, folder)
    assert to_multiset(scores_df.groupBy("component").count()) == to_multiset(
        [(1, 30), (2, 30)]
    )


def test_factorize_reconstructs_input_with_more_programs_than_profiles(three_profiles):
    long_pdf = (
        three_profiles.cells().withColumnRenamed("level", "expression").toPandas()
    )
    check_programs(factorize(three_profiles, 10), long_pdf)


def check_programs(result_df, long_pdf):
    matrix = build_expression_matrix(long_pdf).clip(lower=0)
    weights = result_df.toPandas().set_index(["kind", "name"]).weights.sort_index()
    assert list(weights["sample"].index) == list(matrix.index)
    assert list(weights["gene"].index) == list(matrix.columns)
    usage, loadings = (np.stack(weights[kind].to_list()) for kind in ("sample", "gene"))
    assert usage.shape[1] == 10 and usage.min() >= 0 and loadings.min() >= 0
    squared_singular_values = np.linalg.svd(matrix, compute_uv=False) ** 2
    error = ((matrix.to_numpy() - usage @ loadings.T) ** 2).sum()
    assert (
        error
        <= 1.2 * squared_singular_values[10:].sum()
        + 1e-4 * squared_singular_values.sum()
    )


def test_large_embedding_preserves_neighbors_beyond_landmark_resolution(
    spark, full_batches
):
    def find_nearest_neighbors(points):
        return np.argsort((points**2).sum(axis=1) - 2 * points @ points.T, axis=1)[
            :, 1:11
        ]

    rng = np.random.default_rng(0)
    clusters = [rng.normal(size=(500, 5)) @ rng.normal(size=(5, 40)) for _ in range(6)]
    matrix = np.vstack([cluster + rng.normal(0, 3, 40) for cluster in clusters])
    embedding = (
        embed_samples(create_profiles(spark, matrix))
        .toPandas()
        .sort_values("sample_id")
    )
    expected = find_nearest_neighbors(matrix)
    actual = find_nearest_neighbors(embedding[["x", "y"]].to_numpy())
    assert (expected[:, :, None] == actual[:, None]).any(axis=2).mean() > 0.5


@pytest.mark.parametrize("last_id, places", [("S0", 1), ("S9", 3)])
def test_duplicate_profiles_share_embedding_coordinates(
    three_profiles, last_id, places
):
    embedding = embed_samples(
        three_profiles.where(F.col("sample_id") <= last_id)
    ).toPandas()
    assert len(embedding[["x", "y"]].dropna().round(6).drop_duplicates()) == places


def test_embedding_deduplicates_profiles_without_rematerializing(spark, stored_frames):
    matrix = np.random.default_rng(0).normal(size=(60, 70))
    embedding = embed_samples(
        create_profiles(spark, np.vstack([matrix, matrix[:20]]))
    ).toPandas()
    assert len(embedding) == 80 and len(embedding[["x", "y"]].drop_duplicates()) == 60
    vector_sizes = [
        len(df.first().levels) for df in stored_frames if "levels" in df.columns
    ]
    assert vector_sizes.count(70) == 1
