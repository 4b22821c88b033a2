"""Impute a sample's missing expression levels from its observed genes."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genemelt.model import CELL_KEY
from genemelt.operators.learning.pca import compute_principal_axes
from genemelt.operators.profiles import Profiles, build_profiles, measurements

_SAMPLES_PER_FACTOR = 8


def impute(profiles: Profiles, max_factors: int = 32) -> DataFrame:
    """Return a ``predicted`` expression level for every missing value in the profiles.

    Uses probabilistic PCA (Tipping and Bishop, 1999). A sample's latent factors are inferred from
    its observed genes; the fewer there are, the more its predictions shrink toward the gene means.
    """
    profiles = profiles.stored()
    num_samples = max(profiles.samples, 1)
    num_genes = len(profiles.genes)
    num_factors = min(max_factors, num_samples // _SAMPLES_PER_FACTOR, num_genes // 2)
    axes = compute_principal_axes(profiles, max(num_factors, 1), tolerance=1e-4)
    residual_squares = (axes.total_squares - axes.squares.sum()) / max(
        num_genes - len(axes.squares), 1
    )
    noise_variance = max(residual_squares, 1e-9 * axes.total_squares) / num_samples
    loadings = axes.vectors * np.sqrt(
        np.maximum(axes.squares / num_samples - noise_variance, 0)
    )
    full_precision = loadings.T @ loadings + noise_variance * np.eye(len(axes.squares))

    def predict_missing(levels: np.ndarray) -> np.ndarray:
        is_missing = np.isnan(levels)
        projections = np.where(is_missing, 0, levels - axes.origin) @ loadings
        precisions = (
            full_precision - loadings[mask].T @ loadings[mask] for mask in is_missing
        )
        latent_factors = np.stack(list(map(np.linalg.solve, precisions, projections)))
        return np.where(is_missing, axes.origin + latent_factors @ loadings.T, np.nan)

    predictions_df = profiles.map_levels(predict_missing).cells()
    return predictions_df.select(*CELL_KEY, F.col("level").alias("predicted"))


def impute_masked(df: DataFrame, is_masked: Column) -> DataFrame:
    """Run ``impute`` with masked rows held out, and return their true levels as ``actual``."""
    by_cell = measurements(df).where(is_masked).groupBy(*CELL_KEY)
    actual_df = by_cell.agg(F.max("expression").alias("actual"))
    observed_profiles = build_profiles(df.where(~is_masked), absent=None)
    comparison_df = impute(observed_profiles).join(actual_df, list(CELL_KEY), "left")
    return comparison_df.select(*CELL_KEY, "actual", "predicted")
