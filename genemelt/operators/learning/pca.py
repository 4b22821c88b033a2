"""Principal component analysis (PCA) of sample profiles."""

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.functions.arrays import double_array
from genemelt.operators.blocks import Block, add_up, as_arrow
from genemelt.operators.profiles import Profiles
from genemelt.sources.files import write_folder

# Up to this many genes, the full gene-by-gene matrix (32 MB) is aggregated in a single pass.
MAX_DENSE_GENES = 2048

_OVERSAMPLING_DIRECTIONS = 24
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class PrincipalAxes:
    """Unit ``vectors`` (genes by axes) and the sum of ``squares`` along each, largest first."""

    origin: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    total_squares: float

    def scores(self, levels: np.ndarray) -> np.ndarray:
        """Project ``levels`` onto the principal axes."""
        return (levels - self.origin) @ self.vectors

    def project(self, profiles: Profiles) -> Profiles:
        """Return the profiles with their levels replaced by PCA scores."""
        names = [f"axis {i}" for i in range(1, len(self.squares) + 1)]
        return replace(profiles.map_levels(self.scores), genes=names)


def compute_principal_axes(
    profiles: Profiles,
    count: int,
    centred: bool = True,
    tolerance: float = 1e-10,
    max_dense_genes: int = MAX_DENSE_GENES,
) -> PrincipalAxes:
    """Compute up to ``count`` leading principal axes of the stored profiles.

    Null levels are imputed with the gene mean. Each axis is signed so that its largest entry is
    positive. Above ``max_dense_genes`` the covariance matrix is never materialized: each pass
    multiplies it by a few search directions until the axes converge to ``tolerance``.
    """
    num_genes = len(profiles.genes)
    if not profiles.samples:
        return PrincipalAxes(
            np.zeros(num_genes), np.zeros((num_genes, 0)), np.zeros(0), 0.0
        )
    origin = profiles.means_and_deviations()[0] if centred else np.zeros(num_genes)
    if num_genes <= max_dense_genes:
        scatter, trace = _multiply_scatter_matrix(profiles, origin, None)
        eigenvalues, vectors = _descending_eigenpairs(scatter)
    else:
        eigenvalues, vectors, trace = _run_block_lanczos(
            profiles, origin, count, tolerance
        )

    positive_indices = np.flatnonzero(eigenvalues[:count] > 1e-12 * trace)
    vectors = vectors[:, positive_indices]
    max_abs_rows = np.argmax(abs(vectors) >= abs(vectors).max(axis=0) - 1e-12, axis=0)
    return PrincipalAxes(
        origin,
        vectors * np.sign(vectors[max_abs_rows, positive_indices]),
        eigenvalues[positive_indices],
        trace,
    )


def compute_pca_scores(profiles: Profiles, count: int, axes_path: str) -> DataFrame:
    """Return sample scores on the top ``count`` axes and write gene loadings to ``axes_path``."""
    profiles = profiles.zero_filled().stored()
    axes = compute_principal_axes(profiles, count)
    loadings = {
        "gene": pa.array(profiles.genes, pa.string()),
        "mean": axes.origin,
        "weights": as_arrow(axes.vectors),
    }
    write_folder(
        profiles.spark.createDataFrame(pa.table(loadings)).coalesce(1), axes_path
    )
    explained_variance_ratios = double_array(axes.squares / axes.total_squares)
    return (
        axes.project(profiles)
        .cells()
        .select(
            "sample_id",
            (F.col("position") + 1).alias("component"),
            F.col("level").alias("score"),
            explained_variance_ratios[F.col("position")].alias("explained_share"),
        )
    )


def _multiply_scatter_matrix(
    profiles: Profiles, origin: np.ndarray, directions: np.ndarray | None
) -> tuple[np.ndarray, float]:
    """Return the scatter matrix, times ``directions`` if given, and the scatter matrix's trace."""

    def multiply(block: Block) -> tuple[np.ndarray, float]:
        offsets = block.levels - origin
        offsets[np.isnan(offsets)] = 0
        projections = offsets if directions is None else offsets @ directions
        return offsets.T @ projections, np.vdot(offsets, offsets)

    if not profiles.gaps:
        return profiles.fold(multiply)
    # Levels with nulls cannot be read zero-copy, so they are converted in chunks.
    return profiles.fold(lambda block: reduce(add_up, map(multiply, block.pieces())))


def _run_block_lanczos(
    profiles: Profiles, origin: np.ndarray, count: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run restarted block Lanczos, using the leading axes' residuals as the next directions."""
    block_size = count + _OVERSAMPLING_DIRECTIONS
    basis = products = np.zeros((len(origin), 0))
    residuals = np.random.default_rng(0).standard_normal((len(origin), block_size))
    for _ in range(_MAX_ITERATIONS):
        directions = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        new_products, trace = _multiply_scatter_matrix(profiles, origin, directions)
        basis = np.hstack([basis, directions])
        products = np.hstack([products, new_products])
        eigenvalues, rotation = _descending_eigenpairs(basis.T @ products)
        basis = basis @ rotation[:, : 6 * block_size]
        products = products @ rotation[:, : 6 * block_size]
        residuals = (
            products[:, :block_size] - basis[:, :block_size] * eigenvalues[:block_size]
        )
        if (
            np.linalg.norm(residuals[:, :count], axis=0).max()
            <= tolerance * eigenvalues[0]
        ):
            return eigenvalues, basis, trace
    raise RuntimeError(
        f"the principal axes did not settle within {_MAX_ITERATIONS} passes"
    )


def _descending_eigenpairs(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(symmetric)
    return values[::-1], vectors[:, ::-1]
