"""Gene programs from non-negative matrix factorisation (NMF) of the sample-by-gene matrix.

Only the program-by-gene matrix is kept between iterations. Each task recomputes its samples'
program usage and returns the two small matrix products needed to update the programs.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.operators.blocks import Block, as_arrow
from genemelt.operators.learning.pca import PrincipalAxes, compute_principal_axes
from genemelt.operators.profiles import Profiles

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 100
_SOLVER_SWEEPS = 50


def factorize(profiles: Profiles, count: int, tolerance: float = 0.05) -> DataFrame:
    """Fit ``count`` NMF ``weights`` per sample and gene, whose dot products approximate the levels.

    Negative levels are clipped to 0. Fitting stops once the squared error is within a relative
    ``tolerance`` of the best rank-``count`` approximation's, or stops decreasing.
    """
    clipped = F.transform("levels", lambda level: F.greatest(level, F.lit(0.0)))
    profiles = profiles.zero_filled().with_column("levels", clipped).stored_anew()
    programs = _fit_programs(profiles, count, tolerance)
    usage = profiles.map(
        lambda block: [_solve_program_usage(block.levels, programs)],
        "weights array<double>",
    )
    weights = {
        "name": pa.array(profiles.genes, pa.string()),
        "weights": as_arrow(programs.T),
    }
    gene_factors = profiles.spark.createDataFrame(pa.table(weights))
    sample_factors = usage.select(F.lit("sample"), "sample_id", "weights")
    return gene_factors.select(F.lit("gene").alias("kind"), "*").union(sample_factors)


def _fit_programs(profiles: Profiles, count: int, tolerance: float) -> np.ndarray:
    axes = compute_principal_axes(profiles, count, centred=False, tolerance=1e-6)
    programs = np.zeros((count, len(profiles.genes)))
    if not len(axes.squares):
        return programs
    programs[: len(axes.squares)] = _initialize_programs(axes)
    total_squares = axes.total_squares
    target_error = (1 + tolerance) * (
        total_squares - axes.squares.sum()
    ) + 1e-6 * total_squares

    def compute_products(block: Block) -> tuple[np.ndarray, np.ndarray]:
        usage = _solve_program_usage(block.levels, programs)
        return usage.T @ usage, usage.T @ block.levels

    error = np.inf
    for _ in range(_MAX_ITERATIONS):
        gram, cross = profiles.fold(compute_products)
        programs = _solve_non_negative(gram, cross, programs)
        previous_error = error
        error = total_squares + np.vdot(gram @ programs - 2 * cross, programs)
        if error <= target_error or error > 0.999 * previous_error:
            break
    else:
        log.warning(
            "the programs were still improving after %d passes", _MAX_ITERATIONS
        )
    return programs


def _initialize_programs(axes: PrincipalAxes) -> np.ndarray:
    """Initialize programs by perturbing the first axis, which is non-negative, along the others.

    The perturbations are the vertices of a regular simplex, so mixtures of the programs can
    represent samples in every direction.
    """
    count = len(axes.squares)
    vertices = np.linalg.qr(np.ones((count, 1)), mode="complete").Q[:, 1:]
    return np.maximum(
        abs(axes.vectors[:, 0]) + 0.7 * vertices @ axes.vectors[:, 1:].T, 0
    )


def _solve_program_usage(levels: np.ndarray, programs: np.ndarray) -> np.ndarray:
    gram = programs @ programs.T
    cross = programs @ levels.T
    return _solve_non_negative(
        gram, cross, np.maximum(np.linalg.pinv(gram) @ cross, 0)
    ).T


def _solve_non_negative(
    gram: np.ndarray, cross: np.ndarray, initial_guess: np.ndarray
) -> np.ndarray:
    """Solve non-negative least squares for each column of ``cross`` by coordinate descent."""
    solution = initial_guess.copy()
    for _ in range(_SOLVER_SWEEPS):
        for row in np.flatnonzero(np.diag(gram)):
            step = (cross[row] - gram[row] @ solution) / gram[row, row]
            solution[row] = np.maximum(solution[row] + step, 0)
    return solution
