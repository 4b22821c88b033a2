"""Batch effect correction by measurement site (laboratory).

Both corrections are fitted on per-gene moments, whose size is independent of the sample count, and
applied in one additional pass. Samples with an unknown site form a single group with a null site.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genemelt.operators.blocks import Block
from genemelt.operators.joins import Lookup, join_lookup, join_null_safe
from genemelt.operators.profiles import Profiles
from genemelt.operators.revisions import get_current_records
from genemelt.sources.scratch import checkpoint

# Ridge penalty per sample. If site and cancer are confounded, it attributes the effect to the cancer.
_SITE_PENALTY = 1e-9
_SHRINKAGE_STEPS = 50


def centre_sites(levels_df: DataFrame, sample_sheet_df: DataFrame) -> DataFrame:
    """Shift levels from ``get_stored_levels`` so each site's mean matches the gene's grand mean."""
    site_levels_df = checkpoint(
        join_lookup(
            levels_df, get_current_records(sample_sheet_df, "site"), "sample_id", "left"
        )
    )
    group_cols = ["site", "gene"]
    gene_window = Window.partitionBy("gene")
    means_df = site_levels_df.groupBy(*group_cols).agg(
        F.count("*").alias("samples"), F.avg("level").alias("mean")
    )
    grand_mean = F.sum(F.col("samples") * F.col("mean")).over(gene_window) / F.sum(
        "samples"
    ).over(gene_window)
    shifts_df = means_df.select(
        *group_cols, (grand_mean - F.col("mean")).alias("shift")
    )
    cells_df = join_null_safe(site_levels_df, Lookup.of(shifts_df).side, group_cols)
    adjusted = (F.col("level") + F.col("shift")).alias("adjusted")
    return cells_df.select("sample_id", "gene", "site", adjusted)


def correct_sites_empirical_bayes(
    profiles: Profiles, sample_sheet_df: DataFrame
) -> DataFrame:
    """Correct each site's location and scale per gene, preserving differences between cancers.

    Uses the parametric ComBat method of Johnson, Li and Rabinovic (Biostatistics, 2007): site
    effects are estimated jointly with cancer effects, then shrunk towards the site's mean effect
    across genes, more strongly for sites with fewer samples. The profiles must have a ``cancer``
    column, which may be null.
    """
    profiles = _with_site(profiles, sample_sheet_df).stored()
    join_keys = ["site", "cancer", "position"]
    base_schema = (
        "site string, cancer string, position int, expected double, noise double"
    )
    estimates_schema = (
        f"{base_schema}, site_samples double, shift double, squares double"
    )
    by_gene = profiles.moments("site", "cancer").groupBy("position")
    by_site = by_gene.applyInArrow(_fit_gene, estimates_schema).groupBy("site")
    effects_df = by_site.applyInArrow(
        _shrink_site, f"{base_schema}, shift double, scale double"
    )

    cells_df = join_null_safe(profiles.cells(), Lookup.of(effects_df).side, join_keys)
    residual = F.col("level") - F.col("expected") - F.col("shift") * F.col("noise")
    adjusted = F.col("expected") + residual / F.col("scale")
    return cells_df.select(
        "sample_id",
        "gene",
        "site",
        "cancer",
        F.col("level").alias("expression"),
        adjusted.alias("adjusted"),
    )


def _with_site(profiles: Profiles, sample_sheet_df: DataFrame) -> Profiles:
    return profiles.join(get_current_records(sample_sheet_df, "site"), "left")


def _fit_gene(table: pa.Table) -> pa.Table:
    """Regress level on cancer and site by least squares, from one gene's moments per site and cancer.

    ``expected`` is the fitted level without the site effect. The site's ``shift`` and residual
    sum of ``squares`` are standardized by the gene's residual standard deviation, ``noise``.
    """
    moments = Block(table)
    sample_counts = moments["samples"]
    mean = moments["mean"]
    (_, site_codes), (_, cancer_codes) = moments.categories("site"), moments.categories(
        "cancer"
    )
    crosstab = np.zeros((site_codes.max() + 1, cancer_codes.max() + 1))
    crosstab[site_codes, cancer_codes] = sample_counts

    def average_by_cancer(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(cancer_codes, sample_counts * values) / crosstab.sum(axis=0)
        )[cancer_codes]

    # Centring levels on their cancer's mean reduces the system to one equation per site.
    confounding = (crosstab / crosstab.sum(axis=0)) @ crosstab.T
    normal_matrix = np.diag((1 + _SITE_PENALTY) * crosstab.sum(axis=1)) - confounding
    effects = np.linalg.solve(
        normal_matrix,
        np.bincount(site_codes, sample_counts * (mean - average_by_cancer(mean))),
    )

    fitted = effects[site_codes] + average_by_cancer(mean - effects[site_codes])
    shift = effects[site_codes] - np.average(effects[site_codes], weights=sample_counts)
    sum_squares = moments["squares"] + sample_counts * (mean - fitted) ** 2
    residual_stddev = np.sqrt(sum_squares.sum() / sample_counts.sum())
    if residual_stddev < 1e-4:
        # Too few observations to separate site effects from noise, so leave the gene unadjusted.
        residual_stddev = 0.0
        shift = np.zeros(len(site_codes))
    divisor = residual_stddev or 1.0
    columns = {
        "expected": fitted - shift,
        "noise": np.full(len(site_codes), residual_stddev),
        "site_samples": np.bincount(site_codes, sample_counts)[site_codes],
        "shift": shift / divisor,
        "squares": np.bincount(site_codes, sum_squares)[site_codes] / divisor**2,
    }
    return pa.table(
        {name: table[name] for name in ("site", "cancer", "position")} | columns
    )


def _shrink_site(table: pa.Table) -> pa.Table:
    """Estimate one site's posterior ``shift`` and ``scale`` using priors fitted to all its genes."""
    estimates = Block(table)
    shift = np.zeros(len(estimates))
    scale = np.ones(len(estimates))
    (valid_rows,) = np.nonzero(estimates["noise"])
    if len(valid_rows):
        positions = estimates["position"][valid_rows]
        _, first_indices, gene_codes = np.unique(
            positions, return_index=True, return_inverse=True
        )
        gene_stats = (
            estimates[name][valid_rows[first_indices]]
            for name in ("site_samples", "shift", "squares")
        )
        shifts, variances = _estimate_posterior(*gene_stats)
        shift[valid_rows], scale[valid_rows] = shifts[gene_codes], np.sqrt(
            variances[gene_codes]
        )
    passthrough_cols = {
        name: table[name]
        for name in ("site", "cancer", "position", "expected", "noise")
    }
    return pa.table(passthrough_cols | {"shift": shift, "scale": scale})


def _estimate_posterior(
    sample_counts: np.ndarray, shifts: np.ndarray, sum_squares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return posterior means under a normal prior on shifts and an inverse gamma prior on variances."""
    has_replicates = sample_counts > 1
    sample_variances = sum_squares[has_replicates] / (sample_counts[has_replicates] - 1)
    can_fit_variance_prior = len(sample_variances) > 1 and sample_variances.var() > 0
    weight = sample_counts * shifts.var()
    variances = np.ones(len(sample_counts))
    for _ in range(_SHRINKAGE_STEPS):
        posterior_shifts = (weight * shifts + variances * shifts.mean()) / (
            weight + variances
        )
        if can_fit_variance_prior:
            prior_strength = 1 + sample_variances.mean() ** 2 / sample_variances.var()
            rss = sum_squares + sample_counts * (shifts - posterior_shifts) ** 2
            variances = (prior_strength * sample_variances.mean() + rss / 2) / (
                prior_strength + sample_counts / 2
            )
    return posterior_shifts, variances
