"""Brute-force checks of hypothesis tests, estimates and corrections with no SQL equivalent."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pandas.testing import assert_frame_equal
from genemelt.model import long_schema
from genemelt.operators.analysis.normalization import median_polish
from genemelt.operators.analysis.permutation import permutation_test
from genemelt.operators.analysis.site_effects import correct_sites_empirical_bayes
from genemelt.operators.analysis.summaries import (
    BOX_PLOT_QUANTILES,
    approx_expressing_samples,
)
from genemelt.operators.profiles import cancer_profiles, get_stored_levels
from genemelt.plans import associations, normalization, summaries
from tests.brute_force import build_expression_matrix, read_finite_rows
from tests.compare import to_multiset


def test_tumor_vs_normal_matches_welch_t_test(spark, data_dir):
    rows = read_finite_rows(data_dir).dropna()
    labelled = rows.assign(healthy=rows.tumor.str.strip().str.lower() == "normal")
    levels = build_expression_matrix(labelled, ["cancer", "healthy", "sample_id"])
    expected = {}
    for cancer, samples in levels.groupby("cancer"):
        tumor = samples.query("not healthy")
        normal = samples.query("healthy")
        if min(len(tumor), len(normal)) >= 2:
            has_variance = (tumor.nunique() > 1) | (normal.nunique() > 1)
            expected[cancer] = welch_t_test(
                tumor.loc[:, has_variance], normal.loc[:, has_variance]
            )

    actual = associations.tumor_vs_normal(spark, data_dir).toPandas()
    assert_frame_equal(
        actual.set_index(["cancer", "gene"]).sort_index(),
        pd.concat(expected, names=["cancer"]),
        rtol=1e-7,
        atol=1e-12,
    )


def welch_t_test(tumor, normal):
    squared_se = [group.var() / len(group) for group in (tumor, normal)]
    t = (tumor.mean() - normal.mean()) / np.sqrt(sum(squared_se))
    dof = sum(squared_se) ** 2 / sum(
        e**2 / (len(s) - 1) for e, s in zip(squared_se, (tumor, normal))
    )
    p = t.combine(dof, integrated_t_tails)
    scaled_p = p * len(p) / p.rank(method="max")
    columns = {
        "tumor_samples": len(tumor),
        "normal_samples": len(normal),
        "log_fold_change": tumor.mean() - normal.mean(),
        "t_statistic": t,
        "p_value": p,
        "q_value": p.map(lambda p_value: scaled_p[p >= p_value].min()),
    }
    return pd.DataFrame(columns)


def integrated_t_tails(t, freedom):
    """Return the two-sided p-value by numerically integrating the Student's t density.

    Integrates over the angle atan(sqrt(freedom) / |t|), using a finer grid near zero.
    """
    max_angle = math.atan2(math.sqrt(freedom), abs(t))
    grid = np.linspace(0, 1, 4001)
    integrand = np.sin(max_angle * grid**2) ** (freedom - 1) * 2 * max_angle * grid
    integral = (integrand[:-1:2] + 4 * integrand[1::2] + integrand[2::2]).mean() / 6
    log_ratio = math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2)
    return 2 * integral * math.exp(log_ratio) / math.sqrt(math.pi)


def test_permutation_p_values_match_monte_carlo_reference(spark, data_dir):
    levels = build_expression_matrix(
        read_finite_rows(data_dir), ["sample_id", "cancer"]
    )
    in_group = levels.index.get_level_values("cancer") == "VORN"
    weights = np.where(in_group, 1 / in_group.sum(), -1 / (~in_group).sum())
    permuted_weights = np.random.default_rng(1).permuted(
        np.tile(weights, (20_000, 1)), axis=1
    )
    observed = weights @ levels.to_numpy()
    p = (abs(permuted_weights @ levels.to_numpy()) >= abs(observed) - 1e-12).mean(
        axis=0
    )

    actual = (
        associations.gene_permutation_test(spark, data_dir)
        .toPandas()
        .sort_values("gene")
    )
    assert list(actual.gene) == list(levels.columns)
    assert_allclose(actual.mean_difference, observed, atol=1e-10)
    assert (abs(actual.p_value - p) <= 0.003 + 5 * np.sqrt(p * (1 - p) / 1000)).all()


def test_permutation_p_value_approximates_exact_test(spark):
    levels = np.array([0.1, 0.7, 0.3, 0.2, 0.1, 0.3, 0.2, 0.1])
    rows = [
        (f"S{i}", "AB"[i > 2], None, "g", float(level))
        for i, level in enumerate(levels)
    ]
    long_df = spark.createDataFrame(
        rows * 2 + [(None, "A", None, "g", 9.0)], long_schema()
    )
    null_stats = [
        abs(levels[list(subset)].mean() - levels.mean())
        for subset in combinations(range(8), 3)
    ]
    exact_p = np.mean(np.array(null_stats) >= null_stats[0] - 1e-12)

    profiles = cancer_profiles(long_df)
    repartitioned = cancer_profiles(long_df.repartition(3))
    actual = permutation_test(profiles, "A", picks=4000)
    assert actual.first().p_value == pytest.approx(exact_p, abs=0.03)
    assert to_multiset(permutation_test(repartitioned, "A", picks=4000)) == to_multiset(
        actual
    )
    assert permutation_test(profiles, "unknown").isEmpty()


def test_median_polish_is_robust_to_extreme_outlier(spark):
    levels = {"A": (1.0, 5.0), "B": (2.0, 9.0), "C": (4.0, 6.0)}

    def compute_gene_effects(outlier):
        profiles = levels | {"spike": (outlier,)}
        rows = [
            (s, "X", "x", f"g{i}", x)
            for s in profiles
            for i, x in enumerate(profiles[s])
        ]
        long_df = spark.createDataFrame(rows, long_schema())
        return to_multiset(
            median_polish(get_stored_levels(long_df)).where("kind = 'gene'")
        )

    assert compute_gene_effects(1e40) == compute_gene_effects(100.0)


@pytest.mark.parametrize("gene_names, most_stored_rows", [(12, 100), (600, 1000)])
def test_median_polish_materializes_one_row_per_sample_unless_sparse(
    spark, stored_frames, gene_names, most_stored_rows
):
    rng = np.random.default_rng(0)
    rows = [
        (f"S{i // 10}", f"g{rng.integers(gene_names)}", rng.normal())
        for i in range(1000)
    ]
    levels_df = spark.createDataFrame(
        rows, "sample_id string, gene string, level double"
    )
    actual = {name: effect for _, name, effect in median_polish(levels_df).collect()}
    max_row_count = max(df.count() for df in stored_frames)
    assert 0.9 * most_stored_rows < max_row_count <= most_stored_rows

    residuals = levels_df.toPandas().pivot_table(
        "level", "sample_id", "gene", aggfunc="max"
    )
    gene_effects = sample_effects = 0
    for _ in range(3):
        gene_effects = gene_effects + residuals.median()
        residuals = (residuals - residuals.median()).T
        sample_effects = sample_effects + residuals.median()
        residuals = (residuals - residuals.median()).T
    assert actual == pytest.approx(
        gene_effects.to_dict() | sample_effects.to_dict(), abs=1e-9
    )


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    by_gene = read_finite_rows(data_dir).groupby("gene").expression
    actual = (
        summaries.approx_gene_quantiles(spark, data_dir).toPandas().set_index("gene")
    )
    assert actual.cells.to_dict() == by_gene.size().to_dict()
    for gene, values in by_gene:
        estimates = actual.loc[gene, list(BOX_PLOT_QUANTILES)]
        assert estimates.is_monotonic_increasing
        for estimate, quantile in zip(estimates, BOX_PLOT_QUANTILES.values()):
            min_rank = sum(values < estimate) + 1
            max_rank = sum(values <= estimate)
            tol = len(values) / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= quantile * len(values) <= max_rank + tol
            )


def test_approx_distinct_samples_are_close_to_exact_counts(spark, data_dir):
    rows = (
        read_finite_rows(data_dir)
        .dropna(subset=["sample_id", "cancer"])
        .query("expression > 0")
    )
    grouped = (
        pd.concat([rows, rows.assign(cancer="(all)")])
        .groupby(["gene", "cancer"])
        .sample_id
    )
    actual = (
        summaries.approx_distinct_samples(spark, data_dir).fillna("(all)").toPandas()
    )
    actual = actual.set_index(["gene", "cancer"]).sort_index()
    assert actual.cells.equals(grouped.size())
    assert (
        abs(actual.approx_samples - grouped.nunique()) <= 1 + 0.05 * grouped.nunique()
    ).all()


def test_approx_distinct_count_ignores_duplicate_rows(spark):
    df = spark.range(40_000).selectExpr(
        "STRING(id) AS sample_id",
        "STRING(id % 2) AS cancer",
        "'g' AS gene",
        "1d AS expression",
    )
    baseline = approx_expressing_samples(df).drop("cells")
    with_duplicates = approx_expressing_samples(df.union(df).repartition(7)).drop(
        "cells"
    )
    assert to_multiset(with_duplicates) == to_multiset(baseline)
    assert baseline.where("cancer IS NULL").first().approx_samples == pytest.approx(
        40_000, rel=0.03
    )


def test_empirical_bayes_matches_published_formulas(spark, study, dataset):
    rows = read_finite_rows(study.folder).query(
        "sample_id >= 'OLD-0100' and sample_id < 'OLD-0300'"
    )
    levels = build_expression_matrix(rows).loc[:, lambda pdf: (pdf > 0).all()]
    labels = study.truth.loc[levels.index]
    sites = pd.get_dummies(labels.site)
    cancers = pd.get_dummies(labels.cancer, drop_first=True)
    design = np.hstack([sites, cancers]).astype(float)
    coefficients = np.linalg.lstsq(design, levels)[0]
    site_effects = sites.to_numpy() @ coefficients[: sites.shape[1]]
    baseline = design @ coefficients - site_effects + site_effects.mean(axis=0)
    residual_std = (levels - design @ coefficients).std(ddof=0)
    standardized = (levels - baseline) / residual_std
    corrected = standardized.groupby(labels.site, group_keys=False).apply(correct_site)

    complete_df = spark.createDataFrame(
        rows[rows.gene.isin(levels.columns)], long_schema()
    )
    actual = correct_sites_empirical_bayes(
        cancer_profiles(complete_df), dataset.sheet
    ).toPandas()
    adjusted = actual.pivot(index="sample_id", columns="gene", values="adjusted")
    assert_frame_equal(adjusted, corrected * residual_std + baseline, rtol=1e-6)


def correct_site(standardized):
    means = standardized.mean()
    variances = standardized.var()
    n = len(standardized)
    shape = 2 + variances.mean() ** 2 / variances.var(ddof=0)
    rate = variances.mean() * (shape - 1)
    weight = n * means.var(ddof=0)
    for _ in range(100):
        posterior_means = (weight * means + variances * means.mean()) / (
            weight + variances
        )
        variances = (rate + ((standardized - posterior_means) ** 2).sum() / 2) / (
            n / 2 + shape - 1
        )
    return (standardized - posterior_means) / np.sqrt(variances)


def test_empirical_bayes_removes_site_effects_and_preserves_cancer_effects(
    spark, data_dir
):
    actual = normalization.empirical_bayes_site_correction(spark, data_dir).toPandas()
    levels = read_finite_rows(data_dir).groupby(["sample_id", "gene"]).expression.max()
    assert (
        actual.set_index(["sample_id", "gene"]).expression.sort_index().equals(levels)
    )
    assert np.isfinite(actual.adjusted).all()

    def explained_variation(column, factor, within):
        residuals = actual[column] - actual.groupby(within)[column].transform("mean")
        return (
            residuals.groupby([actual.gene, actual[factor]]).transform("mean") ** 2
        ).sum()

    def remaining_fraction(factor, within):
        return explained_variation("adjusted", factor, within) / explained_variation(
            "expression", factor, within
        )

    assert remaining_fraction("site", ["gene", "cancer"]) < 0.4
    assert remaining_fraction("cancer", ["gene"]) == pytest.approx(1, abs=0.05)
