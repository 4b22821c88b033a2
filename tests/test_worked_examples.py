"""Tests for statistical operators against small, hand-calculated examples."""

from datetime import date, datetime
from math import sqrt

import pytest

from genemelt.model import long_schema
from genemelt.operators.analysis.differential import anova, compute_tau_specificity
from genemelt.operators.analysis.drift import (
    build_control_chart,
    compute_distribution_shift,
)
from genemelt.operators.analysis.survival import kaplan_meier, logrank_screen
from genemelt.operators.profiles import build_profiles, cancer_profiles
from genemelt.sources.matrices import Matrix

NOON = datetime(2025, 3, 3, 12)


def create_single_gene_data(spark, **levels_by_cancer):
    """Create long-format data for one gene, using cancer type and list index as the sample ID."""
    rows = [
        (f"{cancer}{i}", cancer, None, "g", float(level))
        for cancer, levels in levels_by_cancer.items()
        for i, level in enumerate(levels)
    ]
    return spark.createDataFrame(rows, long_schema())


def assert_rows(df, expected):
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


@pytest.fixture
def patients(spark):
    """Create a high arm (deaths on days 1 and 3) and a low arm (death on day 2, censored day 4)."""
    outcomes = [(1, True), (3, True), (2, True), (4, False)]
    records = [(i, f"A{i}", *outcome, NOON) for i, outcome in enumerate(outcomes)]
    columns = ["record_id", "sample_id", "follow_up_days", "deceased", "updated_at"]
    return create_single_gene_data(spark, A=[9, 8, 2, 1]), spark.createDataFrame(
        records, columns
    )


def test_anova(spark):
    # Group means 2 and 6, grand mean 4: between-group SS is 24 of 28; 1 and 4 degrees of freedom.
    profiles = cancer_profiles(create_single_gene_data(spark, A=[1, 2, 3], B=[5, 6, 7]))
    assert_rows(anova(profiles), [("g", 24 / (4 / 4), 24 / 28)])


def test_tau_specificity(spark):
    # For means 8, 4 and 2, 1 - mean / max is 0, 1/2 and 3/4. D is excluded by min_samples.
    profiles = cancer_profiles(
        create_single_gene_data(spark, A=[7, 9], B=[4, 4], C=[1, 3], D=[50])
    )
    assert_rows(
        compute_tau_specificity(profiles, min_samples=2), [("g", "A", 8, 1.25 / 2)]
    )


def test_log_rank(patients):
    # At the three event times, the high arm makes up 2/4, 1/3 and 1/2 of the risk set.
    expected = 1 / 2 + 1 / 3 + 1 / 2
    variance = 1 / 4 + 2 / 9 + 1 / 4
    result_df = logrank_screen(build_profiles(patients[0]), patients[1])
    assert_rows(result_df, [("g", 2, 2, expected, (2 - expected) ** 2 / variance)])


def test_survival_curves(patients):
    expected = [("high", 1, 2, 1, 0.5), ("high", 3, 1, 1, 0), ("low", 2, 2, 1, 0.5)]
    assert_rows(kaplan_meier(*patients, "g"), expected)


def test_distribution_shift(spark):
    # At level 4, the empirical CDF is 1 for the baseline values and 1/3 for the new values.
    new_rows = [("S", "A", "t", level) for level in (3.0, 5.0, 7.0)]
    matrix = Matrix.of(
        spark.createDataFrame(new_rows, ["submitter_id", "cancer", "tumor", "g"])
    )
    assert_rows(
        compute_distribution_shift(
            matrix, create_single_gene_data(spark, A=[1, 2, 3, 4])
        ),
        [("g", 3, 4, 2.5, 2 / 3)],
    )


def test_control_chart(spark):
    # The baseline has mean 4 and standard deviation 2, so the day's z-scores are -1 and 4.
    baseline_df = spark.createDataFrame(
        [("C", None, None, "g", x) for x in (2.0, 4.0, 6.0)], long_schema()
    )
    rows = [
        (1, cell_no, "C", "g", x, NOON)
        for cell_no, x in ((1, 2.0), (2, 12.0), (2, 12.0))
    ]
    columns = ["chunk_id", "cell_no", "sample_id", "gene", "expression", "measured_at"]
    (daily_stats,) = build_control_chart(
        spark.createDataFrame(rows, columns), baseline_df, "C"
    ).collect()
    assert daily_stats[0] == date(2025, 3, 3) and daily_stats[1:] == pytest.approx(
        (2, 1.5, sqrt(8.5), 1)
    )
