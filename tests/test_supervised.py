"""Tests for supervised model predictions on holdout samples."""

import logging

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from genemelt.model import long_schema
from genemelt.operators.learning import supervised
from genemelt.operators.learning.imputation import impute_masked
from genemelt.operators.learning.linear_model import LinearModel
from genemelt.operators.profiles import build_profiles
from tests.compare import assert_same_rows, to_multiset


def held_out():
    return F.col("sample_id").rlike("[01]$")


def overwrite_holdout_values(df, column, value):
    """Set `column` to `value` for holdout samples only."""
    return df.withColumn(column, F.when(held_out(), value).otherwise(F.col(column)))


def index_by_sample(result_df):
    result_pdf = (
        result_df.toPandas().set_index("sample_id", verify_integrity=True).sort_index()
    )
    assert list(result_pdf.held_out) == list(result_pdf.index.str.endswith(("0", "1")))
    return result_pdf


@pytest.mark.parametrize(
    "fit, label, prediction",
    [
        (supervised.classify_cancer, "cancer", "predicted_cancer"),
        (supervised.detect_tumor, "tumor", "tumor_probability"),
    ],
)
def test_holdout_labels_do_not_leak_into_model(
    long_rows, folder, fit, label, prediction
):
    first_df, second_df = (
        fit(
            overwrite_holdout_values(long_rows, label, value), held_out(), folder
        ).select("sample_id", prediction)
        for value in ("normal", "forged")
    )
    assert_same_rows(first_df.toArrow(), second_df.toArrow())


def test_holdout_outcomes_do_not_leak_into_risk_model(dataset, stored_profiles, folder):
    first_df, second_df = (
        supervised.score_survival_risk(stored_profiles, sheet, held_out(), folder)
        for sheet in (
            dataset.sheet,
            overwrite_holdout_values(dataset.sheet, "deceased", ~F.col("deceased")),
        )
    )
    assert_same_rows(
        first_df.drop("deceased").toArrow(), second_df.drop("deceased").toArrow()
    )


def test_masked_values_do_not_leak_into_predictions(long_rows):
    is_g1 = F.col("gene") == "g1"
    perturbed_df = overwrite_holdout_values(
        long_rows, "expression", F.col("expression") + 50 * is_g1.cast("int")
    )
    first_df, second_df = (
        impute_masked(df, held_out() & is_g1) for df in (long_rows, perturbed_df)
    )
    assert_same_rows(
        first_df.drop("actual").toArrow(), second_df.drop("actual").toArrow()
    )


def test_single_training_label_is_predicted_for_all_samples(long_rows, folder):
    single_class_df = long_rows.withColumn("cancer", F.lit("A"))
    predictions_df = supervised.classify_cancer(single_class_df, held_out(), folder)
    assert to_multiset(
        predictions_df.select("predicted_cancer").distinct()
    ) == to_multiset([("A",)])


def test_saved_model_aligns_genes_by_name(spark, folder):
    LinearModel(["a", "c", "d"], ["x"], np.array([[1.0, 10, 100]]), np.ones(1)).save(
        spark, folder
    )
    rows = [
        ("S", None, None, gene, level)
        for gene, level in [("d", 2.0), ("b", 7.0), ("c", 3.0)]
    ]
    profiles = build_profiles(spark.createDataFrame(rows, long_schema()))
    assert LinearModel.load(spark, folder).score(profiles).first().scores == [231.0]
