"""MLlib models that predict cancer type, tissue type and survival risk from expression levels.

Each training function takes a condition on ``sample_id`` that selects the held-out samples. These
are excluded from training, and all samples are scored.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genemelt.functions.arrays import string_array
from genemelt.functions.cells import is_tumor, normalize_tumor_label
from genemelt.operators.analysis.survival import outcomes
from genemelt.operators.blocks import Block
from genemelt.operators.ingest.melt import get_gene_columns, melt, slice_sized_splits
from genemelt.operators.learning.linear_model import MAX_OUTCOMES, LinearModel
from genemelt.operators.learning.pca import compute_principal_axes
from genemelt.operators.profiles import Profiles, build_profiles, get_unambiguous_labels
from genemelt.sources.client import collect_bounded
from genemelt.sources.matrices import Matrix
from genemelt.sources.scratch import checkpoint

log = logging.getLogger(__name__)

_REG_PARAM = 0.1
_MAX_ITERATIONS = 200
_MAX_RESIDUAL_COSINE = 0.05

# The usual events-per-variable rule of thumb, which limits overfitting in survival models.
_EVENTS_PER_COMPONENT = 10


def classify_cancer(rows: DataFrame, held_out: Column, model_path: str) -> DataFrame:
    """Fit a multinomial logistic regression and return each sample's ``predicted_cancer``.

    ``cancer`` is null unless the sample has exactly one label. Logs the held-out accuracy.
    """
    profiles = build_profiles(rows).join(
        get_unambiguous_labels(rows, F.col("cancer"), "cancer"), "left"
    )
    profiles = profiles.with_column("held_out", held_out).stored()
    training = profiles.where(~F.col("held_out") & F.col("cancer").isNotNull())
    labels = collect_bounded(
        training.frame.select("cancer").distinct(), MAX_OUTCOMES, "cancers"
    )
    model = _fit_logistic(
        training, F.col("cancer"), sorted(labels["cancer"].to_pylist())
    )
    model.save(rows.sparkSession, model_path)

    predicted = model.best_outcome().alias("predicted_cancer")
    result = checkpoint(
        model.score(profiles).select("sample_id", "cancer", "held_out", predicted)
    )
    log.info("held-out accuracy: %s", held_out_accuracy(result))
    return result


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy of ``classify_cancer`` predictions on labelled, held-out samples."""
    is_correct = (F.col("cancer") == F.col("predicted_cancer")).cast("double")
    return predictions.where("held_out").agg(F.avg(is_correct)).first()[0]


def screen_labels(
    matrix: Matrix, model: LinearModel, confidence: float = 0.5
) -> DataFrame:
    """Check each input sample's ``cancer`` label against a ``classify_cancer`` model's prediction.

    A label is ``suspect`` if another cancer has a ``probability`` of at least ``confidence``.
    Only the model's genes are read, and samples that have none of them are excluded.
    """
    model_genes = set(model.genes)
    columns = [
        column for column in get_gene_columns(matrix) if column.gene in model_genes
    ]
    with slice_sized_splits(matrix):
        scored_df = checkpoint(model.score(build_profiles(melt(matrix, columns))))
    labels_df = matrix.samples().select("sample_id", "cancer").distinct()
    max_score = F.array_max("scores")
    probability = 1 / F.aggregate(
        "scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_score)
    )
    is_mismatch = (model.best_outcome() != F.col("cancer")).eqNullSafe(True)
    return scored_df.join(labels_df, "sample_id").select(
        "sample_id",
        "cancer",
        model.best_outcome().alias("predicted_cancer"),
        probability.alias("probability"),
        (is_mismatch & (probability >= confidence)).alias("suspect"),
    )


def detect_tumor(rows: DataFrame, held_out: Column, model_path: str) -> DataFrame:
    """Predict ``tumor_probability`` by logistic regression for each sample with one tumor label."""
    tissues_df = get_unambiguous_labels(
        rows, normalize_tumor_label(F.col("tumor")), "tissue"
    ).dropna()
    labels_df = tissues_df.select(
        "sample_id", is_tumor(F.col("tissue")).alias("is_tumor")
    )
    profiles = (
        build_profiles(rows).join(labels_df).with_column("held_out", held_out).stored()
    )
    label = F.when(F.col("is_tumor"), "tumor").otherwise("normal")
    model = _fit_logistic(
        profiles.where(~F.col("held_out")), label, ["normal", "tumor"]
    )
    model.save(rows.sparkSession, model_path)
    probability = 1 / (1 + F.exp(F.col("scores")[0] - F.col("scores")[1]))
    return (
        model.score(profiles)
        .withColumn("tumor_probability", probability)
        .drop("scores")
    )


def score_survival_risk(
    profiles: Profiles,
    sheet_df: DataFrame,
    held_out: Column,
    model_path: str,
    max_axes: int = 32,
) -> DataFrame:
    """Compute ``risk_score``, the negative log of predicted survival days, per followed-up sample.

    A Weibull regression, which handles right-censored follow-up, is fitted on the principal
    components of the training samples and saved as one weight per gene.
    """
    with_outcomes = profiles.zero_filled().join(outcomes(sheet_df))
    profiles = with_outcomes.with_column("held_out", held_out).stored()
    model = _fit_weibull(profiles.where(~F.col("held_out")).stored(), max_axes)
    model.save(profiles.spark, model_path)
    return (
        model.score(profiles)
        .withColumn("risk_score", F.col("scores")[0])
        .drop("scores")
    )


def _fit_logistic(
    training: Profiles, label: Column, classes: Sequence[str]
) -> LinearModel:
    train_df = training.frame.select(
        array_to_vector(F.col("levels")).alias("features"),
        (F.array_position(string_array(classes), label) - 1).alias("label"),
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        # With fewer than two classes there is nothing to learn, so return a constant model.
        weights = np.zeros((len(classes), len(training.genes)))
        return LinearModel(
            training.genes,
            classes,
            weights,
            1.0 * (np.arange(len(classes)) == min_label),
        )
    estimator = LogisticRegression(
        family="multinomial", regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS, tol=1e-3
    )
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "the logistic regression had not settled after %d steps", _MAX_ITERATIONS
        )
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    return LinearModel(training.genes, classes, weights, intercepts)


def _fit_weibull(training: Profiles, max_axes: int) -> LinearModel:
    num_events = training.frame.where("deceased").count()
    num_axes = min(max(num_events // _EVENTS_PER_COMPONENT, 1), max_axes)
    axes = compute_principal_axes(training, num_axes, tolerance=1e-4)
    if not (num_events and len(axes.squares)):
        zero_weights = np.zeros((1, len(training.genes)))
        return LinearModel(training.genes, ["risk"], zero_weights, np.zeros(1))
    projected = axes.project(training).stored_anew()
    train_df = projected.frame.select(
        array_to_vector(F.col("levels")).alias("features"),
        # Follow-up is rounded down to whole days, and the model requires positive times.
        (F.col("follow_up_days") + 0.5).alias("label"),
        F.col("deceased").cast("double").alias("censor"),
    )
    model = AFTSurvivalRegression(maxIter=_MAX_ITERATIONS, tol=1e-4).fit(train_df)
    coefficients = model.coefficients.toArray()
    if (
        _max_weibull_residual_cosine(
            projected, coefficients, model.intercept, model.scale
        )
        > _MAX_RESIDUAL_COSINE
    ):
        log.warning(
            "the survival regression had not settled after %d steps", _MAX_ITERATIONS
        )
    weights = -axes.vectors @ coefficients
    intercept = -model.intercept - weights @ axes.origin
    return LinearModel(
        training.genes, ["risk"], weights[None, :], np.array([intercept])
    )


def _max_weibull_residual_cosine(
    training: Profiles, coefficients: np.ndarray, intercept: float, scale: float
) -> float:
    """Return the largest absolute cosine between the residuals and a feature (0 at the optimum).

    Used as a convergence check because MLlib does not report this model's iteration count.
    """

    def compute_partial_sums(block: Block) -> tuple[np.ndarray, np.ndarray, float]:
        features = np.column_stack([block.levels, np.ones(len(block))])
        log_errors = np.log(block["follow_up_days"] + 0.5) - features @ np.append(
            coefficients, intercept
        )
        residuals = block["deceased"] - np.exp(log_errors / scale)
        return residuals @ features, (features**2).sum(axis=0), residuals @ residuals

    dot_products, feature_sum_sq, residual_sum_sq = training.fold(compute_partial_sums)
    return np.max(
        abs(dot_products) / np.sqrt(np.maximum(feature_sum_sq * residual_sum_sq, 1e-12))
    )
