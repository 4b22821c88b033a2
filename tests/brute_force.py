"""Naive pandas reference implementations of the jobs' inputs and basic computations."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from genemelt.operators.blocks import as_arrow
from genemelt.operators.profiles import Profiles


def stored_rows(data_dir: str) -> pd.DataFrame:
    """Read the long-format expression table."""
    return pd.read_parquet(f"{data_dir}/gene_expression.parquet")


def read_finite_rows(data_dir: str) -> pd.DataFrame:
    """Read the long-format rows that have a finite expression value."""
    pdf = stored_rows(data_dir)
    return pdf[np.isfinite(pdf.expression)]


def build_expression_matrix(
    pdf: pd.DataFrame, index: str | Sequence[str] = "sample_id"
) -> pd.DataFrame:
    """Pivot to a sorted sample-by-gene matrix of maximum expression, with 0 for missing values."""
    return pdf.pivot_table("expression", index, "gene", aggfunc="max", fill_value=0.0)


def get_unambiguous_labels(pdf: pd.DataFrame, labels: pd.Series) -> pd.Series:
    """Return the label of each sample that has exactly one distinct label."""
    by_sample = labels.groupby(pdf.sample_id)
    return by_sample.first()[by_sample.nunique() == 1]


def sample_correlations(levels: pd.DataFrame) -> pd.DataFrame:
    """Compute Pearson correlations between non-constant samples, with -inf on the diagonal."""
    non_constant = levels[levels.min(axis=1) < levels.max(axis=1)]
    correlations = np.corrcoef(non_constant)
    np.fill_diagonal(correlations, -np.inf)
    return pd.DataFrame(correlations, non_constant.index, non_constant.index)


def squared_distances(points: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
    """Compute squared Euclidean distances, with a row per point and a column per centre."""
    distances = {
        name: ((points - centre) ** 2).sum(axis=1)
        for name, centre in centres.iterrows()
    }
    return pd.DataFrame(distances)


def pairwise_concordance(scores: pd.Series, pair_mask: np.ndarray) -> float:
    """Return the fraction of pairs (i, j) in the mask where i scores higher; ties count as 0.5."""
    signs = np.sign(np.subtract.outer(scores.to_numpy(), scores.to_numpy()))
    return (1 + signs[pair_mask].mean()) / 2


def create_profiles(spark: SparkSession, levels: np.ndarray) -> Profiles:
    """Create materialized profiles from a matrix, using five-digit row indices as sample IDs."""
    ids = [f"{i:05}" for i in range(len(levels))]
    df = spark.createDataFrame(pa.table({"sample_id": ids, "levels": as_arrow(levels)}))
    return Profiles(df.coalesce(4), [f"g{i}" for i in range(levels.shape[1])]).stored()
