"""Linear models of gene expression that can be saved and reloaded to score new data."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genemelt.functions.arrays import string_array
from genemelt.operators.blocks import as_arrow, as_matrix
from genemelt.operators.profiles import Profiles
from genemelt.sources.client import collect_bounded
from genemelt.sources.files import write_folder

MAX_OUTCOMES = 1000


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and a row of ``weights`` per outcome, in ``genes`` order."""

    genes: Sequence[str]
    outcomes: Sequence[str]
    weights: np.ndarray
    intercepts: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to Parquet with one row per outcome, each including the gene order."""
        columns = {
            "outcome": pa.array(self.outcomes, pa.string()),
            "intercept": self.intercepts,
            "weights": as_arrow(self.weights),
        }
        model_df = spark.createDataFrame(pa.table(columns)).coalesce(1)
        write_folder(model_df.withColumn("genes", string_array(self.genes)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        model_table = collect_bounded(
            spark.read.parquet(path), MAX_OUTCOMES, "outcomes"
        )
        return cls(
            model_table["genes"][0].as_py() if model_table.num_rows else [],
            model_table["outcome"].to_pylist(),
            as_matrix(model_table["weights"]),
            model_table["intercept"].to_numpy(),
        )

    def score(self, profiles: Profiles) -> DataFrame:
        """Return the sample columns and ``scores``, one per outcome. Genes are matched by name."""
        gene_to_index = {gene: index for index, gene in enumerate(self.genes)}
        padded = np.pad(self.weights, ((0, 0), (0, 1)))
        weights = padded[
            :, [gene_to_index.get(gene, len(gene_to_index)) for gene in profiles.genes]
        ]
        intercepts = self.intercepts
        return profiles.map(
            lambda block: [block.levels @ weights.T + intercepts],
            "scores array<double>",
        )

    def best_outcome(self) -> Column:
        """Return a column expression for the outcome with the highest value in ``scores``."""
        best_index = F.array_position("scores", F.array_max("scores")).cast("int") - 1
        return F.get(string_array(self.outcomes), best_index)
