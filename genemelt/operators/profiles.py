"""Pivot the long table into one dense expression array per sample, the input to most analyses.

A sample's *level* for a gene is its maximum finite stored expression. The sample count grows with
the data but the gene count is bounded, so a sample's levels fit in one row, and a per-gene vector
fits in client memory.

Building profiles is more expensive than most analyses. When running several analyses, build and
checkpoint the profiles once and reuse them.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genemelt.functions.arrays import string_array
from genemelt.functions.cells import is_finite
from genemelt.operators.blocks import Block, add_up, reduce_blocks, map_blocks
from genemelt.sources.client import collect_bounded
from genemelt.sources.scratch import checkpoint_with_metrics

# Several times the gene count of any genome. Bounds every per-gene vector and broadcast.
MAX_GENES = 250_000

# Genes per shuffled row. Wider rows reduce shuffle size, but generated code slows down beyond this.
_GENE_BLOCK_WIDTH = 32


@dataclass(frozen=True)
class Profiles:
    """Expression profiles: rows of sample metadata and a ``levels`` array aligned with ``genes``.

    If ``gaps`` is true, genes missing from a sample have a null level. The ``samples`` and
    ``partitions`` counts are set once the profiles are checkpointed with ``stored``.
    """

    frame: DataFrame
    genes: Sequence[str]
    gaps: bool = False
    samples: int | None = None
    partitions: int | None = None

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.frame.sparkSession

    def with_column(self, name: str, column: Column) -> "Profiles":
        """Add or replace a column."""
        return replace(self, frame=self.frame.withColumn(name, column))

    def zero_filled(self) -> "Profiles":
        """Fill null levels with 0, since the long table does not store zeros."""
        if not self.gaps:
            return self
        levels = F.transform("levels", lambda level: F.coalesce(level, F.lit(0.0)))
        return replace(self.with_column("levels", levels), gaps=False)

    def select(self, *columns: str) -> "Profiles":
        """Select the given columns along with ``levels``."""
        return replace(self, frame=self.frame.select(*columns, "levels"))

    def where(self, condition: Column) -> "Profiles":
        """Filter samples by a condition."""
        return Profiles(self.frame.where(condition), self.genes, self.gaps)

    def join(self, metadata_df: DataFrame, how: str = "inner") -> "Profiles":
        """Join with a DataFrame that has one row per ``sample_id``."""
        return Profiles(
            self.frame.join(metadata_df, "sample_id", how), self.genes, self.gaps
        )

    def stored(self) -> "Profiles":
        """Checkpoint the profiles to shared storage for reuse across multiple passes.

        This is a no-op for checkpointed profiles and per-sample transformations of them.
        """
        return self if self.samples is not None else self.stored_anew()

    def stored_anew(self) -> "Profiles":
        """Materialize the profiles to a new checkpoint in shared storage."""
        checkpointed_df, metrics = checkpoint_with_metrics(
            self.frame,
            samples=F.count("*"),
            last_partition=F.max(F.spark_partition_id()),
        )
        num_partitions = (metrics["last_partition"] or 0) + 1
        return replace(
            self,
            frame=checkpointed_df,
            samples=metrics["samples"],
            partitions=num_partitions,
        )

    def gene_at(self, position: str = "position") -> Column:
        """Look up the gene name for the index in the ``position`` column."""
        return string_array(self.genes)[F.col(position)]

    def gene_order(self) -> DataFrame:
        """Return a ``position, gene`` lookup table for all genes."""
        return gene_order(self.spark, self.genes)

    def cells(self) -> DataFrame:
        """Explode non-null levels into rows of sample columns plus ``position, level, gene``."""
        exploded_df = self.frame.select(
            "*", F.posexplode_outer("levels").alias("position", "level")
        )
        non_null_df = exploded_df.drop("levels").where(F.col("level").isNotNull())
        return non_null_df.withColumn("gene", self.gene_at())

    def moments(self, *group_cols: str) -> DataFrame:
        """Compute the ``samples`` count, ``mean`` and ``squares`` per group and gene.

        ``squares`` is the sum of squared deviations. It is set to exactly 0 when all levels are
        equal, to avoid floating-point error.
        """
        sample_count = F.count("*")
        has_variance = F.min("level") < F.max("level")
        by_gene = self.cells().groupBy(*group_cols, "position")
        return by_gene.agg(
            sample_count.alias("samples"),
            F.when(has_variance, F.avg("level"))
            .otherwise(F.min("level"))
            .alias("mean"),
            F.when(has_variance, F.var_pop("level") * sample_count)
            .otherwise(0.0)
            .alias("squares"),
        ).withColumn("gene", self.gene_at())

    def means_and_deviations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each gene's mean level and sample standard deviation (0 for constant genes)."""
        moments = Block(self.moments().toArrow().sort_by("position"))
        return moments["mean"], np.sqrt(
            moments["squares"] / np.maximum(moments["samples"] - 1, 1)
        )

    def map(
        self, compute: Callable[[Block], Sequence[np.ndarray]], columns: str
    ) -> DataFrame:
        """Apply ``compute`` to each block, returning sample columns and the derived ``columns``."""
        return map_blocks(self.frame, compute, columns)

    def map_levels(self, compute: Callable[[np.ndarray], np.ndarray]) -> "Profiles":
        """Transform every sample's levels with ``compute``."""
        mapped_df = self.map(
            lambda block: [compute(block.levels)], "levels array<double>"
        )
        return replace(self, frame=mapped_df)

    def fold[T](
        self, summarize: Callable[[Block], T], combine: Callable[[T, T], T] = add_up
    ) -> T:
        """Reduce checkpointed, non-empty profiles to a fixed-size summary in a single pass."""
        return reduce_blocks(self.frame, self.partitions, summarize, combine)


def measurements(
    rows: DataFrame, required_cols: Sequence[str] = ("sample_id",)
) -> DataFrame:
    """Keep long-format rows with a finite expression and no nulls in ``required_cols``."""
    return rows.where(is_finite(F.col("expression"))).dropna(subset=list(required_cols))


def get_stored_levels(
    rows: DataFrame, group_cols: Sequence[str] = ("sample_id",)
) -> DataFrame:
    """Compute ``level`` per ``group_cols`` and ``gene``, for analyses that ignore missing genes.

    Unlike profiles, this has no limit on the number of distinct genes.
    """
    key_cols = [*group_cols, "gene"]
    return (
        measurements(rows, key_cols)
        .groupBy(*key_cols)
        .agg(F.max("expression").alias("level"))
    )


def collect_distinct_genes(rows: DataFrame) -> list[str]:
    """Collect distinct genes in code point order, raising if there are more than ``MAX_GENES``."""
    distinct_genes = collect_bounded(
        rows.select("gene").distinct(), MAX_GENES, "distinct genes"
    )
    return sorted(distinct_genes["gene"].drop_null().to_pylist())


def gene_order(spark: SparkSession, genes: Sequence[str]) -> DataFrame:
    """Build a ``position, gene`` lookup table for the given genes."""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.posexplode(string_array(genes)).alias("position", "gene")
    )


def build_profiles(
    rows: DataFrame,
    group_cols: Sequence[str] = ("sample_id",),
    absent: float | None = 0.0,
    genes: Sequence[str] | None = None,
) -> Profiles:
    """Build one profile per ``group_cols`` key over ``genes`` (default: all, in code point order).

    Missing genes are filled with ``absent``: either 0, since zeros are not stored, or null.

    Rows are pivoted map-side into blocks of adjacent genes. This collapses duplicate rows of a hot
    sample into one profile per task, and shuffles one row per block instead of one per cell.
    """
    valid_df = measurements(rows, group_cols)
    genes = collect_distinct_genes(valid_df) if genes is None else genes
    gene_lookup_df = gene_order(rows.sparkSession, genes).selectExpr(
        "gene",
        f"INT(position DIV {_GENE_BLOCK_WIDTH}) AS run",
        f"position % {_GENE_BLOCK_WIDTH} AS slot",
    )

    fill_value_sql = "DOUBLE(NULL)" if absent is None else f"DOUBLE({absent})"
    max_levels_sql = ", ".join(
        f"COALESCE(MAX(expression) FILTER (WHERE slot = {slot}), {fill_value_sql})"
        for slot in range(_GENE_BLOCK_WIDTH)
    )
    by_block = valid_df.join(F.broadcast(gene_lookup_df), "gene").groupBy(
        *group_cols, "run"
    )
    blocks_df = by_block.agg(F.expr(f"ARRAY({max_levels_sql})").alias("levels"))
    sample_blocks_df = blocks_df.groupBy(*group_cols).agg(
        F.collect_list(F.struct("run", "levels")).alias("runs")
    )

    all_block_ids = F.sequence(
        F.lit(0), F.lit(math.ceil(len(genes) / _GENE_BLOCK_WIDTH) - 1)
    )
    fill_levels = F.array_repeat(F.expr(fill_value_sql), _GENE_BLOCK_WIDTH).alias(
        "levels"
    )
    missing_blocks = F.transform(
        F.array_except(all_block_ids, "runs.run"),
        lambda block_id: F.struct(block_id.alias("run"), fill_levels),
    )
    levels = F.flatten(F.sort_array(F.concat("runs", missing_blocks))["levels"])
    profiles_df = sample_blocks_df.select(
        *group_cols, F.slice(levels, 1, len(genes)).alias("levels")
    )
    return Profiles(profiles_df, genes, gaps=absent is None)


def cancer_profiles(rows: DataFrame, absent: float | None = 0.0) -> Profiles:
    """Build one profile per sample and cancer; a sample stored under two cancers counts in both."""
    return build_profiles(rows, ("sample_id", "cancer"), absent)


def get_unambiguous_labels(rows: DataFrame, label: Column, name: str) -> DataFrame:
    """Return each sample's unique non-null ``label`` as column ``name``.

    Samples with conflicting labels get null, and samples with no label are omitted.
    """
    unique_label = F.when(F.count("*") == 1, F.min(name))
    labels_df = (
        measurements(rows).select("sample_id", label.alias(name)).distinct().dropna()
    )
    return labels_df.groupBy("sample_id").agg(unique_label.alias(name))


def gene_level_agg(gene: str) -> Column:
    """Build an aggregate expression for a sample's level of ``gene``, defaulting to 0."""
    expression = F.col("expression")
    is_gene_measurement = (F.col("gene") == gene) & is_finite(expression)
    return F.coalesce(F.max(F.when(is_gene_measurement, expression)), F.lit(0.0))
