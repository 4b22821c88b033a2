"""Normalization of expression levels across samples and genes.

Statistics over samples have one value per gene. They are embedded as array literals, so applying
them to every level needs neither a join nor another shuffle.
"""

from contextlib import suppress

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genemelt.functions.arrays import double_array, string_array
from genemelt.functions.rowwise import assign_values_by_rank
from genemelt.operators.blocks import Block
from genemelt.operators.joins import join_lookup
from genemelt.operators.order_statistics import (
    compute_gene_medians,
    make_median_aggregator,
    nan_medians,
)
from genemelt.operators.profiles import Profiles, build_profiles, get_stored_levels
from genemelt.sources.client import TooManyRowsError, collect_bounded
from genemelt.sources.scratch import checkpoint

# Several times the gene count of any genome. Limits the catalog, not the gene names in the table.
MAX_LOCI = 250_000

# One long-format row takes about as much space as this many elements of a profile array.
_PLACES_PER_ROW = 8


def compute_zscores(profiles: Profiles) -> DataFrame:
    """Return the level and z-score per sample and gene. The z-score is null for constant genes."""
    cells_df = _standardize_cells(profiles.zero_filled().stored())
    return cells_df.select(
        "sample_id", "gene", F.col("level").alias("expression"), "zscore"
    )


def score_gene_sets(profiles: Profiles, gene_sets_df: DataFrame) -> DataFrame:
    """Score each sample and gene set as ``sum(zscore) / sqrt(n)`` over its n non-constant genes."""
    profiles = profiles.zero_filled().stored()
    members_df = (
        gene_sets_df.select("set_name", "gene")
        .distinct()
        .join(profiles.gene_order(), "gene")
    )
    zscores_df = _standardize_cells(profiles).where(F.col("zscore").isNotNull())
    by_set = join_lookup(zscores_df, members_df.drop("gene"), "position").groupBy(
        "sample_id", "set_name"
    )
    return by_set.agg(
        F.count("*").cast("int").alias("members"),
        (F.sum("zscore") / F.sqrt(F.count("*"))).alias("score"),
    )


def normalize_per_million(levels_df: DataFrame) -> DataFrame:
    """Convert log2 levels from ``get_stored_levels`` to parts per million of each sample's total."""
    sample_window = Window.partitionBy("sample_id")
    # Subtract the sample's maximum level before exponentiating to avoid overflow.
    linear_df = levels_df.withColumn(
        "amount", F.pow(2.0, F.col("level") - F.max("level").over(sample_window))
    )
    fraction = F.col("amount") / F.sum("amount").over(sample_window)
    return linear_df.select("sample_id", "gene", (1e6 * fraction).alias("per_million"))


def quantile_normalize(profiles: Profiles) -> DataFrame:
    """Map every sample onto the mean distribution of levels, preserving its gene ranks."""
    profiles = profiles.zero_filled().stored()
    sorted_profiles = profiles.with_column("levels", F.sort_array("levels"))
    target_quantiles, _ = sorted_profiles.means_and_deviations()
    cells_df = profiles.map_levels(
        lambda levels: assign_values_by_rank(levels, target_quantiles)
    ).cells()
    return cells_df.select("sample_id", "gene", F.col("level").alias("normalized"))


def smooth_along_chromosomes(
    expression_df: DataFrame, catalog_df: DataFrame, radius: int = 5
) -> DataFrame:
    """Centre levels on their gene's mean and take a rolling mean over ``radius`` genes on each side.

    Genomic order is the same for every sample, so it is computed once and no cells are sorted.
    Genes in the long-format input that are missing from the catalog are ignored.
    """
    loci_df = catalog_df.select("gene", "chromosome", "start_pos").dropna()
    loci = collect_bounded(loci_df, MAX_LOCI, "loci")
    loci = Block(
        loci.sort_by(
            [(key, "ascending") for key in ("chromosome", "start_pos", "gene")]
        )
    )
    profiles = build_profiles(
        expression_df, absent=None, genes=list(loci["gene"])
    ).stored()
    moments = Block(profiles.moments().toArrow())
    means = np.zeros(len(loci))
    means[moments["position"]] = moments["mean"]
    _, chromosome_codes = loci.categories("chromosome")

    smoothed_df = profiles.map(
        lambda block: _rolling_means(block.levels - means, chromosome_codes, radius),
        "levels array<double>, counts array<int>",
    )
    position = F.col("position")
    return (
        Profiles(smoothed_df, loci["gene"])
        .cells()
        .select(
            "sample_id",
            "gene",
            string_array(loci["chromosome"])[position].alias("chromosome"),
            F.col("counts")[position].alias("window_genes"),
            F.col("level").alias("smoothed"),
        )
    )


def median_polish(levels_df: DataFrame, num_iterations: int = 3) -> DataFrame:
    """Run Tukey's median polish on ``sample_id, gene, level`` to get each gene and sample ``effect``.

    Duplicate levels for a sample and gene resolve to the maximum. After each iteration, a sample's
    effect is the median of its levels minus the gene effects, so only the gene effects are carried
    forward and residuals are never materialized. Levels are packed into profiles unless those would
    be too sparse or have too many genes.
    """
    expression_df = levels_df.select(
        "sample_id", "gene", F.col("level").alias("expression")
    )
    if profiles := _build_profiles_if_dense(expression_df):
        gene_effects_df, sample_effects_df = _polish_profiles(
            profiles.stored(), num_iterations
        )
    else:
        gene_effects_df, sample_effects_df = _polish_cells(
            checkpoint(get_stored_levels(expression_df)), num_iterations
        )
    effect = (F.round("effect", 10) + 0.0).alias("effect")
    return gene_effects_df.select(
        F.lit("gene").alias("kind"), F.col("gene").alias("name"), effect
    ).union(sample_effects_df.select(F.lit("sample"), "sample_id", effect))


def _build_profiles_if_dense(expression_df: DataFrame) -> Profiles | None:
    keys = "sample_id", "gene", F.xxhash64("sample_id", "gene")
    num_samples, num_genes, num_cells = expression_df.agg(
        *(F.approx_count_distinct(key, 0.1) for key in keys)
    ).first()
    if num_samples * num_genes < _PLACES_PER_ROW * num_cells:
        with suppress(TooManyRowsError):
            return build_profiles(expression_df.dropna(subset="gene"), absent=None)
    return None


def _polish_profiles(
    profiles: Profiles, num_iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Compute gene and sample effects from profiles. Sample medians need no shuffle."""

    def collect_gene_medians(residuals: Profiles) -> np.ndarray:
        return Block(compute_gene_medians(residuals).toArrow().sort_by("position"))[
            "median"
        ]

    def remove_effects(gene_effects: np.ndarray) -> Profiles:
        def compute_residuals(levels: np.ndarray) -> np.ndarray:
            centred = levels - gene_effects
            return centred - nan_medians(centred.T)[:, None]

        return profiles.select().map_levels(compute_residuals)

    gene_effects = collect_gene_medians(profiles)
    for _ in range(num_iterations - 1):
        gene_effects = gene_effects + collect_gene_medians(remove_effects(gene_effects))
    gene_effects_df = profiles.gene_order().withColumn(
        "effect", double_array(gene_effects)[F.col("position")]
    )
    sample_effects_df = profiles.map(
        lambda block: [nan_medians((block.levels - gene_effects).T)], "effect double"
    )
    return gene_effects_df, sample_effects_df


def _polish_cells(
    levels_df: DataFrame, num_iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Compute gene and sample effects from checkpointed long-format rows, for any number of genes."""
    aggregate_medians = make_median_aggregator(levels_df, "gene")
    centred = F.col("level") - F.col("effect")
    gene_effects_df = checkpoint(
        aggregate_medians(levels_df, F.col("level")).selectExpr(
            "gene", "median AS effect"
        )
    )
    for _ in range(num_iterations - 1):
        sample_effect = F.median(centred).over(Window.partitionBy("sample_id"))
        residuals_df = join_lookup(levels_df, gene_effects_df, "gene").withColumn(
            "residual", centred - sample_effect
        )
        updates_df = aggregate_medians(residuals_df, F.col("residual")).join(
            gene_effects_df, "gene"
        )
        gene_effects_df = checkpoint(
            updates_df.selectExpr("gene", "effect + median AS effect")
        )
    by_sample = join_lookup(levels_df, gene_effects_df, "gene").groupBy("sample_id")
    return gene_effects_df, by_sample.agg(F.median(centred).alias("effect"))


def _rolling_means(
    values: np.ndarray, segment_ids: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling mean and window size within each row and segment, skipping NaNs."""
    row, column = np.nonzero(~np.isnan(values))
    valid_values = values[row, column]
    group_ids = row * len(segment_ids) + segment_ids[column]
    sums = valid_values.copy()
    counts = np.ones(len(valid_values), dtype=np.int32)
    for offset in range(1, radius + 1):
        left = slice(None, -offset)
        right = slice(offset, None)
        same_group = group_ids[left] == group_ids[right]
        for target, source in ((left, right), (right, left)):
            sums[target] += same_group * valid_values[source]
            counts[target] += same_group
    means = np.full(values.shape, np.nan)
    window_sizes = np.zeros(values.shape, dtype=np.int32)
    means[row, column], window_sizes[row, column] = sums / counts, counts
    return means, window_sizes


def _standardize_cells(profiles: Profiles) -> DataFrame:
    mean, stddev = (
        double_array(v)[F.col("position")] for v in profiles.means_and_deviations()
    )
    return profiles.cells().withColumn(
        "zscore", F.try_divide(F.col("level") - mean, stddev)
    )
