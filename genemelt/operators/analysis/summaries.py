"""Descriptive statistics of genes and samples."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genemelt.functions.cells import is_finite
from genemelt.functions.rowwise import unit_rows
from genemelt.operators.blocks import Block
from genemelt.operators.joins import join_lookup
from genemelt.operators.order_statistics import (
    can_gather,
    compute_gene_medians,
    map_gene_columns,
    make_median_aggregator,
)
from genemelt.operators.profiles import Profiles, measurements
from genemelt.sources.scratch import checkpoint

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SD = 1.4826

BOX_PLOT_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

_GENE_STATS_SCHEMA = (
    "samples bigint, detected bigint, mean_level double, sd_level double, median_level double, "
    "max_level double"
)


def gene_stats_by_cancer(profiles: Profiles) -> DataFrame:
    """Compute expression statistics per cancer and gene, including implicit zeros."""
    profiles = profiles.zero_filled().stored()
    if can_gather(profiles):
        stats = map_gene_columns(
            profiles.select("cancer"),
            ["cancer"],
            _stats_from_levels,
            _GENE_STATS_SCHEMA,
        )
    else:
        stats = _stats_from_counts(profiles)
    stat_cols = [column.split()[0] for column in _GENE_STATS_SCHEMA.split(", ")]
    return stats.select("cancer", profiles.gene_at().alias("gene"), *stat_cols)


def compute_sample_quality(profiles: Profiles) -> DataFrame:
    """Compute each sample's detected gene count, mean, median and mean-profile correlation."""
    profiles = profiles.zero_filled().stored()
    means, _ = profiles.means_and_deviations()

    def compute_metrics(block: Block) -> list[np.ndarray]:
        levels = block.levels
        correlation = unit_rows(levels) @ unit_rows(means[None])[0]
        return [(levels != 0).sum(1), levels.mean(1), np.median(levels, 1), correlation]

    level_ddl = "mean_level double, median_level double"
    return profiles.map(
        compute_metrics,
        f"detected_genes bigint, {level_ddl}, profile_correlation double",
    )


def select_top_genes(levels: DataFrame, count: int) -> DataFrame:
    """Return each sample's ``count`` most expressed genes, breaking ties by name.

    ``levels`` is the output of ``get_stored_levels``.
    """
    rank = F.row_number().over(
        Window.partitionBy("sample_id").orderBy(F.desc("level"), "gene")
    )
    return levels.select(
        "sample_id", rank.alias("gene_rank"), "gene", F.col("level").alias("expression")
    ).where(F.col("gene_rank") <= count)


def select_most_variable_genes(profiles: Profiles, count: int) -> DataFrame:
    """Return the ``count`` genes with the highest variance across samples."""
    moments = profiles.zero_filled().moments().where(F.col("samples") > 1)
    variances = moments.withColumn(
        "level_variance", F.col("squares") / (F.col("samples") - 1)
    )
    sort_cols = [F.desc("level_variance"), "gene"]
    rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("gene_rank")
    top_genes = variances.orderBy(*sort_cols).limit(count)
    return top_genes.select(
        "gene", rank, F.col("mean").alias("mean_level"), "level_variance"
    )


def compute_histogram(
    long_df: DataFrame, lowest_bin: int = -1, highest_bin: int = 20
) -> DataFrame:
    """Count stored values per cancer in bins of width 1, clamping them to the outermost bins."""
    clamped = F.least(F.greatest("expression", F.lit(lowest_bin)), F.lit(highest_bin))
    finite_df = long_df.where(is_finite(F.col("expression")))
    by_bin = finite_df.groupBy("cancer", F.floor(clamped).cast("int").alias("bin"))
    share = F.col("cells") / F.sum("cells").over(Window.partitionBy("cancer"))
    return by_bin.agg(F.count("*").alias("cells")).withColumn("share", share)


def find_outliers(
    levels: DataFrame, threshold: float = 3.5, min_levels: int = 5
) -> DataFrame:
    """Return levels whose absolute robust z-score per cancer and gene exceeds ``threshold``."""
    levels = checkpoint(levels)
    keys = ["cancer", "gene"]
    level = F.col("level")
    agg_medians = make_median_aggregator(levels, *keys)
    medians = agg_medians(levels, level).where(F.col("total") >= min_levels)
    joined_df = join_lookup(
        levels, medians.select(*keys, F.col("median").alias("centre")), keys
    )
    mad_df = agg_medians(joined_df, F.abs(level - F.col("centre"))).where(
        F.col("median") > 0
    )
    robust_z = (level - F.col("centre")) / (MAD_TO_SD * F.col("median"))
    return (
        join_lookup(joined_df, mad_df, keys)
        .where(F.abs(robust_z) > threshold)
        .select(
            "cancer",
            "sample_id",
            "gene",
            level.alias("expression"),
            robust_z.alias("robust_z"),
        )
    )


def approx_quantiles(long_df: DataFrame, accuracy: int = 400) -> DataFrame:
    """Estimate box-plot quantiles of each gene's stored values (rank error <= ``1 / accuracy``)."""
    estimates = F.percentile_approx(
        "expression", list(BOX_PLOT_QUANTILES.values()), accuracy
    )
    by_gene = long_df.where(is_finite(F.col("expression"))).groupBy("gene")
    stats = by_gene.agg(F.count("*").alias("cells"), estimates.alias("estimates"))
    quantiles = [
        stats.estimates[i].alias(name) for i, name in enumerate(BOX_PLOT_QUANTILES)
    ]
    return stats.select("gene", "cells", *quantiles)


def approx_expressing_samples(long_df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate how many distinct samples express each gene, per cancer and overall (null cancer).

    The table is scanned once into HyperLogLog sketches of ``2 ** precision`` registers; the overall
    estimate merges the per-cancer sketches.
    """
    expressed_df = measurements(long_df, ("sample_id", "cancer")).where(
        F.col("expression") > 0
    )
    sketches = expressed_df.groupBy("gene", "cancer").agg(
        F.count("*").alias("cells"),
        F.hll_sketch_agg(F.xxhash64("sample_id"), precision).alias("sketch"),
    )
    merged = F.hll_union_agg("sketch")
    # Force a merge with a self-union: an unmerged sketch's estimate depends on insertion order.
    estimate = F.hll_sketch_estimate(F.hll_union(merged, merged))
    by_grain = sketches.groupingSets([["gene", "cancer"], ["gene"]], "gene", "cancer")
    return by_grain.agg(F.sum("cells").alias("cells"), estimate.alias("approx_samples"))


def _stats_from_levels(block: Block) -> dict[str, np.ndarray]:
    levels, (num_samples, num_genes) = block.levels, block.levels.shape
    # Subtract the first sample so that constant genes get a standard deviation of exactly zero.
    stddevs = (
        (levels - levels[0]).std(axis=0, ddof=1)
        if num_samples > 1
        else np.zeros(num_genes)
    )
    return {
        "position": np.arange(num_genes),
        "samples": np.full(num_genes, num_samples),
        "detected": np.count_nonzero(levels, axis=0),
        "mean_level": levels.mean(axis=0),
        "sd_level": np.ma.masked_array(stddevs, num_samples < 2),
        "median_level": np.median(levels, axis=0),
        "max_level": levels.max(axis=0),
    }


def _stats_from_counts(profiles: Profiles) -> DataFrame:
    keys = ["cancer", "position"]
    stats = (
        profiles.cells()
        .groupBy(*keys)
        .agg(
            F.count("*").alias("samples"),
            F.count_if(F.col("level") != 0).alias("detected"),
            F.avg("level").alias("mean_level"),
            F.stddev_samp("level").alias("sd_level"),
            F.max("level").alias("max_level"),
        )
    )
    medians = compute_gene_medians(profiles, "cancer").withColumnRenamed(
        "median", "median_level"
    )
    return stats.join(medians, keys)
