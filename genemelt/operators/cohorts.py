"""Aggregate, select and export sample cohorts."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genemelt.functions.names import quoted
from genemelt.model import LONG_COLUMNS, LONG_LABELS
from genemelt.operators.joins import Lookup, join_lookup
from genemelt.operators.profiles import (
    Profiles,
    build_profiles,
    collect_distinct_genes,
    gene_level_agg,
    measurements,
)
from genemelt.operators.revisions import get_current_records
from genemelt.sources.files import write_folder
from genemelt.sources.scratch import checkpoint

# Stratified sampling ranks samples within 2**12 hash ranges to avoid sorting a whole cancer.
_HASH_RANGE_BITS = 12


@dataclass(frozen=True)
class Bounds:
    """A half-open interval of expression levels: ``[at_least, below)``."""

    at_least: float = -math.inf
    below: float = math.inf


def rollup(long_df: DataFrame) -> DataFrame:
    """Count rows, samples and genes per tumor, per cancer and in total, labeled by ``grain``.

    The table is pre-aggregated to distinct samples and genes per tumor, which avoids replicating
    every input row once per grain and distinct count.
    """
    samples = long_df.groupBy("cancer", "tumor", "sample_id").count()
    genes = long_df.select("cancer", "tumor", "gene").distinct()
    combined_df = samples.unionByName(genes, allowMissingColumns=True)
    agg_exprs = [
        F.coalesce(F.sum("count"), F.lit(0)).alias("stored_rows"),
        F.count_distinct("sample_id").alias("samples"),
        F.count_distinct("gene").alias("genes"),
    ]
    grain = F.when(F.grouping("tumor") == 1, "cancer").otherwise("tumor").alias("grain")
    by_label = combined_df.groupingSets(
        [["cancer", "tumor"], ["cancer"]], "cancer", "tumor"
    )
    total_df = combined_df.agg(F.lit("total").alias("grain"), *agg_exprs)
    rollup_df = by_label.agg(grain, *agg_exprs).unionByName(
        total_df, allowMissingColumns=True
    )
    return rollup_df.select(
        "grain", "cancer", "tumor", "stored_rows", "samples", "genes"
    )


def summarize_by_cancer(long_df: DataFrame) -> DataFrame:
    """Return the row count, sample count and min and max sample ID per cancer label."""
    by_cancer = long_df.groupBy("cancer", "sample_id").count().groupBy("cancer")
    return by_cancer.agg(
        F.sum("count").alias("stored_rows"),
        F.count("sample_id").alias("samples"),
        F.min("sample_id").alias("first_sample"),
        F.max("sample_id").alias("last_sample"),
    )


def select_site_cohort(
    long_df: DataFrame, sample_sheet: DataFrame, site: str
) -> DataFrame:
    """Return rows of samples that currently belong to ``site`` and have not withdrawn consent."""
    current_df = get_current_records(sample_sheet, "site", "withdrawn")
    cohort = current_df.where(
        (F.col("site") == site) & ~F.col("withdrawn").eqNullSafe(True)
    )
    return join_lookup(long_df, cohort.select("sample_id"), "sample_id", "semi")


def select_by_levels(
    long_df: DataFrame, bounds_by_gene: Mapping[str, Bounds]
) -> DataFrame:
    """Return samples whose level is within bounds for every given gene, with a column per gene."""
    agg_exprs = [gene_level_agg(gene).alias(gene) for gene in bounds_by_gene]
    samples = measurements(long_df).groupBy("sample_id").agg(*agg_exprs)
    for gene, bounds in bounds_by_gene.items():
        level = F.col(quoted(gene))
        samples = samples.where((level >= bounds.at_least) & (level < bounds.below))
    return samples


def pivot_panel(long_df: DataFrame, genes: Sequence[str]) -> DataFrame:
    """Pivot the given genes' levels to columns, with a row per combination of sample and labels."""
    valid_df = long_df.where(F.col("sample_id").isNotNull())
    return valid_df.groupBy(*LONG_LABELS).agg(
        *(gene_level_agg(gene).alias(gene) for gene in genes)
    )


def write_dense_matrix(long_df: DataFrame, path: str) -> DataFrame:
    """Write per-sample level arrays to ``path/matrix`` and the gene order to ``path/genes``."""
    profiles = build_profiles(long_df, absent=None)
    write_folder(profiles.gene_order(), f"{path}/genes")
    dense = profiles.with_column(
        "stored_genes", F.size(F.array_compact("levels"))
    ).zero_filled()
    matrix = dense.frame.selectExpr(
        "sample_id", "stored_genes", "levels AS expressions"
    )
    return write_folder(matrix, f"{path}/matrix")


def read_dense_matrix(spark: SparkSession, path: str) -> Profiles:
    """Load the output of ``write_dense_matrix`` as profiles, without scanning the long table."""
    matrix = spark.read.parquet(f"{path}/matrix").selectExpr(
        "sample_id", "expressions AS levels"
    )
    return Profiles(matrix, collect_distinct_genes(spark.read.parquet(f"{path}/genes")))


def draw_stratified_sample(
    long_df: DataFrame, one_in: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Select ``1 / one_in`` of each cancer's samples, rounded up; return them and their rows.

    Samples with the lowest hash of seed, cancer and sample ID are selected, so the selection is
    independent of row order, duplicates and partitioning.
    """
    keys = ["cancer", "sample_id"]
    counts = (
        long_df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("stored_rows"))
    )
    key_hash = F.xxhash64(F.lit(seed), *keys)
    samples = checkpoint(
        counts.withColumn("range", F.shiftright(key_hash, 64 - _HASH_RANGE_BITS))
    )

    window = Window.partitionBy("cancer")
    quota = F.ceil(F.sum("count").over(window) / one_in)
    preceding_count = F.sum("count").over(window.orderBy("range")) - F.col("count")
    ranges = (
        samples.groupBy("cancer", "range")
        .count()
        .withColumn("room", quota - preceding_count)
    )
    rank = F.row_number().over(
        Window.partitionBy("cancer", "range").orderBy(key_hash, "sample_id")
    )
    candidates = samples.join(ranges.where(F.col("room") > 0), ["cancer", "range"])
    selected_df = candidates.withColumn("place", rank).where(
        F.col("place") <= F.col("room")
    )

    lookup = Lookup.of(selected_df.select(*keys, "stored_rows"))
    return lookup.stored, long_df.join(lookup.side, keys, "semi").select(*LONG_COLUMNS)
