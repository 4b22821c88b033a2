"""Differential expression analysis between groups of samples.

Cancers are compared on ``cancer_profiles``. Window functions here run over per-gene aggregates or
a narrow bucket of a gene's levels, never over all samples of a cancer or a gene.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genemelt.functions.cells import is_tumor
from genemelt.functions.distributions import (
    hypergeometric_upper_tail,
    student_t_two_sided,
)
from genemelt.functions.rowwise import assign_values_by_rank
from genemelt.operators.blocks import Block
from genemelt.operators.medians import value_bucket
from genemelt.operators.order_statistics import can_gather, map_gene_columns
from genemelt.operators.profiles import Profiles, build_profiles


def tumor_vs_normal(expression_df: DataFrame) -> DataFrame:
    """Run Welch's t-test of tumor against normal tissue, per cancer and gene.

    ``q_value`` is the Benjamini-Hochberg adjusted p-value within the cancer.
    """
    labeled_df = expression_df.withColumn("is_tumor", is_tumor(F.col("tumor")))
    group_cols = ("cancer", "is_tumor")
    moments_df = build_profiles(labeled_df, ("sample_id", *group_cols)).moments(
        *group_cols
    )
    sample_count = F.col("samples")
    tumor_flag = F.col("is_tumor")
    variance_of_mean = F.col("squares") / (sample_count - 1) / sample_count
    by_gene = moments_df.where(sample_count > 1).groupBy("cancer", "gene")
    gene_stats_df = by_gene.agg(
        F.max(F.when(tumor_flag, sample_count)).alias("tumor_samples"),
        F.max(F.when(~tumor_flag, sample_count)).alias("normal_samples"),
        F.sum(F.when(tumor_flag, 1).otherwise(-1) * F.col("mean")).alias(
            "log_fold_change"
        ),
        F.sum(variance_of_mean).alias("error"),
        F.try_divide(
            F.sum(variance_of_mean) ** 2,
            F.sum(variance_of_mean**2 / (sample_count - 1)),
        ).alias("freedom"),
    )
    results_df = (
        gene_stats_df.dropna()
        .withColumn("t_statistic", F.col("log_fold_change") / F.sqrt("error"))
        .withColumn(
            "p_value", student_t_two_sided(F.col("t_statistic"), F.col("freedom"))
        )
    )
    return results_df.withColumn("q_value", _benjamini_hochberg("cancer")).drop(
        "error", "freedom"
    )


def anova(profiles: Profiles) -> DataFrame:
    """Run a one-way analysis of variance of each gene's levels by cancer."""
    sample_count = F.col("samples")
    mean = F.col("mean")
    gene_window = Window.partitionBy("gene")
    grand_mean = F.sum(sample_count * mean).over(gene_window) / F.sum(
        sample_count
    ).over(gene_window)
    moments_df = profiles.zero_filled().moments("cancer")
    by_gene = moments_df.withColumn("overall", grand_mean).groupBy("gene")
    sums_df = by_gene.agg(
        F.sum(sample_count * (mean - F.col("overall")) ** 2).alias("explained"),
        F.sum("squares").alias("residual"),
        F.sum(sample_count).alias("n"),
        F.count("*").alias("k"),
    )
    return sums_df.where((sums_df.k > 1) & (sums_df.residual > 0)).select(
        "gene",
        (
            sums_df.explained
            / (sums_df.k - 1)
            / (sums_df.residual / (sums_df.n - sums_df.k))
        ).alias("f_statistic"),
        (sums_df.explained / (sums_df.explained + sums_df.residual)).alias(
            "explained_share"
        ),
    )


def compute_tau_specificity(profiles: Profiles, min_samples: int = 5) -> DataFrame:
    """Compute each gene's ``tau``: 0 if expressed uniformly, 1 if only in its ``top_cancer``.

    Uses the specificity index of Yanai et al. (Bioinformatics, 2005) over the mean levels of
    cancers with at least ``min_samples`` samples. Genes expressed in none of them are excluded.
    """
    means_df = (
        profiles.zero_filled().moments("cancer").where(F.col("samples") >= min_samples)
    )
    level = F.greatest("mean", F.lit(0.0))
    cancer_count = F.count("*")
    tau_numerator = cancer_count - F.try_divide(F.sum(level), F.max(level))
    specificity_df = means_df.groupBy("gene").agg(
        F.min_by("cancer", F.struct(-level, "cancer")).alias("top_cancer"),
        F.max(level).alias("top_level"),
        F.try_divide(tau_numerator, cancer_count - 1).alias("tau"),
    )
    return specificity_df.where(F.col("tau").isNotNull())


def find_marker_genes(profiles: Profiles, count: int) -> DataFrame:
    """Return the top ``count`` marker genes per cancer, ranked by one-vs-rest AUC of their levels.

    Uses rank scores to avoid generating sample pairs. A sample's rank score (``lead``) is the
    number of samples with a lower level minus the number with a higher one. Comparisons within a
    cancer cancel out, so its scores sum to concordant minus discordant pairs. Scores are integers,
    so tied AUCs stay exactly equal.
    """
    profiles = profiles.zero_filled().stored().select("cancer")
    scores_df = (
        _rank_scores_from_levels(profiles)
        if can_gather(profiles)
        else _rank_scores_from_counts(profiles)
    )
    pair_count = F.col("n") * (
        F.sum("n").over(Window.partitionBy("position")) - F.col("n")
    )
    auc_df = scores_df.withColumn(
        "auc", F.try_divide(pair_count + F.col("lead"), 2 * pair_count)
    )
    rank = F.row_number().over(
        Window.partitionBy("cancer").orderBy(F.desc("auc"), "position")
    )
    ranked_df = auc_df.where(F.col("auc").isNotNull()).select(
        "cancer", rank.alias("gene_rank"), profiles.gene_at().alias("gene"), "auc"
    )
    return ranked_df.where(F.col("gene_rank") <= count)


def compute_set_enrichment(
    profiles: Profiles, gene_sets_df: DataFrame, margin: float = 1.0
) -> DataFrame:
    """Run a hypergeometric test of each gene set on a cancer's genes upregulated by over ``margin``."""
    profiles = profiles.zero_filled()
    sample_count = F.col("samples")
    total = F.col("samples") * F.col("mean")
    gene_window = Window.partitionBy("gene")
    rest_mean = F.try_divide(
        F.sum(total).over(gene_window) - total,
        F.sum(sample_count).over(gene_window) - sample_count,
    )
    mean_diff_df = profiles.moments("cancer").withColumn(
        "excess", F.col("mean") - rest_mean
    )

    def count_over(partition_col: str) -> Column:
        return F.count("*").over(Window.partitionBy(partition_col)).cast("int")

    upregulated_df = mean_diff_df.where(F.col("excess") > margin).withColumn(
        "raised_genes", count_over("cancer")
    )
    distinct_members_df = gene_sets_df.select("set_name", "gene").distinct()
    members_df = distinct_members_df.join(profiles.gene_order(), "gene", "semi")
    overlap_df = upregulated_df.join(
        members_df.withColumn("members", count_over("set_name")), "gene"
    )
    by_set = overlap_df.groupBy("cancer", "set_name", "members", "raised_genes")
    counts_df = by_set.agg(F.count("*").cast("int").alias("shared_genes"))
    p_value = hypergeometric_upper_tail(
        counts_df.shared_genes,
        counts_df.members,
        counts_df.raised_genes,
        len(profiles.genes),
    )
    return counts_df.withColumn("p_value", p_value)


def _benjamini_hochberg(family_col: str) -> Column:
    family_window = Window.partitionBy(family_col)
    scaled = F.col("p_value") / F.cume_dist().over(family_window.orderBy("p_value"))
    return F.min(scaled).over(family_window.orderBy(F.desc("p_value")))


def _rank_scores_from_levels(profiles: Profiles) -> DataFrame:
    """Rank the gathered levels to get the count ``n`` and score sum ``lead`` per cancer and gene."""

    def sum_rank_scores(block: Block) -> dict[str, np.ndarray]:
        scores = assign_values_by_rank(
            block.levels.T, np.arange(1 - len(block), len(block), 2)
        )
        cancers, cancer_codes = block.categories("cancer")
        return {
            "position": np.repeat(np.arange(len(scores)), len(cancers)),
            "cancer": np.tile(cancers, len(scores)),
            "n": np.tile(np.bincount(cancer_codes), len(scores)),
            "lead": np.ravel(
                [np.bincount(cancer_codes, gene_scores) for gene_scores in scores]
            ).astype(np.int64),
        }

    return map_gene_columns(
        profiles, [], sum_rank_scores, "cancer string, n bigint, lead bigint"
    )


def _rank_scores_from_counts(profiles: Profiles) -> DataFrame:
    """Compute rank score sums for any sample count by adding within- and between-bucket scores."""
    counts_df = (
        profiles.cells()
        .groupBy("position", "level", "cancer")
        .agg(F.count("*").alias("n"))
    )
    # The bucket count and the levels per bucket both grow only as the square root of the sample count.
    bucket = value_bucket(F.col("level"), max(math.isqrt(profiles.samples), 16))
    bucketed_df = counts_df.withColumns({"bucket": bucket, "lead": F.lit(0)})
    bucket_scores_df = _add_rank_scores(bucketed_df, ["position", "bucket"], "level")
    return _add_rank_scores(bucket_scores_df, ["position"], "bucket")


def _add_rank_scores(
    counts_df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Add each row's rank score by ``order_col``, weighted by ``n``, to ``lead`` and sum per cancer."""
    partition_window = Window.partitionBy(*partition_cols)
    running_window = partition_window.orderBy(order_col)
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    cumulative, tied, total = (
        F.sum("n").over(window)
        for window in (running_window, ties_window, partition_window)
    )
    rank_score = (cumulative - tied) - (total - cumulative)
    scored_df = counts_df.withColumn("lead", F.col("lead") + F.col("n") * rank_score)
    by_cancer = scored_df.groupBy(*partition_cols, "cancer")
    return by_cancer.agg(F.sum("n").alias("n"), F.sum("lead").alias("lead"))
