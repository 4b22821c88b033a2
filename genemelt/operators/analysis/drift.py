"""Drift detection between incoming and stored measurements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genemelt.functions.cells import is_usable
from genemelt.operators.ingest.melt import computed_from, melt
from genemelt.operators.joins import join_lookup
from genemelt.operators.lookup import filter_by_sample
from genemelt.sources.matrices import Matrix

# Log2 levels are binned in steps of 1/8; out-of-range values are clamped to the outermost bins.
_BINS_PER_LEVEL = 8
_LOWEST_LEVEL, _HIGHEST_LEVEL = -8, 32


def compute_distribution_shift(matrix: Matrix, expression_df: DataFrame) -> DataFrame:
    """Measure the matrix's drift from stored data, per gene with finite, non-zero values in both.

    ``distance`` is the Kolmogorov-Smirnov statistic: 0 for identical distributions and 1 for
    non-overlapping ones. Each input is scanned once into histograms, so raw values are never sorted.
    """
    new_histograms_df = computed_from(matrix, _build_histograms(melt(matrix), "new"))
    bins_df = new_histograms_df.join(
        _build_histograms(expression_df, "old"), ["gene", "bin"], "full"
    ).fillna(0)
    gene_window = Window.partitionBy("gene")

    def empirical_cdf(count_col: str) -> Column:
        return F.try_divide(
            F.sum(count_col).over(gene_window.orderBy("bin")),
            F.sum(count_col).over(gene_window),
        )

    def histogram_mean(count_col: str) -> Column:
        return (
            F.sum(F.col(count_col) * F.col("bin")) / F.sum(count_col) / _BINS_PER_LEVEL
        )

    cdf_diff_df = bins_df.withColumn(
        "gap", F.abs(empirical_cdf("new") - empirical_cdf("old"))
    )
    return (
        cdf_diff_df.where(F.col("gap").isNotNull())
        .groupBy("gene")
        .agg(
            F.sum("new").alias("new_cells"),
            F.sum("old").alias("old_cells"),
            (histogram_mean("new") - histogram_mean("old")).alias("mean_shift"),
            F.max("gap").alias("distance"),
        )
    )


def build_control_chart(
    feed_df: DataFrame,
    expression_df: DataFrame,
    control_id: str,
    zscore_limit: float = 3.0,
) -> DataFrame:
    """Summarize the control sample's incoming z-scores against its stored runs, per measurement day.

    When the process is in control, ``mean_zscore`` is near 0, the root mean square ``spread`` is
    near 1, and few absolute z-scores exceed ``zscore_limit``. Redelivered cells are deduplicated.
    """
    stored_df, incoming_df = (
        filter_by_sample(df, control_id).where(is_usable(F.col("expression")))
        for df in (expression_df, feed_df)
    )
    has_variance = F.min("expression") < F.max("expression")
    baselines_df = stored_df.groupBy("gene").agg(
        F.avg("expression").alias("mean"),
        F.when(has_variance, F.stddev_samp("expression")).alias("deviation"),
    )
    day = F.col("measured_at").cast("date").alias("day")
    cells_df = (
        incoming_df.select("chunk_id", "cell_no", "gene", "expression", day)
        .dropna()
        .distinct()
    )
    zscore = (F.col("expression") - F.col("mean")) / F.col("deviation")
    return (
        join_lookup(cells_df, baselines_df.dropna(), "gene")
        .groupBy("day")
        .agg(
            F.count("*").alias("cells"),
            F.avg(zscore).alias("mean_zscore"),
            F.sqrt(F.avg(zscore * zscore)).alias("spread"),
            F.count_if(F.abs(zscore) > zscore_limit).alias("outlying_cells"),
        )
    )


def _build_histograms(expression_df: DataFrame, count_col: str) -> DataFrame:
    clamped_level = F.least(
        F.greatest("expression", F.lit(_LOWEST_LEVEL)), F.lit(_HIGHEST_LEVEL)
    )
    usable_df = expression_df.where(is_usable(F.col("expression")))
    by_bin = usable_df.groupBy(
        "gene", F.floor(clamped_level * _BINS_PER_LEVEL).alias("bin")
    )
    return by_bin.agg(F.count("*").alias(count_col))
