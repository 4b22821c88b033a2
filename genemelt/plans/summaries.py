"""Jobs that compute summary statistics for genes and samples."""

from pyspark.sql import DataFrame, SparkSession

from genemelt.operators.analysis import summaries
from genemelt.plans.dataset import Dataset
from genemelt.plans.shared_sql import CANCER_LEVELS_CTE, LEVELS_CTE


def gene_stats_by_cancer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per cancer and gene, including implicit zeros."""
    return summaries.gene_stats_by_cancer(Dataset(spark, data_dir).cancer_profiles())


GENE_STATS_SQL = f"""
WITH {CANCER_LEVELS_CTE}
SELECT cancer, gene, count(*) AS samples, count(*) FILTER (level <> 0) AS detected,
       avg(level) AS mean_level, stddev_samp(level) AS sd_level, median(level) AS median_level,
       max(level) AS max_level
FROM dense GROUP BY ALL"""


def sample_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sample quality metrics to help identify degraded or incomplete samples."""
    return summaries.compute_sample_quality(Dataset(spark, data_dir).profiles())


SAMPLE_QUALITY_SQL = f"""
WITH {LEVELS_CTE}
SELECT sample_id, count(*) FILTER (level <> 0) AS detected_genes, avg(level) AS mean_level,
       median(level) AS median_level,
       if(min(level) < max(level) AND min(usual) < max(usual), corr(level, usual), NULL)
           AS profile_correlation
FROM (SELECT *, avg(level) OVER (PARTITION BY gene) AS usual FROM dense) GROUP BY sample_id"""


def top_genes_per_sample(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each sample's most highly expressed genes."""
    return summaries.select_top_genes(Dataset(spark, data_dir).levels(), count)


TOP_GENES_SQL = f"""
WITH {LEVELS_CTE}
SELECT sample_id,
       row_number() OVER (PARTITION BY sample_id ORDER BY level DESC, gene)::INT AS gene_rank,
       gene, level AS expression
FROM levels QUALIFY gene_rank <= 10"""


def most_variable_genes(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the genes with the highest variance across samples, typically used for heatmaps."""
    return summaries.select_most_variable_genes(
        Dataset(spark, data_dir).profiles(), count
    )


VARIABLE_GENES_SQL = f"""
WITH {LEVELS_CTE}
SELECT gene, row_number() OVER (ORDER BY var_samp(level) DESC, gene)::INT AS gene_rank,
       avg(level) AS mean_level, var_samp(level) AS level_variance
FROM dense GROUP BY gene HAVING count(*) > 1 QUALIFY gene_rank <= 100"""


def expression_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of stored expression values for each cancer."""
    return summaries.compute_histogram(Dataset(spark, data_dir).long_rows)


HISTOGRAM_SQL = """
SELECT cancer, least(greatest(floor(expression), -1), 20)::INT AS bin, count(*) AS cells,
       count(*) / sum(count(*)) OVER (PARTITION BY cancer) AS share
FROM gene_expression WHERE isfinite(expression) GROUP BY cancer, bin"""


def expression_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expression outliers within each cancer and gene using robust z-scores."""
    return summaries.find_outliers(Dataset(spark, data_dir).levels("cancer"))


OUTLIERS_SQL = f"""
WITH {CANCER_LEVELS_CTE},
centred AS (
    SELECT *, level - median(level) OVER peers AS deviation FROM levels
    WINDOW peers AS (PARTITION BY cancer, gene) QUALIFY count(*) OVER peers >= 5)
SELECT cancer, sample_id, gene, level AS expression,
       deviation / (1.4826 * nullif(median(abs(deviation)) OVER (PARTITION BY cancer, gene), 0))
           AS robust_z
FROM centred QUALIFY abs(robust_z) > 3.5"""


def approx_gene_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box-plot quantiles of every gene's stored values in a single pass."""
    return summaries.approx_quantiles(Dataset(spark, data_dir).long_rows)


def approx_distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct samples expressing each gene, per cancer and overall."""
    return summaries.approx_expressing_samples(Dataset(spark, data_dir).long_rows)
