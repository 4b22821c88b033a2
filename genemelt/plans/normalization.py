"""Jobs that normalize expression across samples, genes and sites."""

from pyspark.sql import DataFrame, SparkSession

from genemelt.operators.analysis import normalization, site_effects
from genemelt.operators.profiles import measurements
from genemelt.plans.dataset import Dataset
from genemelt.plans.shared_sql import CURRENT_RECORDS_CTE, LEVELS_CTE


def gene_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-gene z-scores across samples, so that genes can be compared."""
    return normalization.compute_zscores(Dataset(spark, data_dir).profiles())


ZSCORES_SQL = f"""
WITH {LEVELS_CTE}
SELECT sample_id, gene, level AS expression,
       if(min(level) OVER peers < max(level) OVER peers,
          (level - avg(level) OVER peers) / stddev_samp(level) OVER peers, NULL) AS zscore
FROM dense WINDOW peers AS (PARTITION BY gene)"""


def gene_set_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the activity of every gene set in every sample."""
    dataset = Dataset(spark, data_dir)
    return normalization.score_gene_sets(dataset.profiles(), dataset.read("gene_sets"))


SET_SCORES_SQL = f"""
SELECT sample_id, set_name, count(*)::INT AS members, sum(zscore) / sqrt(count(*)) AS score
FROM ({ZSCORES_SQL}) JOIN (SELECT DISTINCT * FROM gene_sets) USING (gene)
WHERE zscore IS NOT NULL GROUP BY ALL"""


def per_million_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize for sequencing depth by scaling each sample to a total of one million."""
    return normalization.normalize_per_million(Dataset(spark, data_dir).levels())


PER_MILLION_SQL = f"""
WITH {LEVELS_CTE}
SELECT sample_id, gene, 1e6 * amount / sum(amount) OVER (PARTITION BY sample_id) AS per_million
FROM (SELECT *, 2 ** (level - max(level) OVER (PARTITION BY sample_id)) AS amount FROM levels)"""


def quantile_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile-normalize samples to a common distribution, preserving within-sample gene ranks."""
    return normalization.quantile_normalize(Dataset(spark, data_dir).profiles())


QUANTILE_NORMALIZED_SQL = f"""
WITH {LEVELS_CTE},
placed AS (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY level) AS k FROM dense),
aimed AS (SELECT *, avg(level) OVER (PARTITION BY k) AS target FROM placed)
SELECT sample_id, gene, avg(target) OVER (PARTITION BY sample_id, level) AS normalized FROM aimed"""


def remove_site_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove site batch effects by shifting each site's per-gene mean to the overall gene mean."""
    dataset = Dataset(spark, data_dir)
    return site_effects.centre_sites(dataset.levels(), dataset.sheet)


SITE_CENTRED_SQL = f"""
WITH {LEVELS_CTE}, {CURRENT_RECORDS_CTE}
SELECT sample_id, gene, site,
       level - avg(level) OVER (PARTITION BY gene, site) + avg(level) OVER (PARTITION BY gene)
           AS adjusted
FROM levels LEFT JOIN current_records USING (sample_id)"""


def empirical_bayes_site_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each site's per-gene location and scale, preserving differences between cancers."""
    dataset = Dataset(spark, data_dir)
    return site_effects.correct_sites_empirical_bayes(
        dataset.labelled_profiles(absent=None), dataset.sheet
    )


def chromosome_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth relative expression along each chromosome to reveal copy number gains and losses."""
    dataset = Dataset(spark, data_dir)
    return normalization.smooth_along_chromosomes(
        dataset.long_rows, dataset.read("gene_catalog")
    )


SMOOTHED_SQL = f"""
WITH {LEVELS_CTE}
SELECT sample_id, gene, chromosome, (count(*) OVER nearby)::INT AS window_genes,
       avg(deviation) OVER nearby AS smoothed
FROM (SELECT *, level - avg(level) OVER (PARTITION BY gene) AS deviation FROM levels)
JOIN gene_catalog USING (gene) WHERE chromosome IS NOT NULL AND start_pos IS NOT NULL
WINDOW nearby AS (PARTITION BY sample_id, chromosome ORDER BY start_pos, gene
                  ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)"""


def median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose expression into gene and sample effects to detect sample-wide shifts."""
    measurements_df = measurements(Dataset(spark, data_dir).long_rows)
    return normalization.median_polish(
        measurements_df.withColumnRenamed("expression", "level")
    )


_MEDIAN_POLISH_CTE = ",".join(f"""
genes_{i} AS (SELECT *, median(residual) OVER (PARTITION BY gene) AS g FROM swept_{i - 1}),
samples_{i} AS (SELECT *, median(residual - g) OVER (PARTITION BY sample_id) AS s FROM genes_{i}),
swept_{i} AS (
    SELECT sample_id, gene, residual - g - s AS residual, of_gene + g AS of_gene,
           of_sample + s AS of_sample
    FROM samples_{i})""" for i in (1, 2, 3))
POLISH_EFFECTS_SQL = f"""
WITH {LEVELS_CTE},
swept_0 AS (SELECT sample_id, gene, level AS residual, 0 AS of_gene, 0 AS of_sample FROM levels),
{_MEDIAN_POLISH_CTE}
SELECT 'gene' AS kind, gene AS name, round(of_gene, 10) AS effect FROM swept_3
UNION SELECT 'sample', sample_id, round(of_sample, 10) FROM swept_3"""
