"""Jobs for differential expression, survival and co-expression analysis."""

from pyspark.sql import DataFrame, SparkSession

from genemelt.operators.analysis import coexpression, differential, survival
from genemelt.operators.analysis.permutation import permutation_test
from genemelt.plans.dataset import Dataset
from genemelt.plans.shared_sql import CANCER_LEVELS_CTE, CURRENT_RECORDS_CTE, LEVELS_CTE

LINK_CORRELATION = 0.7


def tumor_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each gene for differential expression between tumor and normal tissue, per cancer."""
    return differential.tumor_vs_normal(Dataset(spark, data_dir).long_rows)


def cancer_marker_genes(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Find the genes whose high expression best separates each cancer from all others."""
    return differential.find_marker_genes(
        Dataset(spark, data_dir).cancer_profiles(), count
    )


MARKER_GENES_SQL = f"""
WITH {CANCER_LEVELS_CTE},
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY gene) AS everyone,
           rank() OVER (PARTITION BY gene ORDER BY level)
           + (count(*) OVER (PARTITION BY gene, level) - 1) / 2 AS mean_rank
    FROM dense),
scored AS (
    SELECT cancer, gene, count(*) AS n,
           (sum(mean_rank) - n * (n + 1) / 2) / (n * (everyone - n)) AS auc
    FROM ranked GROUP BY cancer, gene, everyone HAVING n < everyone)
SELECT cancer, row_number() OVER (PARTITION BY cancer ORDER BY auc DESC, gene)::INT AS gene_rank,
       gene, auc
FROM scored QUALIFY gene_rank <= 20"""


def gene_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA per gene to measure the variance explained by cancer type."""
    return differential.anova(Dataset(spark, data_dir).cancer_profiles())


ANOVA_SQL = f"""
WITH {CANCER_LEVELS_CTE},
compared AS (
    SELECT *, avg(level) OVER own AS own_mean, avg(level) OVER (PARTITION BY gene) AS overall,
           level > min(level) OVER own AS varies
    FROM dense WINDOW own AS (PARTITION BY gene, cancer)),
sums AS (
    SELECT gene, sum((own_mean - overall) ** 2) AS b, sum((level - own_mean) ** 2) AS w,
           count(*) AS n, count(DISTINCT cancer) AS k
    FROM compared GROUP BY gene HAVING bool_or(varies) AND k > 1)
SELECT gene, (b / (k - 1)) / (w / (n - k)) AS f_statistic, b / (b + w) AS explained_share
FROM sums"""


def gene_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tau index to distinguish candidate reference genes from cancer-specific ones."""
    return differential.compute_tau_specificity(
        Dataset(spark, data_dir).cancer_profiles()
    )


SPECIFICITY_SQL = f"""
WITH {CANCER_LEVELS_CTE},
means AS (
    SELECT cancer, gene, greatest(avg(level), 0) AS mean,
           max(greatest(avg(level), 0)) OVER (PARTITION BY gene) AS top_level
    FROM dense GROUP BY cancer, gene HAVING count(*) >= 5)
SELECT gene, min(cancer) FILTER (mean = top_level) AS top_cancer, top_level,
       sum(1 - mean / top_level) / (count(*) - 1) AS tau
FROM means WHERE top_level > 0 GROUP BY gene, top_level HAVING count(*) > 1"""


def gene_set_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which gene sets are over-represented among each cancer's upregulated genes."""
    dataset = Dataset(spark, data_dir)
    return differential.compute_set_enrichment(
        dataset.cancer_profiles(), dataset.read("gene_sets")
    )


ENRICHMENT_SQL = f"""
WITH {CANCER_LEVELS_CTE},
raised AS (
    SELECT cancer, gene FROM dense GROUP BY cancer, gene
    WINDOW others AS (PARTITION BY gene ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                      EXCLUDE CURRENT ROW)
    QUALIFY avg(level) - sum(sum(level)) OVER others / sum(count(*)) OVER others > 1),
listed AS (SELECT DISTINCT * FROM gene_sets WHERE gene IN (SELECT gene FROM levels)),
counts AS (
    SELECT cancer, set_name, m, r, count(*) AS s, (SELECT count(DISTINCT gene) FROM levels) AS n
    FROM (SELECT *, count(*) OVER (PARTITION BY cancer) AS r FROM raised)
    JOIN (SELECT *, count(*) OVER (PARTITION BY set_name) AS m FROM listed) USING (gene)
    GROUP BY cancer, set_name, m, r)
SELECT cancer, set_name, m::INT AS members, r::INT AS raised_genes, s::INT AS shared_genes,
       list_sum([exp(lgamma(m + 1) + lgamma(n - m + 1) + lgamma(r + 1) + lgamma(n - r + 1)
                     - lgamma(n + 1) - lgamma(k + 1) - lgamma(m - k + 1) - lgamma(r - k + 1)
                     - lgamma(n - m - r + k + 1))
                 FOR k IN generate_series(s, least(m, r))]) AS p_value
FROM counts"""


def gene_permutation_test(
    spark: SparkSession,
    data_dir: str,
    cancer: str = "VORN",
    picks: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute permutation p-values for each gene's difference between one cancer and the rest."""
    return permutation_test(
        Dataset(spark, data_dir).cancer_profiles(), cancer, picks, seed
    )


def gene_survival_logrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a log-rank test per gene for an association between high expression and survival."""
    dataset = Dataset(spark, data_dir)
    return survival.logrank_screen(dataset.profiles(), dataset.sheet)


_PATIENTS_CTE = f"""
{LEVELS_CTE}, {CURRENT_RECORDS_CTE},
patients AS (
    SELECT sample_id, follow_up_days, deceased FROM current_records
    WHERE follow_up_days >= 0 AND deceased IS NOT NULL)"""

LOGRANK_SQL = f"""
WITH {_PATIENTS_CTE},
split AS (
    SELECT *, level > median(level) OVER (PARTITION BY gene) AS high
    FROM dense JOIN patients USING (sample_id)),
risks AS (
    SELECT *, count(*) OVER later AS n, avg(high::INT) OVER later AS h,
           count(*) FILTER (deceased) OVER (PARTITION BY gene, follow_up_days) AS d
    FROM split WINDOW later AS (PARTITION BY gene ORDER BY follow_up_days DESC)),
genes AS (
    SELECT gene, count(*) FILTER (high) AS high_samples,
           count(*) FILTER (high AND deceased) AS observed, sum(h) FILTER (deceased) AS expected,
           sum(h * (1 - h) * (n - d) / (n - 1)) FILTER (deceased AND n > 1) AS v
    FROM risks GROUP BY gene)
SELECT * EXCLUDE (v), (observed - expected) ** 2 / v AS chi_square FROM genes WHERE v > 0"""


def survival_curves_by_gene(
    spark: SparkSession, data_dir: str, gene: str = "zovak1"
) -> DataFrame:
    """Compute Kaplan-Meier curves for patients with high and low expression of one gene."""
    dataset = Dataset(spark, data_dir)
    return survival.kaplan_meier(dataset.long_rows, dataset.sheet, gene)


SURVIVAL_CURVES_SQL = f"""
WITH {_PATIENTS_CTE},
arms AS (
    SELECT *, if(level > median(level) OVER (), 'high', 'low') AS arm
    FROM (SELECT sample_id, coalesce(max(level) FILTER (gene = 'zovak1'), 0) AS level
          FROM levels GROUP BY sample_id)
    JOIN patients USING (sample_id)),
steps AS (
    SELECT DISTINCT arm, follow_up_days,
           count(*) OVER (PARTITION BY arm ORDER BY follow_up_days DESC) AS at_risk,
           count(*) FILTER (deceased) OVER (PARTITION BY arm, follow_up_days) AS deaths
    FROM arms)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY arm ORDER BY follow_up_days) AS survival
FROM steps WHERE deaths > 0"""


def gene_coexpression(
    spark: SparkSession, data_dir: str, threshold: float = LINK_CORRELATION
) -> DataFrame:
    """Build the co-expression network: gene pairs with absolute correlation >= ``threshold``."""
    return coexpression.build_network(
        Dataset(spark, data_dir).profiles(), threshold
    ).named_links()


_LINKS_CTE = f"""
{LEVELS_CTE},
centred AS (
    SELECT gene, list(level - mean ORDER BY sample_id) AS deviations
    FROM (SELECT *, avg(level) OVER (PARTITION BY gene) AS mean FROM dense)
    GROUP BY gene HAVING min(level) < max(level)),
links AS (
    SELECT a.gene AS gene_a, b.gene AS gene_b,
           list_cosine_similarity(a.deviations, b.deviations) AS correlation
    FROM centred AS a JOIN centred AS b ON a.gene < b.gene
    WHERE abs(correlation) >= {LINK_CORRELATION})"""

GENE_LINKS_SQL = f"WITH {_LINKS_CTE} SELECT * FROM links"


def coexpression_modules(
    spark: SparkSession, data_dir: str, threshold: float = LINK_CORRELATION
) -> DataFrame:
    """Group genes into modules, the connected components of the co-expression network."""
    network = coexpression.build_network(Dataset(spark, data_dir).profiles(), threshold)
    return coexpression.find_modules(network)


GENE_MODULES_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
both_ways AS (SELECT gene_a, gene_b FROM links UNION ALL SELECT gene_b, gene_a FROM links),
reached AS (
    SELECT DISTINCT gene, gene AS other FROM levels
    UNION SELECT gene, gene_b FROM reached JOIN both_ways ON other = gene_a)
SELECT gene, min(other) AS module_id, count(*)::INT AS module_size FROM reached GROUP BY gene"""


def hub_genes(
    spark: SparkSession, data_dir: str, threshold: float = LINK_CORRELATION
) -> DataFrame:
    """Rank genes by centrality in the co-expression network."""
    network = coexpression.build_network(Dataset(spark, data_dir).profiles(), threshold)
    return coexpression.centrality(network)
