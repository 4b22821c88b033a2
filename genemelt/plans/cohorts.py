"""Jobs that summarize, select and export sample cohorts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from genemelt.operators import cohorts
from genemelt.operators.cohorts import Bounds
from genemelt.plans.dataset import Dataset
from genemelt.plans.shared_sql import CURRENT_RECORDS_CTE, LEVELS_CTE
from genemelt.sources.files import write_folder

PANEL_GENES = ("zovak1", "qimel2", "vexor3", "julap4", "wokin5", "xaret6")
SIGNATURE = {
    "zovak1": Bounds(at_least=8),
    "qimel2": Bounds(below=7),
    "xaret6": Bounds(below=1),
}


def cohort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, samples and genes of the long table per tumor, per cancer and overall."""
    return cohorts.rollup(Dataset(spark, data_dir).long_rows)


ROLLUP_SQL = """
SELECT CASE grouping(cancer, tumor) WHEN 0 THEN 'tumor' WHEN 1 THEN 'cancer' ELSE 'total' END
           AS grain,
       cancer, tumor, count(*) AS stored_rows, count(DISTINCT sample_id) AS samples,
       count(DISTINCT gene) AS genes
FROM gene_expression GROUP BY ROLLUP (cancer, tumor)"""


def extract_site_cohort(
    spark: SparkSession, data_dir: str, output: str | None = None, site: str = "K7"
) -> DataFrame:
    """Export all stored rows for one site's consenting patients."""
    dataset = Dataset(spark, data_dir)
    cohort_df = cohorts.select_site_cohort(dataset.long_rows, dataset.sheet, site)
    return write_folder(cohort_df, dataset.output(output, "site-cohort"))


SITE_COHORT_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT * FROM gene_expression
WHERE sample_id IN (
    SELECT sample_id FROM current_records WHERE site = 'K7' AND withdrawn IS NOT TRUE)"""


def select_samples_by_expression(
    spark: SparkSession, data_dir: str, conditions: Mapping[str, Bounds] = SIGNATURE
) -> DataFrame:
    """Select the samples whose expression levels satisfy all per-gene ``conditions``."""
    return cohorts.select_by_levels(Dataset(spark, data_dir).long_rows, conditions)


SIGNATURE_SAMPLES_SQL = f"""
WITH {LEVELS_CTE}
SELECT sample_id, coalesce(max(level) FILTER (gene = 'zovak1'), 0) AS zovak1,
       coalesce(max(level) FILTER (gene = 'qimel2'), 0) AS qimel2,
       coalesce(max(level) FILTER (gene = 'xaret6'), 0) AS xaret6
FROM levels GROUP BY sample_id HAVING zovak1 >= 8 AND qimel2 < 7 AND xaret6 < 1"""


def pivot_gene_panel(
    spark: SparkSession, data_dir: str, genes: Sequence[str] = PANEL_GENES
) -> DataFrame:
    """Pivot the long table into a matrix with one column per gene in a small panel."""
    return cohorts.pivot_panel(Dataset(spark, data_dir).long_rows, genes)


_PANEL_COLUMNS = ", ".join(
    f"coalesce(max(expression) FILTER (gene = '{gene}' AND isfinite(expression)), 0) AS {gene}"
    for gene in PANEL_GENES
)
PANEL_MATRIX_SQL = f"""
SELECT sample_id, cancer, tumor, {_PANEL_COLUMNS}
FROM gene_expression WHERE sample_id IS NOT NULL GROUP BY ALL"""


def rebuild_wide_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and write the full sample-by-gene matrix, for tools that need dense profiles."""
    dataset = Dataset(spark, data_dir)
    output = dataset.output(output, "dense-matrix")
    return cohorts.write_dense_matrix(dataset.long_rows, output)


DENSE_MATRIX_SQL = f"""
WITH {LEVELS_CTE}
SELECT sample_id, count(levels.level)::INT AS stored_genes,
       list(dense.level ORDER BY gene) AS expressions
FROM dense LEFT JOIN levels USING (sample_id, gene) GROUP BY sample_id"""


def stratified_sample_draw(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Reproducibly sample one in ``one_in`` patients per cancer and write their full profiles."""
    dataset = Dataset(spark, data_dir)
    selected_samples, cohort_df = cohorts.draw_stratified_sample(
        dataset.long_rows, one_in, seed
    )
    write_folder(cohort_df, dataset.output(output, "sample-draw"))
    return selected_samples
