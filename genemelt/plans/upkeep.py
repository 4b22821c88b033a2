"""Maintenance jobs that update, repair and validate the long table.

Update jobs modify the table at ``output``. If it does not exist, they initialize it with a copy of
the dataset's long table.
"""

from pyspark.sql import DataFrame, SparkSession

from genemelt.operators import health, layout, updates
from genemelt.operators.cohorts import summarize_by_cancer
from genemelt.operators.gene_names import harmonize
from genemelt.operators.ingest.batched import append_batches
from genemelt.operators.ingest.delivery import Delivery
from genemelt.operators.release import publish_release
from genemelt.plans.dataset import Dataset
from genemelt.plans.shared_sql import (
    CURRENT_RECORDS_CTE,
    HAS_VALUE,
    MATRIX_CELLS_CTE,
    LATEST_CELLS_CTE,
)
from genemelt.sources.files import write_folder
from genemelt.sources.tables import Table, open_table


def append_new_samples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Append matrix samples that are not already in the long table."""
    dataset = Dataset(spark, data_dir)
    table = _initialize_table(dataset, output, table_format)
    updates.append_new_samples(table, dataset.matrix)
    return table.read()


TABLE_WITH_NEW_SAMPLES_SQL = f"""
WITH {MATRIX_CELLS_CTE}
SELECT * FROM gene_expression
UNION ALL
SELECT * FROM melted ANTI JOIN gene_expression USING (sample_id) WHERE sample_id IS NOT NULL"""


def replace_resubmitted_samples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Upsert the matrix by sample, replacing resubmitted samples and inserting new ones."""
    dataset = Dataset(spark, data_dir)
    table = _initialize_table(dataset, output, table_format)
    updates.replace_samples(table, dataset.matrix)
    return table.read()


TABLE_WITH_REPLACED_SAMPLES_SQL = f"""
WITH {MATRIX_CELLS_CTE}
SELECT * FROM gene_expression ANTI JOIN expression_matrix ON sample_id = submitter_id
UNION ALL
SELECT * FROM melted WHERE sample_id IS NOT NULL"""


def merge_cell_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Merge cell-level updates, inserts and deletes from the feed into the long table."""
    dataset = Dataset(spark, data_dir)
    table = _initialize_table(dataset, output, table_format)
    updates.merge_corrections(table, dataset.read("expression_feed"))
    return table.read()


CORRECTED_TABLE_SQL = f"""
WITH {LATEST_CELLS_CTE}
SELECT * FROM gene_expression ANTI JOIN winners USING (sample_id, gene)
UNION ALL
SELECT sample_id, cancer, tumor, gene, expression::DOUBLE FROM winners WHERE {HAS_VALUE}"""


def relabel_samples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Apply corrected labels from the sample sheet to all stored rows of each sample."""
    dataset = Dataset(spark, data_dir)
    table = _initialize_table(dataset, output, table_format)
    updates.relabel_samples(table, dataset.sheet)
    return table.read()


RELABELLED_TABLE_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT sample_id, coalesce(record.cancer, cell.cancer) AS cancer,
       coalesce(record.tumor, cell.tumor) AS tumor, gene, expression
FROM gene_expression AS cell LEFT JOIN current_records AS record USING (sample_id)"""


def purge_withdrawn_samples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Delete the rows of patients who withdrew consent, and log them in ``OUTPUT-purged``.

    Fails after the delete if files written by earlier runs still contain such rows.
    """
    dataset = Dataset(spark, data_dir)
    table = _initialize_table(dataset, output, table_format)
    purge_log = open_table(spark, f"{table.path}-purged", table_format)
    updates.purge_withdrawn(table, dataset.sheet, purge_log)
    return table.read()


PURGED_TABLE_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT * FROM gene_expression
ANTI JOIN (SELECT sample_id FROM current_records WHERE withdrawn) USING (sample_id)"""


def roll_back_matrix_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "auto",
) -> DataFrame:
    """Load the matrix into the long table, roll back the load, and summarize each version."""
    dataset = Dataset(spark, data_dir)
    table = _initialize_table(dataset, output, table_format)
    version_before_load = len(table.history()) - 1
    delivery = Delivery.read(spark, dataset.path("expression_matrix"))
    append_batches(delivery, table, concurrent_batches=1)
    table.restore(version_before_load)
    return updates.describe_versions(table)


VERSIONS_SQL = f"""
WITH {MATRIX_CELLS_CTE},
loaded AS (
    SELECT 0 AS batch_no, sample_id FROM gene_expression
    UNION ALL SELECT batch_no, sample_id FROM cells WHERE expression <> 0),
versions AS (
    SELECT 0 AS version_no, 'create' AS operation, 0 AS last_batch
    UNION SELECT batch_no, 'append', batch_no FROM gene_columns
    UNION SELECT max(batch_no) + 1, 'restore', 0 FROM gene_columns)
SELECT version_no, operation, count(*) AS stored_rows, count(DISTINCT sample_id) AS samples,
       count(*) - lag(count(*), 1, 0) OVER (ORDER BY version_no) AS row_change
FROM versions JOIN loaded ON batch_no <= last_batch GROUP BY version_no, operation"""


def sample_consent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sample's row count per source and its consent status from the sample sheet."""
    dataset = Dataset(spark, data_dir)
    source_dfs = {
        "table_rows": dataset.long_rows,
        "matrix_rows": dataset.matrix.samples(),
        "feed_rows": dataset.read("expression_feed"),
    }
    return health.audit_consent(dataset.sheet, source_dfs)


CONSENT_AUDIT_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT sample_id, coalesce(t, 0) AS table_rows, coalesce(m, 0) AS matrix_rows,
       coalesce(f, 0) AS feed_rows,
       CASE WHEN record_id IS NULL THEN 'no_record' WHEN coalesce(t, m, f) IS NULL THEN 'no_data'
            WHEN withdrawn THEN 'withdrawn' ELSE 'ok' END AS status
FROM current_records
FULL JOIN (SELECT sample_id, count(*) AS t FROM gene_expression GROUP BY ALL) USING (sample_id)
FULL JOIN (SELECT submitter_id AS sample_id, count(*) AS m FROM expression_matrix GROUP BY ALL)
    USING (sample_id)
FULL JOIN (SELECT sample_id, count(*) AS f FROM expression_feed GROUP BY ALL) USING (sample_id)
WHERE sample_id IS NOT NULL"""


def compact_rerun_duplicates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Deduplicate the long table into evenly sized files and return distinct rows with counts."""
    dataset = Dataset(spark, data_dir)
    table = open_table(spark, dataset.output(output, "compacted"), table_format)
    distinct_df, _ = layout.compact_table(dataset.long_rows, table)
    return distinct_df


DISTINCT_ROWS_SQL = "SELECT *, count(*) AS copies FROM gene_expression GROUP BY ALL"


def partition_by_cancer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the long table partitioned by cancer and clustered by sample, and return a summary."""
    dataset = Dataset(spark, data_dir)
    output = dataset.output(output, "by-cancer")
    return summarize_by_cancer(layout.write_by_cancer(dataset.long_rows, output))


CANCER_SUMMARY_SQL = """
SELECT cancer, count(*) AS stored_rows, count(DISTINCT sample_id) AS samples,
       min(sample_id) AS first_sample, max(sample_id) AS last_sample
FROM gene_expression GROUP BY cancer"""


def harmonize_gene_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the long table with raw, cleaned and former gene names mapped to approved names."""
    dataset = Dataset(spark, data_dir)
    harmonized_df = harmonize(dataset.long_rows, dataset.read("gene_catalog"))
    return write_folder(harmonized_df, dataset.output(output, "harmonized"))


HARMONIZED_ROWS_SQL = r"""
WITH names AS (
    SELECT gene, gene AS name, 1 AS priority FROM gene_catalog
    UNION SELECT gene, unnest(aliases), 2 FROM gene_catalog),
candidates AS (
    SELECT DISTINCT spelling.gene AS stored_gene, names.gene, priority
    FROM (SELECT DISTINCT gene FROM gene_expression) AS spelling
    JOIN names ON lower(regexp_replace(spelling.gene, '[^\pL\pN_]', '_', 'g'))
                = lower(regexp_replace(name, '[^\pL\pN_]', '_', 'g'))
    QUALIFY priority = min(priority) OVER (PARTITION BY spelling.gene)),
matches AS (
    SELECT stored_gene AS gene, min(gene) AS approved, count(*) AS n, priority
    FROM candidates GROUP BY stored_gene, priority)
SELECT sample_id, cancer, tumor, if(n = 1, approved, gene) AS gene, expression, gene AS stored_gene,
       CASE WHEN n IS NULL THEN 'unknown' WHEN n > 1 THEN 'ambiguous'
            WHEN priority = 1 THEN 'name' ELSE 'alias' END AS matched_by
FROM gene_expression LEFT JOIN matches USING (gene)"""


def publish_curated_release(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "auto",
) -> DataFrame:
    """Publish consented samples with current labels and approved gene names for downstream use."""
    dataset = Dataset(spark, data_dir)
    catalog_df = dataset.read("gene_catalog")
    output = dataset.output(output, "release")
    return publish_release(
        dataset.long_rows, dataset.sheet, catalog_df, output, table_format
    )


RELEASED_ROWS_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT sample_id, record.cancer, record.tumor, gene, max(expression) AS expression
FROM ({HARMONIZED_ROWS_SQL}) JOIN current_records AS record USING (sample_id)
WHERE isfinite(expression) AND expression <> 0 AND withdrawn IS NOT TRUE GROUP BY ALL"""


def sample_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sample for rerun duplicates, incomplete loads and conflicts between loads."""
    return health.check_load_health(Dataset(spark, data_dir).long_rows)


LOAD_HEALTH_SQL = """
WITH marked AS (
    SELECT *, count(*) OVER cell > 1 AS repeated,
           min(expression) OVER cell <> max(expression) OVER cell AS conflicting
    FROM gene_expression WINDOW cell AS (PARTITION BY sample_id, gene)),
samples AS (
    SELECT sample_id, count(*) AS stored_rows, count(DISTINCT gene) AS genes,
           count(DISTINCT gene) FILTER (repeated) AS repeated_genes,
           count(DISTINCT gene) FILTER (conflicting) AS conflicting_genes,
           count(DISTINCT [cancer, tumor]) AS label_pairs
    FROM marked GROUP BY sample_id)
SELECT *, 10 * genes < 9 * median(genes) OVER () AS incomplete FROM samples"""


def reconcile_matrix_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resubmitted matrix samples with their stored rows to preview a replacement."""
    dataset = Dataset(spark, data_dir)
    return health.reconcile(dataset.matrix, dataset.long_rows)


RECONCILIATION_SQL = f"""
WITH {MATRIX_CELLS_CTE},
sent AS (
    SELECT sample_id, gene, max(expression) AS new FROM melted
    WHERE isfinite(expression) GROUP BY ALL),
held AS (
    SELECT sample_id, gene, max(expression) AS old FROM gene_expression
    WHERE isfinite(expression) AND expression <> 0 GROUP BY ALL)
SELECT sample_id, count(*) FILTER (new = old) AS equal_genes,
       count(*) FILTER (new <> old) AS changed_genes,
       count(new) FILTER (old IS NULL) AS only_in_matrix,
       count(old) FILTER (new IS NULL) AS only_in_table
FROM (SELECT sample_id FROM gene_expression INTERSECT SELECT submitter_id FROM expression_matrix)
LEFT JOIN (SELECT * FROM sent FULL JOIN held USING (sample_id, gene)) USING (sample_id)
WHERE sample_id IS NOT NULL GROUP BY sample_id"""


def replicate_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gene's technical noise from replicate measurements."""
    return health.compute_repeatability(Dataset(spark, data_dir).long_rows)


REPEATABILITY_SQL = """
WITH replicates AS (
    SELECT *, expression - avg(expression) OVER cell AS difference
    FROM (SELECT DISTINCT sample_id, gene, expression FROM gene_expression
          WHERE sample_id IS NOT NULL AND isfinite(expression))
    WINDOW cell AS (PARTITION BY sample_id, gene) QUALIFY count(*) OVER cell > 1)
SELECT gene, count(DISTINCT sample_id) AS samples, count(*) AS measurements,
       sqrt(sum(difference ** 2) / (measurements - samples)) AS pooled_sd
FROM replicates GROUP BY gene"""


def _initialize_table(dataset: Dataset, path: str | None, table_format: str) -> Table:
    table = open_table(dataset.spark, dataset.output(path, "long-table"), table_format)
    if not table.exists():
        table.append(dataset.long_rows)
    return table
