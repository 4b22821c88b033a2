"""Jobs that profile and validate deliveries before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from genemelt.model import MATRIX_LABELS
from genemelt.operators.analysis.drift import compute_distribution_shift
from genemelt.operators.ingest import inspection
from genemelt.operators.ingest.landing import check_headers
from genemelt.plans.dataset import Dataset
from genemelt.plans.shared_sql import CSV_FIELDS_CTE, MATRIX_CELLS_CTE, FLOAT_CAST_EXPR
from genemelt.sources.files import write_folder


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matrix's shape and the expected number of batches, chunks and long rows."""
    return inspection.compute_matrix_shape(Dataset(spark, data_dir).matrix)


MATRIX_SHAPE_SQL = f"""
WITH {MATRIX_CELLS_CTE},
sizes AS (
    SELECT (SELECT count(*) FROM expression_matrix) AS matrix_rows,
           (SELECT count(*) FROM (DESCRIBE expression_matrix))::INT AS matrix_columns,
           (SELECT count(*) FROM gene_columns)::INT AS gene_columns,
           (SELECT count(*) FROM melted) AS long_rows)
SELECT matrix_rows, matrix_columns, gene_columns, ceil(gene_columns / 300)::INT AS batches,
       ceil(matrix_rows / 100)::BIGINT AS chunks, long_rows,
       long_rows / nullif(matrix_rows * gene_columns, 0) AS density
FROM sizes"""


def gene_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mapping from the matrix's raw column names to gene names and ingest batches."""
    dataset = Dataset(spark, data_dir)
    mapping = inspection.build_gene_dimension(dataset.matrix)
    return write_folder(mapping.coalesce(1), dataset.output(output, "gene-dimension"))


GENE_DIMENSION_SQL = f"""
WITH {MATRIX_CELLS_CTE}
SELECT ordinal::INT AS ordinal, source_name, gene, collides, batch_no FROM gene_columns"""


def ingest_batch_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the counts of retained, dropped and unparseable cells for each ingest batch."""
    dataset = Dataset(spark, data_dir)
    audit = inspection.audit_batches(dataset.matrix)
    return write_folder(audit, dataset.output(output, "batch-audit"))


BATCH_AUDIT_SQL = f"""
WITH {MATRIX_CELLS_CTE}
SELECT gene_columns.batch_no, count(DISTINCT ordinal)::INT AS gene_columns, count(row_no) AS cells,
       count(row_no) - count(raw_text) AS null_cells,
       count(raw_text) - count(expression) AS unreadable_cells,
       count(*) FILTER (expression = 0) AS zero_cells,
       count(*) FILTER (expression <> 0) AS kept_cells,
       100 * max(ordinal) / max(max(ordinal)) OVER () AS percent_done
FROM gene_columns LEFT JOIN cells USING (ordinal) GROUP BY gene_columns.batch_no"""


def validate_matrix_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write matrix rows with a unique sample ID, labels and usable values; quarantine the rest."""
    dataset = Dataset(spark, data_dir)
    output = dataset.output(output, "validated-matrix")
    validation_result = inspection.validate_rows(dataset.matrix, output)
    return validation_result.stored.select(*MATRIX_LABELS, "usable_cells", "status")


ROW_STATUS_SQL = f"""
WITH {MATRIX_CELLS_CTE},
counted AS (
    SELECT sample_id AS submitter_id, cancer, tumor,
           count(*) FILTER (isfinite(expression) AND expression <> 0)::INT AS usable_cells
    FROM cells GROUP BY row_no, sample_id, cancer, tumor)
SELECT *, CASE WHEN coalesce(trim(submitter_id, ' '), '') = '' THEN 'missing_id'
               WHEN count(*) OVER (PARTITION BY submitter_id) > 1 THEN 'repeated_id'
               WHEN (trim(cancer, ' ') <> '' AND trim(tumor, ' ') <> '') IS NOT TRUE
                   THEN 'missing_label'
               WHEN usable_cells = 0 THEN 'no_values'
               ELSE 'ok' END AS status
FROM counted"""


def unreadable_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine text cells that cannot be parsed as numbers and would be dropped on ingest."""
    dataset = Dataset(spark, data_dir)
    unparseable_df = inspection.find_unparseable_cells(dataset.matrix)
    return write_folder(unparseable_df, dataset.output(output, "unreadable-cells"))


UNREADABLE_CELLS_SQL = f"""
WITH {MATRIX_CELLS_CTE}
SELECT sample_id AS submitter_id, source_name, raw_text
FROM cells WHERE raw_text IS NOT NULL AND expression IS NULL"""


def float_narrowing_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-gene precision loss from a float cast, to choose between double and float."""
    return inspection.compute_narrowing_loss(Dataset(spark, data_dir).matrix)


NARROWING_LOSS_SQL = f"""
WITH {MATRIX_CELLS_CTE},
usable AS (
    SELECT source_name, expression, {FLOAT_CAST_EXPR}::DOUBLE AS narrowed
    FROM cells WHERE isfinite(expression) AND expression <> 0)
SELECT source_name, count(expression) AS usable_cells,
       count(*) FILTER (narrowed <> expression) AS changed_cells,
       count(*) FILTER (narrowed = 0) AS to_zero,
       count(*) FILTER (isinf(narrowed)) AS to_infinity,
       max(abs(narrowed - expression) / abs(expression))
           FILTER (isfinite(narrowed) AND narrowed <> 0) AS max_relative_error
FROM gene_columns LEFT JOIN usable USING (source_name) GROUP BY source_name"""


def matrix_gene_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every gene column of the matrix to detect empty, all-zero or corrupt columns."""
    return inspection.profile_gene_columns(Dataset(spark, data_dir).matrix)


GENE_PROFILE_SQL = f"""
WITH {MATRIX_CELLS_CTE},
marked AS (
    SELECT *, if(isfinite(expression) AND expression <> 0, expression, NULL) AS usable FROM cells)
SELECT source_name, count(row_no) - count(expression) AS null_cells,
       count(*) FILTER (NOT isfinite(expression)) AS nonfinite_cells,
       count(*) FILTER (expression = 0) AS zero_cells,
       min(usable) AS min_expression, max(usable) AS max_expression, avg(usable) AS mean_expression
FROM gene_columns LEFT JOIN marked USING (source_name) GROUP BY source_name"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each gene's distribution shift between the matrix and the long table."""
    dataset = Dataset(spark, data_dir)
    return compute_distribution_shift(dataset.matrix, dataset.long_rows)


DELIVERY_DRIFT_SQL = f"""
WITH {MATRIX_CELLS_CTE},
binned AS (
    SELECT gene, is_new, floor(least(greatest(expression, -8), 32) * 8) / 8 AS level
    FROM (SELECT *, true AS is_new FROM melted UNION ALL SELECT *, false FROM gene_expression)
    WHERE isfinite(expression) AND expression <> 0),
gaps AS (
    SELECT *, count(*) FILTER (is_new) OVER up_to / count(*) FILTER (is_new) OVER everyone
              - count(*) FILTER (NOT is_new) OVER up_to / count(*) FILTER (NOT is_new) OVER everyone
              AS gap
    FROM binned WINDOW everyone AS (PARTITION BY gene), up_to AS (PARTITION BY gene ORDER BY level))
SELECT gene, count(*) FILTER (is_new) AS new_cells, count(*) FILTER (NOT is_new) AS old_cells,
       avg(level) FILTER (is_new) - avg(level) FILTER (NOT is_new) AS mean_shift,
       max(abs(gap)) AS distance
FROM gaps GROUP BY gene HAVING new_cells > 0 AND old_cells > 0"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in delivered files: missing labels, colliding and unknown gene names."""
    dataset = Dataset(spark, data_dir)
    return check_headers(dataset.read("matrix_csv_lines"), dataset.read("gene_catalog"))


HEADER_CHECK_SQL = rf"""
WITH {CSV_FIELDS_CTE},
cleaned AS (
    SELECT *, (SELECT coalesce(list(lower(gene)), []) FROM gene_catalog) AS known,
           [lower(regexp_replace(name, '[^\pL\pN_]', '_', 'g')) FOR name IN fields
            IF name NOT IN ('submitter_id', 'cancer', 'tumor', 'cancer#')] AS genes
    FROM headers)
SELECT file_name, has_labels, len(genes)::INT AS gene_fields,
       len([a FOR a IN genes IF len([b FOR b IN genes IF a = b]) > 1])::INT AS colliding_fields,
       len([gene FOR gene IN genes IF NOT list_contains(known, gene)])::INT AS unknown_fields
FROM cleaned"""
