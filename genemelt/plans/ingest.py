"""Jobs that convert delivered wide matrices to long format."""

from pyspark.sql import DataFrame, SparkSession

from genemelt.operators.health import verify_ingest
from genemelt.operators.ingest.batched import DEFAULT_BATCH_SIZE, ingest_matrix
from genemelt.operators.ingest.chunked import DEFAULT_CHUNK_ROWS, append_chunks
from genemelt.operators.ingest.delivery import Delivery
from genemelt.operators.ingest.export import DEFAULT_NUM_FILES, export_long
from genemelt.operators.ingest.landing import ingest_lines, land_lines
from genemelt.operators.ingest.melt import melt_panel
from genemelt.plans.dataset import Dataset
from genemelt.plans.shared_sql import (
    CSV_FIELDS_CTE,
    MATRIX_CELLS_CTE,
    FLOAT_CAST_EXPR,
    NUMBER_PATTERN,
)
from genemelt.sources.tables import open_table


def ingest_matrix_batched(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    table_format: str = "parquet",
) -> DataFrame:
    """Append the wide matrix to a long table in batches of gene columns; return that table."""
    dataset = Dataset(spark, data_dir)
    output = dataset.output(output, "long-table")
    ingest_matrix(
        spark, dataset.path("expression_matrix"), output, batch_size, table_format
    )
    return open_table(spark, output, table_format).read()


LONG_ROWS_SQL = f"WITH {MATRIX_CELLS_CTE} SELECT * FROM melted"


def ingest_and_verify(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Ingest the matrix and verify per gene that the stored rows exactly match the source cells."""
    stored_df = ingest_matrix_batched(
        spark, data_dir, output, table_format=table_format
    )
    return verify_ingest(Dataset(spark, data_dir).matrix, stored_df)


VERIFIED_GENES_SQL = f"""
WITH {MATRIX_CELLS_CTE}
SELECT gene, count(*) AS expected_rows, count(*) AS stored_rows, true AS same
FROM melted GROUP BY gene"""


def ingest_matrix_chunked(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    chunks_per_append: int | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Append the matrix to a float table in chunks of samples, logging each to a progress table."""
    dataset = Dataset(spark, data_dir)
    output = dataset.output(output, "chunked-ingest")
    table = open_table(spark, f"{output}/long", table_format)
    progress_table = open_table(spark, f"{output}/progress", table_format)
    delivery = Delivery.read(spark, dataset.path("expression_matrix"))
    append_chunks(
        delivery, table, progress_table, chunk_rows, chunks_per_append=chunks_per_append
    )
    return table.read()


RAW_NAMED_FLOAT_ROWS_SQL = f"""
WITH {MATRIX_CELLS_CTE}
SELECT sample_id, cancer, tumor, source_name AS gene, {FLOAT_CAST_EXPR} AS expression
FROM cells WHERE expression <> 0 AND NOT isnan(expression)"""


def ingest_progress_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    chunks_per_append: int | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Run the chunked ingest and return its log of per-chunk counts, progress and timings."""
    output = Dataset(spark, data_dir).output(output, "chunked-ingest")
    ingest_matrix_chunked(
        spark, data_dir, output, chunk_rows, chunks_per_append, table_format
    )
    return open_table(spark, f"{output}/progress", table_format).read().drop("samples")


def export_long_parquet(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int = DEFAULT_NUM_FILES,
) -> DataFrame:
    """Export the matrix in single-precision long format as evenly sized Parquet files."""
    dataset = Dataset(spark, data_dir)
    output = dataset.output(output, "long-export")
    return export_long(dataset.matrix, output, files)


FLOAT_ROWS_SQL = f"WITH {MATRIX_CELLS_CTE} SELECT * REPLACE ({FLOAT_CAST_EXPR} AS expression) FROM melted"


def melt_gene_panel(
    spark: SparkSession, data_dir: str, set_name: str = "core_panel"
) -> DataFrame:
    """Melt one gene set directly from the wide matrix to long format, keeping measured zeros."""
    dataset = Dataset(spark, data_dir)
    return melt_panel(dataset.matrix, dataset.read("gene_sets"), set_name)


PANEL_ROWS_SQL = f"""
WITH {MATRIX_CELLS_CTE}
SELECT sample_id, cancer, tumor, gene, if(expression = 0, 0, expression) AS expression
FROM cells
WHERE NOT isnan(expression)
  AND gene IN (SELECT gene FROM gene_sets WHERE set_name = 'core_panel')"""


def land_csv_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land CSV deliveries as typed rows and quarantine invalid lines; return each line's status."""
    dataset = Dataset(spark, data_dir)
    lines = dataset.read("matrix_csv_lines")
    landed = land_lines(lines, dataset.output(output, "landing"))
    return landed.lines.stored.drop("line_text", "outcome")


_LANDED_LINES_CTE = f"""
{CSV_FIELDS_CTE},
checked AS (
    SELECT line.*, header.fields AS names,
           CASE WHEN header.has_labels IS NOT TRUE THEN 'bad_header'
                WHEN line.line_text = '' THEN 'blank'
                WHEN line.line_text = header.line_text THEN 'repeated_header'
                WHEN len(line.fields) <> len(header.fields) THEN 'malformed'
                ELSE 'landed' END AS status
    FROM split AS line LEFT JOIN headers AS header USING (file_name)
    WHERE line.line_no <> 1),
landed AS (
    SELECT file_name, line_no,
           nullif(fields[list_position(names, 'submitter_id')], '') AS submitter_id,
           nullif(fields[list_position(names, 'cancer')], '') AS cancer,
           nullif(fields[list_position(names, 'tumor')], '') AS tumor,
           [pair[1] FOR pair IN pairs] AS genes,
           [if(regexp_full_match(pair[2], '{NUMBER_PATTERN}')
               AND isfinite(TRY_CAST(pair[2] AS DOUBLE)), TRY_CAST(pair[2] AS DOUBLE), NULL)
            FOR pair IN pairs] AS expressions
    FROM (SELECT *, [pair FOR pair IN list_zip(names, fields)
                     IF pair[1] NOT IN ('submitter_id', 'cancer', 'tumor', 'cancer#')] AS pairs
          FROM checked WHERE status = 'landed'))"""

LINE_OUTCOMES_SQL = f"""
WITH {_LANDED_LINES_CTE}
SELECT file_name, line_no, status, submitter_id, cancer, tumor, genes, expressions
FROM checked LEFT JOIN landed USING (file_name, line_no)"""


def csv_to_long_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Land CSV deliveries, melt them into a long table and count its rows; return that table."""
    dataset = Dataset(spark, data_dir)
    output = dataset.output(output, "csv-ingest")
    table = open_table(spark, f"{output}/long", table_format)
    ingest_lines(dataset.read("matrix_csv_lines"), f"{output}/landing", table)
    return table.read()


CSV_LONG_ROWS_SQL = rf"""
WITH {_LANDED_LINES_CTE},
cells AS (
    SELECT *, regexp_replace(unnest(genes), '[^\pL\pN_]', '_', 'g') AS clean,
           unnest(expressions) AS expression, generate_subscripts(genes, 1) AS place
    FROM landed),
numbered AS (
    SELECT * EXCLUDE (genes, expressions),
           row_number() OVER (PARTITION BY file_name, line_no, lower(clean) ORDER BY place) AS n
    FROM cells)
SELECT submitter_id AS sample_id, cancer, tumor, if(n = 1, clean, clean || '_' || n) AS gene,
       expression
FROM numbered WHERE expression <> 0"""
