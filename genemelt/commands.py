"""General-purpose commands that operate on user-supplied paths.

The CLI is generated from these signatures and displays any DataFrame that a command returns.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from genemelt.operators import layout, lookup, smoke
from genemelt.operators.ingest.batched import DEFAULT_BATCH_SIZE, ingest_matrix
from genemelt.operators.ingest.chunked import DEFAULT_CHUNK_ROWS, append_chunks
from genemelt.operators.ingest.delivery import Delivery
from genemelt.operators.ingest.export import DEFAULT_NUM_FILES, export_long
from genemelt.operators.ingest.landing import ingest_lines
from genemelt.operators.updates import describe_versions
from genemelt.sources.client import DEFAULT_ROW_LIMIT
from genemelt.sources.csv_files import read_csv_lines
from genemelt.sources.files import validate_output_path
from genemelt.sources.matrices import Matrix
from genemelt.sources.tables import open_table, read_table
from genemelt.streaming.matrix import ingest_matrix_stream
from genemelt.streaming.runner import StreamOutput, await_queries

log = logging.getLogger(__name__)


def ingest(
    spark: SparkSession,
    matrix: str,
    table: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    table_format: str = "parquet",
    delivery: str | None = None,
) -> None:
    """Append a wide Parquet matrix to a long-format table in batches of gene columns.

    Rerunning resumes an interrupted ingest and picks up new files. A modified file requires a new
    delivery name.
    """
    ingest_matrix(spark, matrix, table, batch_size, table_format, delivery)


def ingest_chunks(
    spark: SparkSession,
    matrix: str,
    table: str,
    progress: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    chunks_per_append: int | None = None,
    table_format: str = "parquet",
    delivery: str | None = None,
) -> None:
    """Append a matrix to a float table in chunks of samples, tracking them in a progress table."""
    tables = [open_table(spark, path, table_format) for path in (table, progress)]
    options = {"chunks_per_append": chunks_per_append, "delivery_name": delivery}
    append_chunks(Delivery.read(spark, matrix), *tables, chunk_rows, **options)


def ingest_csv(
    spark: SparkSession,
    files: str,
    landing: str,
    table: str,
    table_format: str = "parquet",
) -> None:
    """Land CSV matrices, quarantine malformed lines and append new files to a long-format table."""
    target_table = open_table(spark, table, table_format)
    ingest_lines(
        read_csv_lines(spark, files), validate_output_path(landing, files), target_table
    )


def watch(
    spark: SparkSession,
    folder: str,
    output: str,
    interval: str | None = None,
    table_format: str = "parquet",
) -> None:
    """Stream matrix files from a directory into the table OUTPUT/long, ingesting each file once.

    With a trigger interval such as "1 minute", the stream runs indefinitely. Without one, it
    processes the available new files and stops.
    """
    await_queries(
        ingest_matrix_stream(
            folder, StreamOutput(spark, output, table_format, interval)
        )
    )


def export(
    spark: SparkSession, matrix: str, folder: str, files: int = DEFAULT_NUM_FILES
) -> None:
    """Overwrite a directory with a matrix in long format, as plain single-precision Parquet."""
    export_long(Matrix.read(spark, matrix), validate_output_path(folder, matrix), files)


def compact(spark: SparkSession, table: str, table_format: str = "parquet") -> None:
    """Deduplicate a long-format table and rewrite it sorted by sample for fast lookups."""
    target_table = open_table(spark, table, table_format)
    layout.compact_table(target_table.read(), target_table)


def versions(
    spark: SparkSession, table: str, table_format: str = "parquet"
) -> DataFrame:
    """Show the operation, row count and sample count for each version of a long-format table."""
    return describe_versions(open_table(spark, table, table_format)).orderBy(
        "version_no"
    )


def restore(
    spark: SparkSession, table: str, version: int, table_format: str = "parquet"
) -> None:
    """Roll a table back to an earlier version by committing its rows as a new version."""
    open_table(spark, table, table_format).restore(version)


def unused_files(
    spark: SparkSession, table: str, table_format: str = "parquet"
) -> None:
    """Print a table's unreferenced files, which are safe to delete while no job uses the table."""
    for file in open_table(spark, table, table_format).unused_files():
        print(file)


def load(
    spark: SparkSession,
    table: str,
    sample_id: str,
    table_format: str = "parquet",
    max_rows: int = DEFAULT_ROW_LIMIT,
) -> None:
    """Count a long-format table's rows, fetch one sample and show its shape and first 20 rows."""
    lookup.load_sample(spark, table, sample_id, table_format, max_rows)


def query(
    spark: SparkSession, table: str, statement: str, table_format: str = "parquet"
) -> DataFrame:
    """Run a SQL statement with a long-format table registered as the view "genomic"."""
    read_table(spark, table, table_format).createOrReplaceTempView(lookup.DEFAULT_VIEW)
    return spark.sql(statement)


def check_storage(
    spark: SparkSession, table: str, rows: int = 1000, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite a test table with typed rows and verify that they round-trip unchanged."""
    expected_df = smoke.generate_typed_rows(spark, rows)
    actual_df = smoke.round_trip(expected_df, open_table(spark, table, table_format))
    if (
        not expected_df.exceptAll(actual_df)
        .union(actual_df.exceptAll(expected_df))
        .isEmpty()
    ):
        raise RuntimeError(
            f"{table} did not give back the rows that were written to it"
        )
    log.info("%d rows came back unchanged from %s", rows, table)
    return actual_df


def pi(spark: SparkSession, points: int = 200_000, seed: int = 0) -> DataFrame:
    """Estimate pi by Monte Carlo sampling as a cluster smoke test."""
    return smoke.estimate_pi(smoke.generate_random_points(spark, points, seed))
