"""Profile and validate a wide matrix before ingestion.

Per-gene statistics come from one small aggregation over exploded cells rather than one aggregate
expression per gene: plans stay small at 20,000 columns, and only partial aggregates are shuffled.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genemelt.functions.arrays import string_array
from genemelt.functions.cells import (
    NUMERIC_TEXT_PATTERN,
    is_blank,
    is_finite,
    is_usable,
)
from genemelt.operators.ingest.batched import DEFAULT_BATCH_SIZE
from genemelt.operators.ingest.chunked import DEFAULT_CHUNK_ROWS
from genemelt.operators.ingest.melt import (
    GeneColumn,
    computed_from,
    get_gene_columns,
    pack_gene_columns,
    slice_sized_splits,
)
from genemelt.operators.joins import Lookup, join_null_safe
from genemelt.session import temporary_settings
from genemelt.sources.files import Triage
from genemelt.sources.matrices import Matrix


def build_gene_dimension(
    matrix: Matrix, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return each gene column's ordinal, raw and cleaned names, collision flag and batch number."""
    columns = get_gene_columns(matrix)
    data = {
        "ordinal": [column.ordinal for column in columns],
        "source_name": [column.source_name for column in columns],
        "gene": [column.gene for column in columns],
        "collides": [column.collides for column in columns],
        "batch_no": [math.ceil(column.ordinal / batch_size) for column in columns],
    }
    schema = (
        "ordinal int, source_name string, gene string, collides boolean, batch_no int"
    )
    return matrix.spark.createDataFrame(pa.table(data), schema)


def compute_matrix_shape(
    matrix: Matrix,
    batch_size: int = DEFAULT_BATCH_SIZE,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Return one row with the matrix shape, batch and chunk counts, and expected long row count."""
    columns = get_gene_columns(matrix)
    with slice_sized_splits(matrix):
        num_long_rows = (
            pack_gene_columns(matrix, columns).cells().where(F.col("cell") != 0).count()
        )
    return (
        matrix.samples()
        .agg(F.count("*").alias("matrix_rows"))
        .select(
            "matrix_rows",
            F.lit(len(matrix.schema)).alias("matrix_columns"),
            F.lit(len(columns)).alias("gene_columns"),
            F.lit(math.ceil(len(columns) / batch_size)).alias("batches"),
            F.ceil(F.col("matrix_rows") / chunk_rows).alias("chunks"),
            F.lit(num_long_rows).cast("bigint").alias("long_rows"),
            F.try_divide(
                F.lit(num_long_rows), F.col("matrix_rows") * len(columns)
            ).alias("density"),
        )
    )


def profile_gene_columns(matrix: Matrix) -> DataFrame:
    """Return per-gene null, non-finite and zero counts, and the min, max and mean of the rest."""
    cell = F.col("cell")
    usable_value = F.when(is_usable(cell), cell)
    conditions = {
        "null_cells": cell.isNull(),
        "nonfinite_cells": ~is_finite(cell),
        "zero_cells": cell == 0,
    }
    stats = {
        "min_expression": F.min(usable_value),
        "max_expression": F.max(usable_value),
        "mean_expression": F.avg(usable_value),
    }
    return _aggregate_per_gene(matrix, conditions, stats).select(
        "source_name", *conditions, *stats
    )


def compute_narrowing_loss(matrix: Matrix) -> DataFrame:
    """Measure the per-gene precision loss from casting finite non-zero cells to float."""
    cell = F.when(is_usable(F.col("cell")), F.col("cell"))
    narrowed = cell.cast("float").cast("double")
    conditions = {
        "usable_cells": cell.isNotNull(),
        "changed_cells": narrowed != cell,
        "to_zero": narrowed == 0,
        "to_infinity": ~is_finite(narrowed),
    }
    relative_error = F.when(is_usable(narrowed), F.abs((narrowed - cell) / cell))
    stats = {"max_relative_error": F.max(relative_error)}
    return _aggregate_per_gene(matrix, conditions, stats).select(
        "source_name", *conditions, *stats
    )


def find_unparseable_cells(matrix: Matrix) -> DataFrame:
    """Return the cells that ingestion would drop as non-numeric. Reads only string columns."""
    text_columns = [column for column in get_gene_columns(matrix) if column.is_text]
    source_names = string_array(column.source_name for column in text_columns)
    cells_df = pack_gene_columns(matrix, text_columns, GeneColumn.raw_sql).cells()
    return cells_df.select(
        F.col("sample_id").alias("submitter_id"),
        source_names[F.col("position")].alias("source_name"),
        F.col("cell").cast("string").alias("raw_text"),
    ).where(~F.col("raw_text").rlike(NUMERIC_TEXT_PATTERN))


def audit_batches(matrix: Matrix, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Count the null, unparseable, zero and retained cells in each ingest batch."""
    cell = F.col("cell")
    conditions = {"empty": cell.isNull(), "zero": cell == 0, "kept": cell != 0}
    unparseable_df = (
        find_unparseable_cells(matrix)
        .groupBy("source_name")
        .agg(F.count("*").alias("unreadable"))
    )
    genes_df = _aggregate_per_gene(matrix, conditions, {}, batch_size).join(
        unparseable_df, "source_name", "left"
    )
    num_unparseable = F.coalesce("unreadable", F.lit(0))
    return genes_df.groupBy("batch_no").agg(
        F.count("*").cast("int").alias("gene_columns"),
        F.sum(F.col("empty") + F.col("zero") + F.col("kept")).alias("cells"),
        F.sum(F.col("empty") - num_unparseable).alias("null_cells"),
        F.sum(num_unparseable).alias("unreadable_cells"),
        F.sum("zero").alias("zero_cells"),
        F.sum("kept").alias("kept_cells"),
        (100.0 * F.max("ordinal") / len(get_gene_columns(matrix))).alias(
            "percent_done"
        ),
    )


def validate_rows(matrix: Matrix, path: str) -> Triage:
    """Write the matrix to ``path``, quarantining invalid rows.

    A row is invalid if it has a missing or duplicate ID, a missing label, or no usable values.
    Every row keeps all its columns and gains ``usable_cells`` and ``status``.
    """
    usable_cells = _count_usable(get_gene_columns(matrix))
    ids_df = (
        matrix.labels_and()
        .groupBy("submitter_id")
        .agg((F.count("*") > 1).alias("_repeated"))
    )
    duplicate_ids = Lookup.of(ids_df.where("_repeated"))
    flagged_df = join_null_safe(
        matrix.whole(), duplicate_ids.side, ["submitter_id"], "left"
    )
    status = (
        F.when(is_blank(F.col("submitter_id")), "missing_id")
        .when(F.col("_repeated"), "repeated_id")
        .when(is_blank(F.col("cancer")) | is_blank(F.col("tumor")), "missing_label")
        .when(F.col("usable_cells") == 0, "no_values")
        .otherwise("ok")
    )
    with_counts_df = flagged_df.select("*", usable_cells.alias("usable_cells"))
    validated_df = with_counts_df.select("*", status.alias("status")).drop("_repeated")
    with temporary_settings(matrix.spark, _get_wide_row_settings(len(matrix.schema))):
        return Triage.write(validated_df, F.col("status") == "ok", path)


def _get_wide_row_settings(width: int) -> dict[str, str]:
    """Return Spark settings for wide rows; the defaults suit a few hundred columns at most."""
    return {
        # The default batch of 4,096 rows would use 700 MB per task at 20,000 genes.
        "spark.sql.parquet.columnarReaderBatchSize": str(
            min(math.ceil(2**20 / width), 4096)
        ),
        # Each task generates code for every column up front; larger splits amortize that cost.
        "spark.sql.files.openCostInBytes": str(width << 12),
        "spark.sql.files.maxPartitionBytes": str(max(width << 16, 128 << 20)),
    }


def _count_usable(columns: Sequence[GeneColumn]) -> Column:
    cells = F.expr(f"ARRAY({', '.join(column.number_sql() for column in columns)})")
    return F.size(F.filter(cells.cast("array<double>"), is_usable))


def _aggregate_per_gene(
    matrix: Matrix,
    conditions: dict[str, Column],
    stats: dict[str, Column],
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Return the gene dimension with a cell count per condition and the ``stats`` aggregates."""
    agg_exprs = {
        name: F.count_if(condition) for name, condition in conditions.items()
    } | stats
    by_gene = (
        pack_gene_columns(matrix)
        .cells()
        .groupBy((F.col("position") + 1).alias("ordinal"))
    )
    stats_df = by_gene.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    genes_df = build_gene_dimension(matrix, batch_size)
    return genes_df.join(computed_from(matrix, stats_df), "ordinal", "left").fillna(
        0, list(conditions)
    )
