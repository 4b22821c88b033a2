"""Unpivot a wide sample-by-gene matrix to long format without a shuffle.

Gene columns are first packed into *slices*: one array per matrix row and group of adjacent columns.
Each group gets its own column-pruned scan, so task memory and generated code stay small at any
matrix width. A single generator then explodes all slices, and gene names are looked up by position.
Apply joins and shuffles between the two steps, while each cell takes only eight bytes.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, NumericType, StringType

from genemelt.functions.arrays import string_array
from genemelt.functions.cells import parse_number_sql
from genemelt.functions.names import clean_name, make_unique_names, quoted
from genemelt.model import CANCER_CODE_COLUMNS, LONG_LABELS, MATRIX_LABELS
from genemelt.operators.partitioning import get_parallelism
from genemelt.session import temporary_settings
from genemelt.sources.matrices import Matrix
from genemelt.sources.scratch import checkpoint

# A matrix is often a single row group, which can only be parallelized by column. Narrower slices
# cost more in planning than they save; wider ones need over 32 MB of read buffers per task.
_TARGET_SLICE_COUNT = 8
_MIN_SLICE_WIDTH = 100
_MAX_SLICE_WIDTH = 1000

_BYTES_PER_TASK = 128 << 20


@dataclass(frozen=True)
class GeneColumn:
    """Metadata for a gene column. ``ordinal`` is its 1-based position among the gene columns."""

    ordinal: int
    source_name: str
    gene: str
    collides: bool
    is_text: bool

    def raw_sql(self) -> str:
        """Return a SQL expression for the raw column value."""
        return quoted(self.source_name)

    def number_sql(self) -> str:
        """Return a SQL expression for the column value as a double."""
        return (
            parse_number_sql(self.raw_sql())
            if self.is_text
            else f"DOUBLE({self.raw_sql()})"
        )


@dataclass(frozen=True)
class MeltConfig:
    """Filtering and output options for a melt. Null cells are always dropped.

    Cells are filtered as doubles before the cast, so with float output 1e-50 is stored as zero.
    """

    keep_nan: bool = True
    keep_zero: bool = False
    raw_names: bool = False
    expression_type: str = "double"

    def keeps(self, cell: Column) -> Column:
        condition = cell.isNotNull() if self.keep_zero else cell != 0
        return condition if self.keep_nan else condition & ~F.isnan(cell)


@dataclass(frozen=True)
class Strips:
    """A matrix packed into column slices, as rows of ``sample_id, cancer, tumor, offset, cells``."""

    frame: DataFrame
    columns: Sequence[GeneColumn]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Strips":
        """Apply ``func``, such as a filter, join or repartition, to the packed DataFrame."""
        return replace(self, frame=func(self.frame))

    def cells(self) -> DataFrame:
        """Explode to one row per ``cell``, with its labels and ``position`` in ``columns``."""
        exploded_df = self.frame.select(
            *LONG_LABELS, "offset", F.posexplode_outer("cells").alias("index", "cell")
        )
        position = F.col("offset") + F.col("index")
        return exploded_df.select(*LONG_LABELS, position.alias("position"), "cell")

    def long_rows(self, rule: MeltConfig = MeltConfig()) -> DataFrame:
        """Return the cells retained by ``rule`` in the five-column long table schema."""
        names = string_array(
            c.source_name if rule.raw_names else c.gene for c in self.columns
        )
        # Adding zero normalizes -0.0 to 0.0 and leaves other values unchanged.
        expression = (F.col("cell") + 0.0).cast(rule.expression_type)
        filtered_df = self.cells().where(rule.keeps(F.col("cell")))
        return filtered_df.select(
            *LONG_LABELS,
            names[F.col("position")].alias("gene"),
            expression.alias("expression"),
        )


def get_gene_columns(matrix: Matrix) -> list[GeneColumn]:
    """Return the gene columns in schema order: all columns except the labels and cancer code."""
    fields = [
        f for f in matrix.schema if f.name not in (*MATRIX_LABELS, *CANCER_CODE_COLUMNS)
    ]
    for field in fields:
        if not isinstance(field.dataType, (NumericType, StringType, NullType)):
            raise ValueError(
                f"gene column {field.simpleString()} holds neither numbers nor text"
            )
    genes = make_unique_names(field.name for field in fields)
    keys = [clean_name(field.name).lower() for field in fields]
    key_counts = Counter(keys)
    return [
        GeneColumn(
            ordinal,
            field.name,
            gene,
            key_counts[key] > 1,
            isinstance(field.dataType, StringType),
        )
        for ordinal, (field, gene, key) in enumerate(zip(fields, genes, keys), start=1)
    ]


def pack_gene_columns(
    matrix: Matrix,
    columns: Sequence[GeneColumn] | None = None,
    cell_sql: Callable[[GeneColumn], str] = GeneColumn.number_sql,
    extra_sql: Sequence[str] = (),
) -> Strips:
    """Pack the given gene columns (all by default) into slices. No other gene column is read.

    ``extra_sql`` adds columns derived from a row's labels or its ``_metadata``.
    """
    columns = get_gene_columns(matrix) if columns is None else columns

    def pack_slice(offset: int, group: Sequence[GeneColumn]) -> DataFrame:
        elements_sql = ", ".join(map(cell_sql, group)) or "DOUBLE(NULL)"
        source_names = [column.source_name for column in group]
        select_exprs = [f"{offset} AS offset", f"ARRAY({elements_sql}) AS cells"]
        return matrix.samples(source_names, [*select_exprs, *extra_sql])

    if not columns:
        return Strips(pack_slice(0, []).where(F.lit(False)), columns)
    width = _compute_slice_width(len(matrix.schema), len(columns))
    groups = batched(columns, width)
    return Strips(
        _tree_union([pack_slice(i * width, group) for i, group in enumerate(groups)]),
        columns,
    )


def melt(
    matrix: Matrix,
    columns: Sequence[GeneColumn] | None = None,
    rule: MeltConfig = MeltConfig(),
) -> DataFrame:
    """Unpivot the given gene columns (all by default) to one row per cell retained by ``rule``."""
    return pack_gene_columns(matrix, columns).long_rows(rule)


def melt_sample(matrix: Matrix, sample_id: str) -> DataFrame:
    """Unpivot one sample. Predicate pushdown skips row groups whose statistics exclude its ID."""
    slices = pack_gene_columns(matrix.where(F.col("submitter_id") == sample_id))
    return slices.transform(partial(computed_from, matrix)).long_rows()


def melt_panel(matrix: Matrix, gene_sets_df: DataFrame, set_name: str) -> DataFrame:
    """Unpivot one gene set, keeping measured zeros and reading only the set's columns."""
    columns = get_gene_columns(matrix)
    members_df = (
        gene_sets_df.where(F.col("set_name") == set_name).select("gene").distinct()
    )
    matched_df = members_df.where(
        F.array_contains(string_array(c.gene for c in columns), F.col("gene"))
    )
    panel_genes = {row.gene for row in matched_df.collect()}
    rule = MeltConfig(keep_nan=False, keep_zero=True)
    return melt(
        matrix, [column for column in columns if column.gene in panel_genes], rule
    )


def slice_sized_splits(
    matrix: Matrix, columns_at_a_time: int | None = None
) -> AbstractContextManager[None]:
    """Temporarily size file splits so that one column slice of a split fills a task.

    Spark sizes splits by whole rows. A slice reads a small fraction of those bytes, yet each task
    parses the footer for all columns; at 20,000 genes that takes longer than the melt itself.
    """
    spark, width = matrix.spark, len(matrix.schema)
    num_slices = math.ceil(
        width / _compute_slice_width(width, columns_at_a_time or width)
    )
    tasks_per_slice = math.ceil(
        get_parallelism(spark) / min(num_slices, _TARGET_SLICE_COUNT)
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(num_slices * _BYTES_PER_TASK),
        "spark.sql.files.minPartitionNum": str(tasks_per_slice),
    }
    return temporary_settings(spark, settings)


def computed_from(matrix: Matrix, result: DataFrame) -> DataFrame:
    """Checkpoint ``result`` under ``slice_sized_splits``.

    ``result`` should be smaller than the matrix and read no other files.
    """
    with slice_sized_splits(matrix):
        return checkpoint(result)


def _compute_slice_width(matrix_width: int, packed_width: int) -> int:
    max_width = min(
        max(math.ceil(matrix_width / _TARGET_SLICE_COUNT), _MIN_SLICE_WIDTH),
        _MAX_SLICE_WIDTH,
    )
    return math.ceil(packed_width / math.ceil(packed_width / max_width))


def _tree_union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union as a balanced tree. Spark analyses each intermediate plan, so chaining is quadratic."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return _tree_union(dfs[:mid]).union(_tree_union(dfs[mid:]))
