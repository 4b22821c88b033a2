"""Post-load data quality checks for the long table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.functions.cells import is_usable
from genemelt.model import CELL_KEY, LONG_COLUMNS, LONG_LABELS
from genemelt.operators.ingest.melt import computed_from, melt, pack_gene_columns
from genemelt.operators.joins import Lookup, join_null_safe
from genemelt.operators.medians import compute_medians
from genemelt.operators.profiles import measurements
from genemelt.operators.repeats import count_rows_and_genes, split_by_duplicate_genes
from genemelt.operators.revisions import get_current_records
from genemelt.sources.matrices import Matrix
from genemelt.sources.scratch import checkpoint

# Row hashes are truncated so their sum cannot overflow, even over a trillion rows of one gene.
_CHECKSUM_BITS = 24


def check_load_health(long_df: DataFrame) -> DataFrame:
    """Count duplicate genes, genes with conflicting values and distinct label pairs per sample.

    A sample is ``incomplete`` if its gene count is below 90% of the median across samples.
    """
    counts = checkpoint(count_rows_and_genes(long_df))
    with_duplicates_df, _ = split_by_duplicate_genes(long_df, counts)
    cells = with_duplicates_df.groupBy(*CELL_KEY).agg(
        F.count("*").alias("copies"),
        (F.min("expression") != F.max("expression")).alias("conflict"),
    )
    duplicate_counts = cells.groupBy("sample_id").agg(
        F.count_if(F.col("copies") > 1).alias("repeated_genes"),
        F.count_if("conflict").alias("conflicting_genes"),
    )
    labels_by_sample = long_df.select(*LONG_LABELS).distinct().groupBy("sample_id")
    label_counts = labels_by_sample.agg(F.count("*").alias("label_pairs"))
    stats = join_null_safe(counts, duplicate_counts, ["sample_id"], "left").fillna(0)
    median_gene_count = compute_medians(counts, [], F.col("genes")).first().median or 0
    incomplete = 10 * F.col("genes") < 9 * median_gene_count
    return join_null_safe(stats, label_counts, ["sample_id"]).withColumn(
        "incomplete", incomplete
    )


def reconcile(matrix: Matrix, long_df: DataFrame) -> DataFrame:
    """Count equal, changed and unmatched genes for each sample in both the matrix and the table.

    Each side uses the maximum finite, non-zero value per sample and gene.
    """
    source_ids = matrix.samples().select("sample_id").dropna().distinct()
    common_ids = Lookup.of(
        source_ids.join(long_df.select("sample_id").distinct(), "sample_id", "semi")
    )

    def filter_to_common(df: DataFrame) -> DataFrame:
        # After a plain equi-join, Spark would reuse the sample_id partitioning for the aggregation
        # and would not split a skewed sample.
        return join_null_safe(df, common_ids.side, ["sample_id"], "semi")

    value = F.when(is_usable(F.col("expression")), F.col("expression"))
    strips = pack_gene_columns(matrix).transform(
        lambda df: computed_from(matrix, filter_to_common(df))
    )
    source_df = strips.long_rows().select(*CELL_KEY, value.alias("new"))
    target_df = filter_to_common(long_df).select(*CELL_KEY, value.alias("old"))
    by_cell = source_df.unionByName(target_df, allowMissingColumns=True).groupBy(
        *CELL_KEY
    )
    cells = by_cell.agg(F.max("new").alias("new"), F.max("old").alias("old"))
    return cells.groupBy("sample_id").agg(
        F.count_if(cells.new == cells.old).alias("equal_genes"),
        F.count_if(cells.new != cells.old).alias("changed_genes"),
        F.count_if(cells.new.isNotNull() & cells.old.isNull()).alias("only_in_matrix"),
        F.count_if(cells.new.isNull() & cells.old.isNotNull()).alias("only_in_table"),
    )


def compute_repeatability(long_df: DataFrame) -> DataFrame:
    """Estimate each gene's technical noise as a pooled standard deviation.

    Only samples with multiple distinct measurements of the gene contribute.
    """
    with_duplicates_df, _ = split_by_duplicate_genes(measurements(long_df))
    distinct_df = with_duplicates_df.select(*CELL_KEY, "expression").distinct()
    cells = distinct_df.groupBy(*CELL_KEY).agg(
        F.count("*").alias("values"), F.var_pop("expression").alias("variance")
    )
    sum_squares = F.sum(cells["values"] * cells.variance)
    dof = F.sum(cells["values"] - 1)
    by_gene = cells.where(cells["values"] > 1).groupBy("gene")
    return by_gene.agg(
        F.count("*").alias("samples"),
        F.sum("values").alias("measurements"),
        F.sqrt(sum_squares / dof).alias("pooled_sd"),
    )


def verify_ingest(matrix: Matrix, long_df: DataFrame) -> DataFrame:
    """Return ``expected_rows``, ``stored_rows`` and whether the rows match (``same``) per gene.

    Rows are compared using an order-independent checksum, the sum of their hashes. Neither side is
    sorted, and the shuffle moves one row per gene and task.
    """
    row_hash = F.shiftright(F.xxhash64(*LONG_COLUMNS), 64 - _CHECKSUM_BITS)

    def compute_checksums(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("gene").agg(
            F.count("*").alias(f"{prefix}_rows"), F.sum(row_hash).alias(f"{prefix}_sum")
        )

    expected_df = computed_from(matrix, compute_checksums(melt(matrix), "expected"))
    stats = expected_df.join(
        compute_checksums(long_df, "stored"), "gene", "full"
    ).fillna(0)
    is_match = (stats.expected_rows == stats.stored_rows) & (
        stats.expected_sum == stats.stored_sum
    )
    return stats.select("gene", "expected_rows", "stored_rows", is_match.alias("same"))


def audit_consent(
    sample_sheet: DataFrame, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each sample's row count in each of the named ``datasets`` and its consent ``status``.

    The status is ``no_record`` if the sample is missing from the sample sheet, ``no_data`` if it
    appears only there, ``withdrawn`` if it has rows but its current record withdraws consent, and
    ``ok`` otherwise.
    """
    audit_df = get_current_records(sample_sheet, "withdrawn").withColumn(
        "source", F.lit(None).cast("string")
    )
    for name, df in datasets.items():
        tagged_df = df.select("sample_id", F.lit(name).alias("source")).dropna()
        audit_df = audit_df.unionByName(tagged_df, allowMissingColumns=True)
    status = (
        F.when(F.count("source") == F.count("*"), "no_record")
        .when(F.count("source") == 0, "no_data")
        .when(F.bool_or("withdrawn"), "withdrawn")
        .otherwise("ok")
    )
    count_exprs = [F.count_if(F.col("source") == name).alias(name) for name in datasets]
    return audit_df.groupBy("sample_id").agg(*count_exprs, status.alias("status"))
