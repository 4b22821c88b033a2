"""Update operations on the stored long table. Each is atomic and idempotent."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genemelt.functions.cells import has_value
from genemelt.model import CELL_KEY, LONG_COLUMNS, LONG_LABELS
from genemelt.operators.ingest.melt import melt, pack_gene_columns, slice_sized_splits
from genemelt.operators.joins import join_lookup
from genemelt.operators.revisions import get_current_records, get_latest_cells
from genemelt.sources.matrices import Matrix
from genemelt.sources.scratch import checkpoint, checkpoint_with_metrics
from genemelt.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Counts of the (sample, gene) pairs inserted, updated and deleted by a merge."""

    inserted: int
    updated: int
    deleted: int


class IncompletePurgeError(RuntimeError):
    """Withdrawn rows were deleted from the table but remain in unreferenced ``files``."""

    def __init__(self, table_path: str, files: list[str]):
        super().__init__(
            f"the purge of {table_path} is incomplete: earlier runs left withdrawn rows in "
            f"{len(files)} unused files, such as {files[0]}. Erase what unused_files lists, or "
            "vacuum a Delta table, and purge again"
        )
        self.files = files


def append_new_samples(table: Table, matrix: Matrix) -> None:
    """Append the matrix rows for samples that are not yet in the table."""
    new_ids = _get_submitted_ids(matrix).join(
        table.read().select("sample_id").distinct(), "sample_id", "anti"
    )
    packed = pack_gene_columns(matrix).transform(
        lambda df: join_lookup(df, new_ids, "sample_id", "semi")
    )
    with slice_sized_splits(matrix):
        table.append(packed.long_rows())


def replace_samples(table: Table, matrix: Matrix) -> None:
    """Replace all stored rows for each non-null sample ID in the matrix with its matrix rows."""
    table.replace(
        _get_submitted_ids(matrix), melt(matrix).where(F.col("sample_id").isNotNull())
    )


def merge_corrections(table: Table, feed: DataFrame) -> MergeReport:
    """Upsert the latest feed row for each cell, or delete the cell if that row has no value."""
    is_upsert = F.col("kept")
    latest = get_latest_cells(feed).select(
        *LONG_COLUMNS, has_value(F.col("expression")).alias("kept")
    )
    changes, metrics = checkpoint_with_metrics(latest, kept=F.count_if(is_upsert))
    matched_keys = table.replace(
        changes.select(*CELL_KEY), changes.where(is_upsert).select(*LONG_COLUMNS)
    )
    matched_changes = changes.select(*CELL_KEY, is_upsert).join(
        matched_keys, list(CELL_KEY), "semi"
    )
    updated, deleted = matched_changes.agg(
        F.count_if(is_upsert), F.count_if(~is_upsert)
    ).first()
    report = MergeReport(metrics["kept"] - updated, updated, deleted)
    log.info("merged into %s: %s", table.path, report)
    return report


def relabel_samples(table: Table, sheet: DataFrame) -> int:
    """Apply each sample's current non-null labels and return the number of rows changed."""
    current = get_current_records(sheet, "cancer", "tumor").toDF(
        "sample_id", "new_cancer", "new_tumor"
    )
    labels = {name: F.coalesce(f"new_{name}", name) for name in ("cancer", "tumor")}
    is_up_to_date = F.struct(*labels.values()).eqNullSafe(F.struct(*labels))

    stored_df = table.read()
    stale_counts = (
        stored_df.groupBy(*LONG_LABELS)
        .count()
        .join(current, "sample_id")
        .where(~is_up_to_date)
    )
    stale_by_sample = stale_counts.groupBy(*current.columns).agg(
        F.sum("count").alias("stale_rows")
    )
    stale_samples, metrics = checkpoint_with_metrics(
        stale_by_sample, stale_rows=F.sum("stale_rows")
    )
    changed_rows = metrics["stale_rows"] or 0
    if changed_rows:
        relabelled = join_lookup(stored_df, stale_samples, "sample_id").withColumns(
            labels
        )
        table.replace(
            stale_samples.select("sample_id"), relabelled.select(*stored_df.columns)
        )
    log.info("relabelled %d rows of %s", changed_rows, table.path)
    return changed_rows


def purge_withdrawn(table: Table, sheet: DataFrame, purge_log: Table) -> None:
    """Remove the samples whose consent is currently withdrawn from the table and from its files.

    Each sample's ``deleted_rows`` is written to ``purge_log`` first, so every deletion is recorded.
    The sample is marked ``erased`` once no data file contains it. Only files written by this run
    are deleted here. If older files still contain withdrawn rows, this raises
    ``IncompletePurgeError``; rerun the purge after the storage owner has deleted those files.
    """
    withdrawn_ids = (
        get_current_records(sheet, "withdrawn").where("withdrawn").select("sample_id")
    )
    row_counts = (
        table.read().groupBy("sample_id").agg(F.count("*").alias("deleted_rows"))
    )
    # Avoid a semi join: Spark would push it below the count and sort a sample's rows in one task.
    withdrawn_counts = row_counts.join(withdrawn_ids, "sample_id")
    log_entries = checkpoint(withdrawn_counts.withColumn("erased", F.lit(False)))
    purge_log.create(log_entries.schema).replace(
        log_entries.select("sample_id"), log_entries
    )
    table.replace(log_entries.select("sample_id"))
    table.erase_own_unused_files()

    leftover_df = table.leftover_rows()
    if leftover_df.inputFiles():
        sample_files = leftover_df.select("sample_id", "_metadata.file_path").distinct()
        files = (
            sample_files.join(withdrawn_ids, "sample_id")
            .select("file_path")
            .distinct()
            .collect()
        )
        if files:
            raise IncompletePurgeError(table.path, sorted(file for (file,) in files))
    purge_log.overwrite(purge_log.read().withColumn("erased", F.lit(True)))


def describe_versions(table: Table) -> DataFrame:
    """Return ``operation``, ``stored_rows``, ``samples`` and ``row_change`` per readable version."""
    version_stats = [
        table.read(version).agg(
            F.lit(version).alias("version_no"),
            F.lit(operation).alias("operation"),
            F.count("*").alias("stored_rows"),
            F.count_distinct("sample_id").alias("samples"),
        )
        for version, operation in enumerate(table.history())
        if operation != "expired"
    ]
    previous_count = F.lag("stored_rows", default=0).over(Window.orderBy("version_no"))
    return reduce(DataFrame.union, version_stats).withColumn(
        "row_change", F.col("stored_rows") - previous_count
    )


def _get_submitted_ids(matrix: Matrix) -> DataFrame:
    return matrix.samples().select("sample_id").dropna().distinct()
