"""Merge-on-read tables for streaming upserts, with write cost proportional to the batch size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genemelt.sources.scratch import checkpoint_with_metrics
from genemelt.sources.tables import Table

MIN_CHANGES_PER_COMPACTION = 8


def get_current_rows(table: Table, key: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``change_no`` per ``key``, unless marked ``deleted``."""
    df = table.read()
    columns = df.drop("change_no", "deleted").columns
    latest = F.max_by(F.struct("deleted", *columns), "change_no").alias("row")
    return (
        df.groupBy(*key)
        .agg(latest)
        .select("row.*")
        .where(~F.col("deleted"))
        .drop("deleted")
    )


class UpsertWriter:
    """Appends batches with an increasing ``change_no``; ``get_current_rows`` merges them on read.

    Once change rows outnumber base rows, the table is compacted to one row per key. Compaction
    thus becomes less frequent as the table grows, and storage stays within about twice the
    current row count.
    """

    def __init__(
        self,
        table: Table,
        template_df: DataFrame,
        key: Sequence[str],
        keep_condition: Column,
    ):
        self._table = table
        self._key = key
        self._keep = keep_condition
        self._change_no = self._folded_rows = self._changed_rows = 0
        if table.exists():
            is_compacted = F.col("change_no") == 0
            agg_exprs = (
                F.max("change_no"),
                F.count_if(is_compacted),
                F.count_if(~is_compacted),
            )
            stats = table.read().agg(*agg_exprs).fillna(0).first()
            self._change_no, self._folded_rows, self._changed_rows = stats
        else:
            table.create(_add_change_columns(template_df, 0, keep_condition).schema)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a batch with at most one row per key. Reapplying a batch is idempotent."""
        self._change_no += 1
        changes_df = _add_change_columns(batch_df, self._change_no, self._keep)
        changes_df, metrics = checkpoint_with_metrics(changes_df, rows=F.count("*"))
        self._table.append(changes_df)
        self._changed_rows += metrics["rows"]
        if (
            self._change_no >= MIN_CHANGES_PER_COMPACTION
            and self._changed_rows > self._folded_rows
        ):
            self._table.overwrite(
                _add_change_columns(
                    get_current_rows(self._table, self._key), 0, F.lit(True)
                )
            )
            self._change_no, self._changed_rows = 0, 0
            self._folded_rows = self._table.read().count()


def _add_change_columns(
    df: DataFrame, change_no: int, keep_condition: Column
) -> DataFrame:
    return df.withColumns(
        {"change_no": F.lit(change_no).cast("bigint"), "deleted": ~keep_condition}
    )
