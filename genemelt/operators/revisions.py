"""Resolve the latest record for each sample in the sample sheet and each cell in the feed.

Records are selected by aggregation rather than window ranking, so each task reduces a heavily
revised sample to one row before the shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genemelt.functions.cells import has_value
from genemelt.model import CELL_KEY, LONG_COLUMNS


def get_current_records(sheet_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``sample_id`` and ``columns`` from the latest record for each sample.

    Records are ordered by ``updated_at``, with ties broken by the highest ``record_id``.
    """
    latest = F.max_by(F.struct(*columns), F.struct("updated_at", "record_id"))
    by_sample = sheet_df.where(F.col("sample_id").isNotNull()).groupBy("sample_id")
    return by_sample.agg(latest.alias("current")).select("sample_id", "current.*")


def has_cell_key() -> Column:
    """Check that a feed row has a non-null ``sample_id`` and ``gene``."""
    return F.col("sample_id").isNotNull() & F.col("gene").isNotNull()


def get_latest_cells(feed_df: DataFrame) -> DataFrame:
    """Return the latest row per sample and gene, even if it has no value. Supports streaming."""
    latest = F.max(F.struct("measured_at", "feed_id", "cancer", "tumor", "expression"))
    latest_df = (
        feed_df.where(has_cell_key()).groupBy(*CELL_KEY).agg(latest.alias("winner"))
    )
    return latest_df.select(*CELL_KEY, "winner.*").select(
        *LONG_COLUMNS, "measured_at", "feed_id"
    )


def get_changes_since(feed_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return cells inserted, updated or deleted relative to the data received before ``cutoff``."""
    expression, old, new = map(
        F.col, ("expression", "old_expression", "new_expression")
    )
    value = F.when(has_value(expression), expression).alias("value")
    revision = F.struct("measured_at", "feed_id", value)
    is_before_cutoff = F.col("received_at") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    by_cell = feed_df.where(has_cell_key()).groupBy(*CELL_KEY)
    values_df = by_cell.agg(
        F.max(F.when(is_before_cutoff, revision))["value"].alias("old_expression"),
        F.max(revision)["value"].alias("new_expression"),
    )
    change_kind = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return values_df.where(~old.eqNullSafe(new)).select(
        *CELL_KEY, change_kind.alias("change_kind"), old, new
    )
