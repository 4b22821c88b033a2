"""Streaming queries that maintain tables from the cell feed sent by remote clients.

Results are independent of batch boundaries and arrival order, and late data is never dropped.
To avoid skew, state is never keyed by sample or chunk alone, so large ones span all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from genemelt.functions.cells import has_value, is_usable
from genemelt.model import CELL_KEY, LONG_COLUMNS
from genemelt.operators.joins import join_lookup
from genemelt.operators.revisions import get_latest_cells, has_cell_key
from genemelt.streaming.keyed import get_current_rows
from genemelt.streaming.runner import StreamOutput

FEED_POSITION_KEY = ("chunk_id", "cell_no")
HOUR_KEY = ("hour_start",)
STATS_KEY = ("cancer", "gene")

_CHUNK_PART_KEY = ("chunk_id", "part")
_CELLS_PER_PART = 32


def append_cells(
    feed: DataFrame, output: StreamOutput
) -> tuple[StreamingQuery, StreamingQuery]:
    """Deduplicate non-empty cells and append them to the ``cells`` table.

    Rows missing a sample or gene go to the ``quarantine`` table.
    """
    valid_df = feed.where(has_cell_key() & has_value(F.col("expression")))
    cells_df = valid_df.select(*FEED_POSITION_KEY, *LONG_COLUMNS).dropDuplicates()
    return output.append(cells_df, "cells"), output.append(
        feed.where(~has_cell_key()), "quarantine"
    )


def track_latest_cells(feed: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Upsert the latest value per sample and gene into the ``latest`` table.

    An empty latest value deletes the row but remains in state as a tombstone, so older records
    that arrive late cannot restore it.
    """
    return output.upsert(
        get_latest_cells(feed), "latest", CELL_KEY, has_value(F.col("expression"))
    )


def track_hourly_progress(feed: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Upsert volume and lateness per hourly event-time window into the ``progress`` table."""
    is_late = F.col("received_at") > F.col("measured_at") + F.expr("INTERVAL 1 HOUR")
    hourly_df = feed.groupBy(F.window("measured_at", "1 hour")).agg(
        F.count("*").alias("cells"),
        F.count_if(has_value(F.col("expression"))).alias("kept_cells"),
        F.count_if(is_late).alias("late_cells"),
        F.max("received_at").alias("last_received"),
    )
    progress_df = hourly_df.select(F.col("window.start").alias("hour_start"), "*").drop(
        "window"
    )
    return output.upsert(progress_df, "progress", HOUR_KEY)


def track_chunks(feed: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Track each chunk's received cells in the ``chunks`` table, read by ``get_chunk_status``.

    State and table hold one row per small range of cells, so a batch need not read stored rows.
    """
    cell_no = F.col("cell_no")
    first_arrivals = [
        F.min(
            F.when(
                F.pmod(cell_no, F.lit(_CELLS_PER_PART)) == offset, F.col("received_at")
            )
        )
        for offset in range(_CELLS_PER_PART)
    ]
    parts_df = feed.groupBy(
        "chunk_id", F.floor(cell_no / _CELLS_PER_PART).alias("part")
    ).agg(
        F.max("chunk_cells").alias("announced"),
        F.count("*").alias("sent"),
        F.size(F.array_compact(F.array(*first_arrivals))).alias("received"),
        F.greatest(*first_arrivals).alias("last_arrival"),
    )
    return output.upsert(parts_df, "chunks", _CHUNK_PART_KEY)


def get_chunk_status(output: StreamOutput) -> DataFrame:
    """Return the completion status and time of each chunk recorded by ``track_chunks``."""
    expected = F.max("announced")
    received = F.sum("received")
    by_chunk = get_current_rows(output.table("chunks"), _CHUNK_PART_KEY).groupBy(
        "chunk_id"
    )
    return by_chunk.agg(
        expected.alias("announced"),
        received.alias("received"),
        (F.sum("sent") - received).alias("resent"),
        (received >= expected).alias("complete"),
        F.when(received >= expected, F.max("last_arrival")).alias("completed_at"),
    )


def track_gene_stats(feed: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Deduplicate cells and upsert expression statistics per cancer and gene into ``stats``."""
    valid_df = feed.where(F.col("gene").isNotNull() & is_usable(F.col("expression")))
    cells_df = valid_df.select(
        *FEED_POSITION_KEY, "cancer", "gene", "expression"
    ).dropDuplicates()
    value = F.col("expression").cast("double")
    stats_df = cells_df.groupBy("cancer", "gene").agg(
        F.count("*").alias("cells"),
        F.avg(value).alias("mean_expression"),
        F.stddev_samp(value).alias("sd_expression"),
        F.min(value).alias("min_expression"),
        F.max(value).alias("max_expression"),
    )
    return output.upsert(stats_df, "stats", STATS_KEY)


def raise_range_alerts(
    feed: DataFrame, levels_df: DataFrame, output: StreamOutput, threshold: float = 4.0
) -> StreamingQuery:
    """Append values whose absolute per-gene z-score exceeds ``threshold`` to the ``alerts`` table.

    Baselines are computed from the static ``levels_df`` once, when the stream starts.
    """
    baselines_df = levels_df.groupBy("gene").agg(
        F.avg("level").alias("mean"),
        F.when(F.min("level") < F.max("level"), F.stddev_samp("level")).alias(
            "deviation"
        ),
    )
    cells_df = feed.where(is_usable(F.col("expression")))
    joined_df = join_lookup(
        cells_df, baselines_df.where(F.col("deviation") > 0), "gene"
    )
    zscore = (F.col("expression") - F.col("mean")) / F.col("deviation")
    alerts_df = joined_df.where(F.abs(zscore) > threshold).select(
        "feed_id", *CELL_KEY, "expression", zscore.alias("zscore")
    )
    return output.append(alerts_df, "alerts")
