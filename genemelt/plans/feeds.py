"""Jobs over incoming data. Streaming jobs process all available data and return their output table.

When rerun with the same ``output``, a streaming job resumes from its checkpoint.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from genemelt.model import CELL_KEY, FEED_SCHEMA
from genemelt.operators.analysis.drift import build_control_chart
from genemelt.operators.revisions import get_changes_since
from genemelt.plans.dataset import CONTROL_SAMPLE_ID, Dataset
from genemelt.plans.shared_sql import HAS_VALUE, IS_LATEST, LEVELS_CTE, LATEST_CELLS_CTE
from genemelt.sources.scratch import new_scratch_path
from genemelt.streaming import feed
from genemelt.streaming.keyed import get_current_rows
from genemelt.streaming.matrix import ingest_matrix_stream
from genemelt.streaming.runner import StreamOutput, read_parquet_stream, await_queries


def stream_ingest_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Ingest wide matrix files as they land in a directory."""
    dataset = Dataset(spark, data_dir)
    sink = _create_stream_output(spark, output, table_format)
    await_queries(ingest_matrix_stream(dataset.stream_path("expression_matrix"), sink))
    return sink.table("long").read()


def stream_append_cells(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Append cells from remote clients as they arrive, deduplicating resent cells."""
    sink = _create_stream_output(spark, output, table_format)
    await_queries(*feed.append_cells(_read_feed_stream(spark, data_dir), sink))
    return sink.table("cells").read()


ACCEPTED_CELLS_SQL = f"""
SELECT DISTINCT chunk_id, cell_no, sample_id, cancer, tumor, gene, expression
FROM expression_feed WHERE sample_id IS NOT NULL AND gene IS NOT NULL AND {HAS_VALUE}"""


def stream_latest_cells(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Maintain the latest value per sample and gene, handling late and duplicate corrections."""
    sink = _create_stream_output(spark, output, table_format)
    await_queries(feed.track_latest_cells(_read_feed_stream(spark, data_dir), sink))
    return get_current_rows(sink.table("latest"), CELL_KEY)


LATEST_CELLS_SQL = f"""
WITH {LATEST_CELLS_CTE}
SELECT sample_id, cancer, tumor, gene, expression, measured_at, feed_id
FROM winners WHERE {HAS_VALUE}"""


def stream_hourly_progress(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Track ingest volume and lateness per hour of measurement."""
    sink = _create_stream_output(spark, output, table_format)
    await_queries(feed.track_hourly_progress(_read_feed_stream(spark, data_dir), sink))
    return get_current_rows(sink.table("progress"), feed.HOUR_KEY)


HOURLY_PROGRESS_SQL = f"""
SELECT date_trunc('hour', measured_at) AS hour_start, count(*) AS cells,
       count(*) FILTER {HAS_VALUE} AS kept_cells,
       count(*) FILTER (received_at > measured_at + INTERVAL 1 HOUR) AS late_cells,
       max(received_at) AS last_received
FROM expression_feed WHERE measured_at IS NOT NULL GROUP BY hour_start"""


def stream_chunk_completeness(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Report which chunks are complete, when they completed, and which need resending."""
    sink = _create_stream_output(spark, output, table_format)
    await_queries(feed.track_chunks(_read_feed_stream(spark, data_dir), sink))
    return feed.get_chunk_status(sink)


CHUNK_STATUS_SQL = """
SELECT chunk_id, max(chunk_cells) AS announced, count(DISTINCT cell_no) AS received,
       count(*) - received AS resent, received >= announced AS complete,
       if(complete, max(arrived_at), NULL) AS completed_at
FROM (SELECT *, min(received_at) OVER (PARTITION BY chunk_id, cell_no) AS arrived_at
      FROM expression_feed)
GROUP BY chunk_id"""


def stream_gene_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Maintain running expression statistics per cancer and gene."""
    sink = _create_stream_output(spark, output, table_format)
    await_queries(feed.track_gene_stats(_read_feed_stream(spark, data_dir), sink))
    return get_current_rows(sink.table("stats"), feed.STATS_KEY)


FEED_GENE_STATS_SQL = """
SELECT cancer, gene, count(*) AS cells, avg(value) AS mean_expression,
       stddev_samp(value) AS sd_expression, min(value) AS min_expression,
       max(value) AS max_expression
FROM (SELECT DISTINCT chunk_id, cell_no, cancer, gene, expression::DOUBLE AS value
      FROM expression_feed WHERE gene IS NOT NULL AND isfinite(expression) AND expression <> 0)
GROUP BY cancer, gene"""


def stream_range_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Alert on incoming values that are outliers against the gene's baseline in the long table."""
    baseline_levels = Dataset(spark, data_dir).levels()
    sink = _create_stream_output(spark, output, table_format)
    await_queries(
        feed.raise_range_alerts(
            _read_feed_stream(spark, data_dir), baseline_levels, sink
        )
    )
    return sink.table("alerts").read()


RANGE_ALERTS_SQL = f"""
WITH {LEVELS_CTE},
baselines AS (
    SELECT gene, avg(level) AS mean, stddev_samp(level) AS deviation
    FROM levels GROUP BY gene HAVING min(level) < max(level))
SELECT feed_id, sample_id, gene, expression, (expression::DOUBLE - mean) / deviation AS zscore
FROM expression_feed JOIN baselines USING (gene)
WHERE isfinite(expression) AND expression <> 0 AND abs(zscore) > 4"""


def cell_changes_since_cutoff(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-03-10 00:00:00"
) -> DataFrame:
    """Return the net cell changes received since ``cutoff``, for syncing downstream replicas."""
    feed_df = Dataset(spark, data_dir).read("expression_feed")
    return get_changes_since(feed_df, datetime.fromisoformat(cutoff))


CELL_CHANGES_SQL = f"""
WITH {LATEST_CELLS_CTE},
earlier AS (SELECT * FROM named WHERE received_at < '2025-03-10 00:00:00' QUALIFY {IS_LATEST}),
old_values AS (SELECT sample_id, gene, expression AS old_expression FROM earlier WHERE {HAS_VALUE}),
new_values AS (SELECT sample_id, gene, expression AS new_expression FROM winners WHERE {HAS_VALUE})
SELECT sample_id, gene,
       CASE WHEN old_expression IS NULL THEN 'insert' WHEN new_expression IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       old_expression, new_expression
FROM old_values FULL JOIN new_values USING (sample_id, gene)
WHERE old_expression IS DISTINCT FROM new_expression"""


def control_drift_by_day(
    spark: SparkSession, data_dir: str, control_id: str = CONTROL_SAMPLE_ID
) -> DataFrame:
    """Compare each day's runs of the control sample with its stored baseline to detect drift."""
    dataset = Dataset(spark, data_dir)
    return build_control_chart(
        dataset.read("expression_feed"), dataset.long_rows, control_id
    )


CONTROL_CHART_SQL = f"""
WITH baselines AS (
    SELECT gene, avg(expression) AS mean, stddev_samp(expression) AS deviation
    FROM gene_expression
    WHERE sample_id = '{CONTROL_SAMPLE_ID}' AND isfinite(expression) AND expression <> 0
    GROUP BY gene HAVING min(expression) < max(expression)),
sent AS (
    SELECT DISTINCT chunk_id, cell_no, gene, measured_at::DATE AS day,
           (expression::DOUBLE - mean) / deviation AS z
    FROM expression_feed JOIN baselines USING (gene)
    WHERE sample_id = '{CONTROL_SAMPLE_ID}' AND isfinite(expression) AND expression <> 0)
SELECT day, count(*) AS cells, avg(z) AS mean_zscore, sqrt(avg(z * z)) AS spread,
       count(*) FILTER (abs(z) > 3) AS outlying_cells
FROM sent WHERE day IS NOT NULL GROUP BY day"""


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = Dataset(spark, data_dir).stream_path("expression_feed")
    return read_parquet_stream(spark, path, FEED_SCHEMA)


def _create_stream_output(
    spark: SparkSession, folder: str | None, table_format: str
) -> StreamOutput:
    return StreamOutput(
        spark, folder or new_scratch_path(spark, "stream"), table_format
    )
