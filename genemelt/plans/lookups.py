"""Single-sample lookup jobs and the cluster smoke test."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genemelt.model import LONG_COLUMNS
from genemelt.operators import lookup, smoke
from genemelt.operators.ingest.melt import melt_sample
from genemelt.plans.dataset import CONTROL_SAMPLE_ID, EXAMPLE_SAMPLE_ID, Dataset
from genemelt.plans.shared_sql import MATRIX_CELLS_CTE
from genemelt.sources.client import DEFAULT_ROW_LIMIT, from_local_frame


def load_count_and_sample(
    spark: SparkSession,
    data_dir: str,
    sample_id: str = EXAMPLE_SAMPLE_ID,
    max_rows: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Return one sample's rows along with the row counts of the long table and of the sample."""
    path = Dataset(spark, data_dir).path("gene_expression")
    sample = lookup.load_sample(spark, path, sample_id, max_rows=max_rows)
    counts = {"table_rows": sample.table_rows, "sample_rows": len(sample.local)}
    return sample.rows.withColumns(
        {name: F.lit(n).cast("bigint") for name, n in counts.items()}
    )


COUNTED_SAMPLE_SQL = f"""
SELECT *, (SELECT count(*) FROM gene_expression) AS table_rows, count(*) OVER () AS sample_rows
FROM gene_expression WHERE sample_id = '{EXAMPLE_SAMPLE_ID}'"""


def lookup_sample_sql(
    spark: SparkSession, data_dir: str, sample_id: str = CONTROL_SAMPLE_ID
) -> DataFrame:
    """Register the long table as the SQL view ``genomic`` and select one sample from it."""
    return lookup.select_sample(Dataset(spark, data_dir).long_rows, sample_id)


CONTROL_ROWS_SQL = (
    f"SELECT * FROM gene_expression WHERE sample_id = '{CONTROL_SAMPLE_ID}'"
)


def fetch_sample_to_client(
    spark: SparkSession,
    data_dir: str,
    sample_id: str = EXAMPLE_SAMPLE_ID,
    max_rows: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Collect one sample's feed rows to the client, subject to ``max_rows``, and return them."""
    feed_df = (
        Dataset(spark, data_dir)
        .read("expression_feed")
        .select("feed_id", *LONG_COLUMNS)
    )
    return from_local_frame(spark, lookup.fetch_sample(feed_df, sample_id, max_rows))


SAMPLE_FEED_CELLS_SQL = f"""
SELECT feed_id, sample_id, cancer, tumor, gene, expression
FROM expression_feed WHERE sample_id = '{EXAMPLE_SAMPLE_ID}'"""


def lookup_sample_in_matrix(
    spark: SparkSession, data_dir: str, sample_id: str = EXAMPLE_SAMPLE_ID
) -> DataFrame:
    """Return one sample's long rows directly from the wide matrix, without ingesting it."""
    return melt_sample(Dataset(spark, data_dir).matrix, sample_id)


MATRIX_SAMPLE_SQL = f"WITH {MATRIX_CELLS_CTE} SELECT * FROM melted WHERE sample_id = '{EXAMPLE_SAMPLE_ID}'"


def estimate_pi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pi from the fraction of stored random points inside the unit circle."""
    return smoke.estimate_pi(Dataset(spark, data_dir).read("unit_points"))


PI_ESTIMATE_SQL = """
SELECT count(*) AS points, count(*) FILTER (x * x + y * y < 1) AS inside,
       4 * inside / nullif(points, 0) AS pi_estimate
FROM unit_points"""
