"""Look up a sample with the DataFrame API or SQL, and collect its rows to the client."""

import logging
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genemelt.sources.client import DEFAULT_ROW_LIMIT, to_local_frame
from genemelt.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_VIEW = "genomic"


@dataclass(frozen=True)
class LoadedSample:
    """A sample's rows as Spark and pandas DataFrames, with the source table's row count."""

    table_rows: int
    rows: DataFrame
    local: pd.DataFrame


def filter_by_sample(df: DataFrame, sample_id: str) -> DataFrame:
    """Return the rows that match ``sample_id`` exactly."""
    return df.where(F.col("sample_id") == sample_id)


def select_sample(df: DataFrame, sample_id: str, view: str = DEFAULT_VIEW) -> DataFrame:
    """Register ``df`` as a temporary view and select one sample with a parameterized query."""
    df.createOrReplaceTempView(view)
    query = "SELECT * FROM IDENTIFIER(:view) WHERE sample_id = :sample_id"
    return df.sparkSession.sql(query, {"view": view, "sample_id": sample_id})


def fetch_sample(
    df: DataFrame,
    sample_id: str,
    max_rows: int = DEFAULT_ROW_LIMIT,
    preview_rows: int = 5,
) -> pd.DataFrame:
    """Collect a sample's rows into a pandas DataFrame and log its shape and a preview.

    The query runs once. Raises ``TooManyRowsError`` if the sample has more than ``max_rows`` rows.
    """
    pandas_df = to_local_frame(filter_by_sample(df, sample_id), max_rows)
    log.info(
        "sample %s has shape %s\n%s",
        sample_id,
        pandas_df.shape,
        pandas_df.head(preview_rows),
    )
    return pandas_df


def load_sample(
    spark: SparkSession,
    table_path: str,
    sample_id: str,
    table_format: str = "parquet",
    max_rows: int = DEFAULT_ROW_LIMIT,
) -> LoadedSample:
    """Count the rows of the long table at ``table_path`` and fetch one sample from it."""
    df = read_table(spark, table_path, table_format)
    row_count = df.count()
    log.info("%s holds %d rows", table_path, row_count)
    pandas_df = fetch_sample(df, sample_id, max_rows, preview_rows=20)
    return LoadedSample(row_count, filter_by_sample(df, sample_id), pandas_df)
