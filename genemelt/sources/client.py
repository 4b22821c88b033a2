"""Data transfer between Spark and client memory, with a row limit on every collect."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DEFAULT_ROW_LIMIT = 1_000_000


class TooManyRowsError(RuntimeError):
    """Raised when a result exceeds the client's row limit."""


def collect_bounded(
    df: DataFrame, max_rows: int, row_description: str = "rows"
) -> pa.Table:
    """Collect ``df`` as an Arrow table. Raise rather than truncate if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooManyRowsError(
            f"more than {max_rows:,} {row_description}; refusing to hold them in local memory"
        )
    return table


def to_local_frame(df: DataFrame, max_rows: int = DEFAULT_ROW_LIMIT) -> pd.DataFrame:
    """Convert ``df`` to pandas, using Arrow-backed columns to distinguish null from NaN."""
    return collect_bounded(df, max_rows).to_pandas(types_mapper=pd.ArrowDtype)


def from_local_frame(
    spark: SparkSession, pdf: pd.DataFrame, schema: str | None = None
) -> DataFrame:
    """Convert a pandas DataFrame to Spark. Named index levels (e.g. labels) become columns."""
    named_levels = [name for name in pdf.index.names if name is not None]
    flat_pdf = pdf.reset_index(level=named_levels) if named_levels else pdf
    return spark.createDataFrame(
        pa.Table.from_pandas(flat_pdf, preserve_index=False), schema
    )
