"""Read input CSV files as a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genemelt.operators.joins import join_lookup
from genemelt.sources.scratch import checkpoint


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name, line_no, line_text`` for every line of the text files under ``path``.

    Large files are read in parallel splits. Lines are numbered within each split and offset by
    the line counts of preceding splits, so no task has to sort or read an entire file.
    """
    split_keys = ["file_name", "split_start"]
    lines_df = checkpoint(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("line_text"),
        )
    )
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("read_order").alias("last_read")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = split_stats_df.select(
        *split_keys, (last_line_no - F.col("last_read")).alias("shift")
    )
    return join_lookup(lines_df, offsets_df, split_keys).select(
        "file_name",
        (F.col("read_order") + F.col("shift")).alias("line_no"),
        "line_text",
    )
