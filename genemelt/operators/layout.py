"""Compact and partition the long table for faster reads."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genemelt.model import LONG_COLUMNS
from genemelt.operators.partitioning import cluster_by_keys
from genemelt.operators.repeats import split_by_duplicate_genes
from genemelt.sources.files import write_folder
from genemelt.sources.scratch import checkpoint_with_metrics
from genemelt.sources.tables import Table

log = logging.getLogger(__name__)


def compact_table(df: DataFrame, table: Table) -> tuple[DataFrame, int]:
    """Deduplicate ``df`` and overwrite ``table`` with evenly sized files sorted by sample.

    ``df`` may be read from ``table`` itself. Returns the distinct rows with their occurrence count
    in ``copies``, and the number of duplicates removed.
    """
    candidates_df, unique_df = split_by_duplicate_genes(df.select(*LONG_COLUMNS))
    counts_df = candidates_df.groupBy(*LONG_COLUMNS).agg(F.count("*").alias("copies"))
    deduped_df, metrics = checkpoint_with_metrics(
        counts_df, removed=F.sum(F.col("copies") - 1)
    )
    distinct_df = deduped_df.unionByName(unique_df.withColumn("copies", F.lit(1)))
    table.overwrite(cluster_by_keys(distinct_df.drop("copies"), "sample_id"))
    num_removed = metrics["removed"] or 0
    log.info("removed %d repeated rows; the rest are in %s", num_removed, table.path)
    return distinct_df, num_removed


def write_by_cancer(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df``, partitioned by cancer and sorted by sample."""
    keyed_df = df.withColumn("cancer_key", _cancer_partition_key(F.col("cancer")))
    written_df = write_folder(
        cluster_by_keys(keyed_df, "cancer_key", "sample_id"), path, "cancer_key"
    )
    return written_df.drop("cancer_key")


def read_cancer(spark: SparkSession, path: str, cancer: str | None) -> DataFrame:
    """Read one cancer's rows from ``write_by_cancer`` output, pruning all other partitions."""
    label = F.lit(cancer).cast("string")
    condition = (F.col("cancer_key") == _cancer_partition_key(label)) & F.col(
        "cancer"
    ).eqNullSafe(label)
    return spark.read.parquet(path).where(condition).drop("cancer_key")


def _cancer_partition_key(cancer: Column) -> Column:
    """Hash a cancer label to a numeric partition key. The label itself stays in the data files.

    As directory names, raw labels would conflate null and empty strings, collide on
    case-insensitive file systems, and could exceed name length limits.
    """
    return F.xxhash64(cancer)
