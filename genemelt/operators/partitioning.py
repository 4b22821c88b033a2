"""Helpers for partitioning rows across tasks and files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has few input files, so expensive per-row work uses all cores."""
    num_partitions = get_parallelism(df.sparkSession)
    return (
        df.repartition(num_partitions)
        if 0 < len(df.inputFiles()) < num_partitions
        else df
    )


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort ``df`` by ``keys``, so file statistics let lookups skip most files.

    The source partition id breaks ties to handle skew: a key with a third of the rows gets a third
    of the partitions rather than one huge file.
    """
    return df.repartitionByRange(*keys, F.spark_partition_id()).sortWithinPartitions(
        *keys
    )
