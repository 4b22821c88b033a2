"""Smoke test jobs for a cluster's compute and storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genemelt.sources.tables import Table


def estimate_pi(points_df: DataFrame) -> DataFrame:
    """Estimate pi as four times the fraction of unit-square ``x, y`` points in the unit circle."""
    x, y = F.col("x"), F.col("y")
    counts_df = points_df.agg(
        F.count("*").alias("points"), F.count_if(x * x + y * y < 1).alias("inside")
    )
    return counts_df.withColumn(
        "pi_estimate", F.try_divide(4.0 * F.col("inside"), "points")
    )


def generate_random_points(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate uniform points in the unit square on the executors, reproducibly on any cluster."""

    def uniform(axis: str):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(axis), "id"), 11)
        return (bits / float(2**53)).alias(axis)

    return spark.range(count).select(uniform("x"), uniform("y"))


def generate_typed_rows(spark: SparkSession, count: int) -> DataFrame:
    """Generate rows with integer, double, string, date and timestamp columns for storage tests."""
    return spark.range(1, count + 1).selectExpr(
        "id AS a",
        "id / 2 AS b",
        "CONCAT('row ', id) AS c",
        "DATE_FROM_UNIX_DATE(INT(id % 20000)) AS d",
        "TIMESTAMP_SECONDS(id) AS e",
    )


def round_trip(df: DataFrame, table: Table) -> DataFrame:
    """Overwrite ``table`` with ``df`` and read it back."""
    table.overwrite(df)
    return table.read()
