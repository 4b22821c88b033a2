"""Exact medians for groups of any size.

Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This module
uses iterative histogram refinement instead: count values per bucket, keep the buckets that contain
the median, and split those into finer buckets until few enough values remain to sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genemelt.operators.joins import Lookup

# Buckets per factor of e in each pass. The last leaves about 400,000 distinct doubles per bucket.
_RESOLUTIONS = (2**4, 2**14, 2**24, 2**34)

# The natural logarithm of any positive double is greater than -_LOG_RANGE.
_LOG_RANGE = 746


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: Column, max_sort_size: int = 1_000_000
) -> DataFrame:
    """Compute the ``median`` and ``total`` count of ``value`` per group.

    Values must be finite and ``keys`` non-null. An even count gives the mean of the middle two.
    """
    candidates_df = df.select(
        *keys,
        value.cast("double").alias("value"),
        F.lit(0).cast("bigint").alias("below"),
        F.lit(None).cast("bigint").alias("total"),
    )
    for resolution in _RESOLUTIONS:
        bucketed_df = candidates_df.withColumn(
            "bucket", value_bucket(F.col("value"), resolution)
        )
        median_buckets = Lookup.of(_find_median_buckets(bucketed_df, keys))
        offsets_df = median_buckets.side.select(*keys, "bucket", "below", "total")
        candidates_df = bucketed_df.drop("below", "total").join(
            offsets_df, [*keys, "bucket"]
        )
        if median_buckets.stored.where(
            (F.col("size") > max_sort_size) & F.col("varies")
        ).isEmpty():
            break

    middle_values_df = _find_median_buckets(
        candidates_df.withColumn("bucket", F.col("value")), keys
    )
    return middle_values_df.groupBy(*keys).agg(
        ((F.min("bucket") + F.max("bucket")) / 2).alias("median"),
        F.max("total").alias("total"),
    )


def value_bucket(value: Column, resolution: int = _RESOLUTIONS[0]) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    magnitude = F.floor(F.log(F.abs(value)) * resolution) + _LOG_RANGE * resolution
    return F.when(value == 0, 0).otherwise(F.signum(value).cast("bigint") * magnitude)


def _find_median_buckets(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's one or two median buckets, with the count of values ``below`` each."""
    counts_df = bucketed_df.groupBy(*keys, "below", "total", "bucket").agg(
        F.count("*").alias("size"), (F.min("value") < F.max("value")).alias("varies")
    )
    parent_window = Window.partitionBy(*keys, "below")
    below, size, total = map(F.col, ("below", "size", "total"))
    offsets_df = counts_df.withColumns(
        {
            "below": below + F.sum(size).over(parent_window.orderBy("bucket")) - size,
            "total": F.coalesce(total, F.sum(size).over(parent_window)),
        }
    )
    return offsets_df.where((2 * below <= total) & (total <= 2 * (below + size)))
