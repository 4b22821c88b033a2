"""Per-gene order statistics across samples: medians, deviations and ranks.

These need all of a gene's levels together, so the strategy depends on the sample count. If a few
genes across all samples fit in one task, they are shuffled to that task and sorted in memory.
Otherwise, ``operators.medians`` computes the same medians from histograms, without ever holding a
whole gene in one task.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genemelt.operators.blocks import Block
from genemelt.operators.medians import compute_medians
from genemelt.operators.partitioning import get_parallelism
from genemelt.operators.profiles import Profiles

# Maximum number of levels that one task may hold in memory. The default uses 64 MB.
GATHERED_LEVELS_SETTING = "spark.genemelt.gatheredLevels"
DEFAULT_GATHERED_LEVELS = 8_000_000

# With fewer genes per shuffled row, sorting in memory is no cheaper than using histograms.
_MIN_GENES = 4

# Spark's built-in median buffers this many groups per task before using sort-based aggregation.
_MAX_BUFFERED_GROUPS = 128


def can_gather(profiles: Profiles) -> bool:
    """Return whether at least ``_MIN_GENES`` genes of all checkpointed profiles fit in one task."""
    return _genes_per_task(profiles) >= _MIN_GENES


def map_gene_columns(
    profiles: Profiles,
    keys: Sequence[str],
    func: Callable[[Block], Mapping[str, np.ndarray]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to slices of genes across all samples in a group. Requires ``can_gather``.

    ``func`` returns the ``output_schema`` columns and a ``position`` within its slice. The result
    includes the grouping ``keys``, with positions relative to the full gene list.
    """
    num_genes = len(profiles.genes)
    spark = profiles.spark
    parallel_width = max(
        math.ceil(num_genes / (4 * get_parallelism(spark))), _MIN_GENES
    )
    width = min(_genes_per_task(profiles), parallel_width)
    offsets = F.explode(
        F.sequence(F.lit(0), F.lit(max(num_genes - 1, 0)), F.lit(width))
    )
    exploded_df = profiles.frame.withColumn("first", offsets)
    sliced_df = exploded_df.withColumn(
        "levels", F.slice("levels", F.col("first") + 1, width)
    )

    def apply_to_group(group: pa.Table) -> pa.Table:
        result = dict(func(Block(group)))
        result["position"] = (result["position"] + group["first"][0].as_py()).astype(
            np.int32
        )
        key_columns = {
            key: pa.repeat(group[key][0], len(result["position"])) for key in keys
        }
        return pa.table(key_columns | result)

    result_fields = StructType.fromDDL(f"position int, {output_schema}").fields
    schema = StructType([sliced_df.schema[key] for key in keys] + result_fields)
    return sliced_df.groupBy(*keys, "first").applyInArrow(apply_to_group, schema)


def compute_gene_medians(profiles: Profiles, *keys: str) -> DataFrame:
    """Compute the ``median`` and ``total`` count of non-null levels per group and ``position``."""
    if not can_gather(profiles):
        return compute_medians(profiles.cells(), [*keys, "position"], F.col("level"))

    def compute_block_medians(block: Block) -> dict[str, np.ndarray]:
        counts = np.count_nonzero(~np.isnan(block.levels), axis=0)
        (positions,) = np.nonzero(counts)
        medians = nan_medians(block.levels[:, positions])
        return {"position": positions, "median": medians, "total": counts[positions]}

    return map_gene_columns(
        profiles.select(*keys),
        keys,
        compute_block_medians,
        "median double, total bigint",
    )


def make_median_aggregator(
    cells_df: DataFrame, *keys: str
) -> Callable[[DataFrame, Column], DataFrame]:
    """Return a function that computes ``median`` and ``total`` per group, like ``compute_medians``.

    Group sizes are counted once from the materialized ``cells_df``. If all groups are small, the
    function uses Spark's single-pass ``median``.
    """
    (max_group_size,) = cells_df.groupBy(*keys).count().agg(F.max("count")).first()
    if (max_group_size or 0) * _MAX_BUFFERED_GROUPS > _get_max_gathered_levels(
        cells_df.sparkSession
    ):
        return lambda df, value: compute_medians(df, keys, value)
    return lambda df, value: df.groupBy(*keys).agg(
        F.median(value).alias("median"), F.count("*").alias("total")
    )


def nan_medians(levels: np.ndarray) -> np.ndarray:
    """Return the median of each column, ignoring NaN. Every column must have a non-NaN value."""
    counts = np.count_nonzero(~np.isnan(levels), axis=0)
    sorted_levels = np.sort(levels, axis=0)
    columns = np.arange(len(counts))
    return (
        sorted_levels[(counts - 1) // 2, columns] + sorted_levels[counts // 2, columns]
    ) / 2


def _get_max_gathered_levels(spark: SparkSession) -> int:
    return int(spark.conf.get(GATHERED_LEVELS_SETTING, str(DEFAULT_GATHERED_LEVELS)))


def _genes_per_task(profiles: Profiles) -> int:
    return _get_max_gathered_levels(profiles.spark) // max(profiles.samples, 1)
