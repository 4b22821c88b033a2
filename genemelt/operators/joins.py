"""Join the long table to lookup tables whose size is not known in advance."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from genemelt.functions.names import unused_column_name
from genemelt.operators.partitioning import get_parallelism
from genemelt.sources.scratch import checkpoint_with_metrics

BROADCAST_BYTES_SETTING = "spark.genemelt.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 32

# Fraction of rows sampled to detect hot keys. Affects only the plan, never the result.
_KEY_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup DataFrame and whether it is small enough to broadcast."""

    stored: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint ``df`` and estimate its size in the same pass."""
        row_bytes = reduce(
            operator.add, map(_estimate_value_bytes, df.schema), _ROW_OVERHEAD_BYTES
        )
        checkpointed_df, metrics = checkpoint_with_metrics(df, size=F.sum(row_bytes))
        threshold = df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return cls(checkpointed_df, (metrics["size"] or 0) <= int(threshold))

    @property
    def side(self) -> DataFrame:
        """The DataFrame with a join hint based on its size.

        A small lookup is broadcast to avoid shuffling the large side; adaptive query execution
        (AQE) would only switch after that shuffle was written. A large lookup uses a sort-merge
        join, where AQE splits partitions skewed by a hot key, such as the control sample.
        """
        return F.broadcast(self.stored) if self.is_small else self.stored.hint("merge")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup of any size. Supports inner, left, semi and anti joins.

    The lookup is broadcast only if its estimated size is within the threshold. Otherwise hot keys
    are salted across tasks, regardless of the session's skew join settings. Streaming input is
    never salted because its keys cannot be known in advance.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup = Lookup.of(lookup_df)
    if lookup.is_small or df.isStreaming:
        return df.join(lookup.side, keys, how)
    return join_salted(df, lookup.stored, keys, how)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left join keys."""
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join to a large, materialized lookup, salting hot keys to reduce skew.

    With N tasks, only the N most frequent keys are salted; no other key can fill a task. Salt
    buckets are allocated by key frequency, so the lookup grows by at most one row per task. The
    salt is derived from each row's source partition ID, which distributes even identical rows.
    """
    num_tasks = get_parallelism(df.sparkSession)
    salt_col = unused_column_name(df.columns + lookup_df.columns, "salt")
    key_counts_df = (
        df.sample(_KEY_SAMPLE_FRACTION, 0)
        .groupBy(*keys)
        .agg(F.count("*").alias(salt_col))
    )
    top_keys_df, metrics = checkpoint_with_metrics(
        key_counts_df.orderBy(F.desc(salt_col)).limit(num_tasks), rows=F.sum(salt_col)
    )
    key_fraction = F.col(salt_col) / (metrics["rows"] or 1)
    hot_keys_df = F.broadcast(
        top_keys_df.withColumn(salt_col, F.ceil(key_fraction * num_tasks))
    )
    num_salts = F.coalesce(salt_col, F.lit(1))
    salt_values = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = df.join(hot_keys_df, keys, "left").withColumn(
        salt_col, F.spark_partition_id() % num_salts
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        salt_col, salt_values
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, salt_col], how).drop(
        salt_col
    )


def _estimate_value_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(field.dataType, AtomicType):
        return F.lit(8)
    # Each array element takes at least eight bytes in memory and at least two as JSON.
    return 16 + 4 * F.coalesce(F.octet_length(F.to_json(value)), F.lit(0))
