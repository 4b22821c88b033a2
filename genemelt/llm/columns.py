"""Helpers for adding result columns to a DataFrame with arbitrary column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genemelt.functions.names import unused_column_name
from genemelt.operators.joins import join_lookup


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, evaluating the struct only once."""
    struct_col = unused_column_name(df.columns, "struct")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join a ``key, value`` lookup table and add the columns from ``build_columns(value)``.

    The value is null for unmatched keys. The lookup table is broadcast only if its measured size
    is small; otherwise the most frequent keys in ``df`` are salted.
    """
    key_col = unused_column_name(df.columns, "key")
    value_col = unused_column_name(df.columns, "value")
    lookup_df = lookup_df.select(
        F.col("key").alias(key_col), F.col("value").alias(value_col)
    )
    joined_df = join_lookup(
        df.withColumn(key_col, join_key), lookup_df, key_col, "left"
    )
    return joined_df.withColumns(build_columns(F.col(value_col))).drop(
        key_col, value_col
    )


def encode_utf8(text: str | Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def document_key() -> Column:
    """Build the key that identifies and sorts documents: ``doc_id`` (nulls last), then text hash."""
    is_id_null = F.col("doc_id").isNull().alias("nameless")
    return F.struct(is_id_null, "doc_id", F.xxhash64("text").alias("text_hash"))
