"""Map raw, cleaned and former gene names to the catalog's approved names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.functions.names import gene_match_key
from genemelt.model import LONG_COLUMNS
from genemelt.operators.joins import join_lookup


def harmonize(long_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map ``gene`` to approved names, adding ``stored_gene`` (the original) and ``matched_by``.

    Matching runs once per distinct name, not once per row.
    """
    renamed_df = long_df.withColumnRenamed("gene", "stored_gene")
    matches = resolve_names(renamed_df.select("stored_gene").distinct(), catalog)
    harmonized_df = join_lookup(renamed_df, matches, "stored_gene", "left")
    return harmonized_df.select(*LONG_COLUMNS, "stored_gene", "matched_by")


def resolve_names(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up ``gene`` and ``matched_by`` for each ``stored_gene``.

    Approved names take precedence over aliases. A name is ``unknown`` if it matches no gene and
    ``ambiguous`` if it matches several; in both cases it is left unchanged.
    """
    approved_df = catalog.selectExpr("gene", "gene AS name", "FALSE AS is_alias")
    alias_df = catalog.selectExpr(
        "gene", "EXPLODE(aliases) AS name", "TRUE AS is_alias"
    )
    grouped = approved_df.union(alias_df).groupBy(
        gene_match_key(F.col("name")).alias("key"), "is_alias"
    )
    unique_gene = F.when(F.min("gene") == F.max("gene"), F.min("gene")).alias(
        "sole_gene"
    )
    lookup_df = (
        grouped.agg(unique_gene)
        .groupBy("key")
        .agg(
            F.min("is_alias").alias("is_alias"),
            F.min_by("sole_gene", "is_alias").alias("sole_gene"),
        )
    )
    matched_by = (
        F.when(F.col("is_alias").isNull(), "unknown")
        .when(F.col("sole_gene").isNull(), "ambiguous")
        .when(F.col("is_alias"), "alias")
        .otherwise("name")
    )
    matches = names.withColumn("key", gene_match_key(F.col("stored_gene"))).join(
        lookup_df, "key", "left"
    )
    return matches.select(
        "stored_gene",
        F.coalesce("sole_gene", "stored_gene").alias("gene"),
        matched_by.alias("matched_by"),
    )
