"""Detect samples that have duplicate rows for a gene.

Grouping the whole long table by sample and gene would shuffle every row. Instead, each task builds
a bitmap of the genes it sees per sample, so each shuffled row covers 64 genes. The expensive
cell-level comparison is then needed only for the few samples that have more rows than set bits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.operators.joins import Lookup, join_null_safe
from genemelt.operators.profiles import collect_distinct_genes, gene_order
from genemelt.sources.client import TooManyRowsError


def count_rows_and_genes(df: DataFrame) -> DataFrame:
    """Count ``stored_rows`` and distinct ``genes`` per sample, treating null ids as one sample."""
    try:
        genes = collect_distinct_genes(df)
    except TooManyRowsError:
        # A bad load can fill the gene column with arbitrary values. Such tables need repair most,
        # so fall back to a distinct count instead of failing.
        return df.groupBy("sample_id").agg(
            F.count("*").alias("stored_rows"), F.count_distinct("gene").alias("genes")
        )
    gene_bits_df = gene_order(df.sparkSession, genes).selectExpr(
        "gene", "position DIV 64 AS word", "SHIFTLEFT(1L, position % 64) AS bit"
    )
    by_word = df.join(F.broadcast(gene_bits_df), "gene", "left").groupBy(
        "sample_id", "word"
    )
    counts_df = by_word.agg(
        F.count("*").alias("rows"), F.bit_count(F.bit_or("bit")).alias("genes")
    )
    return counts_df.groupBy("sample_id").agg(
        F.sum("rows").alias("stored_rows"),
        F.coalesce(F.sum("genes"), F.lit(0)).alias("genes"),
    )


def split_by_duplicate_genes(
    df: DataFrame, counts_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of samples with duplicate genes and the rows of all others.

    Pass ``counts_df`` to reuse an existing result of ``count_rows_and_genes(df)``.
    """
    counts_df = count_rows_and_genes(df) if counts_df is None else counts_df
    samples_with_duplicates = Lookup.of(
        counts_df.where(F.col("stored_rows") > F.col("genes")).select("sample_id")
    )
    return (
        join_null_safe(df, samples_with_duplicates.side, ["sample_id"], "semi"),
        join_null_safe(df, samples_with_duplicates.side, ["sample_id"], "anti"),
    )
