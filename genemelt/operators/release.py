"""Publish the long table for external tools, with a manifest that accounts for every input row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.functions.cells import is_usable
from genemelt.model import CELL_KEY, LONG_COLUMNS
from genemelt.operators.gene_names import harmonize
from genemelt.operators.joins import join_lookup
from genemelt.operators.revisions import get_current_records
from genemelt.sources.scratch import checkpoint
from genemelt.sources.tables import resolve_table_format


def publish_release(
    df: DataFrame,
    sheet_df: DataFrame,
    catalog_df: DataFrame,
    output_dir: str,
    table_format: str = "auto",
) -> DataFrame:
    """Overwrite ``output_dir/release`` and ``output_dir/manifest``, and read the release back.

    The release holds the maximum usable value per sample and approved gene name. It includes only
    samples with a current record whose consent is not withdrawn, and uses that record's labels. It
    is a Delta table or a plain Parquet directory. The manifest is written last and counts the
    ``input_rows`` per ``outcome``: released, merged into a released row, or excluded with a reason.
    """
    spark = df.sparkSession
    table_format = resolve_table_format(df.sparkSession, table_format)
    usable_value = F.when(is_usable(F.col("expression")), F.col("expression"))
    cells_df = (
        harmonize(df, catalog_df)
        .groupBy(*CELL_KEY)
        .agg(
            F.max(usable_value).alias("expression"),
            F.count(usable_value).alias("usable_rows"),
            F.count("*").alias("all_rows"),
        )
    )
    records_df = get_current_records(
        sheet_df, "record_id", "cancer", "tumor", "withdrawn"
    )
    release_status = (
        F.when(F.col("sample_id").isNull(), "left_out_no_sample_id")
        .when(F.col("record_id").isNull(), "left_out_no_record")
        .when(F.col("withdrawn"), "left_out_withdrawn")
        .otherwise("released")
    )
    joined_df = join_lookup(cells_df, records_df, "sample_id", "left")
    status_df = checkpoint(joined_df.withColumn("verdict", release_status))
    released_df = status_df.where(
        (F.col("verdict") == "released") & (F.col("usable_rows") > 0)
    )
    released_df.select(*LONG_COLUMNS).write.save(
        f"{output_dir}/release", table_format, "overwrite"
    )
    _build_manifest(status_df).write.save(
        f"{output_dir}/manifest", table_format, "overwrite"
    )
    return spark.read.load(f"{output_dir}/release", table_format)


def _build_manifest(status_df: DataFrame) -> DataFrame:
    usable_count = F.col("usable_rows")
    merged_count = F.when(
        F.col("verdict") == "released", F.greatest(usable_count - 1, F.lit(0))
    ).otherwise(0)
    outcome_counts = F.create_map(
        *(F.col("verdict"), usable_count - merged_count),
        *(F.lit("merged"), merged_count),
        *(F.lit("left_out_unusable_value"), F.col("all_rows") - usable_count),
    )
    by_outcome = status_df.select(
        F.explode(outcome_counts).alias("outcome", "rows")
    ).groupBy("outcome")
    return by_outcome.agg(F.sum("rows").alias("input_rows"))
