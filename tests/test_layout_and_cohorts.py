"""Tests for the files written by the table layout and cohort export jobs."""

import math
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from genemelt.operators import cohorts, layout, profiles
from genemelt.operators.analysis.normalization import compute_zscores
from genemelt.operators.repeats import count_rows_and_genes
from genemelt.plans.cohorts import stratified_sample_draw
from genemelt.plans.normalization import ZSCORES_SQL
from genemelt.session import temporary_settings
from genemelt.sources.tables import open_table
from tests.brute_force import build_expression_matrix, read_finite_rows, stored_rows
from tests.compare import assert_same_rows, to_multiset, run_sql


def read_parquet_files(directory):
    return [pd.read_parquet(file) for file in Path(directory).rglob("*.parquet")]


def test_compaction_balances_files_despite_control_sample_skew(
    spark, long_rows, folder
):
    table = open_table(spark, folder)
    fixed_partition_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, fixed_partition_settings):
        _, removed_count = layout.compact_table(long_rows, table)
    assert to_multiset(table.read()) == to_multiset(long_rows.distinct())
    row_counts = list(map(len, read_parquet_files(folder)))
    assert removed_count == long_rows.count() - sum(row_counts)
    assert row_counts == pytest.approx([sum(row_counts) / 8] * 8, rel=0.5)


def test_duplicate_counts_are_unchanged_above_gene_limit(long_rows, monkeypatch):
    bitmap_counts = to_multiset(count_rows_and_genes(long_rows))
    monkeypatch.setattr(profiles, "MAX_GENES", 5)
    assert to_multiset(count_rows_and_genes(long_rows)) == bitmap_counts


def test_output_is_partitioned_by_cancer_and_sorted_by_sample(spark, long_rows, folder):
    layout.write_by_cancer(long_rows.withColumn("cancer", F.lit("x" * 5000)), folder)
    assert to_multiset(layout.write_by_cancer(long_rows, folder)) == to_multiset(
        long_rows
    )
    for file_pdf in read_parquet_files(folder):
        assert file_pdf.cancer.nunique(dropna=False) == 1
        assert file_pdf.sample_id.dropna().is_monotonic_increasing
    for cancer in ("VORN", "vorn", "", None):
        expected = long_rows.where(F.col("cancer").eqNullSafe(cancer))
        assert to_multiset(layout.read_cancer(spark, folder, cancer)) == to_multiset(
            expected
        )


def test_dense_matrix_round_trips_with_stored_gene_order(study, long_rows, folder):
    cohorts.write_dense_matrix(long_rows, folder)
    genes = pd.read_parquet(f"{folder}/genes").sort_values("position").gene
    matrix = pd.read_parquet(f"{folder}/matrix").set_index("sample_id").sort_index()
    actual = pd.DataFrame(matrix.expressions.to_list(), matrix.index, genes)
    assert actual.equals(build_expression_matrix(read_finite_rows(study.folder)))


def test_analyses_accept_stored_profiles(
    spark, study, long_rows, stored_profiles, folder
):
    cohorts.write_dense_matrix(long_rows, folder)
    assert stored_profiles.stored() is stored_profiles
    for source in (stored_profiles, cohorts.read_dense_matrix(spark, folder)):
        assert_same_rows(
            compute_zscores(source).toArrow(), run_sql(ZSCORES_SQL, study.folder)
        )


def test_stratified_sample_selects_ten_percent_with_complete_profiles(
    spark, data_dir, folder
):
    key_cols = ["cancer", "sample_id"]
    row_counts = stored_rows(data_dir).groupby(key_cols).size()
    sampled = (
        stratified_sample_draw(spark, data_dir, folder)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    quotas = (
        row_counts.groupby("cancer")
        .size()
        .map(lambda num_samples: math.ceil(num_samples / 10))
    )
    assert sampled.groupby("cancer").size().equals(quotas)
    assert sampled.stored_rows.equals(row_counts[sampled.index])
    assert sampled.stored_rows.equals(pd.read_parquet(folder).groupby(key_cols).size())


def test_stratified_sample_depends_on_seed_but_not_order_or_duplicates(long_rows):
    def draw_sample(df, seed):
        return to_multiset(
            cohorts.draw_stratified_sample(df, 10, seed)[0].drop("stored_rows")
        )

    baseline = draw_sample(long_rows, seed=1)
    assert (
        draw_sample(long_rows.union(long_rows.sample(0.3, 0)).repartition(5), seed=1)
        == baseline
    )
    assert draw_sample(long_rows, seed=2) != baseline
