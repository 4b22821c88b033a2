"""Tests for query plan and algorithm properties that only matter at scale."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from genemelt.model import MATRIX_LABELS
from genemelt.operators import blocks, layout, profiles
from genemelt.operators.buckets import partition_into_tiles, rebatch_by_key
from genemelt.operators.ingest.inspection import find_unparseable_cells
from genemelt.operators.ingest.melt import melt
from genemelt.operators.joins import BROADCAST_BYTES_SETTING, Lookup, join_lookup
from genemelt.operators.medians import compute_medians
from genemelt.operators.profiles import build_profiles
from genemelt.plans import feeds, ingest, lookups, normalization, summaries
from genemelt.session import temporary_settings
from genemelt.sources.client import TooManyRowsError


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {field.split(":")[0] for schema in schemas for field in schema.split(",")}


def test_melt_plan_has_no_shuffle_or_python_udf(dataset, plan_of):
    assert not re.search("Exchange|Python|Arrow", plan_of(melt(dataset.matrix)))


def test_scan_prunes_unused_gene_columns(spark, study, dataset, plan_of):
    panel_cols = get_scanned_columns(
        plan_of(ingest.melt_gene_panel(spark, study.folder))
    )
    assert panel_cols == {
        "submitter_id",
        "cancer",
        "tumor",
        "zovak1",
        "A-B",
        "a.b",
        "té/xt",
    }
    assert get_scanned_columns(plan_of(find_unparseable_cells(dataset.matrix))) == {
        "submitter_id",
        "té/xt",
    }


def test_column_batch_projects_only_labels_and_requested_genes(dataset):
    assert set(dataset.matrix.labels_and(["g1"]).columns) == {*MATRIX_LABELS, "g1"}


@pytest.mark.parametrize(
    "job", [lookups.lookup_sample_sql, lookups.lookup_sample_in_matrix]
)
def test_lookup_uses_predicate_pushdown(spark, study, plan_of, monkeypatch, job):
    # A checkpoint would hide the scan from the plan.
    monkeypatch.setattr("genemelt.operators.ingest.melt.checkpoint", lambda df: df)
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(\w+_id,GXS", plan_of(job(spark, study.folder))
    )


def test_read_cancer_uses_partition_pruning(spark, long_rows, folder, plan_of):
    layout.write_by_cancer(long_rows, folder)
    plan = plan_of(layout.read_cancer(spark, folder, "VORN"))
    assert re.search(r"PartitionFilters: \[.*cancer_key#\d+L = -?\d", plan)


def test_build_profiles_deduplicates_before_collect_list(long_rows, plan_of):
    pattern = (
        r"partial_collect_list.*hashpartitioning\(sample_id#\d+, run#.*partial_max"
    )
    assert re.search(pattern, plan_of(build_profiles(long_rows).frame), re.DOTALL)


@pytest.mark.parametrize(
    "job", [normalization.gene_zscores, normalization.chromosome_smoothing]
)
def test_exploded_levels_are_not_reshuffled(spark, study, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, study.folder))


def test_build_profiles_raises_instead_of_broadcasting_above_gene_limit(
    long_rows, monkeypatch
):
    monkeypatch.setattr(profiles, "MAX_GENES", 5)
    with pytest.raises(TooManyRowsError, match="distinct genes"):
        build_profiles(long_rows)


@pytest.mark.parametrize(
    "job",
    [
        summaries.top_genes_per_sample,
        summaries.expression_outliers,
        normalization.per_million_normalize,
        normalization.remove_site_effect,
        normalization.chromosome_smoothing,
        normalization.median_polish,
        feeds.stream_range_alerts,
    ],
)
def test_jobs_on_stored_levels_have_no_gene_limit(spark, study, monkeypatch, job):
    monkeypatch.setattr(profiles, "MAX_GENES", 5)
    assert job(spark, study.folder).collect()


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    def is_broadcastable(expr):
        return Lookup.of(spark.range(10).selectExpr(f"{expr} AS value")).is_small

    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert is_broadcastable("id") and is_broadcastable("'short'")
        assert not is_broadcastable("REPEAT('long', 50)") and not is_broadcastable(
            "SEQUENCE(1, 50)"
        )


def test_skewed_join_key_is_split_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large
):
    skewed_df = spark.range(0, 60_000, 1, 20).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = spark.range(-1, 60_000).toDF("key")
    no_aqe_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, no_aqe_settings):
        joined_df = join_lookup(skewed_df, lookup_df, "key").withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = joined_df.toPandas().task.value_counts()
    assert rows_per_task.sum() == 60_000 and rows_per_task.max() < 10_000


@pytest.mark.parametrize("max_sorted", [3, 1_000_000])
def test_count_based_medians_are_exact(spark, max_sorted):
    rng = np.random.default_rng(0)
    groups = {
        "one": [7.0],
        "far apart": [-1e300, -5e-324, 1e-3, 1e300],
        "zeros": [0.0] * 40 + [-0.0] * 40 + [1.0] * 79,
        "nearly equal": 8 + rng.integers(0, 1000, 500) * 1e-13,
        "both signs": rng.normal(0, 1, 501),
    }
    values = (
        pd.Series(groups).explode().astype(float).rename_axis("name").rename("value")
    )
    df = spark.createDataFrame(values.reset_index())
    actual = compute_medians(df, ["name"], F.col("value"), max_sorted)
    expected = {(name, np.median(group), len(group)) for name, group in groups.items()}
    assert set(map(tuple, actual.collect())) == expected


def test_reduce_blocks_combines_partial_results_with_tree_reduction(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_FAN_IN", 3)
    df = spark.range(0, 10, 1, 12).selectExpr("ARRAY(DOUBLE(id), 1d) AS levels")
    sums, row_count = blocks.reduce_blocks(
        df, 12, lambda block: (block.levels.sum(0), len(block))
    )
    assert (list(sums), row_count) == ([45, 10], 10)


def test_skewed_bucket_is_split_into_small_tiles_covering_all_pairs(spark):
    bucketed_df = spark.range(120).selectExpr(
        "IF(id < 100, 0, id DIV 2) AS bucket", "id"
    )
    tiled = partition_into_tiles(bucketed_df, block_size=10).toPandas()
    pairs = (
        tiled.merge(tiled, on="tile")
        .query("id_x < id_y")
        .drop_duplicates(["id_x", "id_y"])
    )
    assert len(pairs) == 100 * 99 // 2 + 10 and tiled.tile.value_counts().max() < 40


def test_rebatch_by_key_never_splits_a_group():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4, 4, 4]
    tables = rebatch_by_key(pa.table({"key": keys}).to_batches(2), min_rows=2)
    assert [table["key"].to_pylist() for table in tables] == [keys[:5], keys[5:]]
