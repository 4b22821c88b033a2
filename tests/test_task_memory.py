"""Tests for the peak memory of a Python task processing a full Arrow batch of profiles."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from genemelt.operators.analysis.normalization import smooth_along_chromosomes
from genemelt.operators.learning.imputation import impute
from genemelt.operators.profiles import build_profiles

SAMPLES, GENES, BATCH_ROWS = 250, 400, 10_000


@pytest.fixture
def rows_with_gaps(spark):
    cells_df = spark.range(SAMPLES * GENES).where("id % 17 > 0")
    return cells_df.selectExpr(
        f"STRING(id DIV {GENES}) AS sample_id",
        f"STRING(id % {GENES}) AS gene",
        "SIN(id * id) AS expression",
    )


@pytest.fixture
def batches_allocated(spark, monkeypatch):
    """Measure peak memory across recorded mapInArrow calls on profiles, relative to batch size."""
    calls, df_class = [], type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class, "mapInArrow", lambda *args: calls.append(args) or map_in_arrow(*args)
    )

    def measure_peak_ratio(df, func):
        repeated = pa.concat_tables([df.toArrow()] * (BATCH_ROWS // SAMPLES))
        batches = repeated.combine_chunks().to_batches()
        tracemalloc.start()
        try:
            assert sum(batch.num_rows for batch in func(iter(batches)))
            return tracemalloc.get_traced_memory()[1] / repeated.nbytes
        finally:
            tracemalloc.stop()

    return lambda: max(
        measure_peak_ratio(df, func) for df, func, _ in calls if "levels" in df.columns
    )


def test_smoothing_peak_memory_is_below_twice_batch_size(
    spark, rows_with_gaps, batches_allocated
):
    locus_exprs = (
        "STRING(id) AS gene",
        "STRING(id % 3) AS chromosome",
        "id AS start_pos",
    )
    smooth_along_chromosomes(
        rows_with_gaps, spark.range(GENES).selectExpr(*locus_exprs)
    )
    assert batches_allocated() < 2


def test_imputation_does_not_copy_full_batch(rows_with_gaps, batches_allocated):
    impute(build_profiles(rows_with_gaps, absent=None))
    assert batches_allocated() < 0.8
