"""Tests for looking up a sample and collecting it to the client."""

import logging
import math

import pandas as pd
import pytest

from genemelt.model import long_schema
from genemelt.operators import lookup
from genemelt.sources.client import TooManyRowsError


@pytest.fixture
def cells(spark):
    rows = [("S", None, None, "g", value) for value in (None, math.nan, 0.5)]
    rows += [
        (sample_id, None, None, "g", 1.0) for sample_id in ("s", "S ", "O'S", None)
    ]
    return spark.createDataFrame(rows, long_schema("float"))


def test_select_sample_prevents_sql_injection(spark, cells):
    assert lookup.select_sample(cells, "O'S").count() == 1
    # Simulate a SQL injection attempt.
    assert lookup.select_sample(cells, "x' OR '1' = '1").isEmpty()
    assert spark.table("genomic").count() == cells.count()


def test_fetch_sample_preserves_float32_and_distinguishes_null_from_nan(cells):
    expression = lookup.fetch_sample(cells, "S", max_rows=3).expression
    null_value, nan_value, finite_value = expression
    assert expression.dtype == "float32[pyarrow]"
    assert null_value is pd.NA and math.isnan(nan_value) and finite_value == 0.5


def test_fetch_sample_raises_instead_of_truncating_above_row_limit(cells):
    with pytest.raises(TooManyRowsError, match="more than 2 rows"):
        lookup.fetch_sample(cells, "S", max_rows=2)


def test_load_sample_reports_table_row_count_for_unknown_sample(
    spark, dataset, long_rows, caplog
):
    with caplog.at_level(logging.INFO, "genemelt"):
        result = lookup.load_sample(spark, dataset.path("gene_expression"), "unknown")
    assert (result.table_rows, result.local.shape) == (long_rows.count(), (0, 5))
    assert (
        f"holds {result.table_rows} rows" in caplog.text
        and "shape (0, 5)" in caplog.text
    )
