"""Tests for cell filtering and gene naming when melting a matrix to long format."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from genemelt.operators.ingest.inspection import build_gene_dimension, validate_rows
from genemelt.operators.ingest.melt import MeltConfig, melt
from genemelt.sources.client import from_local_frame
from genemelt.sources.matrices import Matrix
from tests.compare import to_multiset

LABELS_SCHEMA = "submitter_id string, cancer string, tumor string"
EDGE_CASE_VALUES = [2.5, -1.0, None, 0.0, -0.0, nan, -inf, 1e-50, 1e40]


@pytest.mark.parametrize(
    "rule, gene, kept",
    [
        (MeltConfig(), "a_b", [2.5, -1.0, nan, -inf, 1e-50, 1e40]),
        (
            MeltConfig(keep_nan=False, raw_names=True),
            "a-b",
            [2.5, -1.0, -inf, 1e-50, 1e40],
        ),
        (
            MeltConfig(keep_zero=True),
            "a_b",
            [2.5, -1.0, 0.0, 0.0, nan, -inf, 1e-50, 1e40],
        ),
        (MeltConfig(expression_type="float"), "a_b", [2.5, -1.0, nan, -inf, 0.0, inf]),
    ],
)
def test_melt_config_controls_cell_filtering(spark, rule, gene, kept):
    rows = [(None, " VORN", None, value, 7) for value in EDGE_CASE_VALUES] * 2
    matrix = Matrix.of(
        spark.createDataFrame(rows, f"{LABELS_SCHEMA}, `a-b` double, `cancer#` int")
    )
    expected = [(None, " VORN", None, gene, value) for value in kept] * 2
    assert to_multiset(melt(matrix, rule=rule)) == to_multiset(expected)


def test_melt_matches_pandas_across_column_batches(spark, folder):
    values = np.random.default_rng(0).integers(0, 5, (3, 2003)).astype(float)
    labels = {"submitter_id": ["S1", "S2", "S2"], "cancer": "VORN", "tumor": "normal"}
    wide_pdf = pd.DataFrame(values).add_prefix("g").assign(**labels)
    wide_pdf.to_parquet(folder)
    expected = wide_pdf.melt(list(labels)).query("value != 0").itertuples(index=False)
    assert to_multiset(melt(Matrix.read(spark, folder))) == to_multiset(expected)


def test_matrix_read_merges_schemas_across_files(spark, tmp_path):
    for gene in ("g1", "g2"):
        row = {"submitter_id": ["S"], "cancer": "VORN", "tumor": "normal", gene: 1}
        pd.DataFrame(row).to_parquet(tmp_path / f"{gene}.parquet")
    assert to_multiset(
        melt(Matrix.read(spark, str(tmp_path))).select("gene")
    ) == to_multiset([("g1",), ("g2",)])


def test_melt_supports_labels_in_pandas_index(spark):
    wide_pdf = pd.DataFrame(
        {"submitter_id": ["S"], "cancer": "VORN", "tumor": "normal", "g.1": 2}
    )
    matrix = Matrix.of(
        from_local_frame(spark, wide_pdf.set_index(["submitter_id", "cancer"]))
    )
    assert to_multiset(melt(matrix)) == to_multiset(
        [("S", "VORN", "normal", "g_1", 2.0)]
    )


def test_columns_differing_only_in_case_are_distinct_genes(spark, folder):
    columns = {
        "submitter_id": ["S"],
        "cancer": "VORN",
        "tumor": "normal",
        "ab": 1,
        "AB": 2,
        "c": 3,
    }
    pd.DataFrame(columns).to_parquet(folder)
    matrix = Matrix.read(spark, folder)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    assert dict(melt(matrix).select("gene", "expression").collect()) == {
        "ab": 1,
        "AB_2": 2,
        "c": 3,
    }
    expected = [
        (1, "ab", "ab", True, 1),
        (2, "AB", "AB_2", True, 1),
        (3, "c", "c", False, 2),
    ]
    assert to_multiset(build_gene_dimension(matrix, batch_size=2)) == to_multiset(
        expected
    )


def test_melt_warns_on_gene_name_collision(spark, caplog):
    melt(
        Matrix.of(
            spark.createDataFrame(
                [], f"{LABELS_SCHEMA}, `a-b` int, `a.b` int, a_b_2 int"
            )
        )
    )
    assert "stored as one gene: a_b_2" in caplog.text


def test_melt_returns_no_rows_without_gene_columns(spark):
    assert melt(
        Matrix.of(spark.createDataFrame([("S", "VORN", "normal")], LABELS_SCHEMA))
    ).isEmpty()


def test_error_lists_missing_label_columns(spark):
    with pytest.raises(ValueError, match="lacks the label columns submitter_id, tumor"):
        Matrix.of(spark.createDataFrame([], "cancer string, g1 double"))


def test_melt_rejects_date_typed_gene_column(spark):
    with pytest.raises(ValueError, match="taken:date holds neither"):
        melt(Matrix.of(spark.createDataFrame([], f"{LABELS_SCHEMA}, taken date")))


def test_validation_accepts_or_quarantines_every_row_unchanged(dataset, folder):
    result = validate_rows(dataset.matrix, folder)
    assert {row.status for row in result.accepted.collect()} == {"ok"}
    reasons = {"missing_id", "repeated_id", "missing_label", "no_values"}
    assert {row.status for row in result.quarantined.collect()} == reasons
    combined_df = result.accepted.union(result.quarantined).drop(
        "usable_cells", "status"
    )
    assert to_multiset(combined_df) == to_multiset(dataset.matrix.whole())
