"""Tests for table updates: change reports, idempotency and crash recovery."""

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from genemelt.model import long_schema
from genemelt.operators import updates
from genemelt.operators.release import publish_release
from genemelt.sources.matrices import Matrix
from genemelt.sources.tables import open_table, read_table
from tests.compare import to_multiset

EARLY = datetime(2025, 3, 3)
LATE = datetime(2025, 3, 4)
SAMPLE_A_ROWS = [("A", "VORN", None, "g1", 1.0)] * 2 + [("A", "QELM", "t", "g2", nan)]
OTHER_SAMPLE_ROWS = [
    (sample_id, "QELM", "t", "g1", 2.0) for sample_id in ("B", "a", None)
]
SAMPLE_C_ROWS = [("C", None, "t", "g1", 6.0)] * 2


@pytest.fixture
def table(spark, folder):
    table = open_table(spark, folder)
    table.append(
        spark.createDataFrame(
            SAMPLE_A_ROWS + OTHER_SAMPLE_ROWS, long_schema()
        ).coalesce(1)
    )
    return table


@pytest.fixture
def check_change(spark, table, crash_before_commit):
    """Crash an update before commit, then apply it twice and return both reports."""

    def check(apply_update, expected):
        with crash_before_commit(table.path):
            apply_update()
        assert to_multiset(read_table(spark, table.path)) == to_multiset(
            SAMPLE_A_ROWS + OTHER_SAMPLE_ROWS
        )
        reports = []
        for _ in range(2):
            reports.append(apply_update())
            assert to_multiset(read_table(spark, table.path)) == to_multiset(expected)
        return reports

    return check


@pytest.fixture
def matrix(spark):
    rows = [
        ("A", "ZATH", "t", 0.0),
        (None, "ZATH", "t", 5.0),
        *[("C", None, "t", 6.0)] * 2,
    ]
    return Matrix.of(
        spark.createDataFrame(rows, ["submitter_id", "cancer", "tumor", "g1"])
    )


@pytest.fixture
def sheet(spark):
    records = [
        (1, "A", "ZATH", "superseded", False, LATE),
        (2, "A", "QELM", None, True, LATE),
        (3, "B", None, None, None, LATE),
        (4, "B", "ZATH", "entered late", True, EARLY),
        (5, None, "ZATH", "nobody's", True, LATE),
    ]
    columns = ["record_id", "sample_id", "cancer", "tumor", "withdrawn", "updated_at"]
    return spark.createDataFrame(records, columns)


def test_append_new_samples_preserves_existing_files(table, matrix, check_change):
    original_files = set(table.read().inputFiles())
    expected = SAMPLE_A_ROWS + OTHER_SAMPLE_ROWS + SAMPLE_C_ROWS
    check_change(lambda: updates.append_new_samples(table, matrix), expected)
    assert original_files <= set(table.read().inputFiles())


def test_replace_deletes_sample_resubmitted_without_values(table, matrix, check_change):
    check_change(
        lambda: updates.replace_samples(table, matrix),
        OTHER_SAMPLE_ROWS + SAMPLE_C_ROWS,
    )


def test_merge_reports_inserted_updated_and_deleted_cells(spark, table, check_change):
    corrections = [
        ("A", "ZATH", "t", "g1", 7.5, LATE, 1),
        ("A", "ZATH", "t", "g1", 8.5, EARLY, 2),
        ("A", "ZATH", "t", "g1", 9.5, None, 3),
        ("A", "ZATH", "t", "g2", 1.0, LATE, 4),
        ("A", "ZATH", "t", "g2", 0.0, LATE, 5),
        ("B", None, None, "g2", inf, None, 6),
        ("B", None, None, "g3", nan, None, 7),
        (None, None, None, "g1", 1.0, LATE, 8),
    ]
    schema = long_schema("float") + ", measured_at timestamp_ntz, feed_id bigint"
    feed_df = spark.createDataFrame(corrections, schema)
    expected = [
        *OTHER_SAMPLE_ROWS,
        ("A", "ZATH", "t", "g1", 7.5),
        ("B", None, None, "g2", inf),
    ]
    first_report, rerun_report = check_change(
        lambda: updates.merge_corrections(table, feed_df), expected
    )
    assert first_report == updates.MergeReport(inserted=1, updated=1, deleted=1)
    assert (rerun_report.inserted, rerun_report.deleted) == (0, 0)


def test_relabel_counts_only_changed_rows(table, sheet, check_change):
    expected = [
        (sample_id, "QELM", *rest) for sample_id, _, *rest in SAMPLE_A_ROWS
    ] + OTHER_SAMPLE_ROWS
    assert check_change(lambda: updates.relabel_samples(table, sheet), expected) == [
        2,
        0,
    ]


def test_purge_is_logged_once_and_removes_rows_from_all_files(
    spark, table, sheet, check_change, tmp_path
):
    purge_log = open_table(spark, str(tmp_path / "purged"))
    check_change(
        lambda: updates.purge_withdrawn(table, sheet, purge_log), OTHER_SAMPLE_ROWS
    )
    assert table.unused_files() == []
    assert to_multiset(purge_log.read()) == to_multiset([("A", 3, True)])
    on_disk_pdf = pd.concat(map(pd.read_parquet, Path(table.path).rglob("*.parquet")))
    assert "A" not in set(on_disk_pdf.sample_id)


def test_purge_of_reopened_table_fails_until_stale_files_are_deleted(
    spark, table, sheet, tmp_path
):
    reopened = open_table(spark, table.path)
    purge_log = open_table(spark, str(tmp_path / "purged"))
    for _ in range(2):
        with pytest.raises(updates.IncompletePurgeError) as exc_info:
            updates.purge_withdrawn(reopened, sheet, purge_log)
    assert (
        to_multiset(reopened.read()) == to_multiset(OTHER_SAMPLE_ROWS)
        and len(exc_info.value.files) == 1
    )
    assert to_multiset(purge_log.read()) == to_multiset([("A", 3, False)])

    for file in reopened.unused_files():
        Path(file).unlink()
    updates.purge_withdrawn(reopened, sheet, purge_log)
    assert to_multiset(purge_log.read()) == to_multiset([("A", 3, True)])
    on_disk_pdf = pd.concat(map(pd.read_parquet, Path(table.path).rglob("*.parquet")))
    assert "A" not in set(on_disk_pdf.sample_id)


def test_purge_aggregates_row_counts_before_shuffle(
    spark, table, sheet, tmp_path, stored_frames, capsys
):
    sheet.write.parquet(str(tmp_path / "sheet"))
    sheet = spark.read.parquet(str(tmp_path / "sheet"))
    updates.purge_withdrawn(table, sheet, open_table(spark, str(tmp_path / "purged")))
    next(df for df in stored_frames if "deleted_rows" in df.columns).explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("partial_count")


def test_merge_with_many_keys_scans_table_twice(spark, table, as_if_large, monkeypatch):
    scans, read_files = [], table._read_files
    monkeypatch.setattr(
        table, "_read_files", lambda *args: scans.append(1) or read_files(*args)
    )
    schema = long_schema("float") + ", measured_at timestamp_ntz, feed_id bigint"
    feed_df = spark.createDataFrame([("A", "ZATH", "t", "g1", 7.5, LATE, 1)], schema)
    assert updates.merge_corrections(table, feed_df) == updates.MergeReport(0, 1, 0)
    assert len(scans) == 2


def test_release_is_plain_parquet_and_manifest_reconciles_row_counts(
    spark, sheet, folder
):
    sample_b_rows = [("B", "X", "x", "OLD-1", 3.0), ("B", "X", "x", "g2", inf)]
    long_df = spark.createDataFrame(
        SAMPLE_A_ROWS + OTHER_SAMPLE_ROWS + sample_b_rows, long_schema()
    )
    catalog_df = spark.createDataFrame([("g1", ["old_1"])], ["gene", "aliases"])
    for _ in range(2):
        publish_release(long_df, sheet, catalog_df, folder)
    assert pq.read_table(f"{folder}/release").to_pylist() == [
        {
            "sample_id": "B",
            "cancer": None,
            "tumor": None,
            "gene": "g1",
            "expression": 3.0,
        }
    ]
    assert dict(pd.read_parquet(f"{folder}/manifest").to_numpy()) == {
        "released": 1,
        "merged": 1,
        "left_out_unusable_value": 2,
        "left_out_withdrawn": 2,
        "left_out_no_record": 1,
        "left_out_no_sample_id": 1,
    }
