"""Batched, chunked and CSV ingests write each cell exactly once, even after failures and reruns."""

import logging
from contextlib import nullcontext
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from genemelt.operators.health import verify_ingest
from genemelt.operators.ingest.batched import (
    BatchIngestReport,
    append_batches,
    ingest_matrix,
)
from genemelt.operators.ingest.chunked import CHUNKED_MELT_CONFIG, append_chunks
from genemelt.operators.ingest.delivery import Delivery
from genemelt.operators.ingest.export import export_long
from genemelt.operators.ingest.landing import ingest_lines, land_lines
from genemelt.operators.ingest.melt import melt
from genemelt.plans.ingest import ingest_progress_log
from genemelt.session import temporary_settings
from genemelt.sources.csv_files import read_csv_lines
from genemelt.sources.matrices import Matrix
from genemelt.sources.tables import open_table, read_table
from tests.compare import to_multiset
from tests.study import write_matrix_file


@pytest.fixture(scope="module")
def delivery(spark, dataset):
    """The study's expression matrix: 68 rows and 76 genes, split across three files."""
    return Delivery.read(spark, dataset.path("expression_matrix"))


def test_batched_ingest_writes_and_reports_all_batches(spark, delivery, folder, caplog):
    with caplog.at_level(logging.INFO, "genemelt"):
        report = ingest_matrix(spark, delivery.path, folder, batch_size=7)
    assert report == BatchIngestReport(genes=76, batches=11, written=list(range(1, 12)))
    assert to_multiset(read_table(spark, folder)) == to_multiset(melt(delivery.matrix))
    assert "76 gene columns in 11 batches" in caplog.text
    assert caplog.text.count("finished batch") == 11


def test_batched_ingest_resumes_without_duplicates(
    spark, delivery, folder, crash_before_commit
):
    with crash_before_commit(folder, after=1):
        append_batches(delivery, open_table(spark, folder), 30, concurrent_batches=1)
    assert to_multiset(read_table(spark, folder)) == to_multiset(
        melt(delivery.matrix, delivery.columns[:30])
    )

    assert ingest_matrix(spark, delivery.path, folder, 30).written == [2, 3]
    files_before = set(Path(folder).rglob("*"))
    assert ingest_matrix(spark, delivery.path, folder, 30).written == []
    assert set(Path(folder).rglob("*")) == files_before
    assert to_multiset(read_table(spark, folder)) == to_multiset(melt(delivery.matrix))
    with pytest.raises(ValueError, match="cut differently"):
        ingest_matrix(spark, delivery.path, folder, 40)


def test_overwritten_source_requires_new_delivery_name(spark, tmp_path, folder):
    path = str(tmp_path / "matrix.parquet")

    def overwrite_matrix(sample_id):
        row = {
            "submitter_id": [sample_id],
            "cancer": "VORN",
            "tumor": "normal",
            "g1": 1.0,
        }
        pd.DataFrame(row).to_parquet(path)

    overwrite_matrix("S1")
    ingest_matrix(spark, path, folder)
    overwrite_matrix("S22")
    with pytest.raises(ValueError, match="other files"):
        ingest_matrix(spark, path, folder)
    ingest_matrix(spark, path, folder, delivery_name="second")
    assert to_multiset(read_table(spark, folder).select("sample_id")) == to_multiset(
        [("S1",), ("S22",)]
    )


def test_equivalent_paths_resolve_to_same_delivery(spark, delivery, folder):
    ingest_matrix(spark, delivery.path, folder)
    assert (
        ingest_matrix(spark, Path(delivery.path).as_uri() + "/", folder).written == []
    )


@pytest.mark.parametrize("stops_at", ["long", "progress"])
def test_chunked_ingest_resumes_without_duplicates(
    spark, delivery, folder, crash_before_commit, stops_at
):
    def run_ingest():
        tables = [
            open_table(spark, f"{folder}/{name}") for name in ("long", "progress")
        ]
        append_chunks(delivery, *tables, chunk_rows=15, chunks_per_append=2)
        return [table.read() for table in tables]

    with crash_before_commit(f"{folder}/{stops_at}", after=1):
        run_ingest()
    long_df, progress_df = run_ingest()
    assert to_multiset(long_df) == to_multiset(
        melt(delivery.matrix, rule=CHUNKED_MELT_CONFIG)
    )
    expected = [*((i, 15, 1500 * i / 68) for i in range(1, 5)), (5, 8, 100.0)]
    assert to_multiset(
        progress_df.select("chunk_no", "samples", "percent_done")
    ) == to_multiset(expected)


def test_committed_chunks_and_progress_survive_crash_by_default(
    spark, tmp_path, crash_before_commit
):
    samples = pd.DataFrame(
        {"submitter_id": map(str, range(350)), "cancer": "A", "tumor": "a"}
    )
    samples.assign(g1=1.0, g2=[0.0] * 130 + [2.0] * 220).to_parquet(
        tmp_path / "expression_matrix.parquet", row_group_size=60
    )
    output = str(tmp_path / "output")
    with crash_before_commit(f"{output}/long", after=1):
        ingest_progress_log(spark, str(tmp_path), output)
    partial_df, progress_df = (
        read_table(spark, f"{output}/{name}") for name in ("long", "progress")
    )
    assert partial_df.count() == 270
    assert to_multiset(
        progress_df.select("stored_rows", "percent_done")
    ) == to_multiset([(100, 200 / 7), (170, 400 / 7)])

    progress_rows = sorted(ingest_progress_log(spark, str(tmp_path), output).collect())
    assert [row[:6] for row in progress_rows[2:]] == [
        (3, 4, 200, 300, 600 / 7, 200),
        (4, 4, 300, 350, 100, 100),
    ]
    assert all(0 < row.chunk_seconds <= row.elapsed_seconds for row in progress_rows)
    final_df = read_table(spark, f"{output}/long")
    assert final_df.count() == 570 and set(partial_df.inputFiles()) < set(
        final_df.inputFiles()
    )


@pytest.mark.parametrize("stops", [False, True])
def test_incremental_ingest_appends_only_new_files(
    spark, tmp_path, folder, crash_before_commit, stops
):
    input_dir = tmp_path / "inbox"
    write_matrix_file(input_dir, "B", g1=1, g2=2)
    with crash_before_commit(folder, after=1) if stops else nullcontext():
        ingest_matrix(spark, str(input_dir), folder, batch_size=1)
    write_matrix_file(input_dir, "A", g0=3, g1=4.5)
    for name in (None, "a new name"):
        ingest_matrix(spark, str(input_dir), folder, batch_size=1, delivery_name=name)
    expected = [("B", "g1", 1.0), ("B", "g2", 2.0), ("A", "g0", 3.0), ("A", "g1", 4.5)]
    assert to_multiset(
        read_table(spark, folder).select("sample_id", "gene", "expression")
    ) == to_multiset(expected)


def test_chunks_are_reingested_after_table_restore(spark, tmp_path, folder):
    write_matrix_file(tmp_path / "inbox", "A", g=1)
    table, progress = (
        open_table(spark, f"{folder}/{name}") for name in ("long", "progress")
    )
    delivery = Delivery.read(spark, str(tmp_path / "inbox"))
    append_chunks(delivery, table, progress)
    table.restore(0)
    append_chunks(delivery, table, progress)
    assert table.read().count() == progress.read().count() == 1


@pytest.mark.parametrize("genes", [{}, {"g": 0}])
def test_empty_chunk_is_logged_with_zero_rows(spark, tmp_path, folder, genes):
    write_matrix_file(tmp_path / "inbox", "A", **genes)
    table, progress = (
        open_table(spark, f"{folder}/{name}") for name in ("long", "progress")
    )
    append_chunks(Delivery.read(spark, str(tmp_path / "inbox")), table, progress)
    assert to_multiset(
        progress.read().select("stored_rows", "percent_done")
    ) == to_multiset([(0, 100.0)])


def test_gene_column_type_can_differ_across_files(spark, tmp_path, folder):
    values = {"A": 1, "B": 2.5, "C": " 4 ", "D": np.float32(0.5)}
    for sample_id, value in values.items():
        write_matrix_file(tmp_path / "inbox", sample_id, g=value)
    tables = [open_table(spark, f"{folder}/{name}") for name in ("long", "progress")]
    append_chunks(Delivery.read(spark, str(tmp_path / "inbox")), *tables, chunk_rows=3)
    stored_df = tables[0].read().select("sample_id", "expression")
    assert to_multiset(stored_df) == to_multiset(
        (sample_id, float(value)) for sample_id, value in values.items()
    )


def test_export_overwrites_output_with_evenly_sized_files(spark, folder):
    skewed_id_expr = "IF(id % 3 = 0, 'control', STRING(id)) AS submitter_id"
    wide_df = spark.range(600).selectExpr(
        skewed_id_expr, "'A' cancer", "'a' tumor", "1 g1", "2 g2"
    )
    export_long(Matrix.of(wide_df), folder, files=7)
    assert export_long(Matrix.of(wide_df), folder, files=5).count() == 1200
    row_counts = [len(pd.read_parquet(file)) for file in Path(folder).glob("*.parquet")]
    assert row_counts == pytest.approx([240] * 5, rel=0.05)


def test_verification_detects_missing_duplicate_and_modified_rows(delivery):
    long_df = melt(delivery.matrix)
    gene = F.when(F.col("sample_id") == "NEW-0001", F.col("gene"))
    corrupted_df = (
        long_df.where(~gene.eqNullSafe("g1"))
        .union(long_df.where(gene == "g2"))
        .withColumn("cancer", F.when(gene == "g3", "other").otherwise(F.col("cancer")))
    )
    mismatches_df = verify_ingest(delivery.matrix, corrupted_df).where("NOT same")
    count_diff_df = mismatches_df.selectExpr("gene", "stored_rows - expected_rows")
    assert dict(count_diff_df.collect()) == {"g1": -1, "g2": 1, "g3": 0}


def test_invalid_lines_are_quarantined_with_text_and_reason(dataset, folder):
    lines_df = dataset.read("matrix_csv_lines").where("file_name = 'mixed.csv'")
    landed = land_lines(lines_df, folder).lines
    reasons = dict.fromkeys(range(6, 14), "malformed") | {
        6: "blank",
        8: "repeated_header",
    }
    assert dict(landed.quarantined.select("line_no", "status").collect()) == reasons
    assert to_multiset(landed.quarantined.select(lines_df.columns)) <= to_multiset(
        lines_df
    )

    line = landed.accepted.where("line_no = 4").first()
    assert (line.submitter_id, line.cancer, line.tumor) == (" S,2 ", None, 'a "b"')
    assert line.genes == ["g1", "q,1", "Q.1", "q 1", 'say "hi"', "G1"]
    assert line.expressions == [None, 2.5, None, None, None, None]


def test_csv_ingest_is_idempotent(spark, dataset, folder):
    lines_df = dataset.read("matrix_csv_lines")
    table = open_table(spark, f"{folder}/long")
    count = ingest_lines(lines_df, f"{folder}/landing", table)
    rows = to_multiset(table.read())
    assert ingest_lines(lines_df, f"{folder}/landing", table) == count == rows.total()
    assert to_multiset(table.read()) == rows

    new_lines = [
        ("later.csv", 1, "submitter_id,cancer,tumor,g"),
        ("later.csv", 2, "S,A,a,1"),
    ]
    ingest_lines(
        lines_df.union(spark.createDataFrame(new_lines)), f"{folder}/landing", table
    )
    assert to_multiset(table.read()) == rows + to_multiset([("S", "A", "a", "g", 1.0)])


def test_csv_ingest_warns_on_gene_name_collision(spark, folder, caplog):
    lines = [
        ("f", 1, "submitter_id,cancer,tumor,a-b,a.b,a_b_2"),
        ("f", 2, "S,A,a,1,2,3"),
    ]
    lines_df = spark.createDataFrame(lines, ["file_name", "line_no", "line_text"])
    ingest_lines(lines_df, f"{folder}/landing", open_table(spark, f"{folder}/long"))
    assert "stored as one gene" in caplog.text


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "large.csv": [f"line {i}" * (i % 4) for i in range(1, 400)],
        "small.csv": ["", "x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_csv_lines(spark, str(tmp_path))
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    actual = lines_df.withColumn("file_name", F.substring_index("file_name", "/", -1))
    assert to_multiset(actual) == to_multiset(expected)
