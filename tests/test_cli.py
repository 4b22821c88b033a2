"""End-to-end CLI tests covering argument parsing, written tables and printed output."""

import logging
import math
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest

from genemelt import cli
from genemelt.operators.cohorts import Bounds
from genemelt.operators.ingest.melt import melt
from genemelt.sources.tables import read_table
from tests.compare import to_multiset

REPO_ROOT = Path(cli.__file__).parents[1]


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test SparkSession and returns stdout."""

    def run_command(*args):
        cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))
        return capsys.readouterr().out

    return run_command


def test_ingested_table_supports_compaction_updates_queries_and_analysis(
    run, dataset, tmp_path, caplog
):
    table_path = tmp_path / "gene_expression.parquet"
    run("ingest", dataset.path("expression_matrix"), table_path, "--batch-size", 50)
    run("compact", table_path)
    run("job", "relabel_samples", dataset.folder, "--output", table_path)
    distinct_count = melt(dataset.matrix).distinct().count()
    with caplog.at_level(logging.INFO, "genemelt"):
        run("load", table_path, "NEW-0001")
    assert f"holds {distinct_count} rows" in caplog.text
    assert f"{distinct_count}|" in run(
        "query", table_path, "SELECT count(*) FROM genomic"
    )
    assert run("unused_files", table_path).startswith(f"{table_path}/data/")
    assert "VORN" in run("job", "cohort_rollup", tmp_path)


def test_ingest_chunks_export_and_watch_write_same_cells(run, spark, dataset, tmp_path):
    matrix_path = dataset.path("expression_matrix")
    run(
        "ingest_chunks",
        matrix_path,
        tmp_path / "chunks",
        tmp_path / "progress",
        "--chunk-rows",
        10,
    )
    run("export", matrix_path, tmp_path / "export", "--files", 2)
    run("watch", matrix_path, tmp_path)

    def collect_g1_cells(df):
        return to_multiset(
            df.where("gene = 'g1'").selectExpr("sample_id", "FLOAT(expression)")
        )

    for name in ("chunks", "export", "long"):
        assert collect_g1_cells(
            read_table(spark, str(tmp_path / name))
        ) == collect_g1_cells(melt(dataset.matrix))
    assert read_table(spark, str(tmp_path / "progress")).count() == 7


def test_ingest_csv_writes_long_table(run, spark, tmp_path, folder):
    csv_path = tmp_path / "matrix.csv"
    csv_path.write_text(
        "submitter_id,g-1,cancer,tumor,g.1\nS,1.5,VORN,,2\nbroken\n", "utf-8-sig"
    )
    run("ingest_csv", csv_path, tmp_path / "landing", folder)
    expected = [("S", "VORN", None, "g_1", 1.5), ("S", "VORN", None, "g_1_2", 2.0)]
    assert to_multiset(read_table(spark, folder)) == to_multiset(expected)


def test_rejects_output_path_containing_input(run, tmp_path):
    matrix_path = tmp_path / "expression_matrix.parquet"
    pd.DataFrame(
        {"submitter_id": ["S"], "cancer": "A", "tumor": "a", "g1": 1}
    ).to_parquet(matrix_path)
    for command in (
        ("export", matrix_path),
        ("job", "export_long_parquet", tmp_path, "--output"),
    ):
        with pytest.raises(ValueError, match="holds the input"):
            run(*command, f"{tmp_path}/")
    assert matrix_path.exists()


def test_check_storage_prints_rows_read_back(run, folder):
    assert "row 3" in run("check_storage", folder, "--rows", 3)


def test_parses_job_options_by_type():
    def parse(job, *options):
        return cli.build_parser().parse_args(["job", job, "data", *options])

    assert parse("gene_coexpression", "--threshold", "0.9").threshold == 0.9
    assert parse("pivot_gene_panel", "--genes", "a,b").genes == ["a", "b"]
    conditions = parse(
        "select_samples_by_expression", "--conditions", "a=8:,b=:7"
    ).conditions
    assert conditions == {"a": Bounds(at_least=8), "b": Bounds(below=7)}


def test_readme_lists_every_command_and_job():
    readme = (REPO_ROOT / "README.md").read_text()
    assert [name for name in cli.COMMANDS | cli.JOBS if f"`{name}" not in readme] == []


def test_module_entry_point_runs(folder):
    command = [
        sys.executable,
        "-m",
        "genemelt",
        "--master",
        "local[2]",
        "--save",
        folder,
        "pi",
    ]
    subprocess.run(command, cwd=REPO_ROOT, check=True, timeout=300)
    (estimate,) = pd.read_parquet(folder).pi_estimate
    assert estimate == pytest.approx(math.pi, abs=0.02)
