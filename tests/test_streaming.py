"""Streaming results are independent of input batching, arrival order and failures."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from genemelt.model import CELL_KEY, FEED_SCHEMA
from genemelt.plans import feeds, ingest
from genemelt.sources.tables import ParquetTable
from genemelt.streaming import feed
from genemelt.streaming.keyed import get_current_rows
from genemelt.streaming.matrix import ingest_matrix_stream
from genemelt.streaming.runner import StreamOutput, read_parquet_stream, await_queries
from tests.compare import assert_same_rows, to_multiset, run_sql
from tests.study import write_matrix_file

# Maps each job to its output table and the SQL query for that table's expected final contents.
STREAMS = {
    feeds.stream_ingest_matrix: ("long", ingest.LONG_ROWS_SQL),
    feeds.stream_append_cells: ("cells", feeds.ACCEPTED_CELLS_SQL),
    feeds.stream_latest_cells: ("latest", feeds.LATEST_CELLS_SQL),
    feeds.stream_hourly_progress: ("progress", feeds.HOURLY_PROGRESS_SQL),
    feeds.stream_chunk_completeness: ("chunks", feeds.CHUNK_STATUS_SQL),
    feeds.stream_gene_stats: ("stats", feeds.FEED_GENE_STATS_SQL),
    feeds.stream_range_alerts: ("alerts", feeds.RANGE_ALERTS_SQL),
}


def write_input_half(study, input_dir, half):
    """Write a random half of the feed and matrix rows to the input directory."""
    for name in ("expression_feed.parquet", "expression_matrix.parquet"):
        table = pq.read_table(f"{study.folder}/{name}")
        indices = np.random.default_rng(0).permutation(table.num_rows)[half::2]
        (input_dir / name).mkdir(exist_ok=True)
        pq.write_table(
            table.take(indices), input_dir / name / f"half [{half}] of 100%.parquet"
        )


def inject_crash_after_write(patch):
    """Make streams fail after writing a batch but before committing it to the checkpoint."""
    original_start = StreamOutput.start

    def start_with_crash(output, df, name, mode, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if name != "quarantine":
                raise OSError("simulated crash")

        return original_start(output, df, name, mode, write_then_fail)

    patch.setattr(StreamOutput, "start", start_with_crash)


@pytest.mark.parametrize("job", STREAMS)
def test_exactly_once_with_crashes_before_and_after_write(
    spark, study, tmp_path, folder, monkeypatch, crash_before_commit, job
):
    (table, expected_sql), input_dir = STREAMS[job], tmp_path / "inbox"
    shutil.copytree(
        study.folder, input_dir, ignore=shutil.ignore_patterns("expression_*")
    )
    write_input_half(study, input_dir, 0)
    with crash_before_commit(f"{folder}/{table}"):
        job(spark, str(input_dir), folder)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        inject_crash_after_write(patch)
        job(spark, str(input_dir), folder)

    write_input_half(study, input_dir, 1)
    assert_same_rows(
        job(spark, str(input_dir), folder).toArrow(),
        run_sql(expected_sql, study.folder),
    )


def test_batches_backlog_and_quarantines_null_keys(spark, study, dataset, folder):
    output = StreamOutput(spark, folder)
    stream_df = read_parquet_stream(
        spark, dataset.path("expression_feed"), FEED_SCHEMA, batch_bytes=1
    )
    await_queries(*feed.append_cells(stream_df, output))
    assert len(output.table("cells").tokens()) == 3
    expected = run_sql(feeds.ACCEPTED_CELLS_SQL, study.folder)
    assert_same_rows(output.table("cells").read().toArrow(), expected)
    null_key_df = dataset.read("expression_feed").where(
        "sample_id IS NULL OR gene IS NULL"
    )
    assert to_multiset(output.table("quarantine").read()) == to_multiset(null_key_df)

    files = set(Path(folder, "cells").rglob("*"))
    await_queries(*feed.append_cells(stream_df, output))
    assert set(Path(folder, "cells").rglob("*")) == files


def test_latest_cells_reads_table_only_for_occasional_compaction(
    spark, study, tmp_path, folder, monkeypatch
):
    feed_table = pq.read_table(f"{study.folder}/expression_feed.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i, indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(feed_table)), 20)
    ):
        pq.write_table(feed_table.take(indices), input_dir / f"{i}.parquet")
    read_at_versions = set()
    original_read = ParquetTable.read
    monkeypatch.setattr(
        ParquetTable,
        "read",
        lambda t: read_at_versions.add(len(t.history())) or original_read(t),
    )

    output = StreamOutput(spark, folder)
    await_queries(
        feed.track_latest_cells(
            read_parquet_stream(spark, str(input_dir), FEED_SCHEMA, 1), output
        )
    )
    history = output.table("latest").history()
    compactions = {
        version for version, operation in enumerate(history) if operation == "rewrite"
    }
    assert history.count("append") == 20 and 1 <= len(compactions) <= 2
    assert read_at_versions == compactions | {version + 1 for version in compactions}
    actual = get_current_rows(output.table("latest"), CELL_KEY).toArrow()
    assert_same_rows(actual, run_sql(feeds.LATEST_CELLS_SQL, study.folder))


def simulate_checkpoint_loss(patch):
    patch.setattr(
        StreamOutput, "_checkpoint", lambda output, name: f"{output.folder}/anew/{name}"
    )


def test_new_checkpoint_on_existing_table_does_not_skip_input(
    spark, tmp_path, folder, monkeypatch
):
    output = StreamOutput(spark, folder)
    for sample_id in "AB":
        write_matrix_file(tmp_path / sample_id, sample_id)
        stream_df = read_parquet_stream(
            spark, str(tmp_path / sample_id), "submitter_id string"
        )
        await_queries(output.append(stream_df, "ids"))
        simulate_checkpoint_loss(monkeypatch)
    assert to_multiset(output.table("ids").read()) == to_multiset([("A",), ("B",)])


def test_matrix_stream_handles_new_gene_columns_and_checkpoint_loss(
    spark, tmp_path, folder, monkeypatch
):
    input_dir = tmp_path / "inbox"
    write_matrix_file(input_dir, "A", g1=1)
    query = ingest_matrix_stream(
        str(input_dir), StreamOutput(spark, folder, interval="1 second")
    )
    query.processAllAvailable()
    write_matrix_file(input_dir, "B", g1=2.5, g2=3)
    query.processAllAvailable()
    query.stop()

    simulate_checkpoint_loss(monkeypatch)
    write_matrix_file(input_dir, "C", g3=4)
    await_queries(ingest_matrix_stream(str(input_dir), StreamOutput(spark, folder)))
    stored_df = (
        StreamOutput(spark, folder).table("long").read().select("sample_id", "gene")
    )
    assert to_multiset(stored_df) == to_multiset(
        [("A", "g1"), ("B", "g1"), ("B", "g2"), ("C", "g3")]
    )
