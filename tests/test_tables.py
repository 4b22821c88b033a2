"""Table writes are atomic and rewrite only the affected files."""

from concurrent.futures import Future
from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pytest

from genemelt.operators.smoke import round_trip
from genemelt.session import temporary_settings
from genemelt.sources.tables import open_table, read_table
from tests.compare import to_multiset

FIRST = [("a", 1), ("a", 1), ("b", 2)]
SECOND = [("c", 3), (None, 4)]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, "id string, value int").coalesce(1)


@pytest.fixture
def table(spark, frame, folder):
    """Create a table with two data files."""
    table = open_table(spark, folder)
    table.append(frame(FIRST), "first")
    table.append(frame(SECOND))
    return table


def test_append_with_token_is_idempotent_across_writers(spark, table, frame):
    reopened = open_table(spark, table.path)
    reopened.append(frame(FIRST), "first")
    reopened.append(frame(SECOND), "second")
    assert table.tokens() == {"first", "second"}
    assert to_multiset(read_table(spark, table.path)) == to_multiset(
        FIRST + SECOND + SECOND
    )


def test_append_is_not_committed_if_previous_append_fails(table, frame):
    failed, succeeded = Future(), Future()
    failed.set_exception(OSError("simulated crash"))
    succeeded.set_result(None)
    with pytest.raises(OSError, match="simulated crash"):
        table.append(frame(FIRST), "next", after=failed)
    assert to_multiset(table.read()) == to_multiset(FIRST + SECOND)
    assert table.append(frame(FIRST), "next", after=succeeded)
    assert not table.append(frame(FIRST), "next", after=succeeded)


def test_replace_rewrites_only_files_with_matching_keys(table, frame):
    check_replace(table, frame)


def test_replace_with_too_many_keys_to_broadcast(table, frame, as_if_large):
    check_replace(table, frame)


def check_replace(table, frame):
    original_files = set(table.read().inputFiles())
    matched_df = table.replace(
        frame([(None, 4), ("c", 9), ("unknown", 1)]), frame([("d", 5)])
    )
    assert to_multiset(matched_df) == to_multiset([(None, 4)])
    assert to_multiset(table.read()) == to_multiset([*FIRST, ("c", 3), ("d", 5)])
    assert len(original_files & set(table.read().inputFiles())) == 1


def test_crash_before_commit_preserves_existing_rows(
    spark, table, frame, crash_before_commit
):
    for operation in (table.append, table.overwrite, lambda df: table.replace(df, df)):
        with crash_before_commit(table.path):
            operation(frame([("a", 1)]))
    assert to_multiset(read_table(spark, table.path)) == to_multiset(FIRST + SECOND)
    assert len({Path(file).parent for file in table.unused_files()}) == 3


def test_restore_adds_version_and_releases_rolled_back_tokens(
    spark, table, frame, crash_before_commit
):
    table.append(frame(SECOND), "mistake")
    table.overwrite(frame([("z", 0)]))
    reopened = open_table(spark, table.path)
    with crash_before_commit(table.path):
        reopened.restore(1)
    reopened.restore(1)
    assert table.tokens() == {"first"}
    reopened.restore(2)
    assert table.tokens() == {"first", "mistake"}
    assert table.history() == [
        "create",
        "append",
        "append",
        "rewrite",
        "restore",
        "restore",
    ]
    assert [table.read(version).count() for version in range(6)] == [3, 5, 7, 1, 5, 7]

    table.erase_own_unused_files()
    with pytest.raises(FileNotFoundError, match="erased"):
        table.restore(3)
    with pytest.raises(ValueError, match="no version"):
        table.restore(6)


def test_partial_commit_record_is_ignored(spark, table):
    attempt_dir = Path(table.path, "commits", "cut-off", "_temporary")
    attempt_dir.mkdir(parents=True)
    # Write a deliberately truncated commit record where a failed task would leave it.
    (attempt_dir / "part-0.txt").write_text('{"added": [')
    assert to_multiset(read_table(spark, table.path)) == to_multiset(FIRST + SECOND)


def test_overwrite_from_same_table_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.where("value > 2"))
    assert to_multiset(table.read()) == to_multiset(SECOND)
    assert to_multiset(snapshot_df) == to_multiset(FIRST + SECOND)


def test_only_original_writer_deletes_replaced_file(spark, table, frame):
    reopened = open_table(spark, table.path)
    reopened.replace(frame([("b", 2)]))
    reopened.erase_own_unused_files()
    (replaced_file,) = reopened.unused_files()
    assert Path(replaced_file).exists()
    table.erase_own_unused_files()
    assert table.unused_files() == [] and not Path(replaced_file).exists()
    assert to_multiset(table.read()) == to_multiset(FIRST[:2] + SECOND)


def test_conflicting_concurrent_rewrite_is_rejected(spark, table, frame, monkeypatch):
    original_commit = table.commit

    def commit_after_concurrent_write(*args):
        open_table(spark, table.path).replace(frame([("b", 2)]))
        original_commit(*args)

    monkeypatch.setattr(table, "commit", commit_after_concurrent_write)
    with pytest.raises(RuntimeError, match="another job"):
        table.replace(frame([("a", 1)]))
    assert to_multiset(table.read()) == to_multiset(FIRST[:2] + SECOND)


def test_rejects_path_with_glob_characters(spark, folder):
    with pytest.raises(ValueError, match="pattern"):
        open_table(spark, f"{folder}[1]")


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="holds struct<id:string,value:int>"):
        table.append(spark.range(1))


def test_new_table_is_empty_and_missing_table_raises(spark, frame, folder):
    with pytest.raises(FileNotFoundError):
        open_table(spark, folder).read()
    df = open_table(spark, folder).create(frame([]).schema).read()
    assert df.isEmpty() and df.columns == ["id", "value"]
    with pytest.raises(ValueError, match="one of"):
        open_table(spark, folder, "xlsx")


def test_typed_values_round_trip_in_non_utc_time_zone(spark, folder):
    schema = "a bigint, b double, c string, d date, e timestamp_ntz"
    rows = [
        (2**63 - 1, nan, "", date(1960, 2, 29), datetime(2025, 3, 9, 2, 30, 0, 1)),
        (
            -1,
            -0.0,
            " two\nlines β ",
            date(2029, 12, 31),
            datetime(1969, 12, 31, 23, 59),
        ),
        *[(None, -inf, None, None, None)] * 2,
    ]
    table = open_table(spark, folder)
    table.append(spark.createDataFrame(rows[:1] * 3, schema))
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        stored_df = round_trip(spark.createDataFrame(rows, schema), table)
    assert to_multiset(stored_df) == to_multiset(rows)
