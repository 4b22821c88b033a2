"""Tests for Delta tables and remote sessions that need neither Delta JARs nor a server."""

import inspect
import sys
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter, SparkSession

from genemelt import commands
from genemelt.cli import JOBS
from genemelt.plans import ingest, lookups
from genemelt.sources import tables
from genemelt.sources.tables import DeltaTable, ParquetTable, open_table, read_table
from tests.compare import to_multiset

HISTORY_SCHEMA = "version long, operation string, operationParameters map<string,string>, userMetadata string"
ROWS_SCHEMA = "id string, value int"


class DeltaSpy:
    """Test double for Delta that records calls and validates MERGE syntax with Spark's parser."""

    def __init__(self, spark, monkeypatch):
        self.history = [
            (0, "WRITE", {"mode": "Ignore"}, None),
            (1, "WRITE", {"mode": "Append"}, "a"),
        ]
        self.statements = []
        self.saves = []
        self.loads = []
        self.changes = None

        def fake_sql(statement, changes=None):
            if statement.startswith("DESCRIBE HISTORY"):
                return spark.createDataFrame(self.history[::-1], HISTORY_SCHEMA)
            if changes is not None:
                parser = spark._jsparkSession.sessionState().sqlParser()
                parser.parsePlan(statement.format(changes="changes"))
            self.statements, self.changes = [*self.statements, statement], changes

        def fake_save(_writer, _path, table_format, mode, **options):
            self.saves.append((table_format, mode, options))

        def fake_load(_reader, _path, table_format, **options):
            self.loads.append((table_format, options))
            return spark.createDataFrame([("a", 1), ("b", 2)], ROWS_SCHEMA)

        monkeypatch.setattr(spark, "sql", fake_sql)
        monkeypatch.setattr(DataFrameWriter, "save", fake_save)
        monkeypatch.setattr(DataFrameReader, "load", fake_load)


@pytest.fixture
def delta(spark, monkeypatch, folder):
    Path(folder, "_delta_log").mkdir(parents=True)
    return DeltaSpy(spark, monkeypatch)


def test_appends_are_idempotent_and_replayable_after_restore(spark, delta, folder):
    table = DeltaTable(spark, folder)
    df = spark.createDataFrame([], ROWS_SCHEMA)
    table.append(df, "a")
    table.append(df, "b")
    table.restore(0)
    delta.history.append((2, "RESTORE", {"version": "0"}, None))
    table.append(df, "a")
    table.overwrite(df)
    assert delta.saves == [
        ("delta", "append", {"txnAppId": "b", "txnVersion": 0, "userMetadata": "b"}),
        ("delta", "append", {"txnAppId": "a", "txnVersion": 2, "userMetadata": "a"}),
        ("delta", "overwrite", {}),
    ]
    assert delta.statements == [f"RESTORE TABLE delta.`{folder}` TO VERSION AS OF 0"]
    assert table.history() == ["create", "append", "restore"]


def test_replace_issues_single_merge(spark, delta, folder):
    keys_df = spark.createDataFrame([("a",), ("a",), ("z",)], "id string")
    matched_df = DeltaTable(spark, folder).replace(
        keys_df, spark.createDataFrame([("a", 5)], ROWS_SCHEMA)
    )
    assert delta.statements == [
        f"MERGE INTO delta.`{folder}` old USING {{changes}} new "
        "ON new._delete AND old.`id` <=> new.`id` WHEN MATCHED THEN DELETE "
        "WHEN NOT MATCHED AND NOT new._delete THEN INSERT (`id`, `value`) "
        "VALUES (new.`id`, new.`value`)"
    ]
    assert to_multiset(delta.changes) == to_multiset(
        [("a", 5, False), ("a", None, True), ("z", None, True)]
    )
    assert to_multiset(matched_df) == to_multiset([("a",)]) and delta.loads == [
        ("delta", {"versionAsOf": 1})
    ]


def test_delta_directory_is_not_read_as_plain_parquet(spark, folder):
    spark.range(3).write.parquet(folder)
    Path(folder, "_delta_log").mkdir()
    assert isinstance(open_table(spark, folder), DeltaTable)
    with pytest.raises(Exception, match="(?i)delta"):
        read_table(spark, folder)


@pytest.mark.parametrize(
    "job",
    [
        job
        for job in JOBS.values()
        if "table_format" in inspect.signature(job).parameters
    ],
)
def test_job_writes_requested_table_format(spark, study, monkeypatch, job):
    class FailingTable(ParquetTable):
        def create(self, *_):
            raise OSError("asked for delta")

        append = overwrite = create

    monkeypatch.setitem(tables.TABLE_FORMATS, "delta", FailingTable)
    with pytest.raises(Exception, match="asked for delta|data source: delta"):
        job(spark, study.folder, table_format="delta")


def test_remote_client_jobs_do_not_require_spark_context(
    spark, study, tmp_path, monkeypatch
):
    original_context_property = SparkSession.sparkContext
    original_conf_get = type(spark.conf).get

    def fake_spark_context(session):
        if sys._getframe(1).f_globals["__name__"].startswith("genemelt"):
            raise AttributeError("a remote session has no sparkContext")
        return original_context_property.fget(session)

    def fake_conf_get(conf, name, *default):
        return (
            str(tmp_path)
            if name == "spark.checkpoint.dir"
            else original_conf_get(conf, name, *default)
        )

    spark.sparkContext.setCheckpointDir(
        spark.sparkContext.getCheckpointDir() or str(tmp_path)
    )
    monkeypatch.setattr(SparkSession, "sparkContext", property(fake_spark_context))
    monkeypatch.setattr(type(spark.conf), "get", fake_conf_get)
    for job in (
        ingest.ingest_progress_log,
        lookups.fetch_sample_to_client,
        lookups.estimate_pi,
    ):
        assert not job(spark, study.folder).isEmpty()
    assert commands.check_storage(spark, str(tmp_path / "trial"), rows=3).count() == 3
