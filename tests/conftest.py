"""Shared fixtures for the Spark session and the test input and output directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from genemelt.operators.joins import BROADCAST_BYTES_SETTING
from genemelt.operators.order_statistics import GATHERED_LEVELS_SETTING
from genemelt.operators.profiles import Profiles
from genemelt.plans.dataset import Dataset
from genemelt.session import build_session, session_settings, temporary_settings
from genemelt.sources.tables import ParquetTable
from tests.study import Study, write_study

# Use enough partitions to expose partition-dependent results while keeping the task count low.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "4",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
}

# Disable the small-data optimizations: broadcasting and collecting values in a single task.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_SETTING: "-1",
    GATHERED_LEVELS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "genemelt tests", session_settings() | TEST_SETTINGS, "local[*]"
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small test inputs."""
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def full_batches(spark: SparkSession) -> Iterator[None]:
    """Use the default Arrow batch size for the few tests with thousands of samples."""
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"}
    ):
        yield


@pytest.fixture
def stored_frames(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[DataFrame]:
    """Capture the DataFrames checkpointed during the test."""
    captured, df_cls = [], type(spark.range(0))
    original = df_cls.checkpoint
    monkeypatch.setattr(
        df_cls, "checkpoint", lambda df: captured.append(df) or original(df)
    )
    return captured


@pytest.fixture
def crash_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that simulates a crash between writing files and committing them.

    Within the context, the first ``after`` commits that add files to the table still succeed.
    """

    @contextmanager
    def simulate_crash(table_path: str, after: int = 0) -> Iterator[None]:
        original_commit = ParquetTable.commit
        commit_counter = count()

        def commit_or_fail(table, schema, added=(), removed=(), token=None, **metadata):
            if table.path == table_path and added and next(commit_counter) >= after:
                raise OSError("simulated crash")
            original_commit(table, schema, added, removed, token, **metadata)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(ParquetTable, "commit", commit_or_fail)
            yield

    return simulate_crash


@pytest.fixture(scope="session")
def study(tmp_path_factory: pytest.TempPathFactory) -> Study:
    return write_study(tmp_path_factory.mktemp("study"))


@pytest.fixture(scope="session")
def dataset(spark: SparkSession, study: Study) -> Dataset:
    """Return a dataset backed by the study's tables."""
    return Dataset(spark, study.folder)


@pytest.fixture(scope="session")
def long_rows(dataset: Dataset) -> DataFrame:
    return dataset.long_rows


@pytest.fixture(scope="session")
def stored_profiles(dataset: Dataset) -> Profiles:
    """Materialize the study's profiles once for reuse across analyses, keeping missing values."""
    return dataset.profiles(absent=None).stored()


def get_example_folder(name: str) -> str:
    """Return an example dataset's directory, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def get_dataset_folder(name: str, study: Study) -> str:
    return study.folder if name == "study" else get_example_folder(name)


@pytest.fixture(
    params=["study", pytest.param("sf0.01", marks=pytest.mark.example_data)]
)
def data_dir(request: pytest.FixtureRequest, study: Study) -> str:
    """Parametrize the test over the study and example dataset directories."""
    return get_dataset_folder(request.param, study)


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")
