"""Fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from genemelt.session import temporary_settings
from tests.conftest import LARGE_DATA_SETTINGS, get_example_folder


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run once with default settings and once without broadcasts or partition coalescing."""
    overrides = LARGE_DATA_SETTINGS | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with temporary_settings(spark, overrides if request.param == "large" else {}):
        yield


@pytest.fixture(params=[pytest.param("sf0.01", marks=pytest.mark.example_data)])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return get_example_folder(request.param)
