"""Helpers to compare Spark results with expected rows, e.g. DuckDB results for the same files."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset in which NaN equals NaN and -0.0 differs from 0.0."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(repr(tuple(row)) for row in local_rows)


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query, registering the tables it references in ``data_dir`` as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _schema_signature(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_floating(actual.type):
        values = (array.drop_null().to_numpy() for array in (actual, expected))
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-11, err_msg=name)
    else:
        assert actual.equals(expected), f"values differ in {name}"
