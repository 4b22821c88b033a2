"""Read wide matrices with early column pruning.

Spark prunes a scan's columns only after analyzing and optimizing all of them, once per occurrence
of the scan in the plan. At 20,000 columns that takes longer than reading the data, so ``Matrix``
reads its files with a schema containing only the requested columns.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from genemelt.functions.names import quoted
from genemelt.model import LONG_LABELS, MATRIX_LABELS
from genemelt.sources.files import as_path

CASE_SENSITIVE = "spark.sql.caseSensitive"


@dataclass(frozen=True)
class Matrix:
    """A matrix's full ``schema`` and a ``scan`` that returns at least the requested columns."""

    spark: SparkSession
    schema: StructType
    scan: Callable[[StructType], DataFrame]

    def __post_init__(self):
        if missing := [
            label for label in MATRIX_LABELS if label not in self.schema.names
        ]:
            raise ValueError(f"the matrix lacks the label columns {', '.join(missing)}")

    @classmethod
    def read(cls, spark: SparkSession, *paths: str) -> "Matrix":
        """Read a matrix from Parquet files or directories, merging the schemas of all files.

        A column whose type differs between files is read as a double, or as a string if it is a
        label or is non-numeric in any file. If column names differ only in case, the matrix uses a
        separate case-sensitive session, leaving the caller's session unchanged.
        """
        try:
            files_by_schema = _group_files_by_schema(spark, paths)
        except AnalysisException as error:
            if error.getCondition() != "COLUMN_ALREADY_EXISTS":
                raise
            spark = _clone_case_sensitive_session(spark)
            files_by_schema = _group_files_by_schema(spark, paths)
        if len(files_by_schema) == 1:
            return cls(
                spark,
                *files_by_schema,
                lambda schema: spark.read.schema(schema).parquet(*paths),
            )

        def scan(target_schema: StructType) -> DataFrame:
            dfs = [
                _read_with_schema(spark, files, schema, target_schema)
                for schema, files in files_by_schema.items()
            ]
            return reduce(DataFrame.union, dfs)

        return cls(spark, _resolve_common_schema(files_by_schema), scan)

    @classmethod
    def of(cls, df: DataFrame) -> "Matrix":
        """Wrap an existing DataFrame as a matrix."""
        return cls(df.sparkSession, df.schema, lambda schema: df)

    def where(self, condition: Column) -> "Matrix":
        """Filter rows by a condition on the label columns or ``_metadata``."""
        return replace(self, scan=lambda schema: self.scan(schema).where(condition))

    def whole(self) -> DataFrame:
        """Return a DataFrame with all matrix columns."""
        return self.scan(self.schema).drop("_metadata")

    def labels_and(self, columns: Iterable[str] = ()) -> DataFrame:
        """Return a DataFrame containing at least the label columns and ``columns``."""
        required_columns = {*MATRIX_LABELS, *columns}
        return self.scan(
            StructType(
                [field for field in self.schema if field.name in required_columns]
            )
        )

    def samples(
        self, columns: Iterable[str] = (), expressions: Iterable[str] = ()
    ) -> DataFrame:
        """Select ``sample_id, cancer, tumor`` and the SQL ``expressions`` over ``columns``."""
        label_exprs = [
            f"STRING({old}) AS {new}" for old, new in zip(MATRIX_LABELS, LONG_LABELS)
        ]
        return self.labels_and(columns).selectExpr(*label_exprs, *expressions)


def _group_files_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> dict[StructType, list[str]]:
    """Recursively bisect files until each group's schemas merge. Most matrices need no split."""
    try:
        return {spark.read.parquet(*paths, mergeSchema=True).schema: list(paths)}
    except Exception as error:
        # Match on the message: the exception type differs across tasks, client and remote sessions.
        if "CANNOT_MERGE" not in str(error):
            raise
    files = sorted(map(as_path, spark.read.text(list(paths)).inputFiles()))
    files_by_schema = defaultdict(list)
    for half in (files[: len(files) // 2], files[len(files) // 2 :]):
        for schema, group_files in _group_files_by_schema(spark, half).items():
            files_by_schema[schema] += group_files
    return files_by_schema


def _resolve_common_schema(schemas: Iterable[StructType]) -> StructType:
    types_by_column = defaultdict(set)
    for field in (field for schema in schemas for field in schema):
        types_by_column[field.name].add(field.dataType)
    merged_fields = []
    for name, types in types_by_column.items():
        is_numeric = name not in MATRIX_LABELS and all(
            isinstance(t, NumericType) for t in types
        )
        widened_type = DoubleType() if is_numeric else StringType()
        merged_fields.append(
            StructField(name, types.pop() if len(types) == 1 else widened_type)
        )
    return StructType(merged_fields)


def _read_with_schema(
    spark: SparkSession,
    files: list[str],
    source_schema: StructType,
    target_schema: StructType,
) -> DataFrame:
    """Read files sharing ``source_schema`` and cast to ``target_schema``, keeping ``_metadata``."""
    source_fields = {field.name: field for field in source_schema}

    def build_cast_expr(field: StructField) -> str:
        expr = quoted(field.name)
        source_type = source_fields.get(field.name, field).dataType
        if source_type != field.dataType and isinstance(source_type, FloatType):
            expr = f"DOUBLE({expr})"
        return (
            f"CAST({expr} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )

    df = spark.read.schema(
        StructType([source_fields.get(f.name, f) for f in target_schema])
    ).parquet(*files)
    return df.selectExpr(*map(build_cast_expr, target_schema), "_metadata")


def _clone_case_sensitive_session(spark: SparkSession) -> SparkSession:
    if not hasattr(spark, "newSession"):
        raise ValueError(
            f"matrix columns differ only in case; set {CASE_SENSITIVE} to true"
        )
    new_session = spark.newSession()
    inherited_settings = new_session.conf.getAll
    for key, value in (spark.conf.getAll | {CASE_SENSITIVE: "true"}).items():
        if inherited_settings.get(key) != value:
            new_session.conf.set(key, value)
    return new_session
