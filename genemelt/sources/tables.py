"""Tables with atomic commits: readers never see a partially applied change.

Delta Lake provides this guarantee natively. On clusters without the Delta jars, ``ParquetTable``
provides it for plain Parquet files. Appends may run concurrently; other writes require a single
writer.
"""

import json
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection
from concurrent.futures import Future
from posixpath import dirname

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genemelt.functions.names import quoted
from genemelt.operators.joins import Lookup, join_null_safe
from genemelt.sources.files import list_files
from genemelt.sources.scratch import checkpoint

# Optional future from another thread that must succeed before a write is committed.
type Turn = Future | None


class Table(ABC):
    """Base class for a transactional table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @abstractmethod
    def exists(self) -> bool:
        """Return whether a table exists at this path."""

    @abstractmethod
    def create(self, schema: StructType) -> "Table":
        """Create an empty table if it does not already exist."""

    @abstractmethod
    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at ``version``."""

    @abstractmethod
    def tokens(self) -> set[str]:
        """Return the idempotency tokens of all committed appends."""

    @abstractmethod
    def append(
        self, df: DataFrame, token: str | None = None, after: Turn = None
    ) -> bool:
        """Append ``df``, unless an append with the same ``token`` has already been committed.

        The commit waits for ``after`` to succeed, but data may be written while it is running.
        Returns whether the rows were appended.
        """

    @abstractmethod
    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df``."""

    @abstractmethod
    def replace(self, keys_df: DataFrame, df: DataFrame | None = None) -> DataFrame:
        """Atomically delete the rows matching ``keys_df`` and insert ``df``.

        Matching uses null-safe equality on all columns of ``keys_df``. Returns the matched keys.
        """

    @abstractmethod
    def history(self) -> list[str]:
        """Return the operation that produced each version, starting at version 0."""

    @abstractmethod
    def restore(self, version: int) -> None:
        """Restore ``version`` as a new commit. Rolled-back appends can be applied again."""

    @abstractmethod
    def unused_files(self) -> list[str]:
        """List unreferenced data files, which were either replaced or never committed."""

    @abstractmethod
    def leftover_rows(self) -> DataFrame:
        """Return a scan that includes all files still in storage but no longer in the table."""

    @abstractmethod
    def erase_own_unused_files(self) -> None:
        """Delete only the unreferenced files written by this instance."""


class ParquetTable(Table):
    """A table of Parquet files under ``data/``, tracked by a commit log under ``commits/``.

    The log is read and written through Spark, so it supports any file system and remote sessions.
    """

    def __init__(self, spark: SparkSession, path: str):
        if set(path) & set("*?[]{}\\"):
            raise ValueError(f"Spark would take the table's path for a pattern: {path}")
        super().__init__(spark, path)
        self._own_files: set[str] = set()
        self._known_records: dict[str, dict] = {}

    def exists(self) -> bool:
        return bool(self._records())

    def create(self, schema: StructType) -> "ParquetTable":
        if not self.exists():
            self.commit(schema)
        return self

    def read(self, version: int | None = None) -> DataFrame:
        records = self._records() if version is None else self._records_up_to(version)
        # Spark queries storage for each input path, so pass the directory if no file was removed.
        partial_dirs = {
            dirname(name) for record in records for name in record["removed"]
        }
        active_files = _get_active_files(records)
        paths = {
            name if dirname(name) in partial_dirs else dirname(name)
            for name in active_files
        }
        return self._read_files(self._schema(records), paths)

    def tokens(self) -> set[str]:
        return _get_active_tokens(self._records())

    def append(
        self, df: DataFrame, token: str | None = None, after: Turn = None
    ) -> bool:
        records = self._records()
        if token in _get_active_tokens(records):
            return False
        files = self._write_files(df, records)
        if after:
            after.result()
        self.commit(df.schema, files, token=token)
        return True

    def overwrite(self, df: DataFrame) -> None:
        records = self._records()
        self.commit(
            df.schema, self._write_files(df, records), _get_active_files(records)
        )

    def replace(self, keys_df: DataFrame, df: DataFrame | None = None) -> DataFrame:
        """Find matching rows and their files in one scan, then rewrite only those files.

        If the keys are too large to broadcast, prefilter on their first column to avoid shuffling
        rows of unrelated samples. This may also rewrite files that have no exact match.
        """
        records = self._records()
        key_cols = keys_df.columns
        deletes = Lookup.of(keys_df)
        schema = self._schema(records)
        active_files = _get_active_files(records)
        if not active_files:
            if df is not None:
                self.append(df)
            return deletes.stored.limit(0)
        is_exact = deletes.is_small or len(key_cols) == 1
        prefilter = (
            deletes
            if is_exact
            else Lookup.of(deletes.stored.select(key_cols[0]).distinct())
        )
        file_col = F.substring_index("_metadata.file_path", "/", -2)
        target_df = self._read_files(schema, active_files).withColumn("_file", file_col)
        matched_df = join_null_safe(
            target_df, prefilter.side, prefilter.stored.columns, "semi"
        )
        matched_df = checkpoint(
            matched_df.select(*key_cols, "_file").distinct() if is_exact else matched_df
        )
        touched_files = [
            name for (name,) in matched_df.select("_file").distinct().collect()
        ]

        touched_df = self._read_files(schema, touched_files)
        retained_df = join_null_safe(
            touched_df, prefilter.side, prefilter.stored.columns, "anti"
        )
        if not is_exact:
            retained_df = retained_df.union(
                join_null_safe(matched_df.drop("_file"), deletes.side, key_cols, "anti")
            )
            matched_df = join_null_safe(
                matched_df.select(*key_cols).distinct(), deletes.side, key_cols, "semi"
            )
        if touched_files or df is not None:
            output_df = retained_df if df is None else retained_df.unionByName(df)
            self.commit(schema, self._write_files(output_df, records), touched_files)
        return matched_df.select(*key_cols).distinct()

    def history(self) -> list[str]:
        def get_operation(record: dict) -> str:
            if "restores" in record:
                return "restore"
            return "rewrite" if record["removed"] else "append"

        return [
            get_operation(record) if i else "create"
            for i, record in enumerate(self._records())
        ]

    def restore(self, version: int) -> None:
        target = _get_active_files(self._records_up_to(version))
        current = _get_active_files(self._records())
        if not target <= self._list("data"):
            raise FileNotFoundError(
                f"files of version {version} of {self.path} have been erased"
            )
        self.commit(
            self._schema(self._records()),
            target - current,
            current - target,
            restores=version,
        )

    def unused_files(self) -> list[str]:
        unused = self._list("data") - _get_active_files(self._records())
        return sorted(map(self._data_path, unused))

    def leftover_rows(self) -> DataFrame:
        records = self._records()
        return self._read_files(
            self._schema(records), self._list("data") - _get_active_files(records)
        )

    def erase_own_unused_files(self) -> None:
        # Spark has no file deletion API, and remote sessions cannot access Hadoop's FileSystem.
        if sc := getattr(self.spark, "sparkContext", None):
            for name in self._own_files - _get_active_files(self._records()):
                hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(self._data_path(name))
                hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
                    hadoop_path, False
                )

    def commit(
        self,
        schema: StructType,
        added: Collection[str] = (),
        removed: Collection[str] = (),
        token: str | None = None,
        **metadata: int,
    ) -> None:
        """Commit a change by writing a single small log file, which appears atomically."""
        if removed and not set(removed) <= _get_active_files(self._records()):
            raise RuntimeError(
                f"another job has rewritten {self.path} meanwhile; run this again"
            )
        record = metadata | {
            # Sort after all known commits. The timestamp only orders concurrent appends.
            "place": [len(self._known_records), time.time_ns()],
            "schema": schema.jsonValue(),
            "added": sorted(added),
            "removed": sorted(removed),
            "token": token,
        }
        commit_id = uuid.uuid4().hex
        df = self.spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(record)).alias("value")
        )
        df.write.text(f"{self.path}/commits/{commit_id}")
        self._known_records[commit_id] = record

    def _records(self) -> list[dict]:
        """Return all commit records in order. They are immutable, so only read uncached ones."""
        names = set(map(dirname, self._list("commits")))
        if uncached := [
            f"{self.path}/commits/{name}" for name in names - set(self._known_records)
        ]:
            commit_dir = F.element_at(F.split("_metadata.file_path", "/"), -2)
            records_df = self.spark.read.text(uncached).select(commit_dir, "value")
            self._known_records |= {
                name: json.loads(text) for name, text in records_df.collect()
            }
        records = [self._known_records[name] for name in names]
        # Records written by v0.1 have no "place". They sort first; their order does not matter.
        return sorted(records, key=lambda record: record.get("place", []))

    def _records_up_to(self, version: int) -> list[dict]:
        records = self._records()
        if not 0 <= version < len(records):
            raise ValueError(f"the table at {self.path} has no version {version}")
        return records[: version + 1]

    def _list(self, subdir: str) -> set[str]:
        """List the fully written files in a table subdirectory as ``parent/file`` paths."""
        files = list_files(self.spark, f"{self.path}/{subdir}") or ()
        return {"/".join(file.split("/")[-2:]) for file in files}

    def _schema(self, records: list[dict]) -> StructType:
        if not records:
            raise FileNotFoundError(f"no table at {self.path}")
        return StructType.fromJson(records[0]["schema"])

    def _data_path(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _read_files(self, schema: StructType, names: Collection[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *map(self._data_path, sorted(names))
        )

    def _write_files(self, df: DataFrame, records: list[dict]) -> set[str]:
        actual = df.schema.simpleString()
        if records and actual != (expected := self._schema(records).simpleString()):
            raise ValueError(f"the table at {self.path} holds {expected}, not {actual}")
        subdir = uuid.uuid4().hex
        df.write.parquet(self._data_path(subdir))
        files = self._list(f"data/{subdir}")
        self._own_files |= files
        return files


class DeltaTable(Table):
    """A Delta Lake table. Requires a session with the Delta jars and ``session.DELTA_SETTINGS``."""

    def exists(self) -> bool:
        return list_files(self.spark, f"{self.path}/_delta_log") is not None

    def create(self, schema: StructType) -> "DeltaTable":
        self.spark.createDataFrame([], schema).write.save(self.path, "delta", "ignore")
        return self

    def read(self, version: int | None = None) -> DataFrame:
        options = {} if version is None else {"versionAsOf": version}
        return self.spark.read.load(self.path, "delta", **options)

    def tokens(self) -> set[str]:
        return _get_active_tokens(self._commits())

    def append(
        self, df: DataFrame, token: str | None = None, after: Turn = None
    ) -> bool:
        if after:
            after.result()
        txn_options = {}
        if token:
            commits = self._commits() if self.exists() else []
            if token in _get_active_tokens(commits):
                return False
            # Delta retains transaction IDs across a restore, so each restore bumps txnVersion.
            txn_version = max(
                (c["version"] for c in commits if "restores" in c), default=0
            )
            txn_options = {
                "txnAppId": token,
                "txnVersion": txn_version,
                "userMetadata": token,
            }
        df.write.save(self.path, "delta", "append", **txn_options)
        return True

    def overwrite(self, df: DataFrame) -> None:
        df.write.save(self.path, "delta", "overwrite")

    def replace(self, keys_df: DataFrame, df: DataFrame | None = None) -> DataFrame:
        snapshot_df = self.read(self._commits()[-1]["version"])
        inserts_df = snapshot_df.limit(0) if df is None else df
        changes_df = inserts_df.withColumn("_delete", F.lit(False)).unionByName(
            keys_df.distinct().withColumn("_delete", F.lit(True)),
            allowMissingColumns=True,
        )
        condition = " AND ".join(
            f"old.{key} <=> new.{key}" for key in map(quoted, keys_df.columns)
        )
        columns = list(map(quoted, inserts_df.columns))
        self.spark.sql(
            f"MERGE INTO {self._name} old USING {{changes}} new ON new._delete AND {condition} "
            "WHEN MATCHED THEN DELETE "
            f"WHEN NOT MATCHED AND NOT new._delete THEN INSERT ({', '.join(columns)}) "
            f"VALUES ({', '.join(f'new.{column}' for column in columns)})",
            changes=changes_df,
        )
        return join_null_safe(
            snapshot_df.select(*keys_df.columns).distinct(),
            keys_df,
            keys_df.columns,
            "semi",
        )

    def history(self) -> list[str]:
        """Return each version's operation, or ``expired`` if Delta no longer retains it."""
        operations = {
            commit["version"]: commit["operation"] for commit in self._commits()
        }
        return [
            operations.get(version, "expired") for version in range(max(operations) + 1)
        ]

    def restore(self, version: int) -> None:
        self.spark.sql(f"RESTORE TABLE {self._name} TO VERSION AS OF {version:d}")

    def unused_files(self) -> list[str]:
        """List the files ``VACUUM`` would delete, excluding those retained for time travel."""
        return [
            file.path
            for file in self.spark.sql(f"VACUUM {self._name} DRY RUN").collect()
        ]

    def leftover_rows(self) -> DataFrame:
        return self.spark.read.schema(self.read().schema).parquet(
            f"{self.path}/*.parquet"
        )

    def erase_own_unused_files(self) -> None:
        """Do nothing; Delta files are cleaned up by ``VACUUM``."""

    def _commits(self) -> list[dict]:
        commits = []
        for row in (
            self.spark.sql(f"DESCRIBE HISTORY {self._name}")
            .orderBy("version")
            .collect()
        ):
            commit = {
                "version": row.version,
                "token": row.userMetadata,
                "operation": "rewrite",
            }
            if row.operation == "RESTORE":
                commit.update(
                    operation="restore",
                    restores=int(row.operationParameters["version"]),
                )
            elif row.version == 0 or row.operationParameters.get("mode") == "Append":
                commit.update(operation="append" if row.version else "create")
            commits.append(commit)
        return commits

    @property
    def _name(self) -> str:
        return f"delta.{quoted(self.path)}"


TABLE_FORMATS = {"parquet": ParquetTable, "delta": DeltaTable}


def resolve_table_format(spark: SparkSession, table_format: str) -> str:
    """Validate the format, resolving ``auto`` to Delta if it is enabled and Parquet otherwise."""
    if table_format == "auto":
        return (
            "delta"
            if "io.delta" in spark.conf.get("spark.sql.extensions", "")
            else "parquet"
        )
    if table_format not in TABLE_FORMATS:
        raise ValueError(
            f"table format must be one of auto, delta, parquet: {table_format!r}"
        )
    return table_format


def open_table(spark: SparkSession, path: str, table_format: str = "parquet") -> Table:
    """Open the table at ``path`` in its existing format, or in ``table_format`` if it is new."""
    table_cls = TABLE_FORMATS[resolve_table_format(spark, table_format)]
    candidates = (
        cls(spark, path) for cls in TABLE_FORMATS.values() if cls is not table_cls
    )
    return next((table for table in candidates if table.exists()), None) or table_cls(
        spark, path
    )


def read_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read ``path`` as a table of either format, or as a plain Parquet file or directory."""
    if table_format != "delta" and not DeltaTable(spark, path).exists():
        try:
            # Remote sessions resolve files lazily; accessing the columns forces analysis.
            if (df := spark.read.parquet(path)).columns:
                return df
        except AnalysisException as error:
            # Schema inference fails on a table directory, which has no top-level Parquet files.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    return open_table(spark, path, table_format).read()


def _get_active_commits(records: list[dict]) -> list[dict]:
    """Return the commits that have not been rolled back by a later restore."""
    active_commits, restored_version = [], None
    for index, record in reversed(list(enumerate(records))):
        if restored_version is None or record.get("version", index) <= restored_version:
            restored_version = record.get("restores")
            active_commits += [record] if restored_version is None else []
    return active_commits


def _get_active_tokens(records: list[dict]) -> set[str]:
    return {record["token"] for record in _get_active_commits(records)} - {None}


def _get_active_files(records: list[dict]) -> set[str]:
    active_commits = _get_active_commits(records)
    added = {name for record in active_commits for name in record["added"]}
    return added - {name for record in active_commits for name in record["removed"]}
