"""Source matrix files and the commit log that tracks which parts have been ingested."""

import hashlib
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genemelt.operators.ingest.melt import (
    GeneColumn,
    get_gene_columns,
    slice_sized_splits,
)
from genemelt.sources.files import as_path
from genemelt.sources.matrices import Matrix
from genemelt.sources.tables import Table, Turn

_COMMIT_TOKEN_PATTERN = re.compile(
    r"(?P<name>.*) \| (?P<marks>[\w: ]*) \| (?P<group>\w+) \| (?P<cut>[^|]*)"
    r" \| (?P<parts>\d+) \| (?P<part_no>\d+)"
)


@dataclass(frozen=True, order=True)
class MatrixFile:
    """Metadata identifying a specific version of a source file."""

    uri: str
    size: int
    changed_at: int
    rows: int

    @classmethod
    def all_of(cls, df: DataFrame) -> list["MatrixFile"]:
        """List the source files in the DataFrame's ``_metadata`` column, sorted by path."""
        modified_at = F.unix_micros("_metadata.file_modification_time")
        counts = df.groupBy(
            "_metadata.file_path", "_metadata.file_size", modified_at
        ).count()
        return sorted(cls(*row) for row in counts.collect())

    @property
    def mark(self) -> str:
        """The file's fingerprint, formatted as ``<URI hash>:<version hash>``."""
        return f"{digest(self.uri)}:{digest((self.size, self.changed_at, self.rows))}"


@dataclass(frozen=True)
class Delivery:
    """A source matrix in storage. Rows are numbered from 0 across its files in path order."""

    path: str
    matrix: Matrix
    columns: list[GeneColumn]
    files: list[MatrixFile]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Delivery":
        """Load the matrix's columns and row counts from Parquet footers, without scanning data."""
        matrix = Matrix.read(spark, path)
        with slice_sized_splits(matrix, columns_at_a_time=1):
            return cls(
                path,
                matrix,
                get_gene_columns(matrix),
                MatrixFile.all_of(matrix.labels_and()),
            )

    @property
    def rows(self) -> int:
        return self._first_rows[-1]

    def only(self, fingerprints: Collection[str]) -> "Delivery":
        """Return a delivery containing only the files with the given fingerprints."""
        files = [file for file in self.files if file.mark in fingerprints]
        if files == self.files:
            return self
        matrix = Matrix.read(self.matrix.spark, *(as_path(file.uri) for file in files))
        return Delivery(self.path, matrix, get_gene_columns(matrix), files)

    def row_range(self, start: int, stop: int) -> tuple[Matrix, str]:
        """Return rows in ``[start, stop)`` and a SQL expression for their row numbers.

        Files outside the range are not opened.
        """
        first, last = (
            bisect_right(self._first_rows, row) - 1 for row in (start, stop - 1)
        )
        offsets = {
            self.files[i].uri: self._first_rows[i] for i in range(first, last + 1)
        }
        sql_offsets = {
            f"STRING(X'{uri.encode().hex()}')": row for uri, row in offsets.items()
        }

        def build_row_no_sql(origin: int) -> str:
            entries = ", ".join(
                f"{path}, {row - origin}L" for path, row in sql_offsets.items()
            )
            return f"MAP({entries})[_metadata.file_path] + _metadata.row_index"

        # Bounds in a map literal are not inlined by codegen, so all ranges reuse the same code.
        in_range = F.expr(
            f"{build_row_no_sql(start)} >= 0 AND {build_row_no_sql(stop)} < 0"
        )
        in_files = F.col("_metadata.file_path").between(min(offsets), max(offsets))
        return self.matrix.where(in_files & in_range), build_row_no_sql(0)

    @cached_property
    def _first_rows(self) -> list[int]:
        return list(accumulate((file.rows for file in self.files), initial=0))


class PartLog:
    """Commit log of the numbered parts of one file group that have been written to a table.

    A part's token is committed atomically with its rows. After an interruption, a part is
    therefore either committed and skipped, or invisible and rewritten. A group's first tokens also
    hold its file fingerprints, so the files are recognised even if the directory path is written
    differently or new files are added.
    """

    def __init__(
        self,
        table: Table,
        delivery: Delivery,
        split_spec: str,
        name: str,
        finished: set[int],
    ):
        self.delivery, self.finished = delivery, finished
        self._table = table
        self._cut = split_spec
        self._name = name
        self._marks = " ".join(file.mark for file in delivery.files)
        self.group = digest(self._marks or delivery.path)

    @classmethod
    def split(
        cls, table: Table, delivery: Delivery, split_spec: str, name: str | None = None
    ) -> list["PartLog"]:
        """Return a log for each previously started file group in the delivery, and one for new files.

        Loading a file that was modified after ingestion requires a new ``name``.
        """
        name = name or delivery.path.rstrip("/")
        tokens_by_group = defaultdict(list)
        for token in filter(
            None, map(_COMMIT_TOKEN_PATTERN.fullmatch, sorted(table.tokens()))
        ):
            tokens_by_group[token["group"]].append(token)
        new_files = {file.mark for file in delivery.files}
        logs = []
        seen_uri_hashes = set()
        for group, tokens in tokens_by_group.items():
            manifest = max(tokens, key=lambda token: token["marks"])
            files = set(manifest["marks"].split())
            finished = {int(t["part_no"]) for t in tokens}
            if files <= new_files and (
                files or not new_files and group == digest(delivery.path)
            ):
                if manifest["cut"] != split_spec:
                    raise ValueError(
                        f"{table.path} holds parts of {name} that were cut differently; "
                        f"restart with {manifest['cut']}"
                    )
                logs.append(
                    cls(
                        table,
                        delivery.only(files),
                        split_spec,
                        manifest["name"],
                        finished,
                    )
                )
            elif files & new_files and len(finished) < int(manifest["parts"]):
                raise ValueError(
                    f"files of {manifest['name']} have gone before it was fully ingested"
                )
            new_files -= files
            seen_uri_hashes |= _places(files) if manifest["name"] == name else set()
        if _places(new_files) & seen_uri_hashes:
            raise ValueError(
                f"{table.path} holds other files as {name}; give this delivery a new name"
            )
        if new_files or not (delivery.files or logs):
            logs.append(cls(table, delivery.only(new_files), split_spec, name, set()))
        return logs

    def append(
        self, df: DataFrame, part_no: int, num_parts: int, after: Turn = None
    ) -> bool:
        """Commit part ``part_no`` of the group's ``num_parts`` via ``Table.append``."""
        fingerprints = "" if self.finished else self._marks
        token_fields = (
            self._name,
            fingerprints,
            self.group,
            self._cut,
            num_parts,
            part_no,
        )
        appended = self._table.append(df, " | ".join(map(str, token_fields)), after)
        self.finished.add(part_no)
        return appended


def digest(value: object) -> str:
    """Return the first 16 hex digits of the SHA-256 hash of ``repr(value)``."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


def _places(fingerprints: Iterable[str]) -> set[str]:
    return {fingerprint.partition(":")[0] for fingerprint in fingerprints}
