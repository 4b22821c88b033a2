"""Access to a dataset directory with one Parquet file or subdirectory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genemelt.operators.profiles import (
    Profiles,
    build_profiles,
    cancer_profiles,
    get_unambiguous_labels,
    get_stored_levels,
)
from genemelt.sources.files import validate_output_path
from genemelt.sources.matrices import Matrix
from genemelt.sources.scratch import new_scratch_path
from genemelt.sources.tables import read_table

# Default sample IDs used by the jobs.
EXAMPLE_SAMPLE_ID = "GXS-N6-387420489"
CONTROL_SAMPLE_ID = "GXS-REF-000000009"


@dataclass(frozen=True)
class Dataset:
    """The tables under ``folder``. See the README for their schemas."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table stored as plain Parquet files or as a Parquet or Delta table."""
        return read_table(self.spark, self.path(table_name))

    def stream_path(self, table_name: str) -> str:
        """Return ``path`` as a glob, so Spark can stream a single file as well as a directory."""
        return self.path(f"{{{table_name}}}")

    def output(self, output_path: str | None, purpose: str) -> str:
        """Return the validated ``output_path``, or a new shared scratch path if none is given."""
        return (
            validate_output_path(output_path, self.folder)
            if output_path
            else new_scratch_path(self.spark, purpose)
        )

    @property
    def matrix(self) -> Matrix:
        """The wide expression matrix to ingest."""
        return Matrix.read(self.spark, self.path("expression_matrix"))

    @property
    def long_rows(self) -> DataFrame:
        """The long table populated by previous loads."""
        return self.read("gene_expression")

    @property
    def sheet(self) -> DataFrame:
        """The sample sheet, with all revisions."""
        return self.read("sample_sheet")

    def levels(self, *labels: str) -> DataFrame:
        """Aggregate the long table to one ``level`` per sample, gene and the given labels."""
        return get_stored_levels(self.long_rows, ("sample_id", *labels))

    def profiles(self, absent: float | None = 0.0) -> Profiles:
        """Build one profile per sample from the long table."""
        return build_profiles(self.long_rows, absent=absent)

    def cancer_profiles(self, absent: float | None = 0.0) -> Profiles:
        """Build one profile per sample and cancer from the long table."""
        return cancer_profiles(self.long_rows, absent)

    def labelled_profiles(self, absent: float | None = 0.0) -> Profiles:
        """Build one profile per sample, with its ``cancer`` label if it has exactly one."""
        cancer_labels = get_unambiguous_labels(
            self.long_rows, F.col("cancer"), "cancer"
        )
        return self.profiles(absent).join(cancer_labels, "left")
