"""I/O helpers for plain Parquet directories."""

import logging
import os
import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def write_folder(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    log.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_files(spark: SparkSession, directory: str) -> set[str] | None:
    """Return the URIs of committed files under ``directory``, or ``None`` if it does not exist."""
    # Spark logs a stack trace when reading a missing path, so check that it exists first.
    # Remote sessions have no SparkContext and must rely on the read error instead.
    if sc := getattr(spark, "sparkContext", None):
        path = sc._jvm.org.apache.hadoop.fs.Path(directory)
        if not path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(path):
            return None
    try:
        return set(spark.read.text(directory, recursiveFileLookup=True).inputFiles())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def as_path(uri: str) -> str:
    """Decode a file URI and escape glob characters, since Spark treats input paths as globs."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def validate_output_path(output: str, source: str) -> str:
    """Return ``output``, or raise if overwriting it would delete ``source`` before it is read."""
    if f"{os.path.abspath(source)}/".startswith(
        f"{os.path.abspath(output).rstrip('/')}/"
    ):
        raise ValueError(
            f"the output {output} holds the input {source}; choose another folder"
        )
    return output


@dataclass(frozen=True)
class Triage:
    """Stored rows, partitioned into ``outcome=accepted`` and ``outcome=quarantined``."""

    stored: DataFrame

    @classmethod
    def write(cls, df: DataFrame, accept_condition: Column, path: str) -> "Triage":
        """Write both partitions in a single pass over ``df``, overwriting existing output."""
        outcome = F.when(accept_condition, "accepted").otherwise("quarantined")
        return cls(
            write_folder(df.select("*", outcome.alias("outcome")), path, "outcome")
        )

    @property
    def accepted(self) -> DataFrame:
        return self.stored.where(F.col("outcome") == "accepted").drop("outcome")

    @property
    def quarantined(self) -> DataFrame:
        return self.stored.where(F.col("outcome") == "quarantined").drop("outcome")
