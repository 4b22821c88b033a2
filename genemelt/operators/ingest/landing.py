"""Land CSV matrices, parsing each file with its own header and quarantining invalid lines.

The input is a DataFrame of ``file_name, line_no, line_text``; ``sources.csv_files`` builds one from
files. Lines are joined to their header, so a single large file stays distributed across all tasks.
"""

import logging
import operator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genemelt.functions.arrays import string_array
from genemelt.functions.cells import is_finite, parse_number
from genemelt.functions.csv_fields import is_well_quoted, split_fields, unquote
from genemelt.functions.names import clean_name_column, gene_match_key
from genemelt.model import CSV_CANCER_CODE, LONG_LABELS, MATRIX_LABELS, long_schema
from genemelt.operators.ingest.delivery import digest
from genemelt.operators.joins import join_lookup
from genemelt.operators.partitioning import ensure_parallelism
from genemelt.sources.files import Triage, write_folder
from genemelt.sources.scratch import checkpoint_with_metrics
from genemelt.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandedMatrix:
    """Persisted landing output: each file's header and its accepted and quarantined lines."""

    headers: DataFrame
    lines: Triage


def land_lines(lines_df: DataFrame, path: str) -> LandedMatrix:
    """Parse the lines and write them all to ``path``, overwriting any previous output.

    Valid lines are stored as their labels plus the ``genes`` and ``expressions`` arrays. Invalid
    lines are quarantined with their ``line_text`` and the rejection reason in ``status``.
    """
    headers_df = write_folder(read_headers(lines_df), f"{path}/headers")
    body_df = ensure_parallelism(lines_df.where(F.col("line_no") != 1))
    with_header_df = join_lookup(
        body_df, headers_df.where("has_labels"), "file_name", "left"
    )

    text, fields = F.col("line_text"), F.col("fields")
    status = (
        F.when(F.col("header_text").isNull(), "bad_header")
        .when(text == "", "blank")
        .when(text == F.col("header_text"), "repeated_header")
        .when(
            ~is_well_quoted(text, fields) | (F.size(fields) != F.col("width")),
            "malformed",
        )
        .otherwise("landed")
    )
    is_valid = F.col("status") == "landed"
    # Most lines contain no quotes and can skip per-field unquoting.
    unquoted = F.when(text.contains('"'), F.transform(fields, unquote)).otherwise(
        fields
    )
    numbers = F.transform(
        "gene_fields", lambda index: parse_number(F.get("plain", index))
    )
    parsed_columns = {
        label: F.nullif(F.get("plain", F.col("label_fields")[i]), F.lit(""))
        for i, label in enumerate(MATRIX_LABELS)
    }
    parsed_columns["genes"] = F.col("genes")
    parsed_columns["expressions"] = F.transform(
        numbers, lambda x: F.when(is_finite(x), x)
    )

    split_df = with_header_df.withColumn("fields", split_fields(text))
    parsed_df = split_df.withColumns({"status": status, "plain": unquoted}).select(
        "file_name",
        "line_no",
        "status",
        *(
            F.when(is_valid, value).alias(name)
            for name, value in parsed_columns.items()
        ),
        F.when(~is_valid, text).alias("line_text"),
    )
    return LandedMatrix(headers_df, Triage.write(parsed_df, is_valid, f"{path}/lines"))


def melt_landed(landed: LandedMatrix) -> DataFrame:
    """Unpivot the accepted lines to one row per non-zero cell, using cleaned gene names."""
    lines_df = landed.lines.accepted.withColumnRenamed("submitter_id", "sample_id")
    has_collisions = F.size(F.array_distinct("names")) < F.size("names")
    names_df, metrics = checkpoint_with_metrics(
        _build_gene_names(landed.headers),
        file=F.min(F.when(has_collisions, F.col("file_name"))),
    )
    if metrics["file"]:
        log.warning(
            "different columns are stored as one gene, as in %s", metrics["file"]
        )
    with_names_df = join_lookup(lines_df, names_df, "file_name")
    cells = F.inline(F.arrays_zip("names", "expressions")).alias("gene", "expression")
    return with_names_df.select(*LONG_LABELS, cells).where(F.col("expression") != 0)


def ingest_lines(lines_df: DataFrame, landing_path: str, table: Table) -> int:
    """Land the lines, append the cells of new files to ``table`` and return its row count.

    The table tracks each file by name and a checksum of its lines, so reruns are idempotent and
    later deliveries append only their new files.
    """
    table.create(StructType.fromDDL(long_schema()))
    ingested_digests = {
        file_digest for token in table.tokens() for file_digest in token.split()
    }
    checksum = F.sum(F.xxhash64("line_no", "line_text").cast("decimal(20)"))
    checksums = lines_df.groupBy("file_name").agg(checksum).collect()
    files_by_digest = {digest(tuple(row)): row.file_name for row in checksums}
    landed = land_lines(lines_df, landing_path)
    if new_digests := sorted(files_by_digest.keys() - ingested_digests):
        is_new = F.array_contains(
            string_array(map(files_by_digest.get, new_digests)), F.col("file_name")
        )
        pending = (
            replace(landed, headers=landed.headers.where(is_new))
            if ingested_digests
            else landed
        )
        table.append(melt_landed(pending), " ".join(new_digests))
    num_rows = table.read().count()
    log.info("%s holds %d long rows", table.path, num_rows)
    return num_rows


def check_headers(lines_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Check each file for the label columns and count its colliding and unknown gene names."""
    fields_df = read_headers(lines_df).select(
        "file_name", "has_labels", F.explode_outer("genes").alias("name")
    )
    name_counts_df = fields_df.groupBy(
        "file_name", "has_labels", gene_match_key(F.col("name")).alias("key")
    ).agg(F.count("name").alias("uses"))
    known_df = catalog_df.select(
        F.lower("gene").alias("key"), F.lit(True).alias("known")
    ).distinct()

    def count_fields(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("uses")).otherwise(0)).cast("int")

    by_file = name_counts_df.join(known_df, "key", "left").groupBy(
        "file_name", "has_labels"
    )
    return by_file.agg(
        F.sum("uses").cast("int").alias("gene_fields"),
        count_fields(F.col("uses") > 1).alias("colliding_fields"),
        count_fields(F.col("known").isNull()).alias("unknown_fields"),
    )


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header text, field count, gene names, and label and gene field indices.

    A header with malformed quoting yields no column names.
    """
    text = F.col("line_text")
    fields = F.col("fields")
    names = F.col("names")
    parsed_names = F.when(is_well_quoted(text, fields), F.transform(fields, unquote))
    headers_df = (
        lines_df.where(F.col("line_no") == 1)
        .withColumn("fields", split_fields(text))
        .withColumn("names", parsed_names.otherwise(F.array()))
    )

    def is_gene(name: Column) -> Column:
        return ~name.isin(*MATRIX_LABELS, CSV_CANCER_CODE)

    occurs_once = [
        F.size(F.array_remove(names, label)) == F.size(names) - 1
        for label in MATRIX_LABELS
    ]
    label_indices = [
        F.array_position(names, label).cast("int") - 1 for label in MATRIX_LABELS
    ]
    gene_indices = F.transform(names, lambda name, index: F.when(is_gene(name), index))
    return headers_df.select(
        "file_name",
        text.alias("header_text"),
        F.size(names).alias("width"),
        reduce(operator.and_, occurs_once).alias("has_labels"),
        F.array(*label_indices).alias("label_fields"),
        F.array_compact(gene_indices).alias("gene_fields"),
        F.filter(names, is_gene).alias("genes"),
    )


def _build_gene_names(headers_df: DataFrame) -> DataFrame:
    """Build each file's gene ``names``, matching ``functions.names.make_unique_names``."""
    genes_df = headers_df.select(
        "file_name", F.posexplode("genes").alias("index", "raw")
    )
    name = clean_name_column(F.col("raw"))
    name_window = Window.partitionBy("file_name", F.lower(name)).orderBy("index")
    occurrence = F.row_number().over(name_window)
    suffixed_name = F.when(occurrence == 1, name).otherwise(
        F.concat_ws("_", name, occurrence)
    )
    by_file = genes_df.withColumn("name", suffixed_name).groupBy("file_name")
    ordered_genes = F.sort_array(F.collect_list(F.struct("index", "name")))
    return by_file.agg(ordered_genes["name"].alias("names"))
