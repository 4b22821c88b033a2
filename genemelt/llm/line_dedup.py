"""Corpus-wide deduplication of repeated line spans using built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genemelt.functions.names import unused_column_name
from genemelt.llm.columns import document_key, with_struct_fields, with_lookup_columns
from genemelt.operators.joins import join_lookup
from genemelt.sources.scratch import checkpoint


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove the lines found by ``find_repeated_spans`` from ``text`` and add ``n_lines_removed``.

    If every line is removed, the row is kept with an empty text. Null texts stay null.
    """
    temp_col = unused_column_name(docs.columns, "cut")
    return with_struct_fields(
        _with_deduplicated_text(docs, window_lines, temp_col), F.col(temp_col)
    ).drop(temp_col)


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove repeated lines and drop documents that become blank as a result. Adds no columns."""
    temp_col = unused_column_name(docs.columns, "cut")
    text = F.col(temp_col)["text"]
    n_removed = F.col(temp_col)["n_lines_removed"]
    # The explode blocks predicate pushdown, which would deduplicate each text a second time.
    deduped = _with_deduplicated_text(docs, window_lines, temp_col).withColumn(
        temp_col, F.explode(F.array(temp_col))
    )
    return (
        deduped.where((n_removed == 0) | text.rlike(r"\S"))
        .withColumn("text", text)
        .drop(temp_col)
    )


def find_repeated_spans(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return the line ``spans`` (``first``, ``last``) to remove from each affected ``document``.

    A window is ``window_lines`` consecutive lines, compared by a 128-bit hash. Blank lines are
    skipped, and a text with fewer lines has no windows. Every occurrence of a window after the
    first (ordered by ``doc_id``, then line number) is marked for removal, and overlapping or
    adjacent spans are merged. Line numbers are zero-based. Null ids sort last, ties on id are
    broken by text hash, and rows with the same id and text count as one document.
    """
    windows = checkpoint(_hash_line_windows(docs, window_lines))
    position = F.struct("document", "first")
    # Partial aggregation reduces a frequent window to one row per task before the shuffle.
    repeated = (
        windows.groupBy("low", "high")
        .agg(F.min(position).alias("earliest"), F.count("*").alias("uses"))
        .where(F.col("uses") > 1)
        .select("low", "high", F.xxhash64("earliest").alias("earliest"))
    )
    occurrences = join_lookup(windows, repeated, ["low", "high"])
    duplicates = occurrences.where(F.xxhash64(position) != F.col("earliest"))
    spans = F.sort_array(F.collect_set(F.struct("first", "last")))
    doc_spans = duplicates.groupBy("document").agg(spans.alias("spans"))
    return doc_spans.select(
        "document", _bind_once(F.col("spans"), _merge_spans).alias("spans")
    )


def _with_deduplicated_text(
    docs: DataFrame, window_lines: int, output_col: str
) -> DataFrame:
    """Add the struct ``output_col`` with the deduplicated ``text`` and ``n_lines_removed``."""

    def build_columns(spans: Column) -> dict[str, Column]:
        unchanged = F.struct("text", F.lit(0).cast("long").alias("n_lines_removed"))
        deduped = _bind_once(
            F.split("text", "\n"), lambda lines: _remove_spans(lines, spans)
        )
        return {output_col: F.when(spans.isNull(), unchanged).otherwise(deduped)}

    spans = find_repeated_spans(docs, window_lines).toDF("key", "value")
    return with_lookup_columns(docs, document_key(), spans, build_columns)


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's ``document``, ``first``/``last`` line and ``low``/``high`` hash."""

    def hash_line(line: Column, line_no: Column) -> Column:
        hash_parts = F.xxhash64(line).alias("low"), F.xxhash64(F.lit(1), line).alias(
            "high"
        )
        return F.when(line.rlike(r"\S"), F.struct(line_no.alias("number"), *hash_parts))

    def hash_window(first_line: Column, idx: Column) -> Column:
        hashed_lines = [
            first_line,
            *(F.col("lines")[idx + offset] for offset in range(1, window_lines)),
        ]
        return F.struct(
            hashed_lines[0]["number"].alias("first"),
            hashed_lines[-1]["number"].alias("last"),
            F.xxhash64(*(line["low"] for line in hashed_lines)).alias("low"),
            F.xxhash64(*(line["high"] for line in hashed_lines)).alias("high"),
        )

    lines = F.array_compact(F.transform(F.split("text", "\n"), hash_line))
    first_lines = F.slice(
        "lines", 1, F.greatest(F.size("lines") - (window_lines - 1), F.lit(0))
    )
    hashed_docs = docs.select(document_key().alias("document"), lines.alias("lines"))
    return hashed_docs.select(
        "document", F.inline(F.transform(first_lines, hash_window))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Assumes they are sorted and none contains another."""

    def has_gap_after(idx: Column) -> Column:
        has_gap = F.get(spans, idx + 1)["first"] > F.get(spans, idx)["last"] + 1
        return F.coalesce(has_gap, F.lit(True))

    return F.zip_with(
        F.filter(spans, lambda _, idx: has_gap_after(idx - 1)),
        F.filter(spans, lambda _, idx: has_gap_after(idx)),
        lambda start, end: F.struct(
            start["first"].alias("first"), end["last"].alias("last")
        ),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    removed_idx = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
    )
    remaining_idx = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_idx)
    text = F.array_join(F.transform(remaining_idx, lambda idx: lines[idx]), "\n")
    return F.struct(
        text.alias("text"), F.size(removed_idx).cast("long").alias("n_lines_removed")
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
