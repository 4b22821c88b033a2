"""Detect and remove training documents that overlap verbatim with a benchmark.

Each task builds a suffix array per shard of its documents and binary-searches it for every
benchmark suffix that meets the minimum match length. The corpus is not shuffled. Words are runs of
digits, letters and non-ASCII characters, with A-Z lowercased, so matching ignores ASCII case and
punctuation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genemelt.functions.names import unused_column_name
from genemelt.llm.batches import map_texts
from genemelt.llm.columns import encode_utf8, with_struct_fields, with_lookup_columns
from genemelt.llm.suffix_array import SuffixArray
from genemelt.llm.words import Words, build_byte_class_table, concat_ranges
from genemelt.sources.scratch import checkpoint, checkpoint_with_metrics

WORD_BYTES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_ITEM_OVERHEAD_BYTES = 16
_OCCURRENCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the benchmark overlap search.

    A match must span at least ``window`` words, or the whole item if it is shorter. Each suffix
    array covers about ``shard_bytes`` of documents. The benchmark is sent to tasks in blocks of
    about ``block_bytes``, with one pass over the corpus per block.
    """

    window: int = 10
    shard_bytes: int = 4 << 20
    block_bytes: int = 16 << 20


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``n_words`` and ``matches``, the maximal exact matches between ``text`` and any item.

    ``benchmark`` must have ``item_id`` and ``text``. Each match has ``start`` and ``length`` (in
    document words), ``item_id`` and ``item_start``, and matches are sorted by those fields. Null and
    empty texts have no words or matches. Benchmark rows are deduplicated.
    """
    result_col = unused_column_name(docs.columns, "found")
    return with_struct_fields(
        _with_matches(docs, benchmark, config, result_col), F.col(result_col)
    ).drop(result_col)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that have no benchmark match, unchanged."""
    result_col = unused_column_name(docs.columns, "found")
    annotated_df = _with_matches(docs, benchmark, config, result_col)
    return annotated_df.where(F.size(F.col(result_col)["matches"]) == 0).drop(
        result_col
    )


def count_covered_words(matches: Column) -> Column:
    """Count the document words covered by at least one match. ``matches`` must be sorted."""

    def add_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("end")), add_match
    )["words"]


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig, result_col: str
) -> DataFrame:
    """Add the first benchmark block's matches directly, then join in the rest on text hash."""
    block_results = (
        _matches_column(items, config)
        for items in _iter_benchmark_blocks(benchmark, config.block_bytes)
    )
    annotated_df = docs.withColumn(result_col, next(block_results))
    join_key = F.unhex(F.sha2(encode_utf8("text"), 256))
    block_dfs = (
        docs.select(join_key.alias("key"), result["matches"].alias("found"))
        for result in block_results
    )
    extra_match_dfs = [
        checkpoint(df.select("key", F.explode("found").alias("match")))
        for df in block_dfs
    ]
    if not extra_match_dfs:
        return annotated_df

    def merge_matches(extra_matches: Column) -> dict[str, Column]:
        existing_matches = F.col(result_col)["matches"]
        all_matches = F.coalesce(
            F.sort_array(F.array_union(existing_matches, extra_matches)),
            existing_matches,
        )
        return {result_col: F.col(result_col).withField("matches", all_matches)}

    matches_df = reduce(DataFrame.union, extra_match_dfs)
    lookup_df = matches_df.groupBy("key").agg(F.collect_set("match").alias("value"))
    return with_lookup_columns(annotated_df, join_key, lookup_df, merge_matches)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield benchmark items in one or more blocks, collecting one at a time to the client."""
    items_df, metrics = checkpoint_with_metrics(
        benchmark.select("item_id", encode_utf8("text").alias("text")).distinct(),
        size=F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES),
    )
    num_blocks = math.ceil((metrics["size"] or 1) / block_bytes)
    for block_id in range(num_blocks):
        block_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        yield block_df.toArrow().sort_by("item_id")


def _matches_column(items: pa.Table, config: SearchConfig) -> Column:
    item_ids = items["item_id"].combine_chunks()
    benchmark = Words.of(items["text"].combine_chunks(), WORD_BYTES).with_ends()
    int_type, id_type = pa.int64(), item_ids.type
    match_type = pa.struct(
        {
            "start": int_type,
            "length": int_type,
            "item_id": id_type,
            "item_start": int_type,
        }
    )
    return_type = pa.struct({"n_words": int_type, "matches": pa.list_(match_type)})

    def find_shard_matches(texts: pa.Array) -> pa.Array:
        shard = Words.of(texts, WORD_BYTES).with_ends()
        shard_starts, lengths, benchmark_starts = _find_maximal_matches(
            shard, benchmark, config.window
        )
        doc_indices = np.searchsorted(shard.bounds, shard_starts, "right") - 1
        item_indices = np.searchsorted(benchmark.bounds, benchmark_starts, "right") - 1
        fields = [
            shard_starts - shard.bounds[doc_indices],
            lengths,
            item_ids.take(item_indices),
            benchmark_starts - benchmark.bounds[item_indices],
        ]
        matches = pa.StructArray.from_arrays(fields, fields=list(match_type))
        matches_by_doc = pa.ListArray.from_arrays(
            np.searchsorted(shard_starts, shard.bounds), matches
        )
        return pa.StructArray.from_arrays(
            [shard.lengths - 1, matches_by_doc], fields=list(return_type)
        )

    return map_texts(find_shard_matches, return_type, max_bytes=config.shard_bytes)


def _find_maximal_matches(
    shard: Words, benchmark: Words, window: int
) -> tuple[np.ndarray, ...]:
    """Return the shard offset, length and benchmark offset of each maximal match.

    A maximal match is a run of consecutive matching windows. Only the first and last are kept in
    memory.
    """
    # End each document with a unique sentinel token so matches cannot cross document boundaries.
    tokens = shard.ids.astype(np.int64)
    tokens[shard.bounds[1:] - 1] += np.arange(len(shard.lengths))
    shard_vocab_ids = pc.index_in(
        benchmark.vocabulary, shard.vocabulary[:-1]
    ).fill_null(-1)
    pattern = shard_vocab_ids.to_numpy()[benchmark.ids]

    item_lengths = benchmark.lengths - 1
    sizes = np.minimum(item_lengths, window)
    window_counts = np.where(item_lengths > 0, item_lengths - sizes + 1, 0)
    starts = concat_ranges(benchmark.bounds[:-1], window_counts)
    sizes = np.repeat(sizes, window_counts)
    # Skip windows with a word outside the shard's vocabulary, since they cannot match.
    cumulative_oov = np.append(0, np.cumsum(pattern < 0))
    is_candidate = cumulative_oov[starts] == cumulative_oov[starts + sizes]
    starts = starts[is_candidate]
    sizes = sizes[is_candidate]
    suffix_array = SuffixArray.of(tokens)
    low, high = suffix_array.search(pattern, starts, sizes)

    match_starts = []
    match_ends = []
    counts = high - low
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(counts) // _OCCURRENCES_PER_BATCH)) + 1
    )
    for batch in np.split(np.arange(len(starts)), split_points):
        window_indices = np.repeat(batch, counts[batch])
        hit_starts = np.stack(
            [
                suffix_array.order[concat_ranges(low[batch], counts[batch])],
                starts[window_indices],
            ]
        )
        hit_ends = hit_starts + sizes[window_indices]
        match_starts.append(
            hit_starts[:, tokens[hit_starts[0] - 1] != pattern[hit_starts[1] - 1]]
        )
        match_ends.append(hit_ends[:, tokens[hit_ends[0]] != pattern[hit_ends[1]]])

    # Matches with the same shard-to-benchmark offset cannot overlap, so sorted starts and ends align.
    (shard_starts, benchmark_starts), (shard_ends, _) = (
        positions[:, np.lexsort((positions[0], positions[0] - positions[1]))]
        for positions in (np.hstack(match_starts), np.hstack(match_ends))
    )
    order = np.lexsort((benchmark_starts, shard_ends, shard_starts))
    return (
        shard_starts[order],
        (shard_ends - shard_starts)[order],
        benchmark_starts[order],
    )
