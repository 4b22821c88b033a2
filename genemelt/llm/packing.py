"""Pack document pieces into training sequences and compute a lower bound on the sequence count.

Pieces are hash-partitioned into partitions of bounded size, each packed with best-fit decreasing.
A partition whose sequence count meets a dual-feasible-function lower bound is provably optimal.
The other partitions reshuffle and repack their partially filled sequences.
"""

import logging
import math
from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.functions.names import unused_column_name
from genemelt.operators.joins import Lookup
from genemelt.sources.scratch import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

_STAIRCASES = 20
_PLACEMENT_SCHEMA = (
    "row long, length long, sequence_id long, offset long, offered boolean, gap long"
)


@dataclass(frozen=True)
class PackingResult:
    """The packed pieces, the sequence count, and a lower bound on that count for any packing."""

    pieces: DataFrame
    sequences: int
    lower_bound: int


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 50_000,
    min_gain: float = 1e-6,
) -> PackingResult:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Null or out-of-range lengths raise ``ValueError``. Duplicate rows are packed independently.
    Repacking continues until all partitions are optimal, only one partition remains, or a round
    reduces the sequence count by a fraction of at most ``min_gain``. Repacking uses only the
    lengths; the other columns are shuffled at most once, in the final join.
    """
    row_id_col = unused_column_name(pieces.columns, "row")
    indexed_df = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    checkpointed_df = checkpoint(indexed_df)
    histogram = _length_histogram(checkpointed_df, capacity)
    num_sequences = pending_pieces = pending_sequences = int(histogram.sum())
    pending_df = checkpointed_df.select(
        F.col(row_id_col).alias("row"),
        F.col("length").cast("long"),
        F.col(row_id_col).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    finalized_dfs = []
    is_sequence_start = F.col("offset") == 0
    for iteration in count():
        num_partitions = max(1, math.ceil(pending_pieces / partition_pieces))
        partition_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(iteration)), F.lit(num_partitions)
        )
        packed_df, metrics = checkpoint_with_metrics(
            pending_df.withColumn("partition", partition_id)
            .groupBy("partition")
            .applyInArrow(lambda table: _repack(table, capacity), _PLACEMENT_SCHEMA),
            sequences=F.count_if(is_sequence_start),
            uncertified=F.count_if(F.col("gap") > 0),
            offered=F.count_if("offered"),
            offered_sequences=F.count_if(F.col("offered") & is_sequence_start),
        )
        sequences_saved = pending_sequences - metrics["sequences"]
        num_sequences -= sequences_saved
        log.info(
            "packed %d partitions: %d sequences in all", num_partitions, num_sequences
        )
        if (
            not metrics["uncertified"]
            or num_partitions == 1
            or sequences_saved <= min_gain * num_sequences
        ):
            break
        finalized_dfs.append(packed_df.where(~F.col("offered")))
        pending_df = packed_df.where("offered").drop("offered", "gap")
        pending_pieces = metrics["offered"]
        pending_sequences = metrics["offered_sequences"]

    placements = reduce(DataFrame.union, finalized_dfs, packed_df)
    placements = Lookup.of(
        placements.select(F.col("row").alias(row_id_col), "sequence_id", "offset")
    )
    return PackingResult(
        checkpointed_df.join(placements.side, row_id_col).drop(row_id_col),
        num_sequences,
        lower_bound(histogram),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, ``doc_ids`` and ``offsets`` in order."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence id (the index of the sequence's first piece) and offset."""
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    free_sizes = []
    sequences_by_free_size = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(free_sizes, length)
        if best_fit_idx == len(free_sizes):
            sequence_id, free_size = piece_idx, capacity
        else:
            free_size = free_sizes[best_fit_idx]
            sequence_id = sequences_by_free_size[free_size].pop()
            if not sequences_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        sequence_ids[piece_idx], offsets[piece_idx] = sequence_id, capacity - free_size
        if remaining := free_size - length:
            if not sequences_by_free_size[remaining]:
                insort(free_sizes, remaining)
            sequences_by_free_size[remaining].append(sequence_id)
    return sequence_ids, offsets


def lower_bound(histogram: np.ndarray) -> int:
    """Return a lower bound on the sequences needed for ``histogram[n]`` pieces of each length ``n``.

    The capacity is the histogram's last index. A dual feasible function rescales lengths so that
    pieces that fit in a sequence still fit, so the rescaled total bounds the count. This evaluates
    the staircase functions of Fekete and Schepers (2001) at every threshold. A threshold drops
    shorter pieces and rounds up those that leave less free space than the threshold.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(capacity + 1)
    thresholds = np.arange((capacity + 1) // 2 + 1)
    functions = [lengths]
    for steps in range(1, _STAIRCASES + 1):
        quotient, remainder = np.divmod(lengths * (steps + 1), capacity)
        functions.append(np.where(remainder == 0, lengths * steps, quotient * capacity))
    num_rounded_up = histogram.sum() - np.cumsum(histogram)[capacity - thresholds]
    best_bound = 0
    for scaled in functions:
        prefix_sums = np.append(0, np.cumsum(scaled * histogram))
        totals = (
            prefix_sums[capacity - thresholds + 1]
            - prefix_sums[thresholds]
            + num_rounded_up * scaled[-1]
        )
        best_bound = max(best_bound, int(-(-totals.max() // scaled[-1])))
    return best_bound


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, num_pieces in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = num_pieces
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences, keep the better packing, and flag rows to reshuffle.

    A partition with an optimality gap flags all its partially filled sequences as ``offered``. An
    optimal partition flags only the least filled of them.
    """
    partition = partition.sort_by("row")
    row_ids = partition["row"].to_numpy()
    lengths = partition["length"].to_numpy()
    first_piece_indices, offsets = best_fit_decreasing(lengths, capacity)
    sequence_ids = row_ids[first_piece_indices]
    if (
        np.count_nonzero(offsets == 0)
        > pc.count_distinct(partition["sequence_id"]).as_py()
    ):
        sequence_ids = partition["sequence_id"].to_numpy()
        offsets = partition["offset"].to_numpy()
    sequence_indices = np.unique(sequence_ids, return_inverse=True)[1]
    sequence_lengths = np.bincount(sequence_indices, lengths)
    gap = len(sequence_lengths) - lower_bound(
        np.bincount(lengths, minlength=capacity + 1)
    )
    should_reshuffle = (sequence_lengths[sequence_indices] < capacity) & (
        (gap > 0) | (sequence_indices == sequence_lengths.argmin())
    )
    columns = [
        row_ids,
        lengths,
        sequence_ids,
        offsets,
        should_reshuffle,
        np.full(len(row_ids), gap),
    ]
    return pa.table(
        columns, ["row", "length", "sequence_id", "offset", "offered", "gap"]
    )
