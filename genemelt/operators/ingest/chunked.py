"""Ingest path for remote clients: append a matrix in sample chunks and update a progress table."""

import logging
import math
import time
from collections import deque
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genemelt.model import long_schema
from genemelt.operators.ingest.delivery import Delivery, PartLog
from genemelt.operators.ingest.melt import (
    MeltConfig,
    Strips,
    pack_gene_columns,
    slice_sized_splits,
)
from genemelt.sources.scratch import checkpoint
from genemelt.sources.tables import Table, Turn

log = logging.getLogger(__name__)

DEFAULT_CHUNK_ROWS = 100
CHUNKED_MELT_CONFIG = MeltConfig(
    keep_nan=False, raw_names=True, expression_type="float"
)
PROGRESS_SCHEMA = (
    "chunk_no int, chunks int, samples bigint, sample_start bigint, sample_end bigint, "
    "percent_done double, stored_rows bigint, chunk_seconds double, elapsed_seconds double"
)

_CONCURRENT_APPENDS = 4


@dataclass(frozen=True)
class CommittedChunks:
    """Chunks committed in one append, with output row counts keyed by chunk number."""

    counts: dict[int, int]
    begun_at: float


def append_chunks(
    delivery: Delivery,
    table: Table,
    progress: Table,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    *,
    chunks_per_append: int | None = None,
    delivery_name: str | None = None,
) -> None:
    """Append uncommitted chunks of ``delivery`` to ``table``, with raw gene names and float values.

    A chunk is ``chunk_rows`` consecutive matrix rows, so a sample with many measurements spans
    several chunks instead of skewing one. Chunks are committed in order, and each gets a row in
    ``progress`` as soon as it is committed. A single chunk would underutilize the cluster, so each
    append writes ``chunks_per_append`` of them. This defaults to roughly the square root of the
    chunk count: larger matrices get larger appends but lose a smaller fraction if interrupted.
    """
    if chunk_rows < 1 or chunks_per_append is not None and chunks_per_append < 1:
        raise ValueError("chunk_rows and chunks_per_append must be at least 1")
    started = time.monotonic()
    table.create(StructType.fromDDL(long_schema(CHUNKED_MELT_CONFIG.expression_type)))
    progress.create(StructType.fromDDL(PROGRESS_SCHEMA))
    split_spec = (
        f"{chunks_per_append or 'the default number of'} chunks of {chunk_rows} rows"
    )
    for part_log in PartLog.split(table, delivery, split_spec, delivery_name):
        with slice_sized_splits(part_log.delivery.matrix):
            _append_file_group(
                part_log, progress, chunk_rows, chunks_per_append, started
            )


def _append_file_group(
    part_log: PartLog,
    progress: Table,
    chunk_rows: int,
    chunks_per_append: int | None,
    started: float,
) -> None:
    num_samples = part_log.delivery.rows
    progress_tokens = progress.tokens()
    num_chunks = math.ceil(num_samples / chunk_rows)
    log.info("%d samples in %d chunks", num_samples, num_chunks)
    part_size = (
        chunks_per_append or math.ceil(num_chunks / max(math.isqrt(num_chunks), 2)) or 1
    )
    parts = list(batched(range(1, num_chunks + 1), part_size))
    completed = {
        n for n in part_log.finished if f"{part_log.group} {n}" in progress_tokens
    }
    pending = [chunk_ids for chunk_ids in parts if chunk_ids[0] not in completed]

    def write_part(chunk_ids: tuple[int, ...], after: Turn) -> CommittedChunks:
        part_started = time.monotonic()
        strips = _read_chunks(part_log.delivery, chunk_ids, chunk_rows)
        sum_exprs = (
            f"COALESCE(SUM(IF(chunk_no = {n}, kept, 0)), 0)" for n in chunk_ids
        )
        counts = F.expr(f"ARRAY({', '.join(sum_exprs)})").alias("counts")
        observation = Observation()
        long_df = strips.transform(
            lambda df: df.observe(observation, counts)
        ).long_rows(CHUNKED_MELT_CONFIG)
        is_new = chunk_ids[0] not in part_log.finished
        appended = is_new and part_log.append(long_df, chunk_ids[0], len(parts), after)
        if after:
            after.result()
        # Chunks that an earlier run committed but did not log need a separate scan to count rows.
        metrics = observation.get if appended and strips.columns else None
        metrics = metrics or strips.frame.agg(counts).first()
        return CommittedChunks(dict(zip(chunk_ids, metrics["counts"])), part_started)

    def log_progress(commit: Future[CommittedChunks]) -> None:
        committed = commit.result()
        now = time.monotonic()
        rows = []
        for chunk_id, stored_rows in committed.counts.items():
            start = (chunk_id - 1) * chunk_rows
            end = min(chunk_id * chunk_rows, num_samples)
            chunk_info = (
                chunk_id,
                num_chunks,
                end - start,
                start,
                end,
                100 * end / num_samples,
            )
            rows.append(
                (*chunk_info, stored_rows, now - committed.begun_at, now - started)
            )
            log.info("chunk %d of %d, %d samples from %d to %d: %.2f%%", *chunk_info)
        schema = StructType.fromDDL(PROGRESS_SCHEMA)
        progress_df = progress.spark.createDataFrame(
            pa.table(list(zip(*rows)), schema.names), schema
        )
        progress.append(
            progress_df.coalesce(1), f"{part_log.group} {min(committed.counts)}"
        )

    # Appends are written concurrently but committed in order; each fails if its predecessor does.
    futures, commit = deque(), None
    with ThreadPoolExecutor(2 * _CONCURRENT_APPENDS) as pool:
        for chunk_ids in pending:
            commit = pool.submit(
                inheritable_thread_target(progress.spark)(write_part), chunk_ids, commit
            )
            futures.append(
                pool.submit(
                    inheritable_thread_target(progress.spark)(log_progress), commit
                )
            )
            if len(futures) == _CONCURRENT_APPENDS:
                futures.popleft().result()
    for future in futures:
        future.result()


def _read_chunks(
    delivery: Delivery, chunk_ids: tuple[int, ...], chunk_rows: int
) -> Strips:
    """Read chunks as ``Strips``, adding ``chunk_no`` and the post-filter cell count ``kept``."""
    start = (chunk_ids[0] - 1) * chunk_rows
    stop = min(chunk_ids[-1] * chunk_rows, delivery.rows)
    matrix, row_no_sql = delivery.row_range(start, stop)
    strips = pack_gene_columns(
        matrix, extra_sql=[f"({row_no_sql}) DIV {chunk_rows} + 1 AS chunk_no"]
    )
    cell_count = F.size(F.filter("cells", lambda cell: CHUNKED_MELT_CONFIG.keeps(cell)))
    return strips.transform(lambda df: df.withColumn("kept", cell_count))
