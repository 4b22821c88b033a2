"""Main ingest path: append a matrix to the long table in batches of gene columns."""

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genemelt.model import long_schema
from genemelt.operators.ingest.delivery import Delivery, PartLog
from genemelt.operators.ingest.melt import melt, slice_sized_splits
from genemelt.sources.tables import Table, open_table

log = logging.getLogger(__name__)

DEFAULT_BATCH_SIZE = 300


@dataclass(frozen=True)
class BatchIngestReport:
    """Summary of an ingest run. Batches not in ``written`` were committed by an earlier run."""

    genes: int
    batches: int
    written: list[int]


def ingest_matrix(
    spark: SparkSession,
    matrix_path: str,
    table_path: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    table_format: str = "parquet",
    delivery_name: str | None = None,
) -> BatchIngestReport:
    """Append the matrix at ``matrix_path`` to the long table at ``table_path``, exactly once.

    Rerunning resumes an interrupted ingest, picks up new files in the directory, and skips files
    already ingested. Loading a file that was modified after ingestion requires a new
    ``delivery_name``.
    """
    delivery = Delivery.read(spark, matrix_path)
    table = open_table(spark, table_path, table_format)
    return append_batches(delivery, table, batch_size, delivery_name=delivery_name)


def append_batches(
    delivery: Delivery,
    table: Table,
    batch_size: int = DEFAULT_BATCH_SIZE,
    *,
    concurrent_batches: int = 8,
    store_batch_no: bool = False,
    delivery_name: str | None = None,
) -> BatchIngestReport:
    """Append the batches of ``delivery`` that are not yet committed to ``table``.

    Each batch reads only its own columns, so the matrix is read once in total. Batches run
    concurrently to keep the cores busy while one is being planned or committed.
    """
    table.create(
        StructType.fromDDL(long_schema() + (", batch_no int" if store_batch_no else ""))
    )
    written = set()
    for part_log in PartLog.split(
        table, delivery, f"batches of {batch_size} genes", delivery_name
    ):
        written.update(
            _append_file_group(part_log, batch_size, concurrent_batches, store_batch_no)
        )
    num_genes = len(delivery.columns)
    return BatchIngestReport(
        num_genes, math.ceil(num_genes / batch_size), sorted(written)
    )


def _append_file_group(
    part_log: PartLog, batch_size: int, concurrent_batches: int, store_batch_no: bool
) -> list[int]:
    delivery = part_log.delivery
    spark = part_log.delivery.matrix.spark
    batches = dict(enumerate(batched(delivery.columns, batch_size), start=1))
    log.info("%d gene columns in %d batches", len(delivery.columns), len(batches))
    pending = [batch_no for batch_no in batches if batch_no not in part_log.finished]
    failed = Event()

    def append_batch(batch_no: int) -> None:
        columns = batches[batch_no]
        long_df = melt(delivery.matrix, columns)
        if store_batch_no:
            long_df = long_df.withColumn("batch_no", F.lit(batch_no))
        part_log.append(long_df, batch_no, len(batches))
        log.info(
            "finished batch %d of %d (%d genes)", batch_no, len(batches), len(columns)
        )

    def append_unless_failed(batch_no: int) -> None:
        try:
            if not failed.is_set():
                append_batch(batch_no)
        except Exception:
            failed.set()
            raise

    split_config = slice_sized_splits(delivery.matrix, batch_size)
    with split_config, ThreadPoolExecutor(concurrent_batches) as pool:
        # Give each batch its own copy of the caller's job group and tags so it can be cancelled.
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(append_unless_failed), batch_no
            )
            for batch_no in pending
        ]
    for future in futures:
        future.result()
    return pending
