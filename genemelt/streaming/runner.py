"""Run streaming queries with exactly-once table writes across restarts."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from genemelt.session import temporary_settings
from genemelt.sources.tables import Table, open_table
from genemelt.streaming.keyed import UpsertWriter

log = logging.getLogger(__name__)

DEFAULT_BATCH_BYTES = 16 << 30

# Duplicate cells can arrive days later and must still be detected, so state cannot be evicted by
# a watermark. RocksDB keeps state on disk instead of on the heap, and checkpoints incrementally.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read Parquet files arriving under ``path`` as a stream.

    Backlogs are processed in batches of about ``batch_bytes`` to limit the work lost on a stop.
    """
    return spark.readStream.load(
        path, "parquet", schema, maxBytesPerTrigger=batch_bytes
    )


@dataclass(frozen=True)
class StreamOutput:
    """Output location for a job's tables, with query progress and state under ``checkpoints/``.

    Without a trigger ``interval`` such as ``"1 minute"``, queries process available data and stop.
    """

    spark: SparkSession
    folder: str
    table_format: str = "parquet"
    interval: str | None = None

    def table(self, name: str) -> Table:
        """Open the output table with the given name."""
        return open_table(self.spark, f"{self.folder}/{name}", self.table_format)

    def append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append each batch to a table, using an idempotency token to skip replayed batches.

        A new checkpoint starts a new stream, which reprocesses and appends all available input.
        """
        table = self.table(name).create(df.schema)
        committed_tokens = table.tokens()

        @cache
        def get_query_id() -> str:
            query_id = (
                self.spark.read.json(f"{self._checkpoint(name)}/metadata", "id string")
                .first()
                .id
            )
            if any(query_id not in token for token in committed_tokens):
                log.warning(
                    "%s has rows of another stream; old input may repeat", table.path
                )
            return query_id

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            token = f"stream {get_query_id()} batch {batch_id}"
            if token in committed_tokens:
                # The batch is already committed, but must be evaluated to update the state store.
                batch_df.write.save(format="noop", mode="append")
            else:
                table.append(batch_df, token)

        return self.start(df, name, "append", write_batch)

    def upsert(
        self,
        df: DataFrame,
        name: str,
        key: Sequence[str],
        keep_condition: Column | None = None,
    ) -> StreamingQuery:
        """Upsert updated rows into a table by ``key``. Replaying a batch is idempotent.

        Rows failing ``keep_condition`` are deletes. Read the table with ``keyed.get_current_rows``.
        """
        writer = UpsertWriter(
            self.table(name),
            df,
            key,
            F.lit(True) if keep_condition is None else keep_condition,
        )
        return self.start(
            df, name, "update", lambda batch_df, _batch_id: writer.apply(batch_df)
        )

    def start(
        self,
        df: DataFrame,
        name: str,
        mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query or resume it from its checkpoint, passing each batch to ``write_batch``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode).trigger(**trigger).foreachBatch(write_batch)
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_SETTINGS.items()
        }
        # A streaming query copies the session's settings when it starts.
        with temporary_settings(self.spark, settings):
            return writer.start(checkpointLocation=self._checkpoint(name))

    def _checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
