"""Running numpy inside tasks on portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from genemelt.llm.columns import encode_utf8

TEXT_BATCH_BYTES = 2 << 20
_BLOCK_ROWS = 512


def split_text_batches(
    texts: pa.Array, max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, of at most ``max_bytes`` unless one text is longer."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = max_bytes + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield texts[start:stop]
        start = stop


def iter_partition_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.Array]:
    """The portions of all texts that a task gets in its first column."""
    for batch in batches:
        yield from split_text_batches(batch.column(0))


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result: pa.DataType,
    text: str | Column = "text",
    max_bytes: int = TEXT_BATCH_BYTES,
) -> Column:
    """The column that ``function`` computes from portions of UTF-8 texts, one value per text."""

    def compute(texts: pa.Array) -> pa.Array:
        parts = [
            function(portion).cast(result)
            for portion in split_text_batches(texts, max_bytes)
        ]
        return pa.chunked_array(parts, result).combine_chunks()

    # The mark stops the optimizer from computing the column once more for a filter on it.
    return F.arrow_udf(compute, from_arrow_type(result)).asNondeterministic()(
        encode_utf8(text)
    )


def sum_partition_arrays(
    texts: DataFrame,
    table_of: Callable[[Iterator[pa.Array]], np.ndarray],
    shape: tuple[int, int],
    pack: Callable[[np.ndarray], bytes],
    unpack: Callable[[bytes], np.ndarray],
) -> np.ndarray:
    """Add up the tables of ``shape`` that ``table_of`` makes of each task's portions of ``text``.

    The tables travel as packed blocks of rows and are summed block by block on the executors, so
    the client receives one table, in single precision, however many tasks there are.
    """

    def as_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        packed = pa.array(map(pack, blocks.values()), pa.binary())
        return pa.record_batch(
            {"start": pa.array(list(blocks), pa.int64()), "packed": packed}
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = table_of(iter_partition_text_batches(batches)).reshape(shape)
        blocks = {
            at: table[at : at + _BLOCK_ROWS] for at in range(0, len(table), _BLOCK_ROWS)
        }
        yield as_batch({start: block for start, block in blocks.items() if block.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, packed in zip(batch["start"].to_pylist(), batch["packed"]):
                sums[start] = sums.get(start, 0) + unpack(packed.as_py())
        yield as_batch(sums)

    schema = "start long, packed binary"
    blocks = texts.select(encode_utf8("text")).mapInArrow(cut, schema)
    total = np.zeros(shape, np.float32)
    for start, packed in blocks.repartition("start").mapInArrow(add, schema).collect():
        total[start : start + _BLOCK_ROWS] = unpack(packed).reshape(-1, shape[1])
    return total
