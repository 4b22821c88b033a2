"""Matrix algebra on rows that carry a ``levels`` array, one Arrow batch at a time."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# How many partial summaries meet in one task, and at last in the client.
_FAN_IN = 16

# Matrix algebra makes many copies of its input, so a large batch is worked on in pieces of this
# size. They keep enough rows for matrix products to pay.
_BLOCK_BYTES = 4 << 20
_MIN_BLOCK_ROWS = 128


class Block:
    """The rows of one Arrow batch, inside a task."""

    def __init__(self, batch: pa.RecordBatch | pa.Table):
        self._batch = batch

    def __len__(self) -> int:
        return self._batch.num_rows

    def __getitem__(self, column: str) -> np.ndarray:
        return self._batch[column].to_numpy(zero_copy_only=False)

    def categories(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """A column's distinct values, null among them, and each row's index into those."""
        values = pa.chunked_array(self._batch[column]).combine_chunks()
        encoded = values.dictionary_encode(null_encoding="encode")
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices.to_numpy(),
        )

    def pieces(self) -> Iterator["Block"]:
        """The same rows as blocks of a few megabytes."""
        return map(Block, _pieces(self._batch))

    @cached_property
    def levels(self) -> np.ndarray:
        """The ``levels`` arrays as a read-only matrix, with NaN for null."""
        return as_matrix(self._batch["levels"])


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrow lists of equal length as the rows of a matrix."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def as_arrow(values: np.ndarray) -> pa.Array:
    """A vector as an Arrow column, or a matrix as a column of lists. NaN becomes null."""
    flat = pa.array(values.ravel(), from_pandas=True)
    if values.ndim == 1:
        return flat
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, flat)


def map_blocks(
    frame: DataFrame, compute: Callable[[Block], Sequence[np.ndarray]], columns: str
) -> DataFrame:
    """Swap ``levels`` for ``columns``, for which ``compute`` gives a value or a vector per row."""
    carried = [field for field in frame.schema if field.name != "levels"]
    schema = StructType(carried + StructType.fromDDL(columns).fields)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in _pieces(whole)):
            computed = [as_arrow(values) for values in compute(Block(batch))]
            arrays = [batch[field.name] for field in carried] + computed
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return frame.mapInArrow(run, schema)


def add_up(first, second):
    """The sum of two summaries that are numbers, arrays or tuples of them."""
    return (
        tuple(map(add_up, first, second))
        if isinstance(first, tuple)
        else first + second
    )


def reduce_blocks[T](
    frame: DataFrame,
    partitions: int,
    summarize: Callable[[Block], T],
    combine: Callable[[T, T], T] = add_up,
) -> T:
    """Reduce a non-empty frame of ``partitions`` partitions to one summary of fixed size.

    Each task combines its own blocks, and the tasks' summaries are combined in a tree, so the
    client receives only a few of them however large the frame is.
    """

    def reducer(read: Callable[[pa.RecordBatch], Iterator[T]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            summaries = (summary for batch in batches for summary in read(batch))
            for first in summaries:
                combined = reduce(combine, summaries, first)
                yield pa.record_batch({"summary": [cloudpickle.dumps(combined)]})

        return run

    def unpack(batch: pa.RecordBatch | pa.Table) -> Iterator[T]:
        return (cloudpickle.loads(summary.as_buffer()) for summary in batch["summary"])

    partials = frame.mapInArrow(
        reducer(lambda batch: [summarize(Block(batch))]), "summary binary"
    )
    while partitions > _FAN_IN:
        partitions = math.ceil(partitions / _FAN_IN)
        partials = partials.repartition(partitions).mapInArrow(
            reducer(unpack), "summary binary"
        )
    return reduce(combine, unpack(partials.toArrow()))


def _pieces[T: (pa.RecordBatch, pa.Table)](batch: T) -> Iterator[T]:
    rows = max(_BLOCK_BYTES * batch.num_rows // max(batch.nbytes, 1), _MIN_BLOCK_ROWS)
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))
