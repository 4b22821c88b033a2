"""Streaming ingestion of wide matrix files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from genemelt.model import long_schema
from genemelt.operators.ingest.delivery import MatrixFile
from genemelt.operators.ingest.melt import melt, slice_sized_splits
from genemelt.sources.files import as_path
from genemelt.sources.matrices import Matrix
from genemelt.streaming.runner import StreamOutput, read_parquet_stream


def ingest_matrix_stream(path: str, output: StreamOutput) -> StreamingQuery:
    """Melt files arriving under ``path`` and append each to the ``long`` table exactly once.

    The stream is only used for file discovery. Each batch's files are melted as a regular matrix
    with their own schema, so later files may add genes. The table tracks ingested files, so
    neither a replayed batch nor a lost checkpoint creates duplicates.
    """
    table = output.table("long").create(StructType.fromDDL(long_schema()))
    ingested_ids = {file_id for token in table.tokens() for file_id in token.split()}
    metadata_df = read_parquet_stream(output.spark, path, "submitter_id string").select(
        "_metadata"
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if files := [
            file
            for file in MatrixFile.all_of(batch_df)
            if file.mark not in ingested_ids
        ]:
            matrix = Matrix.read(output.spark, *(as_path(file.uri) for file in files))
            with slice_sized_splits(matrix):
                table.append(melt(matrix), " ".join(file.mark for file in files))

    return output.start(metadata_df, "long", "append", write_batch)
