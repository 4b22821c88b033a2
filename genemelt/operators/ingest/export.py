"""Export a full matrix to a Parquet directory in long format."""

from pyspark.sql import DataFrame

from genemelt.operators.ingest.melt import (
    MeltConfig,
    pack_gene_columns,
    slice_sized_splits,
)
from genemelt.sources.files import write_folder
from genemelt.sources.matrices import Matrix

DEFAULT_NUM_FILES = 12


def export_long(matrix: Matrix, path: str, files: int = DEFAULT_NUM_FILES) -> DataFrame:
    """Overwrite ``path`` with the matrix in long format, using single precision.

    Packed slices are repartitioned round-robin before they are exploded. This balances file sizes
    regardless of sample skew, and shuffles a tenth of the bytes that long rows would.
    """
    slices = pack_gene_columns(matrix).transform(lambda df: df.repartition(files))
    with slice_sized_splits(matrix):
        return write_folder(slices.long_rows(MeltConfig(expression_type="float")), path)
