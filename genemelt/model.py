"""Column names and schemas for the wide matrix, the long table and the cell feed."""

# Sample metadata columns of a wide matrix, as opposed to gene columns.
MATRIX_LABELS = ("submitter_id", "cancer", "tumor")

# A numeric cancer code included in the source data; it is neither a label nor a gene.
CSV_CANCER_CODE = "cancer#"
CANCER_CODE_COLUMNS = (CSV_CANCER_CODE, "cancer_code")

LONG_LABELS = ("sample_id", "cancer", "tumor")
LONG_COLUMNS = (*LONG_LABELS, "gene", "expression")
CELL_KEY = ("sample_id", "gene")

FEED_SCHEMA = (
    "feed_id bigint, chunk_id bigint, chunk_cells int, cell_no int, sample_id string, "
    "cancer string, tumor string, gene string, expression float, "
    "measured_at timestamp_ntz, received_at timestamp_ntz"
)


def long_schema(expression_type: str = "double") -> str:
    """Return the long table's DDL schema, with ``expression`` typed as ``double`` or ``float``."""
    return f"sample_id string, cancer string, tumor string, gene string, expression {expression_type}"
