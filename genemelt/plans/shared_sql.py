"""Common table expressions (CTEs) shared by the jobs' SQL queries."""

NUMBER_PATTERN = r"\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*"

_GENE_COLUMNS_EXPR = (
    "COLUMNS(* EXCLUDE (row_no, submitter_id, cancer, tumor, cancer_code))"
)

# Defines gene_columns (one row per gene column) and cells (each cell's raw text and parsed value).
MATRIX_CELLS_CTE = rf"""
cleaned_columns AS (
    SELECT row_number() OVER () AS ordinal, column_name AS source_name, column_type,
           regexp_replace(column_name, '[^\pL\pN_]', '_', 'g') AS clean
    FROM (DESCRIBE expression_matrix)
    WHERE column_name NOT IN ('submitter_id', 'cancer', 'tumor', 'cancer_code')),
gene_columns AS (
    SELECT *, row_number() OVER (PARTITION BY lower(clean) ORDER BY ordinal) AS occurrence,
           if(occurrence = 1, clean, clean || '_' || occurrence) AS gene,
           count(*) OVER (PARTITION BY lower(clean)) > 1 AS collides,
           ceil(ordinal / 300)::INT AS batch_no
    FROM cleaned_columns),
matrix AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM expression_matrix),
unpacked AS (
    SELECT row_no, submitter_id AS sample_id, cancer, tumor, unnest(texts) AS raw_text,
           unnest(numbers) AS number, generate_subscripts(texts, 1) AS ordinal
    FROM (SELECT row_no, submitter_id, cancer, tumor,
                 list_value(UNPACK({_GENE_COLUMNS_EXPR}::VARCHAR)) AS texts,
                 list_value(UNPACK(TRY_CAST({_GENE_COLUMNS_EXPR} AS DOUBLE))) AS numbers
          FROM matrix)),
cells AS (
    SELECT *, if(column_type <> 'VARCHAR' OR regexp_full_match(raw_text, '{NUMBER_PATTERN}'),
                 number, NULL) AS expression
    FROM unpacked JOIN gene_columns USING (ordinal)),
melted AS (SELECT sample_id, cancer, tumor, gene, expression FROM cells WHERE expression <> 0)"""

# Cast to the nearest float. DuckDB rejects casts that overflow, so fall back to signed infinity.
FLOAT_CAST_EXPR = (
    "coalesce(TRY_CAST(expression AS FLOAT), (expression * 'inf'::DOUBLE)::FLOAT)"
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'

# Defines split (each line with its parsed fields, empty if the quoting is malformed) and headers.
CSV_FIELDS_CTE = f"""
split AS (
    SELECT *, [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(readable, '{_CSV_FIELD_PATTERN}', 1)] AS fields
    FROM (SELECT *, regexp_extract(line_text || ',', '^(?:{_CSV_FIELD_PATTERN})*$') AS readable
          FROM matrix_csv_lines)),
headers AS (
    SELECT *, list_sort([name FOR name IN fields IF name IN ('submitter_id', 'cancer', 'tumor')])
              = ['cancer', 'submitter_id', 'tumor'] AS has_labels
    FROM split WHERE line_no = 1)"""

CURRENT_RECORDS_CTE = """
current_records AS (
    SELECT * FROM sample_sheet WHERE sample_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sample_id ORDER BY updated_at DESC, record_id DESC) = 1)"""

HAS_VALUE = "(expression <> 0 AND NOT isnan(expression))"

IS_LATEST = """row_number() OVER (
    PARTITION BY sample_id, gene ORDER BY measured_at DESC NULLS LAST, feed_id DESC) = 1"""

LATEST_CELLS_CTE = f"""
named AS (SELECT * FROM expression_feed WHERE sample_id IS NOT NULL AND gene IS NOT NULL),
winners AS (SELECT * FROM named QUALIFY {IS_LATEST})"""


def build_levels_cte(*keys: str, source: str = "gene_expression") -> str:
    """Build the CTEs ``levels`` (one row per stored level) and ``dense`` (missing levels as 0)."""
    key_columns = ", ".join(keys)
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"""
levels AS (
    SELECT {key_columns}, gene, max(expression) AS level FROM {source}
    WHERE isfinite(expression) AND {keys_not_null} GROUP BY ALL),
dense AS (
    SELECT {key_columns}, gene, coalesce(level, 0) AS level
    FROM (SELECT *, unnest((SELECT list(DISTINCT gene) FROM levels)) AS gene
          FROM (SELECT DISTINCT {key_columns} FROM levels))
    LEFT JOIN levels USING ({key_columns}, gene))"""


LEVELS_CTE = build_levels_cte("sample_id")
CANCER_LEVELS_CTE = build_levels_cte("sample_id", "cancer")
