"""Small synthetic test corpora, including deliberate edge cases and malformed texts."""

import random
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne su tra ven dor pil esh ug zan bre oth wy fe".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(VOCABULARY) + 3)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "ÄÖÜ stay, ABC fold; no-break em \x1c \x85 \x00 \x01",
    "日本語 の テキスト 😀 é",
    "line\n\nline\r\nline\n",
]

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "key value row count first last document lines spans path bytes page nodes fingerprint "
    "partition label features payload original _key_0 _VALUE_0 _struct_0 _row_0 _salt_0 a.b"
).split()


def prose(seed: int, words: int = 120, line_words: int = 15) -> str:
    """Generate random text with Zipf-distributed word frequencies and ``line_words`` per line."""
    tokens = random.Random(seed).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=words
    )
    return "\n".join(
        " ".join(tokens[i : i + line_words]) for i in range(0, words, line_words)
    )


def build_rows_with_edge_cases(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the texts and add edge-case texts, a duplicate row and ID, and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, prose(-1)),
        (None, prose(-2)),
        (None, None),
        (-(2**63), "least id"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and all ``CONFLICTING_COLUMNS``."""
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def conflicting_columns_preserved(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
