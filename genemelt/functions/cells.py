"""Column expressions for parsing and validating matrix cell values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's own cast also accepts Java literals such as "1d" or "0x1p3"; in a matrix those are typos.
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
NUMERIC_TEXT_PATTERN = rf"\A\s*(?:{_DECIMAL_PATTERN}|NaN|[+-]?Infinity)\s*\z"


def parse_number(text: Column) -> Column:
    """Cast to double if the trimmed text is a decimal number, NaN or Infinity; else return null."""
    return F.when(text.rlike(NUMERIC_TEXT_PATTERN), text.try_cast("double"))


def parse_number_sql(expr: str) -> str:
    """Return the SQL equivalent of ``parse_number``, for expressions over thousands of columns."""
    return (
        f"IF({expr} RLIKE r'{NUMERIC_TEXT_PATTERN}', TRY_CAST({expr} AS DOUBLE), NULL)"
    )


def is_finite(value: Column) -> Column:
    """Check that a value is not NaN or infinite, using a range for Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_usable(value: Column) -> Column:
    """Check whether a value is finite and non-zero."""
    return is_finite(value) & (value != 0)


def has_value(value: Column) -> Column:
    """Return false for null, NaN and zero, which all mark an empty cell in source data."""
    return value.isNotNull() & ~F.isnan(value) & (value != 0)


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def normalize_tumor_label(label: Column) -> Column:
    """Trim and lowercase a tumor label."""
    return F.lower(F.trim(label))


def is_tumor(label: Column) -> Column:
    """Check whether a label denotes diseased tissue; healthy tissue is labelled ``normal``."""
    return normalize_tumor_label(label) != "normal"
