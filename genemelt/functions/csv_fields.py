"""Parse RFC 4180 fields from a single CSV line.

Spark's CSV reader requires one schema for all files and tolerates malformed quoting. Lines are
split here because each delivery has its own header and badly quoted lines must be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one quoted or unquoted field and its comma, anchored at the end of the previous match.
# Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def is_well_quoted(line: Column, fields: Column) -> Column:
    """Check whether ``split_fields`` parsed the entire line."""
    return ~line.contains('"') | (F.array_join(fields, ",") == line)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
