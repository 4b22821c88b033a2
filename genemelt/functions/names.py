"""Sanitize gene names: every character except Unicode letters, digits and ``_`` becomes ``_``."""

import logging
import re
from collections import Counter
from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def clean_name(name: str) -> str:
    """Convert a raw column name to a sanitized gene name."""
    return re.sub(r"\W", "_", name)


def make_unique_names(raw_names: Iterable[str]) -> list[str]:
    """Sanitize names in order, suffixing case-insensitive duplicates with ``_2``, ``_3``, etc."""
    name_counts = Counter()
    names = []
    for name in map(clean_name, raw_names):
        name_counts[name.lower()] += 1
        occurrence = name_counts[name.lower()]
        names.append(name if occurrence == 1 else f"{name}_{occurrence}")
    if collisions := [
        name for name, frequency in Counter(names).items() if frequency > 1
    ]:
        log.warning(
            "different columns are stored as one gene: %s", ", ".join(collisions)
        )
    return names


def clean_name_column(name: Column) -> Column:
    """Apply the ``clean_name`` rules to the values of a column."""
    return F.regexp_replace(name, r"[^\p{L}\p{N}_]", "_")


def gene_match_key(name: Column) -> Column:
    """Build a sanitized, lowercase key for matching gene names."""
    return F.lower(clean_name_column(name))


def quoted(identifier: str) -> str:
    """Quote a column name or path as a single SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def unused_column_name(existing_names: Iterable[str], prefix: str) -> str:
    """Generate a temporary column name that is not in ``existing_names``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    return next(
        name for n in count() if (name := f"_{prefix}_{n}") not in lowercase_names
    )
