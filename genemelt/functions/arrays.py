"""Array literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array(values: Iterable[str]) -> Column:
    """Build a literal array of strings.

    The values are sent as one JSON string that the optimizer constant-folds. ``F.lit`` on a list
    would build an expression per element, which takes seconds for 20,000 genes.
    """
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def double_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles with no loss of precision."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )
