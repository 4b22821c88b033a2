"""Tests for name sanitization, number and CSV parsing, and numeric helpers."""

import csv
import io
import math
import random
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from genemelt.functions.arrays import double_array, string_array
from genemelt.functions.cells import parse_number, parse_number_sql
from genemelt.functions.csv_fields import is_well_quoted, split_fields, unquote
from genemelt.functions.distributions import (
    hypergeometric_upper_tail,
    student_t_two_sided,
)
from genemelt.functions.names import clean_name, clean_name_column, make_unique_names
from genemelt.functions.rowwise import assign_values_by_rank, unit_rows


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` with ``values`` as column ``x`` and return the results."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_name_cleaning_matches_in_python_and_spark(spark):
    names = {
        "A-B": "A_B",
        "it's (1)": "it_s__1_",
        "7xé.β": "7xé_β",
        "🧬𝐚_": "_𝐚_",
        "": "",
    }
    assert list(map(clean_name, names)) == list(names.values())
    assert evaluate(spark, clean_name_column(F.col("x")), names) == list(names.values())


def test_case_insensitive_name_collisions_get_numeric_suffixes():
    assert make_unique_names(["z-b", "q", "Z.B", "z b", "Q"]) == [
        "z_b",
        "q",
        "Z_B_2",
        "z_b_3",
        "Q_2",
    ]


def test_parse_number_accepts_only_decimals_nan_and_infinity(spark):
    cases = {
        " 4.5 ": 4.5,
        "-.5e1": -5.0,
        "+3.": 3.0,
        "\t7\n": 7.0,
        "NaN": nan,
        "-Infinity": -inf,
    }
    # Deliberately malformed or missing values, which should parse to null.
    cases |= dict.fromkeys(
        ["", "NA", "7,5", "<0.2", "1d", "0x1p3", "1 2", ".", "inf", "٣", None]
    )
    for expression in (parse_number(F.col("x")), F.expr(parse_number_sql("x"))):
        assert repr(evaluate(spark, expression, cases)) == repr(list(cases.values()))


def test_parses_csv_writer_output(spark):
    choose = random.Random(0).choices
    records = [
        ["".join(choose('a ,"é\\', k=n)) for n in choose(range(5), k=4)]
        for _ in range(300)
    ]
    records.append(['""' * 20_000, "x" * 50_000 + ","])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    fields = split_fields(F.col("x"))
    assert evaluate(spark, F.transform(fields, unquote), lines) == records
    assert all(evaluate(spark, is_well_quoted(F.col("x"), fields), lines))


def test_detects_malformed_quoting(spark):
    # Deliberately malformed lines.
    lines = ['"', 'a,"b', 'a"b,c', '"a"b,c', 'a, "b"', 'a,"b" ', '"a""']
    assert not any(
        evaluate(spark, is_well_quoted(F.col("x"), split_fields(F.col("x"))), lines)
    )


def test_array_literals_preserve_exact_values(spark):
    strings = ["", 'q"\\', "𝐚\n", "${x}"]
    numbers = [0.1, 5e-324, -1.7e308, 1 / 3]
    actual = spark.range(1).select(string_array(strings), double_array(numbers)).first()
    assert tuple(actual) == (strings, numbers)


def test_unit_row_dot_products_match_correlations_at_any_scale():
    levels = np.array([[1.0, 2, 4], [3, 0, 1]])
    unit_vectors = unit_rows(np.vstack([levels * [[1e-200], [1e200]], [0.1, 0.1, 0.1]]))
    assert_allclose(unit_vectors[:2] @ unit_vectors[:2].T, np.corrcoef(levels))
    assert np.isnan(unit_vectors[2]).all()


def test_student_t_p_values_match_closed_form(spark):
    t_values = [0.0, -0.5, 3.0, 1e6]
    actual = evaluate(
        spark, student_t_two_sided(F.col("x"), F.lit(1.0)), t_values, "double"
    )
    assert_allclose(actual, [2 * math.atan2(1, abs(t)) / math.pi for t in t_values])


def test_hypergeometric_upper_tail_matches_exact_probabilities(spark):
    tail = hypergeometric_upper_tail(F.col("x"), F.lit(300), F.lit(150), 20_000)
    combination_counts = [
        math.comb(300, k) * math.comb(19_700, 150 - k) for k in range(151)
    ]
    expected = [
        sum(combination_counts[hits:]) / sum(combination_counts) for hits in (1, 5, 100)
    ]
    assert_allclose(evaluate(spark, tail, (1, 5, 100), "int"), expected, rtol=1e-8)


@settings(database=None, deadline=None)
@given(arrays(float, array_shapes(min_dims=2, max_dims=2), elements=st.integers(-2, 2)))
def test_ties_get_average_rank(levels):
    ranks = np.arange(1, levels.shape[1] + 1)
    assert_allclose(
        assign_values_by_rank(levels, ranks), pd.DataFrame(levels).rank(axis=1)
    )
