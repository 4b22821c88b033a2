"""Tests for suffix arrays and benchmark matching, compared with a brute-force reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from genemelt.llm import jobs
from genemelt.llm.decontamination import (
    SearchConfig,
    count_covered_words,
    find_benchmark_matches,
    remove_contaminated,
)
from genemelt.llm.suffix_array import SuffixArray
from tests.compare import assert_same_rows, to_multiset, run_sql
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_documents_df,
    prose,
    build_rows_with_edge_cases,
)

ITEMS_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.sampled_from([0, 1, 2**40]), max_size=40)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_reference_matches(text, items, window):
    words = tokenize_words(text)
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in set(items)
    ):
        for start, item_start in np.ndindex(len(words), len(item_words)):
            if start and item_start and words[start - 1] == item_words[item_start - 1]:
                continue
            equal = [a == b for a, b in zip(words[start:], item_words[item_start:])]
            if (length := [*equal, False].index(False)) >= min(window, len(item_words)):
                yield start, length, item_id, item_start


@settings(deadline=None)
@given(TOKENS, TOKENS)
def test_suffix_array_is_sorted_and_finds_all_occurrences(tokens, pattern):
    tokens = [*tokens, 7]
    index = SuffixArray.of(np.array(tokens))
    assert list(index.order) == sorted(range(len(tokens)), key=lambda i: tokens[i:])
    starts = np.arange(len(pattern))
    lengths = np.minimum(3, len(pattern) - starts)
    for start, length, low, high in zip(
        starts, lengths, *index.search(np.array(pattern), starts, lengths)
    ):
        ngram = pattern[start : start + length]
        positions = [i for i in range(len(tokens)) if tokens[i : i + length] == ngram]
        assert sorted(index.order[low:high]) == positions


@pytest.mark.parametrize(
    "search",
    [SearchConfig(window=4), SearchConfig(4, shard_bytes=200, block_bytes=200)],
)
def test_finds_all_maximal_matches(spark, search):
    rng = random.Random(0)

    def generate_text(n_words):
        return "".join(rng.choices(["a ", "B, ", "é-"], k=n_words))

    items = [(item_id, generate_text(rng.randrange(3, 14))) for item_id in range(10)]
    items += [
        items[0],
        (1, generate_text(9)),
        (None, "two words"),
        (20, None),
        (21, "?!"),
        (22, "a " * 9),
    ]
    rows = build_rows_with_edge_cases(
        [*(generate_text(rng.randrange(40)) for _ in range(60)), "a " * 30]
    )
    actual = find_benchmark_matches(
        create_documents_df(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        search,
    )
    actual = actual.withColumn("n_hit", count_covered_words(F.col("matches"))).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        rows
    ) and conflicting_columns_preserved(actual)
    for row in actual:
        expected = set(find_reference_matches(row.text, items, 4))
        assert set(map(tuple, row.matches)) == expected and row.n_words == len(
            tokenize_words(row.text)
        )
        assert row.n_hit == len(
            {
                start + offset
                for start, length, *_ in expected
                for offset in range(length)
            }
        )


def test_removes_only_documents_matching_full_window(spark):
    quote = "one two three four five six seven eight nine ten".split()
    clean = [
        " ".join(quote[:9]),
        " ".join(quote[:5]),
        " ".join(quote[5:]),
        None,
        prose(1),
    ]
    contaminated = [f"{prose(2, 200_000)} {', '.join(quote).upper()}"]
    docs = create_documents_df(spark, enumerate(clean + contaminated)).withColumn(
        "matches", F.lit("own")
    )
    clean_df = remove_contaminated(
        docs, spark.createDataFrame([(1, " ".join(quote) + " more")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("text", "matches")) == to_multiset(
        (text, "own") for text in clean
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs = create_documents_df(spark, [(1, "a")])
    items = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert remove_contaminated(docs, items.limit(0)).count() == 1
    assert remove_contaminated(docs.limit(0), items).isEmpty()


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(jobs.BENCHMARK_OVERLAP_SQL, corpus_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_overlap(spark, corpus_dir).toArrow(), expected)
