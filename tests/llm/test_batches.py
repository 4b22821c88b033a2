"""Tests for text batching and tokenization."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from genemelt.llm.batches import split_text_batches, sum_partition_arrays
from genemelt.llm.words import Words

TEXTS = st.lists(st.text("aB é\n\t.\x00", max_size=12).map(str.encode), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex(texts):
    words = Words.of(pa.array(texts, pa.binary()))
    tokens = words.vocabulary.take(words.ids).to_pylist()
    actual = [tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]
    assert actual == [re.findall(rb"[^\x20\x09-\x0D]+", text.lower()) for text in texts]


@settings(deadline=None)
@given(TEXTS)
def test_batches_preserve_texts_and_respect_size_limit(texts):
    batches = [
        batch.to_pylist()
        for batch in split_text_batches(pa.array(texts, pa.binary()), 10)
    ]
    assert sum(batches, []) == texts
    assert all(len(batch) == 1 or sum(map(len, batch)) <= 10 for batch in batches)


def test_sums_arrays_across_partitions(spark):
    def count_lengths(batches):
        lengths = [len(text) for batch in batches for text in batch.to_pylist()]
        return np.bincount(lengths, minlength=10_000).astype(float)

    df = spark.range(0, 10, 1, 12).selectExpr("REPEAT('x', INT(id % 5) * 2400) AS text")
    total = sum_partition_arrays(
        df, count_lengths, (2000, 5), np.ndarray.tobytes, np.frombuffer
    )
    assert total.sum() == 10 and list(total.ravel()[::2400]) == [2] * 5
