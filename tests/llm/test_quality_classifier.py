"""Tests for word vectors, the MLP classifier and its calibration on held-out documents."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from genemelt.llm import jobs, network
from genemelt.llm.quality_classifier import (
    pool_word_vectors,
    train_quality_model,
    train_word_vectors,
)
from tests.llm.corpus import create_documents_df, prose, build_rows_with_edge_cases

LABELS_SCHEMA = "doc_id long, quality int"


def text_of(number):
    """Generate a text, corrupted with symbols or repeated words if `number` is a multiple of 3."""
    words = prose(number, 40 + number % 90).split()
    if number % 6 == 0:
        return " ".join(f"{word}$$$" for word in words)
    return " ".join(np.repeat(words[:5], 16) if number % 6 == 3 else words)


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "to run fast"] * 5
    vectors = train_word_vectors(create_documents_df(spark, enumerate(texts)), 1024, 64)
    cat, dog, run = pool_word_vectors(pa.array([b"cat", b"dog", b"run"]), vectors)[
        :, :64
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ run) < 0.5
    assert np.array_equal(
        vectors,
        train_word_vectors(
            create_documents_df(spark, enumerate(texts)).coalesce(1), 1024, 64
        ),
    )


def test_pooling_does_not_truncate_long_text():
    vectors = np.random.default_rng(0).normal(size=(64, 2)).astype(np.float32)
    a, b, mixed = pool_word_vectors(
        pa.array([b"a", b"b", b"a " * 49_152 + b"b " * 16_384]), vectors
    )
    assert_allclose(mixed[:2], 0.75 * a[:2] + 0.25 * b[:2], atol=1e-3)
    assert_allclose(mixed[4:6], abs(a[:2] - b[:2]) / 65_535, rtol=1e-3)


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(network, "_WEIGHT_DECAY", 0)
    features = np.random.default_rng(0).normal(size=(50, 3))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    model = network.fit_mlp(features, labels, hidden=4, steps=50)

    def compute_loss():
        logits = model.logits(features)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for parameter, gradient in zip(model.parameters, model.gradients(features, labels)):
        base_loss = compute_loss()
        parameter.flat[0] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[0], abs=1e-5
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_classifies_unlabelled_documents_correctly(spark):
    rows = build_rows_with_edge_cases(map(text_of, range(400)))
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    labels += [(None, 1), (3, None), (4, 0), (5, 1), (6, 7), (9999, 0)]
    docs = create_documents_df(spark, rows)
    model = train_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=250
    )
    scores = np.array([row[0] for row in docs.select(model.score()).collect()])
    assert len(scores) == len(rows) and ((0 <= scores) & (scores <= 1)).all()
    assert list(scores[300:400] >= 0.3) == [
        doc_id % 3 > 0 for doc_id in range(300, 400)
    ]
    assert scores[400] == pytest.approx(scores[401])


@pytest.mark.parametrize(
    "rows, labels, score", [([], [], 0.5), ([(1, "a b")], [(1, 1)], 2 / 3)]
)
def test_score_is_constant_without_both_classes(spark, rows, labels, score):
    model = train_quality_model(
        create_documents_df(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    actual = (
        create_documents_df(spark, enumerate([None, "a", "$$$"]))
        .select(model.score())
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx([score] * 3)


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark, corpus_dir):
    actual = jobs.quality_scores(spark, corpus_dir).toPandas()
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in actual.doc_id
    ]
    assert (actual.predicted == (actual.score >= 0.3)).all()
    held_out = actual[actual.held_out].merge(
        pd.read_parquet(f"{corpus_dir}/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).mean() >= 0.96
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.03
