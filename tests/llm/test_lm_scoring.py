"""Tests for language model token counts, probability normalization and held-out performance."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from genemelt.llm import jobs
from genemelt.llm.lm_scoring import choose_table_bits, train_language_model
from genemelt.llm.maxent import MaxEnt
from tests.llm.corpus import create_documents_df, prose, build_rows_with_edge_cases


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def fit_unigram_scorer(train_texts):
    """Return a function mapping a text to (token count, known token count, log10 probability)."""
    counts = Counter(token for text in train_texts for token in tokens(text))
    total_mass = counts.total() + 0.1 * (len(counts) + 1)

    def score_text(text):
        freqs = [counts[token] for token in tokens(text)]
        return (
            len(freqs),
            np.count_nonzero(freqs),
            sum(math.log10((c + 0.1) / total_mass) for c in freqs),
        )

    return score_text


@pytest.mark.parametrize("frequent_tokens", [0, 40])
def test_counts_and_base_scores_are_exact_for_any_frequent_token_limit(
    spark, frequent_tokens
):
    rows = build_rows_with_edge_cases(
        [prose(1), prose(2, 30_000), *map(prose, range(3, 20))]
    )
    train_rows = rows[::2]
    model = train_language_model(
        create_documents_df(spark, train_rows), frequent_tokens, 10, rounds=1
    )
    scored_rows = model.score(create_documents_df(spark, rows)).collect()
    score_text = fit_unigram_scorer(text for _, text in train_rows)
    expected = sorted((str(doc_id), *score_text(text)) for doc_id, text in rows)
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score)
        for row in scored_rows
    )
    assert actual == [pytest.approx(row) for row in expected]
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    assert model.frequent.rare_rank <= frequent_tokens


def test_conditional_probabilities_sum_to_one():
    words = np.minimum(np.random.default_rng(0).zipf(1.3, 20_000), 300) - 1
    words[1::2] = words[::2] * 7 % 300
    masses = np.bincount(words, minlength=300) + 0.1
    model = MaxEnt.untrained(masses, table_bits=12)
    assert model.log_gains(words, np.array([0, len(words)])) == pytest.approx(
        0, abs=1e-5
    )

    model.learn(words, np.array([0, len(words)]))
    for context in ([], [1], [5, 0, 2]):
        texts = np.array([[*context, word] for word in range(300)])
        gains = model.log_gains(texts.ravel(), np.arange(301) * texts.shape[1])
        probabilities = (
            masses / masses.sum() * np.exp(gains.reshape(texts.shape)[:, -1])
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-4)
    assert probabilities.argmax() == 14


def test_skip_gram_feature_predicts_across_random_word():
    first, middle = np.random.default_rng(0).integers([[8], [5000]], size=(2, 20_000))
    words = np.column_stack([first, middle + 16, first + 8]).ravel()
    model = MaxEnt.untrained(np.bincount(words) + 0.1, table_bits=16)
    model.learn(words[:-300], np.arange(0, len(words) - 299, 3))
    assert model.log_gains(words[-300:], np.arange(0, 301, 3))[2::3].min() > math.log(
        12
    )


def test_word_order_affects_held_out_scores(spark):
    phrases = [prose(seed, 6) for seed in range(30)]
    texts = [
        " ".join(random.Random(seed).choices(phrases, k=30)) for seed in range(200)
    ]
    model = train_language_model(
        create_documents_df(spark, enumerate(texts[1:])), table_bits=14
    )
    shuffled_text = " ".join(random.Random(0).sample(texts[0].split(), 180))
    original, shuffled = sorted(
        model.score(
            create_documents_df(spark, enumerate([texts[0], shuffled_text]))
        ).collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score < 1.5 * original.score


def test_weight_tables_scale_with_training_token_count(spark):
    def get_table_size(n_docs):
        docs = spark.range(n_docs).select(F.lit(prose(0, 10_000)).alias("text"))
        return train_language_model(docs, rounds=0).context.visits.shape[1]

    assert (get_table_size(1), get_table_size(1000)) == (1 << 17, 1 << 18)
    assert [choose_table_bits(1 << bits) for bits in (22, 26, 30, 34)] == [
        17,
        19,
        21,
        23,
    ]


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(create_documents_df(spark, []), table_bits=4, rounds=1)
    (row,) = model.score(create_documents_df(spark, [(1, "two words")])).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0, 1))
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    docs = (
        pd.read_parquet(f"{corpus_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )
    actual = (
        jobs.lm_scores(spark, corpus_dir).toPandas().set_index("doc_id").sort_index()
    )
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in docs.index
    ]
    expected = list(map(fit_unigram_scorer(docs.text[~actual.held_out]), docs.text))
    np.testing.assert_allclose(actual[["n_tokens", "n_known", "base_score"]], expected)
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    held_out = actual[actual.held_out]
    assert (held_out.score > held_out.base_score).mean() > 0.9
    assert held_out.score.sum() > 0.98 * held_out.base_score.sum()
