"""Tests for quality rules based on word counts and compression ratio bands."""

import base64
import random
import re
import string
from collections import Counter
from pydoc_data.topics import topics

import pandas as pd
from pyspark.sql import functions as F

from genemelt.llm import jobs
from genemelt.llm.quality_rules import apply_quality_rules
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_documents_df,
    prose,
    build_rows_with_edge_cases,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    ]


def test_counts_are_exact(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(["a ", "é|\n", "<b> "], k=size)) for size in range(60)]
    boundary_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    rows = build_rows_with_edge_cases(
        [*texts, boundary_text, boundary_text[:-3], prose(0, 100_000)]
    )
    actual = apply_quality_rules(
        create_documents_df(spark, rows).withColumn("kept", F.lit("old"))
    ).collect()
    assert [row[:2] for row in actual] == rows and conflicting_columns_preserved(actual)
    for row in actual:
        assert [row[name] for name in COUNT_COLUMNS] == plain_counts(row.text or "")
        assert row.kept == (row.reason is None) and not (row.kept and row.base_failed)


def test_keeps_prose_of_any_length_and_rejects_compression_outliers(spark):
    # Synthetic noise and filler with no repeated word 5-grams.
    noise = " ".join(
        base64.b85encode(random.Random(seed).randbytes(40)).decode()
        for seed in range(200)
    )
    filler = " ".join(f"product-number-{i}-in-stock-order-today" for i in range(250))
    expected_reasons = {
        prose(n_words, n_words): None for n_words in (10, 30, 100, 1000, 50_000)
    } | {
        topics["execmodel"]: None,
        filler: "repetitive",
        noise: "incompressible",
        f"{prose(1, 2000)} {filler}": "odd_chunks",
        f"{filler} {noise}": "odd_chunks",
        "too few": "few_words",
        "and so on " * 9: "repeated_words",
    }
    actual = apply_quality_rules(
        create_documents_df(spark, enumerate(expected_reasons))
    ).collect()
    assert [row.reason for row in actual] == list(expected_reasons.values())


def random_words(alphabet, count):
    rng = random.Random(count)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)
    )


def generate_variable_length_texts():
    return [prose(seed, round(12 * 1.008**seed)) for seed in range(600)]


def test_corpus_fitted_bands_reject_filler_and_noise(spark):
    # Synthetic filler and noise, all within the outer compression bands.
    low_quality = {
        " | ".join(prose(-1, 600).split()): "repetitive",
        "### ".join(prose(-2, 150).split()): "repetitive",
        random_words(string.ascii_letters + string.digits, 25): "incompressible",
        random_words(string.ascii_letters, 35): "incompressible",
        random_words(string.ascii_lowercase, 200): "incompressible",
        random_words(string.ascii_lowercase, 1000): "incompressible",
    }
    filler = "### ".join(prose(-3, 400).split())
    low_quality[f"{filler} {random_words(string.ascii_lowercase, 200)}"] = "odd_chunks"
    cyrillic_text = prose(-4, 500).translate(
        {codepoint: codepoint + 975 for codepoint in range(97, 123)}
    )
    expected_reasons = (
        dict.fromkeys(
            [*generate_variable_length_texts(), cyrillic_text, prose(-5, 50_000)]
        )
        | low_quality
    )
    docs = create_documents_df(spark, enumerate(expected_reasons))
    for partitions, keep_text in (1, True), (3, False):
        actual = apply_quality_rules(docs.repartition(partitions), keep_text=keep_text)
        assert [row.reason for row in sorted(actual.collect())] == list(
            expected_reasons.values()
        )


def test_duplicates_do_not_skew_fitted_bands(spark):
    # Exact and near duplicates of synthetic filler.
    long_text, short_text = (
        "### ".join(prose(-1, n_words).split()) for n_words in (600, 110)
    )
    duplicates = [long_text] * 700 + [f"{short_text} {i}" for i in range(700)]
    clean = generate_variable_length_texts()
    actual = apply_quality_rules(
        create_documents_df(spark, enumerate(clean + duplicates))
    ).collect()
    assert [row.kept for row in actual] == [True] * len(clean) + [False] * len(
        duplicates
    )


def test_empty_input_produces_empty_output(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).isEmpty()


def test_job_keeps_high_quality_documents(spark, corpus_dir):
    docs, labels = (
        pd.read_parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    actual = docs.merge(jobs.compression_verdicts(spark, corpus_dir).toPandas())
    assert actual[COUNT_COLUMNS].to_numpy().tolist() == list(
        map(plain_counts, docs.text)
    )
    assert actual.merge(labels).query("quality == 1 and not base_failed").kept.all()
