"""End-to-end tests that each pipeline stage removes its target cases and preserves clean documents."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_documents_df,
    prose,
    build_rows_with_edge_cases,
)
from tests.llm.test_packing import assert_contiguous_packing, requires_tokenizer

pytestmark = requires_tokenizer


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that writes a corpus, runs the pipeline, and returns the input and stage outputs."""

    def run_pipeline(rows, labels, items):
        tables = {
            "documents": create_documents_df(spark, rows).withColumn(
                "n_chars", F.length("text").cast("long")
            ),
            "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
            "benchmark": spark.createDataFrame(items, "item_id long, text string"),
        }
        for name, table in tables.items():
            table.write.parquet(str(tmp_path / f"{name}.parquet"))
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
        names = ["documents.parquet", *(name for name, _ in corpus_pipeline.STAGES)]
        return [pd.read_parquet(tmp_path / name) for name in names]

    return run_pipeline


def test_each_stage_removes_expected_documents(run):
    clean = [prose(seed, 60 + 30 * seed) for seed in range(60)]
    question = prose(500, 20, 20)
    # Add synthetic low-quality texts, exact, partial and single-line near duplicates, and a benchmark leak.
    low_quality = [prose(seed, seed).replace(" ", " ### ") for seed in range(100, 130)]
    duplicates = [
        clean[5],
        f"{prose(200)}\n{clean[6]}",
        clean[59].replace("\n", " ") + " more",
    ]
    rows = build_rows_with_edge_cases(
        [*clean, *low_quality, *duplicates, f"{prose(201)} {question}"]
    )
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(2, 85)]
    docs, *filtered, packed = run(rows, labels, [(1, question)])

    removed_ids_by_stage = [set(range(60, 90)), {90}, {92}, {93}]
    for before, after, expected in zip(
        [docs, *filtered], filtered, removed_ids_by_stage
    ):
        assert (set(before.doc_id) - set(after.doc_id)) & set(range(94)) == expected
        assert list(after.columns) == list(docs.columns)
        assert conflicting_columns_preserved(after.to_dict("records"))
    deduped_doc = filtered[-1].query("doc_id == 91").iloc[0]
    assert (deduped_doc.text, deduped_doc.n_chars) == (prose(200), len(prose(200)))
    assert set(clean) <= set(filtered[-1].text) and sum(packed.piece == 0) == len(
        filtered[-1]
    )
    assert (packed.ids.map(len) == 4 * packed.length).all()
    assert_contiguous_packing(packed, 4096)


def test_empty_corpus_produces_empty_outputs(run):
    assert all(result.empty for result in run([], [], []))
