"""Tests for deduplicating windows of lines, compared with a sequential single-pass reference."""

import random

from genemelt.llm import jobs
from genemelt.llm.line_dedup import (
    drop_repeated_lines,
    remove_repeated_lines,
    find_repeated_spans,
)
from tests.compare import assert_same_rows, to_multiset, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    create_documents_df,
    prose,
)


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in rows:
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i] for i in indices)
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, text and deduped_text, len(removed_indices)


def create_line_documents(spark, rows):
    """Create a documents DataFrame with each input character on its own line."""
    return create_documents_df(
        spark, [(doc_id, "\n".join(letters)) for doc_id, letters in rows]
    )


def test_removes_only_later_occurrences(spark, any_size):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices([*"abcdef", "", " "], k=rng.randrange(14)))
        for _ in range(150)
    ]
    long_text = prose(0, 40_000, line_words=2)
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, long_text, f"new\n{long_text}\nend"])
    )
    actual = remove_repeated_lines(create_documents_df(spark, rows[::-1])).collect()
    assert to_multiset(
        (row.doc_id, row.text, row.n_lines_removed) for row in actual
    ) == to_multiset(reference_line_dedup(rows))
    assert conflicting_columns_preserved(actual)


def test_merges_overlapping_and_adjacent_windows_into_spans(spark):
    docs = create_line_documents(spark, [(1, "abcd"), (2, "xyz"), (3, "abcdxyz-abc")])
    ((document, spans),) = find_repeated_spans(docs).collect()
    assert (document.doc_id, spans) == (3, [(0, 6), (8, 10)])


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "abcN"),
        (7, "abc"),
        (7, "abc"),
        (9, "abcd"),
        (9, "abcd"),
        (5, "xyz1"),
        (5, "xyz2"),
    ]
    actual = to_multiset(
        remove_repeated_lines(create_line_documents(spark, rows)).select(
            "doc_id", "n_lines_removed"
        )
    )
    assert actual == to_multiset(
        [(None, 3), (7, 0), (7, 0), (9, 3), (9, 3), (5, 0), (5, 3)]
    )


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = create_line_documents(spark, [(1, "abc"), (2, "abc "), (3, "abcd"), (4, "")])
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(1, "a\nb\nc"), (3, "d"), (4, "")]
    )
    assert drop_repeated_lines(docs.limit(0)).isEmpty()


def test_plan_has_no_python_udfs(spark, capsys, monkeypatch):
    # Checkpointing truncates lineage, which would hide the line window computation from the plan.
    monkeypatch.setattr("genemelt.llm.line_dedup.checkpoint", lambda df: df)
    find_repeated_spans(
        spark.range(3).selectExpr("id AS doc_id", "STRING(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert "split(" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(jobs.REMAINING_LINES_SQL, corpus_dir)
    assert_same_rows(jobs.deduplicated_lines(spark, corpus_dir).toArrow(), expected)
