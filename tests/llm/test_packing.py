"""Tests that tokenization, chunking and packing are lossless and use a near-minimal sequence count."""

import os
import zlib
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from genemelt.llm import jobs
from genemelt.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack,
)
from genemelt.llm.tokenization import Encoder, tokenize_pieces, tokenizer_path
from tests.compare import to_multiset
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_documents_df,
    prose,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)

requires_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no TOKENIZER_DIR"
)
FRAGMENTS = [
    *" \n\t\x0b\x01.,'sA7é́ Σ語İЖJ̌",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "Word",
    "'ll",
]


@cache
def tokenizer(name="word_bpe_49k.json"):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(tokenizer(name).to_str())


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


@cache
def fewest_sequences(lengths, capacity):
    if not lengths:
        return 0
    first, *rest = lengths
    return 1 + min(
        fewest_sequences(
            tuple(n for i, n in enumerate(rest) if i not in chosen), capacity
        )
        for size in range(len(lengths))
        for chosen in combinations(range(len(rest)), size)
        if first + sum(rest[i] for i in chosen) <= capacity
    )


def assert_contiguous_packing(packed_pieces, capacity):
    sorted_pieces = packed_pieces.sort_values("offset")
    ends = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert (
        ends - sorted_pieces.length == sorted_pieces.offset
    ).all() and ends.max() <= capacity


@requires_tokenizer
@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_encoder_matches_tokenizer_ids(name, by_word, texts):
    assert encoder(name).by_word == by_word
    actual = encoder(name).encode(pa.array([text.encode() for text in texts]))
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in actual] == expected


@requires_tokenizer
def test_splitting_letters_from_punctuation_preserves_token_ids():
    texts = [f"A{letter}. {letter}{letter}'" for letter in map(chr, range(0x600))]
    actual = encoder("word_bpe_49k.json").encode(pa.array(texts).cast(pa.binary()))
    expected = tokenizer().encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@requires_tokenizer
def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("genemelt.llm.tokenization._CACHED_WORDS", 50)
    for text in map(prose, range(5)):
        (ids,) = encoder("word_bpe_49k.json").encode(pa.array([text.encode()]))
        assert ids.tolist() == tokenizer().encode(text, add_special_tokens=False).ids


@settings(deadline=None)
@given(st.integers(1, 21), st.data())
def test_optimum_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), max_size=8)), np.int64
    )
    sequence_ids, _ = best_fit_decreasing(lengths, capacity)
    bound = lower_bound(np.bincount(lengths, minlength=capacity + 1))
    assert (
        lengths.sum() / capacity <= bound <= fewest_sequences(tuple(lengths), capacity)
    )
    assert (
        bound <= len(set(sequence_ids))
        and np.bincount(sequence_ids, lengths).max(initial=0) <= capacity
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.bincount([34] * 60, minlength=101)) == 30
    assert lower_bound(np.bincount([70] * 10 + [35] * 10, minlength=101)) == 15


def test_best_fit_minimizes_remaining_capacity():
    sequence_ids, offsets = best_fit_decreasing(np.array([1, 12, 9, 10]), 20)
    assert (list(sequence_ids), list(offsets)) == ([3, 1, 3, 3], [19, 0, 10, 0])


def test_repacking_across_partitions_reduces_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(15, 75, 1500)
    pieces = add_conflicting_columns(
        spark.createDataFrame(pd.DataFrame({"length": lengths, "offset": "old"}))
    )
    baseline = pack(pieces, 100, partition_pieces=40, min_gain=np.inf)
    repacked = pack(pieces, 100, partition_pieces=40, min_gain=0.005)
    assert repacked.lower_bound <= repacked.sequences < 0.99 * baseline.sequences

    packed_pieces = repacked.pieces.toPandas()
    assert sorted(packed_pieces.length) == sorted(lengths)
    assert packed_pieces.sequence_id.nunique() == repacked.sequences
    assert conflicting_columns_preserved(packed_pieces.to_dict("records"))
    assert_contiguous_packing(packed_pieces, 100)


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack(spark.createDataFrame([(5,), (length,)], "length int"), 100)


@requires_tokenizer
def test_tokens_round_trip_through_packed_sequences(spark):
    rows = build_rows_with_edge_cases(
        [prose(1, 20_000), "a " * 63, "a " * 64, "a " * 127, "<|endoftext|> \x01"]
    )
    packing = pack(
        tokenize_pieces(create_documents_df(spark, rows), tokenizer_path(), 1, 64), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packing.pieces).collect()
    }
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ],
        )
        for row in packing.pieces.collect()
    ]
    assert to_multiset(actual) == to_multiset(reference_pieces(rows, 64))
    assert len(sequences) == packing.sequences == packing.lower_bound


@requires_tokenizer
def test_empty_input_produces_no_sequences(spark):
    assert jobs.tokenize_and_pack(
        create_documents_df(spark, []), keep_ids=True
    ).isEmpty()


@requires_tokenizer
def test_job_packs_all_pieces_with_at_most_one_extra_sequence(spark, corpus_dir):
    docs = pd.read_parquet(f"{corpus_dir}/documents.parquet")
    packed_pieces = jobs.packed_sequences(spark, corpus_dir).toPandas()
    expected_pieces = reference_pieces(zip(docs.doc_id, docs.text), 4096)
    actual = (
        packed_pieces[["doc_id", "piece", "start", "length", "ids_crc32"]]
        .to_numpy()
        .tolist()
    )
    assert to_multiset(actual) == to_multiset(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces
    )
    assert_contiguous_packing(packed_pieces, 4096)
    assert packed_pieces.sequence_id.nunique() < packed_pieces.length.sum() / 4096 + 2
