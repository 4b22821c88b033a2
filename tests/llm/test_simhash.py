"""Tests for SimHash, pigeonring search and connected components, compared with an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from genemelt.llm import jobs
from genemelt.llm.components import EDGE_SCHEMA, connected_components
from genemelt.llm.simhash import (
    SegmentRing,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import to_multiset
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_documents_df,
    prose,
    build_rows_with_edge_cases,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, labels, max_distance=3):
    bits = np.array(fingerprints, np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while (
        labels != (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def perturb_text(text, seed):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = "edited"
    return " ".join(words)


@pytest.mark.parametrize(
    "ring",
    [
        SegmentRing(),
        SegmentRing(0),
        SegmentRing(1, 1),
        SegmentRing(2, 3),
        SegmentRing(4, 2),
    ],
)
def test_key_and_chain_filters_have_no_false_negatives(ring):
    bit_masks = [1 << bit for bit in range(64)]
    distances = range(ring.max_distance + 1)
    differences = np.array(
        [sum(c) for distance in distances for c in combinations(bit_masks, distance)],
        np.uint64,
    )
    matched = np.zeros(len(differences), bool)
    for table, key_mask in enumerate(ring.key_masks()):
        passes = differences & np.uint64(key_mask) == 0
        for masks, budget in ring.chain_budgets():
            passes &= (
                np.bitwise_count(differences & masks[table // ring.parts]) <= budget
            )
        matched |= passes
    assert matched.all()


def test_tiling_skewed_buckets_preserves_components(spark):
    rng, values = random.Random(0), {0, 2**64 - 1}
    for centre in (0, 2**63, rng.getrandbits(64)):
        for _ in range(150):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(40), rng.randrange(7)))
            )
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    roots = dict(
        connected_components(find_near_duplicate_edges(df, block_size=8)).collect()
    )
    assert [
        roots.get(value, value) for value in signed
    ] == reference_connected_components(list(values), signed)


def test_chain_and_star_graphs_each_form_one_component(spark, any_size):
    chain = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(node, 100) for node in range(101, 300)] * 2
    actual = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert to_multiset(actual) == to_multiset(
        [*((n, 0) for n in range(1, 40)), *((n, 100) for n in range(101, 300))]
    )


def test_groups_match_all_pairs_reference(spark):
    near_duplicates = [perturb_text(prose(seed % 3, 600), seed) for seed in range(40)]
    rows = build_rows_with_edge_cases(
        [
            *near_duplicates,
            *map(prose, range(10, 30)),
            prose(10).upper(),
            prose(5, 40_000),
        ]
    )
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    group_ids = reference_connected_components(
        fingerprints, [2**62 if doc_id is None else doc_id for doc_id, _ in rows]
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        fingerprints,
        (None if n == 2**62 else n for n in group_ids),
    )
    actual = find_near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert to_multiset(
        (doc_id, bits % 2**64, group_id) for doc_id, bits, group_id in actual
    ) == to_multiset(expected)
    assert len(set(group_ids[:40])) < 10 < len(set(fingerprints[:40]))


def test_keeps_exactly_one_row_per_group(spark, any_size):
    first = prose(1, 3000)
    second = prose(2)
    third = prose(3)
    expected = [(1, first), (2, second), (2, third), (None, prose(4)), (5, None)]
    duplicates = [
        (1, first),
        (3, perturb_text(first, 0)),
        (None, second),
        (4, third),
        (4, third),
        (6, " "),
    ]
    docs = create_documents_df(spark, duplicates + expected)
    actual = drop_near_duplicates(docs).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        expected
    ) and conflicting_columns_preserved(actual)
    assert list(actual[0].asDict()) == docs.columns


def test_empty_input_produces_empty_output(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_all_pairs_reference(spark, corpus_dir):
    docs = pd.read_parquet(f"{corpus_dir}/documents.parquet")
    fingerprints = list(map(plain_fingerprint, docs.text))
    expected = zip(
        docs.doc_id,
        map("{:016x}".format, fingerprints),
        reference_connected_components(fingerprints, docs.doc_id),
    )
    assert to_multiset(jobs.simhash_groups(spark, corpus_dir)) == to_multiset(expected)
