"""Tests for the gene co-expression network and its graph algorithms."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from genemelt.operators.analysis import coexpression
from genemelt.operators.analysis.coexpression import (
    CoexpressionNetwork,
    build_network,
    centrality,
    find_modules,
)
from genemelt.plans import associations
from tests.brute_force import build_expression_matrix, read_finite_rows
from tests.compare import assert_same_rows, to_multiset, run_sql


def test_centrality_matches_exact_pagerank(spark, data_dir):
    correlations = build_expression_matrix(read_finite_rows(data_dir)).corr()
    adjacency = (correlations.abs() >= 0.7) & ~np.eye(len(correlations), dtype=bool)
    adjacency = adjacency.loc[adjacency.any(), adjacency.any()]
    degrees = adjacency.sum()
    num_genes = len(adjacency)
    coefficients = np.eye(num_genes) - 0.85 * (adjacency / degrees).to_numpy()

    actual = (
        associations.hub_genes(spark, data_dir)
        .toPandas()
        .set_index("gene")
        .sort_index()
    )
    assert actual.links.to_dict() == degrees.to_dict()
    assert_allclose(
        actual.centrality,
        np.linalg.solve(coefficients, np.full(num_genes, 0.15 / num_genes)),
        1e-9,
    )


def test_blockwise_network_matches_full_matrix_edges(study, stored_profiles):
    edges_df = build_network(stored_profiles, 0.7, products_per_task=2000).named_links()
    assert_same_rows(
        edges_df.toArrow(), run_sql(associations.GENE_LINKS_SQL, study.folder)
    )


def test_many_blocks_are_not_coalesced_into_one_task(stored_profiles, capsys):
    build_network(stored_profiles, 0.7, products_per_task=500).links.explain()
    assert "Exchange hashpartitioning(a#" in capsys.readouterr().out


def test_long_chain_across_partitions_forms_one_module(spark, monkeypatch):
    monkeypatch.setattr(coexpression, "_LINKS_PER_TASK", 50)
    genes = [f"g{i:03d}" for i in range(201)]
    chain = np.random.default_rng(0).permutation(np.arange(1, 201)).tolist()
    edges_df = spark.createDataFrame(
        list(map(sorted, zip(chain, chain[1:]))), "a int, b int"
    )
    expected = [("g000", "g000", 1), *((gene, "g001", 200) for gene in genes[1:])]
    assert to_multiset(
        find_modules(CoexpressionNetwork(edges_df.repartition(4), genes))
    ) == to_multiset(expected)


def test_centrality_excludes_isolated_genes(spark):
    assert centrality(
        CoexpressionNetwork(spark.createDataFrame([], "a int, b int"), ["g1", "g2"])
    ).isEmpty()


def test_rejects_zero_correlation_threshold(stored_profiles):
    with pytest.raises(ValueError, match="above 0"):
        build_network(stored_profiles, 0)
