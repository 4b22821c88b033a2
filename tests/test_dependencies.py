"""Tests that gene dependency predictors are ranked and fitted blockwise on the executors."""

import numpy as np
import pytest

from genemelt.operators.analysis import dependencies
from genemelt.operators.profiles import Profiles


def test_blockwise_fit_runs_on_executors_and_matches_least_squares(spark, monkeypatch):
    levels = np.random.default_rng(0).normal(size=(300, 24))
    levels[:, 16:] += 3 * levels[:, :8] - 2 * levels[:, 8:16]
    rows = [(f"s{i}", sample_levels) for i, sample_levels in enumerate(levels.tolist())]
    df = spark.createDataFrame(rows, "sample_id string, levels array<double>")
    profiles = Profiles(df, list(map(str, range(24)))).stored()

    def fit_edge_weights():
        edges = dependencies.build_dependency_network(profiles, predictors=2).collect()
        return {
            (int(gene), int(predictor)): weight for gene, predictor, weight in edges
        }

    with monkeypatch.context() as patch:
        # These patches only affect the driver; tasks run in separate worker processes.
        patch.setattr(
            np, "argsort", lambda *_, **__: pytest.fail("ranked in the client")
        )
        patch.setattr(
            np.linalg, "solve", lambda *_: pytest.fail("fitted in the client")
        )
        baseline_weights = fit_edge_weights()
        patch.setattr(dependencies, "_PRODUCTS_PER_PASS", 500)
        patch.setattr(dependencies, "_PRODUCTS_PER_GENE_BLOCK", 200)
        blockwise_weights = fit_edge_weights()

    assert (
        blockwise_weights == pytest.approx(baseline_weights)
        and len(baseline_weights) == 48
    )
    centred = levels - levels.mean(axis=0)
    for gene in range(24):
        predictors = sorted(
            predictor for target, predictor in baseline_weights if target == gene
        )
        expected = np.linalg.lstsq(centred[:, predictors], centred[:, gene])[0]
        assert [
            baseline_weights[gene, predictor] for predictor in predictors
        ] == pytest.approx(expected, rel=1e-5)
        assert gene < 16 or predictors == [gene - 16, gene - 8]
