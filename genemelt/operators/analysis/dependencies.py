"""Directed dependency network linking each gene to the few genes that jointly predict it best.

Sums of gene cross-products are sufficient statistics for a least-squares fit. Each task computes
partial sums over its samples, and a shuffle groups them by gene block for ranking or fitting. Only
each gene's mean, standard deviation and candidate indices are collected to the client.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.operators.blocks import Block, as_arrow, as_matrix
from genemelt.operators.partitioning import get_parallelism
from genemelt.operators.profiles import Profiles
from genemelt.sources.scratch import checkpoint, checkpoint_with_metrics

# Number of top-correlated candidate genes to consider per requested predictor.
_CANDIDATE_FACTOR = 3
_PRODUCTS_PER_PASS = 16_000_000
_PRODUCTS_PER_GENE_BLOCK = 100_000
_RIDGE = 1e-8
_FIT_SCHEMA = "gene long, predictor long, weight double, stepwise boolean, error double"


def build_dependency_network(profiles: Profiles, predictors: int = 10) -> DataFrame:
    """Fit least-squares weights on mean-centred levels and return ``gene, predictor, weight``.

    Each non-constant gene gets up to ``predictors`` predictors, chosen from its most correlated
    genes by forward stepwise selection. The selection is evaluated on an 80/20 train/validation
    split, and used only if its validation error is lower than that of the most correlated genes.
    """
    profiles = profiles.zero_filled().stored()
    means, stddevs = profiles.means_and_deviations()
    (variable_genes,) = np.nonzero(stddevs)
    if len(variable_genes) < 2:
        return profiles.spark.createDataFrame(
            [], "gene string, predictor string, weight double"
        )
    scales = stddevs[variable_genes]
    count = min(predictors, len(variable_genes) - 1)
    standardized = profiles.map_levels(
        lambda levels: (levels - means)[:, variable_genes] / scales
    )
    standardized = standardized.with_column(
        "trial", F.pmod(F.xxhash64("sample_id"), F.lit(5)) == 0
    )

    num_candidates = min(_CANDIDATE_FACTOR * count, len(variable_genes) - 1)
    candidates = _find_most_correlated(
        standardized, len(variable_genes), num_candidates
    )

    def fit(gene_indices: np.ndarray, products: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Fit both strategies for a gene block, splitting each gene's validation error across its rows."""
        train, validation = products.reshape(
            len(gene_indices), 2, num_candidates + 1, -1
        ).swapaxes(0, 1)
        for selector in _select_stepwise, _select_top_candidates:
            train_selected = selector(train, count)
            selected = selector(train + validation, count)
            errors = _compute_errors(
                validation, train_selected, _solve_weights(train, train_selected)
            )
            sources = np.take_along_axis(candidates[gene_indices], selected, axis=1)
            weights = (
                _solve_weights(train + validation, selected)
                * scales[gene_indices, None]
                / scales[sources]
            )
            yield pa.record_batch(
                {
                    "gene": variable_genes[gene_indices].repeat(count),
                    "predictor": variable_genes[sources].ravel(),
                    "weight": weights.ravel(),
                    "stepwise": np.full(weights.size, selector is _select_stepwise),
                    "error": errors.repeat(count) / count,
                }
            )

    def compute_products(block: Block, gene_indices: np.ndarray) -> np.ndarray:
        return _compute_gram_matrices(block, candidates[gene_indices])

    stripes = _aggregate_by_gene_block(
        standardized,
        len(variable_genes),
        2 * (num_candidates + 1) ** 2,
        compute_products,
        fit,
        _FIT_SCHEMA,
    )
    is_stepwise = F.col("stepwise")
    fits_df, total_errors = checkpoint_with_metrics(
        reduce(DataFrame.union, map(checkpoint, stripes)),
        stepwise=F.sum(F.when(is_stepwise, F.col("error"))),
        strongest=F.sum(F.when(~is_stepwise, F.col("error"))),
    )
    best_fit_df = fits_df.where(
        is_stepwise == (total_errors["stepwise"] < total_errors["strongest"])
    )
    endpoint_cols = (
        profiles.gene_at(endpoint).alias(endpoint) for endpoint in ("gene", "predictor")
    )
    return best_fit_df.select(*endpoint_cols, "weight")


def _aggregate_by_gene_block(
    standardized: Profiles,
    genes: int,
    width: int,
    products: Callable[[Block, np.ndarray], np.ndarray],
    finalize: Callable[[np.ndarray, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> Iterator[DataFrame]:
    """Sum ``width`` ``products`` per gene over all samples and apply ``finalize`` to each gene block.

    Each yielded DataFrame is one pass over the samples, for a gene stripe whose sums fit in a task.
    """
    stripe_size = max(_PRODUCTS_PER_PASS // width, 1)
    genes_per_core = min(genes, stripe_size) // get_parallelism(standardized.spark)
    block_size = max(min(_PRODUCTS_PER_GENE_BLOCK // width, genes_per_core), 1)

    def compute_partial_sums(
        gene_indices: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (products(Block(batch), gene_indices) for batch in batches)
        if (sums := next(partial_sums, None)) is None:
            return
        for partial_sum in partial_sums:
            sums += partial_sum
        for offset in range(0, len(gene_indices), block_size):
            yield pa.record_batch(
                {
                    "first": [gene_indices[offset]],
                    "sums": [sums[offset : offset + block_size].tobytes()],
                }
            )

    def merge_partial_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            np.frombuffer(buffer.as_py())
            for batch in batches
            for buffer in batch["sums"]
        )
        sums = sum(partial_sums).reshape(-1, width)
        yield from finalize(key[0].as_py() + np.arange(len(sums)), sums)

    for gene_indices in np.split(
        np.arange(genes), range(stripe_size, genes, stripe_size)
    ):
        blocks_df = standardized.frame.mapInArrow(
            partial(compute_partial_sums, gene_indices), "first long, sums binary"
        )
        yield blocks_df.groupBy("first").applyInArrow(merge_partial_sums, schema)


def _find_most_correlated(standardized: Profiles, genes: int, count: int) -> np.ndarray:
    """Return the indices of each gene's ``count`` most correlated genes, followed by its own."""

    def compute_products(block: Block, gene_indices: np.ndarray) -> np.ndarray:
        return block.levels[:, gene_indices].T @ block.levels

    def select_top_k(
        gene_indices: np.ndarray, sums: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        scores = abs(sums)
        scores[np.arange(len(gene_indices)), gene_indices] = -1
        top_k = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        yield pa.record_batch(
            {
                "gene": gene_indices,
                "found": as_arrow(np.column_stack([top_k, gene_indices])),
            }
        )

    stripes = _aggregate_by_gene_block(
        standardized,
        genes,
        genes,
        compute_products,
        select_top_k,
        "gene long, found array<long>",
    )
    return np.vstack(
        [as_matrix(stripe.toArrow().sort_by("gene")["found"]) for stripe in stripes]
    )


def _compute_gram_matrices(block: Block, candidates: np.ndarray) -> np.ndarray:
    """Compute the training and validation Gram matrices of each gene and its candidates."""
    splits = [block.levels[mask].T.copy() for mask in (~block["trial"], block["trial"])]
    return np.array(
        [
            [split[indices] @ split[indices].T for split in splits]
            for indices in candidates
        ]
    )


def _select_top_candidates(products: np.ndarray, count: int) -> np.ndarray:
    return np.tile(np.arange(count), (len(products), 1))


def _select_stepwise(products: np.ndarray, count: int) -> np.ndarray:
    """Run forward selection for many genes at once, projecting each selected predictor out of the rest."""
    residual_gram = products.copy()
    gene_indices = np.arange(len(products))
    selected = np.empty((len(products), 0), int)
    for _ in range(count):
        variances = np.maximum(np.einsum("gii->gi", residual_gram), 0) + _RIDGE * (
            1 + products[:, -1:, -1]
        )
        gains = (residual_gram[:, -1] ** 2 / variances)[:, :-1]
        np.put_along_axis(gains, selected, -1, axis=1)
        best = gains.argmax(axis=1)
        pivot_rows = residual_gram[gene_indices, best]
        residual_gram -= (
            pivot_rows[:, :, None]
            * pivot_rows[:, None, :]
            / variances[gene_indices, best, None, None]
        )
        selected = np.column_stack([selected, best])
    return selected


def _normal_equations(
    products: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows = np.take_along_axis(products, selected[:, :, None], axis=1)
    return np.take_along_axis(rows, selected[:, None, :], axis=2), rows[:, :, -1]


def _solve_weights(products: np.ndarray, selected: np.ndarray) -> np.ndarray:
    xtx, xty = _normal_equations(products, selected)
    ridge = _RIDGE * (1 + products[:, -1:, -1:]) * np.eye(selected.shape[1])
    return np.linalg.solve(xtx + ridge, xty[:, :, None])[:, :, 0]


def _compute_errors(
    products: np.ndarray, selected: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each gene's sum of squared errors minus that of a baseline that predicts its mean."""
    xtx, xty = _normal_equations(products, selected)
    return np.einsum("gi,gij,gj->g", weights, xtx, weights) - 2 * np.vecdot(
        weights, xty
    )
