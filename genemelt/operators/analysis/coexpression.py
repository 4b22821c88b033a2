"""Gene co-expression network construction and analysis.

Correlations are computed as matrix products over blocks of samples and aggregated as one vector
per gene; only those that meet the threshold are kept as rows. The edges stay in Spark, and graph
algorithms collect only one value per gene to the client.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genemelt.functions.arrays import string_array
from genemelt.operators.blocks import Block, reduce_blocks
from genemelt.operators.partitioning import get_parallelism
from genemelt.operators.profiles import Profiles
from genemelt.sources.scratch import checkpoint_with_metrics

_LINKS_PER_TASK = 100_000


@dataclass(frozen=True)
class CoexpressionNetwork:
    """Edge list ``links`` of ``a, b, correlation``, where ``a < b`` are indices into ``genes``."""

    links: DataFrame
    genes: Sequence[str]

    def named_links(self) -> DataFrame:
        """Return the edges with gene names, as ``gene_a, gene_b, correlation``."""
        gene_names = string_array(self.genes)
        endpoint_cols = [
            gene_names[F.col(endpoint)].alias(f"gene_{endpoint}") for endpoint in "ab"
        ]
        return self.links.select(*endpoint_cols, "correlation")


def build_network(
    profiles: Profiles, threshold: float, products_per_task: int = 16_000_000
) -> CoexpressionNetwork:
    """Link all gene pairs whose absolute Pearson correlation is at least ``threshold``.

    A correlation matrix with more than ``products_per_task`` entries is computed in row stripes.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1: {threshold}")
    profiles = profiles.zero_filled().stored()
    num_genes = max(len(profiles.genes), 1)
    means, stddevs = profiles.means_and_deviations()
    norms = stddevs * np.sqrt(max(profiles.samples - 1, 1))
    scales = np.divide(1, norms, out=np.zeros(len(norms)), where=norms > 0)

    stripe_size = max(1, products_per_task // num_genes)
    offsets = range(0, num_genes, stripe_size)
    # Each task emits a full stripe regardless of its input size, so give it far more samples than
    # genes, unless that leaves cores idle. A union of single-partition inputs would run in one task.
    min_partitions = math.ceil(2 * get_parallelism(profiles.spark) / len(offsets))
    coalesced_df = profiles.frame.coalesce(
        max(min_partitions, profiles.samples // (16 * num_genes), 2)
    )
    stripes = [
        _compute_stripe_products(coalesced_df, offset, stripe_size, means, scales)
        for offset in offsets
    ]
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("products"))))
    correlations_df = (
        reduce(DataFrame.union, stripes)
        .groupBy("a")
        .agg(vector_sum.alias("correlations"))
    )
    pairs_df = correlations_df.select(
        "a", F.posexplode("correlations").alias("distance", "correlation")
    )
    edges_df = pairs_df.where(
        (F.col("distance") > 0) & (F.abs("correlation") >= threshold)
    )
    b = (F.col("a") + F.col("distance")).alias("b")
    return CoexpressionNetwork(edges_df.select("a", b, "correlation"), profiles.genes)


def find_modules(network: CoexpressionNetwork) -> DataFrame:
    """Return each gene's module (connected component), named after its first gene, and its size.

    Each task reduces its edges to one root per gene and the partial results are merged, so a single
    pass handles paths of any length.
    """
    gene_indices = np.arange(len(network.genes))
    edges_df, num_tasks = _materialize_edges(network.links)
    roots = gene_indices
    if num_tasks:
        roots = reduce_blocks(
            edges_df,
            num_tasks,
            lambda block: _merge_components(gene_indices, block["a"], block["b"]),
            lambda left_roots, right_roots: _merge_components(
                left_roots, gene_indices, right_roots
            ),
        )
    gene_names = pa.array(network.genes, pa.string())
    assignments = pa.table({"gene": gene_names, "module_id": gene_names.take(roots)})
    members_df = edges_df.sparkSession.createDataFrame(assignments)
    module_size = F.count("*").over(Window.partitionBy("module_id"))
    return members_df.withColumn("module_size", module_size.cast("int"))


def centrality(
    network: CoexpressionNetwork, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return the degree (``links``) and PageRank ``centrality`` of every non-isolated gene.

    The graph is undirected, so PageRank divided by degree solves a symmetric linear system. The
    conjugate gradient method solves it in far fewer passes than power iteration would need.
    """
    edges_df, num_tasks = _materialize_edges(network.links)

    def sum_over_neighbours(values: np.ndarray) -> np.ndarray:
        def sum_both_directions(block: Block) -> np.ndarray:
            a, b = block["a"], block["b"]
            return np.bincount(a, values[b], len(values)) + np.bincount(
                b, values[a], len(values)
            )

        return (
            reduce_blocks(edges_df, num_tasks, sum_both_directions)
            if num_tasks
            else np.zeros(len(values))
        )

    degrees = sum_over_neighbours(np.ones(len(network.genes)))
    has_edges = degrees > 0
    divisors = np.maximum(degrees, 1)
    teleport = has_edges * (1 - damping) / max(has_edges.sum(), 1)
    rank_per_edge = np.zeros(len(teleport))
    residual = teleport
    direction = residual / divisors
    while (abs(residual) > tolerance * teleport).any():
        matvec = degrees * direction - damping * sum_over_neighbours(direction)
        squared_norm = residual @ (residual / divisors)
        step = squared_norm / (direction @ matvec)
        rank_per_edge = rank_per_edge + step * direction
        residual = residual - step * matvec
        direction = (
            residual / divisors
            + direction * (residual @ (residual / divisors)) / squared_norm
        )

    result = {
        "gene": pa.array(network.genes, pa.string()),
        "links": degrees.astype(np.int32),
        "centrality": rank_per_edge * degrees,
    }
    return edges_df.sparkSession.createDataFrame(pa.table(result).filter(has_edges))


def _compute_stripe_products(
    profiles_df: DataFrame,
    first: int,
    stripe_size: int,
    means: np.ndarray,
    scales: np.ndarray,
) -> DataFrame:
    """Compute per-partition partial sums for one stripe of the correlation matrix's upper triangle."""
    means, scales = means[first:], scales[first:]

    def accumulate_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(means[:stripe_size]), len(means)))
        for batch in batches:
            scaled = (Block(batch).levels - means) * scales
            products += scaled[:, :stripe_size].T @ scaled
        a = first + np.arange(len(products), dtype=np.int32)
        upper_triangle = pa.array(
            [row[i:] for i, row in enumerate(products)], pa.list_(pa.float64())
        )
        yield pa.record_batch({"a": a, "products": upper_triangle})

    sliced_df = profiles_df.select(
        F.slice("levels", first + 1, len(means)).alias("levels")
    )
    return sliced_df.mapInArrow(accumulate_products, "a int, products array<double>")


def _materialize_edges(links: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the edges for repeated passes and coalesce them based on the edge count."""
    edges_df, metrics = checkpoint_with_metrics(
        links.select("a", "b"), links=F.count("*")
    )
    num_tasks = math.ceil(metrics["links"] / _LINKS_PER_TASK)
    return edges_df.coalesce(max(num_tasks, 1)), num_tasks


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges ``(a, b)`` into union-find ``roots``, the lowest index in each gene's component."""
    roots = roots.copy()
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
