"""Distributed connected components using per-partition edge contraction and pointer jumping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.operators.buckets import rebatch_by_key
from genemelt.operators.joins import join_lookup
from genemelt.sources.scratch import checkpoint, checkpoint_with_metrics

EDGE_SCHEMA = "node long, root long"


class UnionFind:
    """Vectorized union-find over the distinct values of an array."""

    def __init__(self, values: np.ndarray):
        self._nodes, self._places = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the values at indices ``left`` pairwise with those at indices ``right``."""
        left = self._roots[self._places[left]]
        right = self._roots[self._places[right]]
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root value to the smallest value in its component."""
        is_non_root = self._roots != np.arange(len(self._nodes))
        roots = self._nodes[self._roots[is_non_root]]
        return pa.record_batch({"node": self._nodes[is_non_root], "root": roots})


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``root``.

    The minimum node itself has no output row. Edges are partitioned by their larger endpoint to
    avoid skew from the many edges that point to a large component's root.
    """
    while True:
        partitioned_df = (
            edges_df.select("node", "root")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        forest_df = checkpoint(partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA))
        parents_df = forest_df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        grandparents_df = join_lookup(forest_df, parents_df, "root", "left")
        nodes_df, metrics = checkpoint_with_metrics(
            grandparents_df.groupBy("node").agg(
                F.collect_set(F.coalesce("above", "root")).alias("roots"),
                F.count("above").alias("jumps"),
            ),
            unsettled=F.count_if((F.size("roots") > 1) | (F.col("jumps") > 0)),
        )
        edges_df = nodes_df.select("node", F.explode("roots").alias("root"))
        if not metrics["unsettled"]:
            return edges_df


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches):
        forest = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        )
        forest.link(np.arange(len(edges)), np.arange(len(edges)) + len(edges))
        yield forest.links()
