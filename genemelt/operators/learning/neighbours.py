"""Nearest-neighbour search over sample profiles.

A single-sample query takes one scan. The all-samples search uses an inverted file (IVF) index,
which groups profiles into cells around k-means centroids. Each sample first probes its nearest
cells with a sketch (its PCA scores) to build a shortlist of candidates. Its full profile is then
shuffled only to the shortlisted cells. The probe count and shortlist size are calibrated: a full
scan finds the exact neighbours of some random samples, and both are increased until they reach the
target recall.

The probe count grows with the number of samples. To limit shuffle volume, nearby cells are grouped
into regions sized to fit in a task, and a sample is sent to a region once for all the cells it
probes there.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genemelt.functions.arrays import double_array
from genemelt.functions.rowwise import assign_values_by_rank, unit_rows
from genemelt.operators.blocks import Block, map_blocks
from genemelt.operators.joins import join_lookup
from genemelt.operators.learning.kmeans import (
    CentreIndex,
    lowest_hashed,
    rough_centres,
    squared_distances,
)
from genemelt.operators.learning.pca import PrincipalAxes, compute_principal_axes
from genemelt.operators.profiles import Profiles

log = logging.getLogger(__name__)

# Cells are clustered on a few principal components, which keeps even 65,000 centroids at 25 MB.
# Returned distances are always computed over all genes.
_ROUTING_COMPONENTS = 48
_CELL_SAMPLES = 700
_MIN_CELLS, _MAX_CELLS = 12, 65_000
_CALIBRATION_SAMPLES = 256

# Shortlist sizes are tried up to this multiple of the neighbour count. If that misses the target
# recall or saves too few probes, all probes use full profiles. Above a small total row count,
# shortlisting must also reduce the number of regions each profile is shuffled to.
_SHORTLIST_FACTOR = 10
_MAX_COST_RATIO = 0.6
_SMALL_SHORTLIST_ROWS = 3_000_000

# Maximum fraction of the samples in a region, and the target fraction of a part that it fills.
# Sketches are cheap to shuffle, so their comparisons are spread over more tasks.
_REGION_SHARE = 1 / 8
_SKETCH_REGION_SHARE = 1 / 16
_REGION_FILL_FACTOR = 0.9
_BISECTION_ITERATIONS = 20

# A region's members are split into parts of at most this many levels, and its queries into lanes.
# Each task buffers one part and streams one lane, so a skewed region is spread over many tasks.
# Members are replicated to every lane, so a lane has several queries per member to amortize that.
_PART_LEVELS = 32_000_000
_LANE_SAMPLES = 50_000
_QUERIES_PER_MEMBER = 8
_MAX_DISTANCES_PER_BLOCK = 4_000_000

# Distances are rounded to this many decimals. Distance bounds are widened by the tolerance.
_DISTANCE_DECIMALS = 12
_DISTANCE_TOLERANCE = 1e-9

# Data types for shuffled levels. Widths are measured in doubles, so narrower types are fractional.
_LEVEL_TYPES = {
    "double": np.dtype("f8"),
    "int": np.dtype("i4"),
    "tinyint": np.dtype("i1"),
}
_PACKED_SCHEMA_TEMPLATE = "square double, unit double, blur double, levels array<{}>"

_PAIRS_SCHEMA = "sample_id string, neighbour_id string, cell int, distance double"

# Yields the matching pairs between a batch of queries and a search group's members, keyed by cell.
type Matcher = Callable[[pa.RecordBatch, dict[int, pa.Table]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class IvfIndex:
    """IVF index with cell centroids in the PCA space of ``axes`` and estimated cell ``sizes``."""

    axes: PrincipalAxes
    index: CentreIndex
    centres: np.ndarray
    sizes: np.ndarray

    @property
    def count(self) -> int:
        """The number of cells."""
        return len(self.centres)

    def nearest(self, levels: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` nearest cells for each profile, starting with its home cell."""
        return self.index.nearest(self.axes.scores(levels), count)

    def within(self, levels: np.ndarray, distance: float) -> np.ndarray:
        """Return each profile's home cell, then all cells with a nearby boundary, padded with -1.

        If two profiles are within the squared ``distance``, one is at most half that radius from
        the plane bisecting their centroids, so one of them always probes the other's cell.
        """
        scores = self.axes.scores(levels)
        home_cells = []
        probes = []
        chunk_size = max(1, _MAX_DISTANCES_PER_BLOCK // self.count)
        for start in range(0, len(scores), chunk_size):
            distances = squared_distances(
                scores[start : start + chunk_size], self.centres
            )
            home_cells.append(distances.argmin(axis=1))
            excess = distances - distances.min(axis=1, keepdims=True)
            centroid_distances = squared_distances(
                self.centres[home_cells[-1]], self.centres
            )
            probes.append(
                np.argwhere(
                    excess
                    <= np.sqrt(distance * centroid_distances) + _DISTANCE_TOLERANCE
                )
                + [start, 0]
            )
        row, cell = np.vstack(probes).T
        column = np.arange(len(row)) - np.searchsorted(row, row) + 1
        probe_cells = np.full((len(scores), column.max() + 1), -1, np.int32)
        probe_cells[:, 0], probe_cells[row, column] = np.concatenate(home_cells), cell
        return probe_cells

    def regions(self, width: float, max_fraction: float) -> np.ndarray:
        """Return the region id of each cell, sizing regions for profiles of ``width`` doubles."""
        capacity = min(
            max_fraction * self.sizes.sum(), _REGION_FILL_FACTOR * _PART_LEVELS / width
        )
        regions = np.zeros(self.count, int)
        pending = [np.arange(self.count)]
        while pending:
            group = pending.pop()
            if len(group) == 1 or self.sizes[group].sum() <= capacity:
                regions[group] = group.min()
            else:
                pending += [
                    group[mask]
                    for mask in _bisect_centroids(
                        self.centres[group], self.sizes[group]
                    )
                ]
        return np.unique(regions, return_inverse=True)[1]

    def packed(self, levels: np.ndarray, level_type: str) -> list[np.ndarray]:
        """Centre profiles and encode them as ``level_type`` for the shuffle.

        Returns the squared norm (``square``), quantization scale (``unit``), quantization error
        norm (``blur``) and encoded ``levels``, which are in multiples of the scale.
        """
        centred = levels - self.axes.origin
        dtype = _LEVEL_TYPES[level_type]
        if level_type == "double":
            return [
                self.squares(levels),
                np.ones(len(levels)),
                np.zeros(len(levels)),
                centred,
            ]
        scales = abs(centred).max(axis=1, keepdims=True) / np.iinfo(dtype).max
        quantized = np.rint(centred / np.where(scales > 0, scales, 1)).astype(dtype)
        dequantized = quantized * scales
        errors = np.linalg.norm(dequantized - centred, axis=1)
        return [(dequantized**2).sum(axis=1), scales[:, 0], errors, quantized]

    def squares(self, levels: np.ndarray) -> np.ndarray:
        """Return squared distances from the mean profile, including the residual a sketch omits."""
        return ((levels - self.axes.origin) ** 2).sum(axis=1)


def find_similar_samples(profiles: Profiles, sample_id: str, count: int) -> DataFrame:
    """Return the ``count`` samples with the highest Spearman correlation to ``sample_id``."""
    profiles = _drop_constant_profiles(profiles).stored()
    is_query = F.col("sample_id") == sample_id
    query = profiles.frame.where(is_query).first()
    if query is None:
        schema = "sample_id string, sample_rank int, correlation double"
        return profiles.spark.createDataFrame([], schema)

    # Centred and doubled ranks are integers, so tied correlations compare exactly equal.
    ranks = np.arange(1 - len(query.levels), len(query.levels), 2)
    query_ranks = assign_values_by_rank(np.array([query.levels]), ranks)[0]

    def correlate(block: Block) -> list[np.ndarray]:
        ranked = assign_values_by_rank(block.levels, ranks)
        return [
            ranked
            @ query_ranks
            / np.sqrt((ranked**2).sum(axis=1) * (query_ranks @ query_ranks))
        ]

    candidates = profiles.map(correlate, "correlation double").where(~is_query)
    order = [F.desc("correlation"), "sample_id"]
    rank = F.row_number().over(Window.orderBy(*order)).alias("sample_rank")
    return (
        candidates.orderBy(*order).limit(count).select("sample_id", rank, "correlation")
    )


def find_nearest_neighbours(
    profiles: Profiles, count: int, recall: float = 0.96, seed: int = 0
) -> DataFrame:
    """Return ``count`` neighbours per sample, ranked by descending Pearson correlation.

    The search is approximate: about ``recall`` of them are among the true ``count`` nearest.
    """
    normalized = normalize_profiles(profiles)
    # Ties are broken by lowest id, so only the first count + 1 duplicates can be neighbours.
    hashed = normalized.frame.withColumn("copy", F.xxhash64("levels"))
    duplicate_rank = F.row_number().over(
        Window.partitionBy("copy").orderBy("sample_id")
    )
    numbered = hashed.select(
        "copy", F.col("sample_id").alias("last_id"), duplicate_rank.alias("copy_no")
    )
    with_cutoff = join_lookup(
        hashed, numbered.where(F.col("copy_no") == count + 1), "copy", "left"
    )
    is_candidate = F.col("last_id").isNull() | (F.col("sample_id") <= F.col("last_id"))
    search_input = with_cutoff.select(
        "sample_id", "levels", is_candidate.alias("findable")
    )
    neighbours = find_nearest_by_distance(
        replace(normalized, frame=search_input), count, recall, seed
    )
    correlation = F.greatest(1 - F.col("distance") / 2, F.lit(-1.0))
    return neighbours.withColumn("correlation", correlation).drop("distance")


def find_nearest_by_distance(
    points: Profiles, count: int, recall: float, seed: int
) -> DataFrame:
    """Return each stored sample's ``count`` nearest ``findable`` neighbours by squared distance.

    When task memory limits the region size, levels are quantized to 32-bit integers, which keep
    more than nine digits of a profile's largest centred value. This halves both the shuffled row
    size and the number of regions.
    """
    if points.samples < 2:
        return _select_top_k_neighbours(
            points.spark.createDataFrame([], _PAIRS_SCHEMA), count
        ).drop("cell")
    cells = _fit_ivf_index(points, seed)
    num_genes = len(points.genes)
    fits_in_memory = (
        _REGION_SHARE * points.samples * num_genes <= _REGION_FILL_FACTOR * _PART_LEVELS
    )
    level_type, width = (
        ("double", num_genes) if fits_in_memory else ("int", num_genes / 2)
    )
    regions = cells.regions(width, _REGION_SHARE)
    num_probes, shortlist_size = _tune_search_params(
        points, cells, regions, count, recall, seed
    )
    find_probe_cells = partial(cells.nearest, count=num_probes)
    member_counts, query_counts = _count_members_and_queries(
        points, find_probe_cells, regions
    )
    log.info(
        "each of %d samples visits %d of %d cells",
        points.samples,
        num_probes,
        cells.count,
    )

    def route_block(block: Block) -> list[np.ndarray]:
        # With small cells, a sample may need extra probes to reach ``count`` candidates.
        nearest_cells = cells.nearest(
            block.levels, num_probes + count + 1 + np.sum(member_counts == 0)
        )
        preceding_members = (
            np.cumsum(member_counts[nearest_cells], axis=1)
            - member_counts[nearest_cells]
        )
        should_probe = (np.arange(nearest_cells.shape[1]) < num_probes) | (
            preceding_members <= count
        )
        sketches = cells.axes.scores(block.levels)
        packed = cells.packed(block.levels, level_type)
        return [
            nearest_cells[:, 0],
            np.where(should_probe, nearest_cells, -1),
            sketches,
            *packed,
        ]

    vector_schema = (
        f"sketch array<double>, {_PACKED_SCHEMA_TEMPLATE.format(level_type)}"
    )
    routed = points.map(route_block, f"home int, cells array<int>, {vector_schema}")
    if shortlist_size:
        sketch_regions = cells.regions(_ROUTING_COMPONENTS, _SKETCH_REGION_SHARE)
        sketched = routed.withColumns({"levels": F.col("sketch"), "unit": F.lit(1.0)})
        routing_counts = _count_members_and_queries(
            points, find_probe_cells, sketch_regions
        )
        pairs = _search_regions(
            sketched,
            _ROUTING_COMPONENTS,
            sketch_regions,
            *routing_counts,
            partial(_find_nearest_members, shortlist_size),
        )
        shortlist = _select_top_k_neighbours(pairs, shortlist_size)
        shortlist_cells = shortlist.groupBy("sample_id").agg(
            F.collect_set("cell").alias("cells")
        )
        routed = join_lookup(routed.drop("cells"), shortlist_cells, "sample_id")
    pairs = _search_regions(
        routed,
        width,
        regions,
        member_counts,
        query_counts,
        partial(_find_nearest_members, count),
    )
    return _select_top_k_neighbours(pairs, count).drop("cell")


def find_pairs_within_distance(
    points: Profiles, distance: float, seed: int
) -> DataFrame:
    """Return all pairs of stored samples within a squared ``distance``, in one or both orders.

    The search is exact. A first pass probes all cells in range with 8-bit quantized profiles,
    allowing for quantization error. Only samples in a candidate pair are then shuffled at full
    precision.
    """
    points, cells = points.with_column("findable", F.lit(True)), _fit_ivf_index(
        points, seed
    )
    num_genes = len(points.genes)
    find_probe_cells = partial(cells.within, distance=distance + _DISTANCE_TOLERANCE)
    regions = cells.regions(num_genes / 8, _REGION_SHARE)
    routing_counts = _count_members_and_queries(points, find_probe_cells, regions)
    match = partial(_find_members_within_distance, distance)

    def route_block(block: Block) -> list[np.ndarray]:
        probe_cells = find_probe_cells(block.levels)
        return [
            probe_cells[:, 0],
            probe_cells[:, 1:],
            *cells.packed(block.levels, "tinyint"),
        ]

    quantized = points.map(
        route_block,
        f"home int, cells array<int>, {_PACKED_SCHEMA_TEMPLATE.format('tinyint')}",
    )
    endpoints = _search_regions(
        quantized, num_genes / 8, regions, *routing_counts, match
    ).selectExpr(
        "STACK(2, sample_id, cell, FALSE, neighbour_id, cell, TRUE) AS (sample_id, cell, hosts)"
    )
    candidates = endpoints.groupBy("sample_id").agg(
        F.max("hosts").alias("findable"),
        F.max_by("cell", "hosts").alias("home"),
        F.collect_set(F.when(~F.col("hosts"), F.col("cell"))).alias("cells"),
    )
    full_precision = map_blocks(
        join_lookup(points.frame.drop("findable"), candidates, "sample_id"),
        lambda block: cells.packed(block.levels, "double"),
        _PACKED_SCHEMA_TEMPLATE.format("double"),
    )
    return _search_regions(
        full_precision, num_genes, regions, *routing_counts, match
    ).drop("cell")


def normalize_profiles(profiles: Profiles) -> Profiles:
    """Normalize and store non-constant profiles so their dot products are Pearson correlations."""
    return _drop_constant_profiles(profiles).map_levels(unit_rows).stored()


def _drop_constant_profiles(profiles: Profiles) -> Profiles:
    return profiles.zero_filled().where(F.array_min("levels") < F.array_max("levels"))


def _select_top_k_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    window = Window.partitionBy("sample_id").orderBy("distance", "neighbour_id")
    rank = F.row_number().over(window).alias("neighbour_rank")
    ranked = pairs.select("sample_id", rank, "neighbour_id", "cell", "distance")
    return ranked.where(F.col("neighbour_rank") <= count)


def _fit_ivf_index(points: Profiles, seed: int) -> IvfIndex:
    axes = compute_principal_axes(points, _ROUTING_COMPONENTS, tolerance=1e-2)
    num_cells = min(max(points.samples // _CELL_SAMPLES, _MIN_CELLS), _MAX_CELLS)
    centroids, sizes = rough_centres(
        axes.project(points).stored_anew(), num_cells, seed, passes=3
    )
    return IvfIndex(axes, CentreIndex(centroids), centroids, sizes)


def _bisect_centroids(
    centroids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two cluster masks from weighted 2-means, seeded by a split on the principal axis."""
    centred = centroids - np.average(centroids, axis=0, weights=sizes)
    projections = centred @ np.linalg.eigh((centred.T * sizes) @ centred)[1][:, -1]
    in_second = projections.argsort().argsort() >= len(centroids) // 2
    for _ in range(_BISECTION_ITERATIONS):
        means = [
            np.average(centroids[mask], 0, sizes[mask])
            for mask in (~in_second, in_second)
        ]
        closer_to_second = (
            squared_distances(centroids, np.stack(means)).argmin(axis=1) == 1
        )
        if closer_to_second.any() and not closer_to_second.all():
            in_second = closer_to_second
    return ~in_second, in_second


def _tune_search_params(
    points: Profiles,
    cells: IvfIndex,
    regions: np.ndarray,
    count: int,
    recall: float,
    seed: int,
) -> tuple[int, int | None]:
    """Return a probe count and optional shortlist size that reach ``recall`` on random samples."""
    queries = lowest_hashed(points, _CALIBRATION_SAMPLES, seed + 1)
    squared_norms = cells.squares(queries)
    max_shortlist_size = _SHORTLIST_FACTOR * count

    def keep_nearest(
        distances: np.ndarray, home_cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        nearest = np.argsort(distances, axis=2)[..., : max_shortlist_size + 1]
        return np.take_along_axis(distances, nearest, 2), np.take_along_axis(
            home_cells, nearest, 2
        )

    def search_block(block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Find each query's nearest matches in a block, by full profile and by sketch."""
        full_profiles = queries - cells.axes.origin, block.levels - cells.axes.origin
        sketches = (centred @ cells.axes.vectors for centred in full_profiles)
        products = np.stack(
            [left @ right.T for left, right in (full_profiles, sketches)]
        )
        distances = (
            np.add.outer(squared_norms, cells.squares(block.levels)) - 2 * products
        )
        return keep_nearest(distances, cells.nearest(block.levels, 1).T[None])

    _, (true_cells, candidate_cells) = points.fold(
        search_block,
        lambda left, right: keep_nearest(*map(np.dstack, zip(left, right))),
    )
    # Each query's best match is itself. Most of the miss budget is allocated to cell probing.
    true_cells = true_cells[:, 1 : count + 1]
    probe_order = cells.nearest(queries, cells.count)
    probe_ranks = np.argsort(probe_order)
    required_probes = np.take_along_axis(probe_ranks, true_cells, axis=1) + 1
    num_probes = max(
        2, int(np.quantile(required_probes, 1 - 0.75 * (1 - recall), method="higher"))
    )

    same_cell = true_cells[:, :, None] == candidate_cells[:, None, :]
    is_recalled = (
        np.logical_or.accumulate(same_cell, axis=2)
        & (required_probes <= num_probes)[:, :, None]
    )
    (valid_cutoffs,) = np.nonzero(is_recalled.mean(axis=(0, 1)) >= recall)
    if not len(valid_cutoffs):
        return num_probes, None
    shortlist_size = max(int(valid_cutoffs[0]) + 1, count)
    shortlist_cells = candidate_cells[:, :shortlist_size]
    rerank_ratio = _mean_distinct_count(shortlist_cells) / num_probes
    if points.samples * shortlist_size > _SMALL_SHORTLIST_ROWS:
        # Joining the profiles with a shortlist table this large takes one more shuffle.
        shuffled_copies = _mean_distinct_count(regions[shortlist_cells]) + 1
        rerank_ratio = max(
            rerank_ratio,
            shuffled_copies
            / _mean_distinct_count(regions[probe_order[:, :num_probes]]),
        )
    cost_ratio = rerank_ratio + len(cells.axes.squares) / len(points.genes)
    return num_probes, shortlist_size if cost_ratio <= _MAX_COST_RATIO else None


def _mean_distinct_count(rows: np.ndarray) -> float:
    return np.mean([len(set(row)) for row in rows])


def _count_members_and_queries(
    points: Profiles,
    find_probe_cells: Callable[[np.ndarray], np.ndarray],
    regions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Count the members per cell and the queries per region."""
    num_regions = regions.max() + 1

    def count_block(block: Block) -> tuple[np.ndarray, np.ndarray]:
        probe_cells = find_probe_cells(block.levels)
        row, column = np.nonzero(probe_cells >= 0)
        query_region_keys = np.unique(
            row * num_regions + regions[probe_cells[row, column]]
        )
        member_counts = np.bincount(
            probe_cells[block["findable"], 0], minlength=len(regions)
        )
        return member_counts, np.bincount(
            query_region_keys % num_regions, minlength=num_regions
        )

    return points.fold(count_block)


def _search_regions(
    routed: DataFrame,
    width: float,
    regions: np.ndarray,
    members: np.ndarray,
    visitors: np.ndarray,
    match: Matcher,
) -> DataFrame:
    """Return the pairs ``match`` finds between each sample and the members of its ``cells``."""
    members = np.bincount(regions, members)
    parts = np.maximum(np.ceil(members * width / _PART_LEVELS), 1)
    queries_per_lane = np.maximum(_QUERIES_PER_MEMBER * members / parts, _LANE_SAMPLES)
    lanes = np.maximum(np.ceil(visitors / queries_per_lane), 1)
    partitioned = _seat(routed, regions, parts, lanes).repartitionById(
        int(parts @ lanes), "meeting"
    )
    ordered = partitioned.sortWithinPartitions("meeting", F.desc("seat"))
    return ordered.mapInArrow(
        lambda batches: _match_batches(batches, match), _PAIRS_SCHEMA
    )


def _seat(
    routed: DataFrame, regions: np.ndarray, parts: np.ndarray, lanes: np.ndarray
) -> DataFrame:
    """Replicate samples into search groups, one per (region, part, lane), keyed by ``meeting``.

    A member is hashed to one part of its home region and replicated to all lanes. A query is hashed
    to one lane of each region it probes and replicated to all parts, so each query-member pair is
    co-located exactly once. A sample with both roles in a group gets a single row. The ``seat``
    column holds a member's cell, and -1 for query-only rows.
    """
    region, part, lane, home_cell = map(F.col, ("region", "part", "lane", "home"))
    region_by_cell, part_counts, lane_counts, group_offsets = (
        double_array(values).cast("array<int>")
        for values in (regions, parts, lanes, np.cumsum(parts * lanes) - parts * lanes)
    )

    def hash_to_bucket(bucket_counts: Column) -> Column:
        return F.pmod(F.hash("sample_id"), bucket_counts[region])

    def explode_buckets(bucket_counts: Column, replicate: Column) -> Column:
        all_buckets = F.sequence(F.lit(0), bucket_counts[region] - 1)
        return F.explode(
            F.when(replicate, all_buckets).otherwise(
                F.array(hash_to_bucket(bucket_counts))
            )
        )

    probe_cells = F.array_remove("cells", -1)
    target_regions = F.transform(
        F.array_append(probe_cells, home_cell), lambda cell: region_by_cell[cell]
    )
    has_probes = F.size("cells") > 0
    is_member = (
        F.col("findable")
        & (region_by_cell[home_cell] == region)
        & (part == hash_to_bucket(part_counts))
    )
    assignments = (
        routed.withColumn("region", F.explode(F.array_distinct(target_regions)))
        .withColumn(
            "cells", F.filter(probe_cells, lambda cell: region_by_cell[cell] == region)
        )
        .withColumn("part", explode_buckets(part_counts, has_probes))
        .withColumn("lane", explode_buckets(lane_counts, is_member))
        .withColumn("seat", F.when(is_member, home_cell).otherwise(-1))
        .withColumn("is_visitor", has_probes & (lane == hash_to_bucket(lane_counts)))
        .where("is_visitor OR seat >= 0")
    )
    group_id = (group_offsets[region] + part * lane_counts[region] + lane).alias(
        "meeting"
    )
    packed_columns = "square", "unit", "blur", "levels"
    return assignments.select(
        group_id, "seat", "is_visitor", "cells", "sample_id", *packed_columns
    )


def _match_batches(
    batches: Iterator[pa.RecordBatch], match: Matcher
) -> Iterator[pa.RecordBatch]:
    """Buffer each search group's members, which sort first, and stream its queries against them."""
    buffered_group_id = None
    for (group_id, is_member), keyed_batches in groupby(
        _split_batches_by_group(batches), key=itemgetter(0)
    ):
        group_batches = (batch for _, batch in keyed_batches)
        if is_member:
            buffered_group_id = group_id
            group_batches = list(group_batches)
            member_table = pa.Table.from_batches(group_batches)
            cell_ranges = np.unique(
                Block(member_table)["seat"], return_index=True, return_counts=True
            )
            members = {
                cell: member_table.slice(start, size)
                for cell, start, size in zip(*cell_ranges)
            }
        if group_id == buffered_group_id:
            for batch in group_batches:
                yield from match(batch, members)


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches wherever the search group changes or its member rows end."""
    for batch in batches:
        group_ids = Block(batch)["meeting"]
        is_member = Block(batch)["seat"] >= 0
        boundaries = (
            np.flatnonzero(
                (group_ids[1:] != group_ids[:-1]) | (is_member[1:] != is_member[:-1])
            )
            + 1
        )
        for start, stop in pairwise([0, *boundaries, batch.num_rows]):
            yield (group_ids[start], is_member[start]), batch.slice(start, stop - start)


def _iter_cell_distances(
    visitors: pa.RecordBatch, members: dict[int, pa.Table]
) -> Iterator[tuple[np.ndarray, pa.Table, np.ndarray]]:
    """Yield chunks of (query rows, cell members, squared distances), with self-distances as inf."""
    query_block = Block(visitors)
    probe_cells = visitors["cells"].flatten().to_numpy()
    probe_rows = np.repeat(
        np.arange(len(query_block)), pc.list_value_length(visitors["cells"]).to_numpy()
    )
    probe_cells = np.where(query_block["is_visitor"][probe_rows], probe_cells, -1)
    for cell, cell_members in members.items():
        query_rows, member_block = probe_rows[probe_cells == cell], Block(cell_members)
        chunk_size = max(1, _MAX_DISTANCES_PER_BLOCK // len(member_block))
        for rows in (
            query_rows[start : start + chunk_size]
            for start in range(0, len(query_rows), chunk_size)
        ):
            query_vectors = query_block.levels[rows] * query_block["unit"][rows, None]
            distances = query_vectors @ (
                member_block.levels.T * (-2 * member_block["unit"])
            )
            distances += query_block["square"][rows, None] + member_block["square"]
            ids = (
                visitors["sample_id"].take(rows),
                cell_members["sample_id"].combine_chunks(),
            )
            self_indices = pc.index_in(*ids).fill_null(-1).to_numpy()
            distances[self_indices >= 0, self_indices[self_indices >= 0]] = np.inf
            yield rows, cell_members, distances


def _find_nearest_members(
    keep: int, visitors: pa.RecordBatch, members: dict[int, pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Pair each query with its ``keep`` nearest members, including ties at the cutoff."""
    top_k_distances = np.full((visitors.num_rows, keep), np.inf)
    candidates = []
    for rows, cell_members, distances in _iter_cell_distances(visitors, members):
        has_candidates = (
            distances.min(axis=1)
            <= top_k_distances[rows, -1] * (1 + _DISTANCE_TOLERANCE)
            + _DISTANCE_TOLERANCE
        )
        rows = rows[has_candidates]
        distances = _round_distances(distances[has_candidates])
        top_k_distances[rows] = np.partition(
            np.hstack([top_k_distances[rows], distances]), keep - 1, axis=1
        )[:, :keep]
        chunk_rows, member_rows = np.nonzero(
            (distances <= top_k_distances[rows, -1:]) & np.isfinite(distances)
        )
        candidates.append(
            (
                rows[chunk_rows],
                cell_members,
                member_rows,
                distances[chunk_rows, member_rows],
            )
        )
    for rows, cell_members, member_rows, distances in candidates:
        if (in_top_k := distances <= top_k_distances[rows, -1]).any():
            yield _build_pairs_batch(
                visitors,
                rows[in_top_k],
                cell_members,
                member_rows[in_top_k],
                distances[in_top_k],
            )


def _find_members_within_distance(
    distance: float, visitors: pa.RecordBatch, members: dict[int, pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Pair each query with the members within ``distance``, allowing for quantization error."""
    radii = np.sqrt(distance + _DISTANCE_TOLERANCE) + Block(visitors)["blur"]
    for rows, cell_members, distances in _iter_cell_distances(visitors, members):
        thresholds = np.add.outer(radii[rows], Block(cell_members)["blur"])
        match_indices = np.flatnonzero(
            distances <= np.square(thresholds, out=thresholds)
        )
        chunk_rows, member_rows = np.divmod(match_indices, cell_members.num_rows)
        if len(chunk_rows):
            yield _build_pairs_batch(
                visitors,
                rows[chunk_rows],
                cell_members,
                member_rows,
                _round_distances(distances[chunk_rows, member_rows]),
            )


def _round_distances(distances: np.ndarray) -> np.ndarray:
    return np.maximum(distances, 0).round(_DISTANCE_DECIMALS)


def _build_pairs_batch(
    visitors: pa.RecordBatch,
    rows: np.ndarray,
    cell_members: pa.Table,
    member_rows: np.ndarray,
    distances: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "sample_id": visitors["sample_id"].take(rows),
            "neighbour_id": cell_members["sample_id"]
            .combine_chunks()
            .take(member_rows),
            "cell": Block(cell_members)["seat"][member_rows],
            "distance": distances,
        }
    )
