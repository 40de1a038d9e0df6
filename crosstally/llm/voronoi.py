"""Exact similarity join in a metric space, using recursive Voronoi partitioning.

A region too large for one task is partitioned into cells around pivots. A link (a pair of points
within the radius) inside a cell is found in that cell. By the triangle inequality, a link between
two cells has both endpoints within twice the radius of their boundary, so only those points are
replicated to the window partition of the two cells. Cells and windows are themselves regions, and
every link belongs to exactly one of them. This follows Jacox and Samet, "Metric space similarity
joins", 2008, and Silva and Reed, "Exploiting MapReduce-based similarity joins", 2012.

Voronoi boundaries cannot separate a large cluster of near-duplicates, so a cell with many points
close to one pivot is ball-partitioned around that pivot instead. The triangle inequality links the
points in the ball without pairwise comparisons, leaving only the rest of the cell and the window at
the ball's boundary to be joined.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    get,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from crosstally.llm.rows import get_shuffle_partitions
from crosstally.llm.shingles import SimilarityConfig
from crosstally.operators.blocks import find_component_roots
from crosstally.operators.joins import join_lookup
from crosstally.sources.scratch import materialize, materialize_with_count

# A cell is self-joined. In a window, left points are joined only with right points.
_LEFT, _RIGHT, _BOTH = 1, 2, 3

# Floating-point tolerance for distances. It can only send more pairs to the exact check.
_ROUNDING = 1e-9
# A point may be assigned to any pivot at most this much farther than its nearest. Otherwise one
# pivot would get almost all points in a cluster of near-duplicates, and its cell would never shrink.
_TIE = 0.2
# Minimum fraction of a cell's load for a dense ball, and the pivot count used to find its center.
_DENSE = 0.25
_CENTRE_PROBES = 8
# A window is skewed if one side holds at least this fraction of its load.
_LONG_SIDE = 0.75
# Number of shingles per matrix multiplication in the exact check.
_STRIPE = 2048

_POINT = ("id", "size", "copies", "shingles")
_PIVOT = ("id", "size", "shingles")


@dataclass(frozen=True)
class RegionLimits:
    """Per-task region size limits: at most ``points`` sets and about ``shingles`` shingles."""

    points: int = 1024
    shingles: int = 1 << 21
    most_pivots: int = 32

    def __post_init__(self) -> None:
        if self.points < 4 or self.most_pivots < 2:
            raise ValueError(
                "a region needs room for 4 points, and a split needs 2 pivots"
            )

    def load(self) -> Column:
        """Return a point's weight against the ``points`` limit, capped so any four points fit."""
        weight = ceil(F.size("shingles") / (self.shingles / self.points))
        return least(weight, lit(self.points // 4))


def join_regions(
    points: DataFrame,
    similarity: SimilarityConfig,
    regions: RegionLimits,
    count_links: bool = True,
) -> DataFrame:
    """Find all links between points in the same ``region`` without emitting individual pairs.

    Returns one row per point and leaf region in which it has links: the point's ``id``, the
    ``root`` of its connected component there, and ``links``, the sum of its neighbors' ``copies``
    there. If ``count_links`` is false, ``links`` is omitted and connectivity is unchanged.
    """
    # Points within the radius of a center link to it; those within half of it link to each other.
    reach = similarity.radius / 2 if count_links else similarity.radius
    rows = points.select(
        array("region").alias("region"), lit(_BOTH).alias("side"), *_POINT
    )
    rows = rows.withColumn("parent_load", lit(None).cast("long"))
    leaf_regions, ball_links = [], []
    for level in count():
        rows = materialize(rows)
        oversized, num_oversized = materialize_with_count(_crowded(rows, regions))
        if not num_oversized:
            break
        leaf_regions.append(join_lookup(rows, oversized, ["region"], "left_anti"))
        two_sided = oversized.filter(col("sides") == _BOTH).drop("sides")
        pending = join_lookup(rows, two_sided, ["region"], "inner")
        balls, num_balls = materialize_with_count(
            _find_dense_balls(pending, level, reach, regions)
        )
        rows = _split(
            join_lookup(pending, balls, ["region"], "left_anti"),
            level,
            similarity,
            regions,
        )
        if num_balls:
            with_distance = _with_centre_distance(pending, balls, regions)
            ball_links.append(_link_within_balls(with_distance))
            rows = rows.unionByName(
                _partition_ball_remainder(with_distance, similarity)
            )
    joined = (
        reduce(DataFrame.unionByName, leaf_regions, rows)
        .groupBy("region")
        .applyInArrow(
            lambda group: _join_region(group, similarity),
            "id BIGINT, root BIGINT, links BIGINT",
        )
    )
    result = reduce(DataFrame.unionByName, ball_links, joined)
    return result if count_links else result.drop("links")


def _crowded(rows: DataFrame, regions: RegionLimits) -> DataFrame:
    """Return the oversized regions with their ``load``, ``sides`` and, if skewed, ``long_side``."""

    def side_if_skewed(side: int) -> Column:
        side_load = F.sum(when(col("side") == side, regions.load()))
        return when(side_load >= _LONG_SIDE * F.sum(regions.load()), side)

    region_stats = rows.groupBy("region").agg(
        F.sum(regions.load()).alias("load"),
        bit_or("side").alias("sides"),
        coalesce(side_if_skewed(_LEFT), side_if_skewed(_RIGHT)).alias("long_side"),
    )
    return region_stats.filter(col("load") > regions.points)


def _split(
    rows: DataFrame, level: int, similarity: SimilarityConfig, regions: RegionLimits
) -> DataFrame:
    """Assign each point of an oversized region to its cell and to every window that contains it.

    In a skewed window, only the larger side is partitioned. The smaller side is replicated to every
    cell in range.
    """
    num_cells = least(ceil(3 * col("load") / regions.points), lit(regions.most_pivots))
    with_distances = _with_pivot_distances(rows, level, num_cells, regions)

    # If the last split barely reduced the load, treat all pivots as tied. The resulting even split
    # ensures that the recursion terminates.
    tie_margin = when(4 * col("load") > 3 * col("parent_load"), 1.0).otherwise(_TIE)
    candidate_cells = _cells_within_margin(tie_margin)
    assigned = with_distances.withColumn(
        "home",
        get(
            candidate_cells,
            pmod(F.hash(_sampling_hash(level)), F.size(candidate_cells)),
        ),
    )
    target_cells = when(col("side") == col("long_side"), array("home")).otherwise(
        _cells_within_margin(tie_margin + 2 * similarity.radius + _ROUNDING)
    )
    # With a plain explode, Spark would infer a filter that recomputes all distances for each cell.
    exploded = assigned.withColumn("other", explode_outer(target_cells))
    home_cell = col("home")
    other_cell = col("other")
    side = (
        when((col("side") != _BOTH) | (home_cell == other_cell), col("side"))
        .when(home_cell < other_cell, _LEFT)
        .otherwise(_RIGHT)
    )
    region_suffix = (
        when(col("long_side").isNotNull(), array(other_cell, other_cell))
        .when(side == _RIGHT, array(other_cell, home_cell))
        .otherwise(array(home_cell, other_cell))
    )
    return _assign_subregion(exploded, region_suffix, side, col("load"))


def _find_dense_balls(
    rows: DataFrame, level: int, reach: float, regions: RegionLimits
) -> DataFrame:
    """Find cells with a large share of their load within ``reach`` of their most central point.

    Each row has that ``centre``, the total copies in the ball (``ball_copies``), and the distances
    of the farthest point inside (``last_inside``) and the nearest outside (``first_outside``).
    """
    cells = rows.filter(col("side") == _BOTH)
    total_distance = aggregate("distances", lit(0.0), lambda acc, x: acc + x)
    centre = min_by(struct(*_PIVOT), struct(total_distance, "id")).alias("centre")
    with_distances = _with_pivot_distances(cells, level, lit(_CENTRE_PROBES), regions)
    centres = materialize(with_distances.groupBy("region", "load").agg(centre))

    distance = col("distance")
    is_inside = distance <= reach - _ROUNDING
    balls = (
        _with_centre_distance(cells, centres, regions)
        .groupBy("region")
        .agg(
            F.sum(when(is_inside, regions.load())).alias("ball_load"),
            F.sum(when(is_inside, col("copies"))).alias("ball_copies"),
            F.max(when(is_inside, distance)).alias("last_inside"),
            F.min(when(~is_inside, distance)).alias("first_outside"),
        )
    )
    return centres.join(balls, "region").filter(
        col("ball_load") >= _DENSE * col("load")
    )


def _link_within_balls(rows: DataFrame) -> DataFrame:
    ball_points = rows.filter("distance <= last_inside")
    return ball_points.selectExpr(
        "id", "centre.id AS root", "ball_copies - copies AS links"
    )


def _partition_ball_remainder(
    rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the regions left to join: the cell outside each ball and the window at its boundary."""
    distance = col("distance")
    margin = similarity.radius + _ROUNDING
    is_inside = distance <= col("last_inside")
    sides = array(
        when(is_inside & (distance >= col("first_outside") - margin), _LEFT),
        when(~is_inside & (distance <= col("last_inside") + margin), _RIGHT),
        when(~is_inside, _BOTH),
    )
    exploded = rows.withColumn("side", explode_outer(sides)).filter("side IS NOT NULL")
    region_suffix = when(col("side") == _BOTH, lit([1, 1])).otherwise(lit([0, 1]))
    return _assign_subregion(
        exploded, region_suffix, col("side"), lit(None).cast("long")
    )


def _assign_subregion(
    rows: DataFrame, region_suffix: Column, side: Column, parent_load: Column
) -> DataFrame:
    region = concat("region", region_suffix).alias("region")
    return rows.select(
        region, side.alias("side"), *_POINT, parent_load.alias("parent_load")
    )


def _sampling_hash(level: int) -> Column:
    return xxhash64("id", lit(level))


def _with_pivot_distances(
    rows: DataFrame, level: int, max_pivots: Column, regions: RegionLimits
) -> DataFrame:
    """Add each point's ``distances`` to up to ``max_pivots`` pivots sampled from its region."""
    pivots = (
        rows.groupBy("region", "load", pmod(_sampling_hash(level), max_pivots))
        .agg(min_by(struct(*_PIVOT), _sampling_hash(level)).alias("pivot"))
        .groupBy("region", "load")
        .agg(sort_array(collect_list("pivot")).alias("pivots"))
    )
    distances = transform("pivots", _distance_to_pivot).alias("distances")
    return _salted_region_join(rows, pivots, regions).select(*rows.columns, distances)


def _with_centre_distance(
    rows: DataFrame, centres: DataFrame, regions: RegionLimits
) -> DataFrame:
    return _salted_region_join(rows, centres, regions).withColumn(
        "distance", _distance_to_pivot(col("centre"))
    )


def _salted_region_join(
    rows: DataFrame, region_lookup: DataFrame, regions: RegionLimits
) -> DataFrame:
    """Join points to their region's lookup row, salting the key to spread large regions over tasks."""
    max_salts = lit(4 * get_shuffle_partitions(rows.sparkSession))
    num_salts = least(ceil(16 * col("load") / regions.points), max_salts)
    replicated = region_lookup.withColumn(
        "slice", explode(sequence(lit(0), num_salts - 1))
    )
    salted = rows.withColumn("slice", pmod(xxhash64("id"), num_salts))
    return salted.join(
        replicated.drop("load").hint("shuffle_hash"), ["region", "slice"]
    )


def _distance_to_pivot(pivot: Column) -> Column:
    # ``shingles`` omits the shingles unique to a point, so its overlap with itself is ``size``.
    num_shared = F.size(array_intersect("shingles", pivot["shingles"]))
    intersection = when(col("id") == pivot["id"], col("size")).otherwise(num_shared)
    total_size = col("size") + pivot["size"]
    # Jaccard distance, 1 - intersection / union, rearranged to intersect the sets only once.
    return 2 - total_size / (total_size - intersection)


def _cells_within_margin(margin: Column) -> Column:
    """Return the cells whose pivot is at most ``margin`` farther from the point than the nearest."""
    cells = sequence(lit(0), F.size("distances") - 1)
    max_distance = array_min("distances") + margin
    return F.filter(cells, lambda cell: get("distances", cell) <= max_distance)


def _join_region(region: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Join the points of one region, using its most central point as the pivot.

    Distances to the pivot give a lower and an upper bound on every pairwise distance. Only points
    in pairs that the bounds cannot decide are compared exactly.
    """
    region = region.sort_by("id")
    ids, size, copies, side = (
        region[name].to_numpy() for name in ("id", "size", "copies", "side")
    )
    shingle_sets = region["shingles"].combine_chunks()
    point_idx = shingle_sets.value_parent_indices().to_numpy()
    _, shingle_idx, doc_freq = np.unique(
        shingle_sets.flatten(), return_inverse=True, return_counts=True
    )

    pivot = np.argmax(np.bincount(point_idx, doc_freq[shingle_idx]) / size)
    intersection = np.bincount(
        point_idx, np.isin(shingle_idx, shingle_idx[point_idx == pivot], kind="table")
    )
    intersection[pivot] = size[pivot]
    distance = 1 - intersection / (size + size[pivot] - intersection)

    left = np.flatnonzero(side & _LEFT)
    right = np.flatnonzero(side & _RIGHT)
    eligible = (side[left, None] == _LEFT) | (left[:, None] < right)
    upper_bound = distance[left, None] + distance[right]
    lower_bound = np.abs(distance[left, None] - distance[right])
    linked = eligible & (upper_bound <= similarity.radius - _ROUNDING)
    candidates = eligible & ~linked & (lower_bound <= similarity.radius + _ROUNDING)
    if candidates.any():
        block = np.ix_(candidates.any(axis=1), candidates.any(axis=0))
        a, b = left[block[0]], right[block[1]]
        intersection = _count_intersections(
            point_idx, shingle_idx, a.ravel(), b.ravel()
        )
        is_similar = 100 * intersection >= similarity.percent * (
            size[a] + size[b] - intersection
        )
        linked[block] |= candidates[block] & is_similar

    a, b = (
        endpoints[result]
        for endpoints, result in zip((left, right), np.nonzero(linked))
    )
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    result = {
        "id": ids,
        "root": ids[find_component_roots(len(ids), a, b)],
        "links": links,
    }
    return pa.table({name: values[links > 0] for name, values in result.items()})


def _count_intersections(
    point_idx: np.ndarray, shingle_idx: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of distinct points from ``a`` and ``b``."""
    in_a = np.isin(point_idx, a)
    in_b = np.isin(point_idx, b)
    freq_a, freq_b, freq_union = (
        np.bincount(shingle_idx[mask], minlength=shingle_idx.max() + 1)
        for mask in (in_a, in_b, in_a | in_b)
    )
    is_shared = (freq_a > 0) & (freq_b > 0) & (freq_union > 1)
    stripe, column = np.divmod(
        np.where(is_shared, np.cumsum(is_shared) - 1, -1)[shingle_idx], _STRIPE
    )

    def build_incidence_matrix(
        points: np.ndarray, entry_mask: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((len(points), min(is_shared.sum(), _STRIPE)), np.float32)
        matrix[np.searchsorted(points, point_idx[entry_mask]), column[entry_mask]] = 1
        return matrix

    counts = np.zeros((len(a), len(b)), np.int64)
    for stripe_idx in range(stripe.max() + 1):
        mask = stripe == stripe_idx
        counts += (
            build_incidence_matrix(a, in_a & mask)
            @ build_incidence_matrix(b, in_b & mask).T
        ).astype(np.int64)
    return counts
