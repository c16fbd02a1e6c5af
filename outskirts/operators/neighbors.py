"""Per-point density and isolation metrics based on exact neighbor counts and nearest neighbors.

Points with identical coordinates have the same result, so each search runs once per distinct location.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from outskirts.functions.sql import (
    aggregate,
    create_literal_df,
    with_columns,
    literal,
    union_by_name,
)
from outskirts.kernels.batches import chunks, flatten_struct_lists, with_numpy_columns
from outskirts.operators.joins import lookup
from outskirts.operators.outliers import find_exact_outliers
from outskirts.operators.point_index import PointIndex
from outskirts.operators.proximity import join_location_results
from outskirts.operators.ranking import find_kth_largest_values, top_per_group
from outskirts.operators.searches import BlockPostprocessor, count_within, find_nearest
from outskirts.sources.scratch import materialize, materialize_with_metrics

# Approximate total number of neighbors per chunk when computing local outlier factors.
CHUNK_NEIGHBORS = 500_000
# A hash join uses about twice as much memory per row as a sort-merge join, and cannot spill.
_HASH_JOIN_FRACTION = 0.25


def _select_point_columns(points: DataFrame) -> DataFrame:
    return points.selectExpr("point_id", "x", "y")


def count_points_within(points: DataFrame, distances: Sequence[float]) -> DataFrame:
    """Return `(point_id, x, y, within)`: the count of points strictly within each distance, including the point itself."""
    return join_location_results(
        _select_point_columns(points), count_within(PointIndex(points), distances)
    )


def count_neighbors(points: DataFrame, d: float) -> DataFrame:
    """Return `(point_id, neighbors)`: the exact number of other points strictly closer than `d`."""
    return count_points_within(points, [d]).selectExpr(
        "point_id", "within[0] - 1 AS neighbors"
    )


def estimate_neighbor_counts(points: DataFrame, d: float, slack: float) -> DataFrame:
    """Return `(point_id, neighbors)`, bounded by the exact counts for `d * (1 - slack)` and `d * (1 + slack)`.

    Points are snapped to a grid whose cell diagonal is just under `d * slack`, so the search cost
    depends on the occupied area rather than the number of points.
    """
    cell_side = literal(d * slack / 1.42)
    snapped_points = with_columns(
        _select_point_columns(points),
        x=f"floor(x / {cell_side}) * {cell_side}",
        y=f"floor(y / {cell_side}) * {cell_side}",
    )
    return count_neighbors(snapped_points, d)


def classify_new_points(
    new_points: DataFrame, existing_points: DataFrame, d: float, m: int
) -> DataFrame:
    """Return `(point_id, neighbors, is_outlier)` for `new_points`, counting only `existing_points` as neighbors."""
    counts = count_within(PointIndex(existing_points), [d], new_points)
    return counts.selectExpr(
        "point_id", "within[0] AS neighbors", f"within[0] < {m} AS is_outlier"
    )


def _knn_distances_by_location(points: DataFrame, m: int) -> DataFrame:
    """Return the distances to the first and `m`-th nearest other point for each distinct location."""
    # Each neighbor list starts with the point itself, so the m-th other point has index m.
    knn_df = find_nearest(PointIndex(points), m + 1)
    return knn_df.selectExpr(
        "point_id",
        "x",
        "y",
        "get(nearest.distance, 1) AS nearest",
        f"get(nearest.distance, {m}) AS reach",
    )


def compute_knn_distances(points: DataFrame, m: int) -> DataFrame:
    """Return `(point_id, nearest, reach)`: the distances to the first and `m`-th nearest other point.

    A point is an outlier for every distance up to its `reach`. Each distance is null if there are too few other points.
    """
    return join_location_results(
        _select_point_columns(points), _knn_distances_by_location(points, m)
    ).drop("x", "y")


def rank_by_knn_distance(points: DataFrame, m: int, k: int) -> DataFrame:
    """Return `(place, point_id, x, y, reach)` for the top `k` points by distance to their `m`-th nearest neighbor."""
    order_by = "reach DESC, point_id"
    # A location is ranked by its highest-ranked point, so the top k points are all in the top k locations.
    top_locations = top_per_group(
        _knn_distances_by_location(points, m).filter("reach IS NOT NULL"),
        [],
        order_by,
        k,
    )
    candidate_points = lookup(
        _select_point_columns(points),
        top_locations.selectExpr("x", "y", "reach"),
        ["x", "y"],
        spread="point_id",
    )
    return top_per_group(candidate_points, [], order_by, k).selectExpr(
        "place", "point_id", "x", "y", "reach"
    )


def find_distance_thresholds(
    points: DataFrame, m: int, per_mille: Sequence[int]
) -> DataFrame:
    """Return `(per_mille, target, d)`, where `d` is the largest distance at which `target` points are still outliers."""
    num_points = points.count()
    outlier_rates = list(per_mille) if num_points > m else []
    target_counts = [-(-num_points * rate // 1000) for rate in outlier_rates]
    knn_distances = materialize(compute_knn_distances(points, m).selectExpr("reach"))
    threshold_rows = zip(
        outlier_rates,
        target_counts,
        find_kth_largest_values(knn_distances, "reach", target_counts),
    )
    return create_literal_df(
        points.sparkSession, "per_mille int, target long, d double", threshold_rows
    )


def find_nearest_inliers(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return `(point_id, inlier_id, distance)` for each outlier. The last two are null only if there are no inliers."""
    outliers = materialize(_select_point_columns(find_exact_outliers(points, d, m)))
    inlier_index = PointIndex(points, without=outliers)
    if not inlier_index.size:
        return outliers.selectExpr(
            "point_id", "bigint(NULL) AS inlier_id", "double(NULL) AS distance"
        )
    nearest_inliers = find_nearest(inlier_index, 1, outliers).selectExpr(
        "point_id", "nearest[0] AS inlier"
    )
    return nearest_inliers.selectExpr(
        "point_id", "inlier.point_id AS inlier_id", "inlier.distance AS distance"
    )


def compute_local_outlier_factors(points: DataFrame, k: int) -> DataFrame:
    """Return `(location_id, far, factor)`: the local outlier factor (LOF) of each distinct location.

    LOF compares the density at a location with that at its `k` nearest other locations (Breunig et
    al., 2000). It is about 1 in uniform regions and higher for isolated locations. `far` is the k-distance.
    In the plane a location is among the k nearest neighbors of at most 6k others, so there are no hot join keys.
    Most locations are scored during the block search. Only the remaining locations' edges are materialized and joined.
    """
    rows_per_chunk = CHUNK_NEIGHBORS // k + 1

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        complete_batches = (
            batch.filter(pc.greater(pc.list_value_length(batch["nearest"]), k))
            for batch in batches
        )
        for chunk in chunks(complete_batches, rows_per_chunk):
            yield from _score_chunk(chunk, k)

    index = PointIndex(points, weighted=False)
    postprocessor = BlockPostprocessor(
        score_batches, "far double, spread double, factor double"
    )
    knn_df = find_nearest(index, k + 1, digest=postprocessor).withColumnRenamed(
        "point_id", "location_id"
    )
    interior_df = knn_df.filter("factor IS NOT NULL")
    boundary_df = knn_df.filter(f"factor IS NULL AND size(nearest) > {k}")
    boundary_df = with_columns(
        boundary_df, far=f"nearest[{k}].distance", others=f"slice(nearest, 2, {k})"
    )
    boundary_df, metrics = materialize_with_metrics(
        boundary_df.select("location_id", "far", "spread", "others"),
        edges=f"{k} * count(*)",
    )

    # A shuffle hash join avoids sorting all locations, but uses less memory only if there are far fewer edges than locations.
    join_hint = (
        "shuffle_hash"
        if metrics["edges"] <= _HASH_JOIN_FRACTION * index.size
        else "merge"
    )
    edges = boundary_df.selectExpr(
        "location_id", "far", "inline(others) AS (distance, other_id)"
    )
    neighbor_stats = union_by_name(interior_df, boundary_df).selectExpr(
        "location_id AS other_id", "far AS other_far", "spread AS other_spread"
    )
    edges = materialize(neighbor_stats.join(edges.hint(join_hint), "other_id"))

    mean_reachability_sql = "avg(greatest(distance, other_far))"
    boundary_reachability = aggregate(
        edges, ["location_id AS other_id"], f"{mean_reachability_sql} AS rim_spread"
    )
    lof_sql = f"{mean_reachability_sql} * avg(try_divide(1, nvl(other_spread, rim_spread))) AS factor"
    enriched_edges = edges.join(
        boundary_reachability.hint(join_hint), "other_id", "left"
    )
    boundary_scores = aggregate(
        enriched_edges, ["location_id"], "max(far) AS far", lof_sql
    )
    return union_by_name(interior_df, boundary_scores).select(
        "location_id", "far", "factor"
    )


def _score_chunk(chunk: pa.Table, k: int) -> Iterator[pa.Table]:
    """Yield the rows whose `factor` can be computed within the chunk, with `nearest` dropped, then the remaining rows.

    `spread`, the mean reachability distance, is set for every row whose neighbors are all in the chunk.
    """
    edges = flatten_struct_lists(chunk["nearest"].combine_chunks())
    neighbor_indices = pc.index_in(
        edges["point_id"], chunk["point_id"].combine_chunks()
    ).fill_null(-1)
    # Each neighbor list starts with the location itself.
    neighbor_indices, distances = (
        column.to_numpy().reshape(-1, k + 1)[:, 1:]
        for column in (neighbor_indices, edges["distance"])
    )
    k_distance = distances[:, -1]
    # Neighbors outside the chunk have index -1 and select an appended NaN, which propagates to dependent values.
    mean_reachability = np.maximum(
        distances, np.append(k_distance, np.nan)[neighbor_indices]
    ).mean(axis=1)
    with np.errstate(all="ignore"):
        lof = mean_reachability * (
            1 / np.append(mean_reachability, np.nan)[neighbor_indices]
        ).mean(axis=1)
    is_scored = np.isfinite(lof)
    chunk = with_numpy_columns(
        chunk, spread=pa.array(mean_reachability, mask=np.isnan(mean_reachability))
    )
    yield with_numpy_columns(
        chunk.drop_columns("nearest"), far=k_distance, factor=lof
    ).filter(is_scored)
    yield chunk.filter(~is_scored)
