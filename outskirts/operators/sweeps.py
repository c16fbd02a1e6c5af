"""Parameter sweeps of the two point jobs over many `(run_id, d, m, k, l)` configurations.

Runs with the same distance or bucket count share computation. Each page of distinct settings is
computed in a single query plan, with the setting as part of the grouping key.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from outskirts.functions.geometry import CELLS_PER_DISTANCE, MAX_COORDINATE
from outskirts.functions.sql import (
    aggregate,
    create_literal_df,
    explode_literals,
    with_columns,
    literal,
    union_by_name,
)
from outskirts.kernels.batches import to_numpy_columns, with_numpy_columns
from outskirts.kernels.blocks import BlockIndex, BlockDirectory
from outskirts.kernels.cells import neighborhood_sums, compress_coordinates
from outskirts.operators.grid import (
    NEIGHBORHOOD_RADIUS,
    cell_counts,
    with_neighborhood_counts,
    with_cell,
)
from outskirts.operators.joins import lookup, pages, pin
from outskirts.operators.kcenter import Centers, coreset, compute_covering_radii
from outskirts.operators.point_index import PointIndex
from outskirts.operators.proximity import distance_join, get_probes_in_cells
from outskirts.operators.sites import assign_nearest_site
from outskirts.operators.traversal import explode_picks, farthest_first_traversal
from outskirts.sources.scratch import materialize

# Below this distance, a double can no longer represent the cell index of every valid coordinate exactly.
MIN_DISTANCE = 1e-6
PAGE_SIZE = 16

_TOTAL_COLUMNS = ("cells", "outliers", "sure", "uncertain")
# A point's 7x7 cell neighborhood lies within 2 * d of it. The remainder allows for rounding error.
_BOUNDARY_MARGIN_FACTOR = 2.3
_CLASSIFIED_SCHEMA = """point_id long, x double, y double, weight long, at_rim boolean,
             n3 long, n7 long, close long, cells long, size long, d double"""


def _explode_settings(
    df: DataFrame, settings: Iterable[tuple], column_names: Sequence[str]
) -> DataFrame:
    structs = ", ".join(
        f"struct({', '.join(map(literal, setting))})" for setting in settings
    )
    return df.selectExpr(
        "*", f"inline(array({structs})) AS ({', '.join(column_names)})"
    )


def sweep_distances(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Return `(run_id, valid, cells, outliers, sure, uncertain)` for each run with a non-null `d`."""
    is_valid = (
        f"d BETWEEN {literal(MIN_DISTANCE)} AND {literal(MAX_COORDINATE)} AND m >= 1"
    )
    runs = runs.filter("d IS NOT NULL").selectExpr(
        "run_id", "d", "m", f"({is_valid}) IS TRUE AS valid"
    )
    settings = pin(runs.filter("valid").selectExpr("d", "m").distinct())
    index = PointIndex(points)
    # Start with zero totals so that every setting has a row even if there are no points.
    partial_totals = [with_columns(settings, **dict.fromkeys(_TOTAL_COLUMNS, 0))]
    for page in (
        pages(aggregate(settings, ["d"], "min(m)", "max(m)"), PAGE_SIZE)
        if index.size
        else []
    ):
        partial_totals.append(
            pin(_sum_totals(_compute_partial_totals(index, page, settings)))
        )
    return runs.join(
        _sum_totals(union_by_name(*partial_totals)), ["d", "m"], "left"
    ).drop("d", "m")


def _sum_totals(partial_totals: DataFrame) -> DataFrame:
    return aggregate(
        partial_totals,
        ["d", "m"],
        *(f"sum({name}) AS {name}" for name in _TOTAL_COLUMNS),
    )


def _classify_block(
    block_id: int,
    block: BlockIndex,
    directory: BlockDirectory,
    d: float,
    min_m: int,
    max_m: int,
) -> pa.Table:
    """Classify a block's interior cells (those near no other block) for every `m` from `min_m` to `max_m`.

    Interior results are aggregated: the number of `cells` and points (`size`) per `(n3, n7, close)`.
    Entries in boundary cells are returned with `at_rim` true, and those in their neighborhood with it false.
    """
    x, y, weight = to_numpy_columns(block.entries, "x", "y", "weight")
    i, j = (
        compress_coordinates(
            np.floor(axis / (d / CELLS_PER_DISTANCE)), NEIGHBORHOOD_RADIUS
        )
        for axis in (x, y)
    )
    _, first_idx, cell_idx = np.unique(
        i * (j.max() + 1) + j, return_index=True, return_inverse=True
    )
    n3, n7 = neighborhood_sums(
        i[first_idx],
        j[first_idx],
        np.bincount(cell_idx, weight).astype(np.int64),
        (1, NEIGHBORHOOD_RADIUS),
    )[:, cell_idx]
    is_boundary = directory.reaches_out(
        x[first_idx], y[first_idx], _BOUNDARY_MARGIN_FACTOR * d, block_id
    )
    (boundary_neighbor_counts,) = neighborhood_sums(
        i[first_idx], j[first_idx], is_boundary, (NEIGHBORHOOD_RADIUS,)
    )
    boundary_entries = with_numpy_columns(
        block.entries, at_rim=is_boundary[cell_idx]
    ).filter(boundary_neighbor_counts[cell_idx] > 0)

    close_counts = n7.copy()
    is_uncertain = ~is_boundary[cell_idx] & (n7 > min_m) & (n3 <= max_m)
    close_counts[is_uncertain] = block.weight_within(
        x[is_uncertain], y[is_uncertain], d
    )
    # Cap the counts, since all values above the largest m are classified the same way.
    counts = dict(
        zip(
            ("n3", "n7", "close"),
            np.minimum([n3, n7, close_counts], min(max_m, n7.max()) + 1),
        )
    )
    interior = pa.table(
        dict(counts, cells=np.bincount(first_idx, minlength=len(x)), size=weight)
    ).filter(~is_boundary[cell_idx])
    interior_totals = interior.group_by(list(counts), use_threads=False).aggregate(
        [("cells", "sum"), ("size", "sum")]
    )
    interior_totals = interior_totals.select(
        [*counts, "cells_sum", "size_sum"]
    ).rename_columns(interior.column_names)
    classified = pa.concat_tables(
        [boundary_entries, interior_totals], promote_options="default"
    )
    return with_numpy_columns(classified, d=np.full(classified.num_rows, float(d)))


def _compute_partial_totals(
    index: PointIndex, page: Sequence[Row], settings: DataFrame
) -> DataFrame:
    """Return partial totals, to be summed per setting, for a page of `(d, min m, max m)` rows.

    Grid counts alone determine the sure and uncertain points, and sure points are outliers. Exact distances
    are computed only for locations that are uncertain for some `m`. Each block does both steps locally for
    its interior, so only locations near its boundary are shuffled, once per distance.
    """
    directory = index.directory()

    def classify(block_id: int, block: BlockIndex) -> Iterator[pa.Table]:
        return (
            _classify_block(block_id, block, directory, *setting) for setting in page
        )

    classified = materialize(index.flat_map_blocks(classify, _CLASSIFIED_SCHEMA))
    interior_totals = classified.filter("at_rim IS NULL").selectExpr(
        "d", "n3", "n7", "close", "cells", "size", "size AS points"
    )
    boundary_entries = classified.filter("at_rim IS NOT NULL")
    boundary_points = boundary_entries.select("d", "point_id", "x", "y", "weight")
    cell_sizes = aggregate(
        with_cell(boundary_entries, "d"),
        ["d", "i", "j"],
        "sum(weight) AS size",
        "any(at_rim) AS at_rim",
    )
    boundary_cells = materialize(
        with_neighborhood_counts(cell_sizes, ["d"]).filter("at_rim").drop("at_rim")
    )
    uncertain_cells = boundary_cells.filter(
        " OR ".join(
            f"d = {literal(d)} AND n7 > {min_m} AND n3 <= {max_m}"
            for d, min_m, max_m in page
        )
    )
    probes = get_probes_in_cells(
        boundary_points.withColumnRenamed("weight", "points"),
        uncertain_cells.drop("n3"),
        "d",
        ["d"],
    )
    exact_counts = aggregate(
        distance_join(boundary_points, probes, "d", ["d"]),
        ["d", "probe_id", "points", "n7"],
        "sum(weight) AS close",
    )
    all_counts = union_by_name(
        interior_totals, with_columns(boundary_cells, cells=1), exact_counts
    )
    return lookup(
        all_counts, settings, ["d"], spread="i, j, probe_id, n7, size"
    ).selectExpr(
        "d",
        "m",
        "cells",
        "CASE WHEN n7 <= m THEN size WHEN close <= m THEN points END AS outliers",
        "if(n7 <= m, size, 0) AS sure",
        "if(n7 > m AND n3 <= m, size, 0) AS uncertain",
    )


def sweep_radii(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Return `(run_id, valid, centers, radius, sure, uncertain)` for each run with a null `d`."""
    spark = points.sparkSession
    runs = runs.filter("d IS NULL").selectExpr(
        "run_id", "m", "k", "l", "(m > 0 AND k > 0 AND l > 0) IS TRUE AS valid"
    )
    settings = runs.filter("valid").selectExpr("m", "k", "l").distinct()
    clustering_schema = "k int, l int, centers int, radius double"
    page_results = [
        create_literal_df(
            spark, f"m int, {clustering_schema}, size long, n3 long, n7 long", []
        )
    ]
    for page in pages(settings.selectExpr("k", "l").distinct(), PAGE_SIZE):
        clusterings = _cluster_per_setting(points, page)
        page_result = settings.join(
            create_literal_df(spark, clustering_schema, clusterings), ["k", "l"]
        )
        if radii := {radius for *_, radius in clusterings if radius}:
            # At its own radius, a clustering occupies fewer than 50 cells per center, so this join is small.
            cells = cell_counts(
                with_columns(points, radius=explode_literals(radii)),
                "radius",
                ["radius"],
            )
            page_result = page_result.join(
                with_neighborhood_counts(cells, ["radius"]), "radius", "left"
            )
        page_results.append(page_result)
    totals = aggregate(
        union_by_name(*page_results),
        ["m", "k", "l", "centers", "radius"],
        "sum(size * int(n7 <= m)) AS sure",
        "sum(size * int(n7 > m AND n3 <= m)) AS uncertain",
    )
    return runs.join(totals, ["m", "k", "l"], "left").drop("m", "k", "l")


def _cluster_per_setting(points: DataFrame, page: Sequence[Row]) -> list[tuple]:
    """Return `(k, l, centers, radius)` for each `(k, l)` in a page."""
    # The picks for a smaller k are a prefix of those for a larger k, so traverse each bucket count once, to its max k.
    max_k_by_buckets = {run.l: run.k for run in sorted(page)}
    setting_columns = ["buckets", "top_k"]
    replicated_points = _explode_settings(
        points.selectExpr("point_id", "x", "y"),
        max_k_by_buckets.items(),
        setting_columns,
    )
    picks = coreset(replicated_points, "top_k", "buckets", setting_columns)

    coresets = _explode_settings(picks, page, ["k", "l"]).filter(
        "l = buckets AND pick <= k"
    )
    traversals = farthest_first_traversal(
        coresets, "k", ["k", "l"], max_group_rows=max(run.k * run.l for run in page)
    )
    centers_df = pin(explode_picks(traversals))
    if not centers_df.isLocal():
        return [
            (
                *run,
                *_get_center_count_and_radius(
                    points, centers_df.filter(f"k = {run.k} AND l = {run.l}")
                ),
            )
            for run in page
        ]
    centers_table = centers_df.toArrow()
    k, buckets = to_numpy_columns(centers_table, "k", "l")
    center_sets = [
        Centers.from_rows(centers_table.filter((k == run.k) & (buckets == run.l)))
        for run in page
    ]
    return [
        (*run, len(centers), radius)
        for run, centers, radius in zip(
            page, center_sets, compute_covering_radii(points, center_sets)
        )
    ]


def _get_center_count_and_radius(
    points: DataFrame, centers: DataFrame
) -> tuple[int, float]:
    """Return the count and covering radius of a materialized set of centers of any size."""
    assignments = assign_nearest_site(
        points, centers.withColumnRenamed("point_id", "site_id")
    )
    return centers.count(), assignments.selectExpr("sqrt(max(squared))").first()[0]
