"""k-center clustering with outliers, which may leave a fraction of the points uncovered.

Standard k-center assigns centers to the most remote points. This variant favors dense regions by fitting
the centers to a weighted summary that Spark builds from all n points, of which z may remain uncovered.

The summary's core is the 128 * k highest-weight cells of the finest grid in which those cells contain n - z
points, so remote points cannot coarsen it. The optimal k discs also cover that many points, and must intersect
more than 128 * k cells of the next finer grid. A core cell's diagonal is therefore below 0.57 times the optimal
radius, or at most 2^-31. The remaining points, at most z, are aggregated in a coarser grid. Centers that leave
a summary weight of z beyond radius r thus leave at most 2z points beyond r plus that diagonal.
"""

from collections.abc import Sequence
from math import floor

import numpy as np
from pyspark.sql import DataFrame

from outskirts.arguments import validate_count, validate_fraction
from outskirts.functions.sql import aggregate, with_columns, literal, union_by_name
from outskirts.kernels.batches import to_numpy_columns
from outskirts.kernels.centers import k_center_with_outliers
from outskirts.operators.grid_coreset import CELLS_PER_CENTER, build_coreset
from outskirts.operators.joins import broadcast_join
from outskirts.operators.kcenter import Centers
from outskirts.operators.ranking import find_kth_largest_values
from outskirts.sources.scratch import materialize

CORE_CELLS_PER_CENTER = 128

# At finer levels, the cell index of a valid coordinate can overflow a bigint.
_FINEST_LEVEL = -32
_LEVELS_PER_PASS = 4
_BUCKETS_PER_DOUBLING = 128
_CELL_AGGREGATES = (
    "min(point_id) AS point_id",
    "min_by(x, point_id) AS x",
    "min_by(y, point_id) AS y",
    "sum(weight) AS weight",
)


def _coarsen_cells(cells: DataFrame, levels: int) -> DataFrame:
    return aggregate(
        cells,
        [f"shiftright({index}, {levels}) AS {index}" for index in "ij"],
        *_CELL_AGGREGATES,
    )


def _top_cells_by_weight(cells: DataFrame, num_cells: int) -> DataFrame:
    return cells.orderBy(cells.weight.desc(), "point_id").limit(num_cells)


def build_weighted_summary(points: DataFrame, k: int, share: float) -> DataFrame:
    """Return at most `256 * k` points as `(point_id, x, y, weight, core)`, with weights that sum to the input count."""
    validate_count(k=k)
    validate_fraction(share=share)
    num_core_cells = CORE_CELLS_PER_CENTER * k
    coreset = build_coreset(points, num_core_cells // CELLS_PER_CENTER).toArrow()
    n = sum(coreset["weight"].to_pylist())
    coarse_level = max(coreset["level"].to_pylist(), default=_FINEST_LEVEL)
    if coarse_level <= _FINEST_LEVEL:
        return with_columns(
            points.sparkSession.createDataFrame(coreset.drop("level")), core="true"
        )

    # Each pass aggregates one grid level, then evaluates it and the next coarser levels by rolling up its cells.
    level, levels_to_coarsen = coarse_level, 0
    while not levels_to_coarsen and level > _FINEST_LEVEL:
        steps = range(min(_LEVELS_PER_PASS, level - _FINEST_LEVEL))
        level -= len(steps)
        cell_keys = [
            f"floor({axis} / {literal(2.0**level)}) AS {index}"
            for axis, index in zip("xy", "ij")
        ]
        cells = materialize(
            aggregate(with_columns(points, weight=1), cell_keys, *_CELL_AGGREGATES)
        )
        core_weights = union_by_name(
            *(
                _top_cells_by_weight(
                    _coarsen_cells(cells, step), num_core_cells
                ).selectExpr("sum(weight)")
                for step in steps
            )
        )
        levels_to_coarsen = sum(
            weight < n - floor(share * n) for (weight,) in core_weights.collect()
        )

    cells = _coarsen_cells(cells, levels_to_coarsen)
    core_cells = _top_cells_by_weight(cells, num_core_cells)
    non_core_cells = _coarsen_cells(
        broadcast_join(cells, core_cells, ["i", "j"], "left_anti"),
        coarse_level - level - levels_to_coarsen,
    )
    return union_by_name(
        with_columns(core_cells, core="true"),
        with_columns(non_core_cells, core="false"),
    ).drop("i", "j")


def choose_robust_centers(points: DataFrame, k: int, share: float) -> Centers:
    """Choose `k` centers that cover all but a fraction `share` of the points within a small radius.

    Fits three candidate solutions to the output of `build_weighted_summary` and picks the best on the full
    dataset. The first is a constant-factor approximation on the core; the others are usually tighter.
    """
    summary = build_weighted_summary(points, k, share).toArrow().sort_by("point_id")
    if summary.num_rows <= k:
        return Centers.from_rows(summary, order="point_id")
    core = summary.filter(summary["core"])
    max_outliers = floor(share * sum(summary["weight"].to_pylist()))
    solutions = [
        Centers.from_rows(
            table.take(
                k_center_with_outliers(
                    *to_numpy_columns(table, "x", "y", "weight"),
                    k,
                    max_outliers,
                    radius_factor,
                )
            ),
            "point_id",
        )
        for table, radius_factor in ((core, 3), (core, 1), (summary, 1))
    ]
    return solutions[
        np.argmin(_estimate_squared_radii(points, solutions, max_outliers))
    ]


def _estimate_squared_radii(
    points: DataFrame, solutions: Sequence[Centers], max_outliers: int
) -> list[float]:
    """Estimate each solution's squared radius, excluding `max_outliers` points, to about 0.5% in a single scan."""
    nearest_centers = points.withColumns(
        {f"_fit_{index}": centers.nearest() for index, centers in enumerate(solutions)}
    )
    squared_distances_sql = ", ".join(
        f"_fit_{index}.squared" for index in range(len(solutions))
    )
    squared_distances = nearest_centers.selectExpr(
        f"posexplode(array({squared_distances_sql})) AS (fit, squared)"
    )
    bucket_expr = f"floor(log2(squared) * {_BUCKETS_PER_DOUBLING})"
    histogram = aggregate(
        squared_distances,
        ["fit", bucket_expr],
        "max(squared) AS most",
        "count(*) AS points",
    ).toArrow()
    solution_ids, bucket_max, counts = to_numpy_columns(
        histogram.sort_by([("most", "descending")]), "fit", "most", "points"
    )
    return [
        bucket_max[solution_ids == index][
            np.cumsum(counts[solution_ids == index]) > max_outliers
        ].max(initial=0)
        for index in range(len(solutions))
    ]


def label_centers_and_outliers(
    points: DataFrame, centers: Centers, share: float
) -> DataFrame:
    """Return `(point_id, role, x, y, center_id, distance, radius)` for each 'center' and each 'outlier'.

    `radius` is the exact minimum that leaves at most `floor(share * n)` points uncovered. The
    outliers are the points beyond it.
    """
    assignments = materialize(
        centers.assign(points).selectExpr(
            "point_id", "x", "y", "center_id", "sqrt(squared) AS distance"
        )
    )
    n = assignments.count()
    radius = literal(
        find_kth_largest_values(
            assignments, "distance", [min(n, floor(share * n) + 1)]
        )[0]
        if n
        else 0.0
    )
    return assignments.filter(
        f"distance > {radius} OR point_id = center_id"
    ).selectExpr(
        "point_id",
        "if(point_id = center_id, 'center', 'outlier') AS role",
        "x",
        "y",
        "center_id",
        "distance",
        f"{radius} AS radius",
    )
