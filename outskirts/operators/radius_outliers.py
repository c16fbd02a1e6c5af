"""Outlier detection that uses the radius of a k-center clustering as the distance threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outskirts.functions.sql import with_columns, literal
from outskirts.operators.grid import classify_cells, summarize_cell_classes
from outskirts.operators.joins import lookup
from outskirts.operators.outliers import suspects
from outskirts.operators.traversal import farthest_first_traversal
from outskirts.sources.scratch import materialize


def totals_at_radius(points: DataFrame, radius: float | None, m: int) -> DataFrame:
    """Return one row `(points, sure, uncertain)`. The last two are null at radius 0, where the grid is undefined."""
    if not radius:
        return points.selectExpr(
            "count(*) AS points", "bigint(NULL) AS sure", "bigint(NULL) AS uncertain"
        )
    return summarize_cell_classes(classify_cells(points, radius, m)).drop("cells")


def find_candidates_at_radius(
    points: DataFrame, radius: float | None, m: int
) -> DataFrame:
    """Return the sure and uncertain outlier candidates as `(point_id, radius, cell_class, is_outlier)`.

    Every point is within `radius` of one of the k centers, so there are few cells and fewer candidates.
    These are broadcast, which avoids shuffling the points.
    """
    if not radius:
        points, radius = points.filter("false"), 1.0
    candidates = suspects(points, radius, m)
    return candidates.selectExpr(
        "point_id",
        f"{literal(radius)} AS radius",
        "cell_class",
        f"neighbors < {m} AS is_outlier",
    )


def totals_at_group_radius(
    points: DataFrame, k: int, m: int, by: Sequence[str]
) -> DataFrame:
    """Return `(points, center_ids, radius, sure, uncertain)` per group, using its own farthest-first traversal."""
    clustering_exprs = [
        "picks.point_id AS center_ids",
        "element_at(picks, -1).radius AS radius",
    ]
    clusterings = materialize(
        farthest_first_traversal(points, k, by).selectExpr(*by, *clustering_exprs)
    )
    # Groups with radius 0 use a placeholder distance. Only their point count is kept from the grid totals.
    points_with_d = lookup(
        points,
        clusterings.selectExpr(*by, "if(radius > 0, radius, 1D) AS d"),
        by,
        spread="point_id",
    )
    totals = clusterings.join(
        summarize_cell_classes(classify_cells(points_with_d, "d", m, by), by), list(by)
    )
    totals = with_columns(
        totals,
        sure="if(radius > 0, sure, NULL)",
        uncertain="if(radius > 0, uncertain, NULL)",
    )
    return totals.selectExpr(*by, "points", "center_ids", "radius", "sure", "uncertain")
