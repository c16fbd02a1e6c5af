"""SQL expressions for 2D distances and grid cells."""

import math

from outskirts.arguments import validate_count, validate_distance
from outskirts.functions.sql import SqlArgument, literal

MAX_COORDINATE = 1e9

# With a cell side of d / (2 * sqrt(2)), the entire 3x3 block is within d of any point in its center cell,
# and everything outside the 7x7 block is farther than d.
CELLS_PER_DISTANCE = 2 * math.sqrt(2)


def is_valid_point(x: str = "x", y: str = "y") -> str:
    """Return a predicate for valid coordinates. It is false or null for null, NaN, infinite or out-of-range values."""
    bounds = f"BETWEEN {literal(-MAX_COORDINATE)} AND {literal(MAX_COORDINATE)}"
    return f"({x} {bounds} AND {y} {bounds})"


def is_valid_vector(vector: str) -> str:
    """Return a predicate that is true for a non-empty double array of valid coordinates, else false or null."""
    return f"(size({vector}) > 0 AND forall({vector}, element -> abs(element) <= {literal(MAX_COORDINATE)}))"


def squared_distance(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return SQL for the squared Euclidean distance in double precision."""
    return f"(({x1} - {x2}) * ({x1} - {x2}) + ({y1} - {y2}) * ({y1} - {y2}))"


def distance(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return SQL for the Euclidean distance.

    Always compare this with d. Comparing the squared distance with d * d introduces rounding error.
    """
    return f"sqrt{squared_distance(x1, y1, x2, y2)}"


def cell_index(
    coordinate: str, d: SqlArgument, cells_per_distance: float = CELLS_PER_DISTANCE
) -> str:
    """Return SQL for a coordinate's grid index, rounded down, with a cell side of `d / cells_per_distance`."""
    if not isinstance(d, str):
        validate_distance(d=d)
    return (
        f"floor(({coordinate}) / ({literal(d)} / {literal(float(cells_per_distance))}))"
    )


def cell_class(m: SqlArgument) -> str:
    """Return SQL for the outlier class of a cell's points, based on its neighborhood counts `n3` and `n7`."""
    if not isinstance(m, str):
        validate_count(m=m)
    threshold = literal(m)
    return f"CASE WHEN n7 <= {threshold} THEN 'sure' WHEN n3 <= {threshold} THEN 'uncertain' ELSE 'inlier' END"
