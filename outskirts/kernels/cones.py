"""Partitioning of the plane around a point into seven cones.

Each cone spans less than 60 degrees, so for any two points in the same cone, the farther point is
closer to the nearer point than to the apex (Yao, 1982).
"""

import numpy as np

NUM_CONES = 7

# Cone edges are rotated away from the axes and diagonals. Collinear points along an edge would have bounding
# boxes that straddle it, and a search of the empty side would have to scan all of them.
_CONE_ANGLES = 2 * np.pi * (np.arange(NUM_CONES) + 1 / 16) / NUM_CONES
_NORMAL_X = -np.sin(_CONE_ANGLES)
_NORMAL_Y = np.cos(_CONE_ANGLES)


def cone_membership(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    """Return a mask per cone of the points it contains, given their offsets from the apex.

    Every point is in at least one cone.
    """
    signed_dist = _NORMAL_X[:, None] * dx + _NORMAL_Y[:, None] * dy
    return (signed_dist >= 0) & (np.roll(signed_dist, -1, axis=0) <= 0)


def overlap(
    cone: np.ndarray,
    dx: tuple[np.ndarray, np.ndarray],
    dy: tuple[np.ndarray, np.ndarray],
) -> tuple:
    """Return whether each box may intersect a cone, and whether it is fully contained in it.

    `dx` and `dy` are the offsets of the box sides from the apex. Rounding is monotonic, so both results
    are exactly consistent with `cone_membership`.
    """
    may_intersect = is_contained = True
    for edge, sign in ((cone, 1), ((cone + 1) % NUM_CONES, -1)):
        normal_x, normal_y = sign * _NORMAL_X[edge], sign * _NORMAL_Y[edge]
        x_terms = [normal_x * side for side in dx]
        y_terms = [normal_y * side for side in dy]
        may_intersect = may_intersect & (
            np.maximum(*x_terms) + np.maximum(*y_terms) >= 0
        )
        is_contained = is_contained & (np.minimum(*x_terms) + np.minimum(*y_terms) >= 0)
    return may_intersect, is_contained
