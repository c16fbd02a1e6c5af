"""Hierarchical heavy hitters (Cormode, Korn, Muthukrishnan and Srivastava, 2003) over nested grid cells.

Only a large cell, one that contains at least a fraction `phi` of all points, can be heavy. Each level has at most
`1 / phi` large cells, and each has a large parent. They are found top-down, several
levels per scan, so the points are never shuffled and the number of groups per scan is bounded.
Heavy cells are then found bottom-up by discounting heavy descendants, using only the large cells.
"""

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from outskirts.arguments import validate_fraction
from outskirts.functions.sql import (
    aggregate,
    create_literal_df,
    explode_literals,
    with_columns,
    literal,
    union_by_name,
)
from outskirts.operators.grid import with_cell
from outskirts.operators.joins import with_size_bound, lookup, pin

# Each scan descends as many levels as it can while the large cells' descendants stay below this count.
CELLS_PER_SCAN = 1 << 21

_QUADRANTS = 4
_MAX_LEVEL = 63
_COLUMNS = ("level", "i", "j", "size", "residual")
_HEAVY = ", ".join(f"{name} long" for name in _COLUMNS)
_ANCESTOR = ("ancestor_i", "ancestor_j")


def hierarchical_heavy_cells(
    points: DataFrame, d: float, phi: float, top_level: int
) -> DataFrame:
    """Return `(level, i, j, size, residual)` for the heavy cells at levels 0 through `top_level`.

    Level 0 is the outlier grid for `d`, and each higher level doubles the cell side. A cell's `residual`
    counts its points that are not in a heavy cell of a lower level. The cell is heavy if that is at least
    a fraction `phi` of all points. No point counts toward two heavy cells, so there are at most `1 / phi` rows.
    """
    validate_fraction(phi=phi)
    if top_level not in range(_MAX_LEVEL + 1):
        raise ValueError(
            f"top_level must be a whole number from 0 to {_MAX_LEVEL}, got {top_level!r}"
        )
    cells = with_cell(points, d).selectExpr("i", "j")
    ((num_points, max_index),) = cells.selectExpr(
        "count(*)", "nvl(max(greatest(i, ~i, j, ~j)), 0)"
    ).collect()
    threshold = float(phi) * num_points
    heavy_cells = create_literal_df(points.sparkSession, _HEAVY, [])
    for levels, large_cells in reversed(
        list(
            _iter_large_cell_bands(cells, threshold, top_level, max_index.bit_length())
        )
    ):
        heavy_cells = pin(
            union_by_name(
                heavy_cells,
                _find_heavy_cells_in_band(large_cells, heavy_cells, levels, threshold),
            )
        )
    return with_columns(heavy_cells.filter(f"level <= {top_level}"), level="int(level)")


def _with_ancestor(cells: DataFrame, steps: int | str) -> DataFrame:
    return with_columns(
        cells,
        **{
            name: f"shiftright({index_col}, int({steps}))"
            for name, index_col in zip(_ANCESTOR, "ij")
        },
    )


def _roll_up(cells: DataFrame, steps: int | str, total: str, *by: str) -> DataFrame:
    """Aggregate cells into their ancestors `steps` levels up."""
    ancestor_keys = [
        f"{name} AS {index_col}" for name, index_col in zip(_ANCESTOR, "ij")
    ]
    return aggregate(_with_ancestor(cells, steps), [*by, *ancestor_keys], total)


def _iter_large_cell_bands(
    cells: DataFrame, threshold: float, top_level: int, quadrant_level: int
) -> Iterator[tuple[range, DataFrame]]:
    """Yield bands of levels top-down, each with its cells `(level, i, j, size)` that meet the threshold.

    At `quadrant_level` and above, the only cells are the four quadrants.
    """
    candidate_cells = cells
    num_parents = _QUADRANTS
    parent_level = max(top_level, quadrant_level) + 1
    while num_parents and parent_level:
        depth = max(int(math.log(CELLS_PER_SCAN / num_parents, 4)), 1)
        levels = range(max(min(parent_level, quadrant_level) - depth, 0), parent_level)
        base_cells = _roll_up(candidate_cells, levels[0], "count(*) AS size")
        cell_sizes = _roll_up(
            with_columns(base_cells, level=explode_literals(levels)),
            f"level - {levels[0]}",
            "sum(size) AS size",
            "level",
        )
        large_cells = pin(cell_sizes.filter(f"size >= {literal(threshold)}"))
        yield levels, large_cells
        parents = (
            large_cells.filter(f"level = {levels[0]}").select("i", "j").toDF(*_ANCESTOR)
        )
        num_parents = parents.count()
        parent_level = levels[0]
        if (sized_parents := with_size_bound(num_parents, parents)).is_small:
            candidate_cells = lookup(
                _with_ancestor(cells, parent_level),
                sized_parents,
                _ANCESTOR,
                "left_semi",
            )


def _find_heavy_cells_in_band(
    large_cells: DataFrame,
    lower_heavy_cells: DataFrame,
    levels: range,
    threshold: float,
) -> DataFrame:
    """Find the heavy cells of one band, grouping its large cells by their ancestor at the band's highest level."""

    def discount_subtree(subtree: pa.Table) -> pa.Table:
        discounts, heavy_rows = Counter(), []
        for row in (
            subtree.sort_by([("level", "ascending"), ("residual", "ascending")])
            .select(_COLUMNS)
            .to_pylist()
        ):
            level, i, j, size, lower_band_discount = row.values()
            if size is None:
                discounts[level, i, j] = lower_band_discount
                continue
            if (residual := size - discounts[level, i, j]) >= threshold:
                heavy_rows.append(row | {"residual": residual})
                discounts[level, i, j] = size
            discounts[level + 1, i >> 1, j >> 1] += discounts[level, i, j]
        return pa.Table.from_pylist(
            heavy_rows, pa.schema(dict.fromkeys(_COLUMNS, pa.int64()))
        )

    lower_band_discounts = with_columns(
        _roll_up(
            lower_heavy_cells, f"{levels[0]} - level", "sum(residual) AS residual"
        ),
        level=levels[0],
    )
    subtrees = _with_ancestor(
        union_by_name(large_cells, lower_band_discounts), f"{levels[-1]} - level"
    )
    return subtrees.groupBy(*_ANCESTOR).applyInArrow(discount_subtree, _HEAVY)
