"""Select which candidate sites to open and assign each point to its nearest open site."""

from pyspark.sql import DataFrame

from outskirts.arguments import validate_count
from outskirts.functions.geometry import is_valid_point
from outskirts.functions.sql import aggregate, with_columns, literal
from outskirts.operators.site_selection import (
    compute_coverage_regions,
    listed,
    select_sites_greedily,
)
from outskirts.operators.site_swaps import swap_sites
from outskirts.operators.sites import assign_nearest_site
from outskirts.sources.reports import write_report
from outskirts.sources.scratch import materialize, scratch_scope


def run_site_plan(
    points: DataFrame, sites: DataFrame, k: int, radius: float, *, output: str
) -> DataFrame:
    """Open up to `k` sites greedily, improve them by swaps, and return `(site_id, covered, uncovered, reach)`.

    Each point is assigned to its nearest open site (ties: smallest id) and is covered if strictly closer than
    `radius`. `reach` is the distance to a site's farthest assigned point. If no site covers any point, none
    opens and all points are assigned to a null site. Rows with invalid coordinates are ignored in both tables.

    Writes the greedy `picks`, the `swaps`, all `points` with their site, and the returned `sites`.
    A rerun overwrites them. The input points are scanned twice, regardless of the number of picks and swaps.
    """
    validate_count(k=k)
    points = points.filter(is_valid_point())
    sites = sites.filter(is_valid_point())
    with scratch_scope():
        regions = materialize(compute_coverage_regions(points, sites, radius))
        picks = write_report(select_sites_greedily(regions, k), f"{output}/picks")
        swaps = write_report(
            swap_sites(regions, [pick.site_id for pick in picks.collect()]),
            f"{output}/swaps",
        )
        last_swap = swaps.orderBy(swaps.swap.desc()).first()
        open_sites = sites.filter(
            f"array_contains({listed(last_swap.site_ids if last_swap else [])}, site_id)"
        )
        is_covered_expr = f"nvl(sqrt(squared) < {literal(radius)}, false)"
        assignments = with_columns(
            assign_nearest_site(points, open_sites),
            distance="sqrt(squared)",
            is_covered=is_covered_expr,
        ).drop("squared")
        assignments = write_report(assignments, f"{output}/points")
    coverage_aggs = [
        "count_if(is_covered) AS covered",
        "count_if(NOT is_covered) AS uncovered",
        "max(distance) AS reach",
    ]
    return write_report(
        aggregate(assignments, ["site_id"], *coverage_aggs), f"{output}/sites"
    )
