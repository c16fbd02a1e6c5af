"""Greedy maximum coverage: select which candidate sites `(site_id, x, y)` to open.

Points covered by the same sites are interchangeable, so one scan aggregates them into weighted regions,
the faces of the arrangement of the sites' discs. The number of regions depends only on the sites, and
selection runs entirely on them. Greedy selection achieves at least 1 - 1/e of the optimal coverage
(Nemhauser, Wolsey and Fisher, 1978).
"""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, islice

from pyspark.sql import DataFrame, Row

from outskirts.arguments import validate_count, validate_distance
from outskirts.functions.geometry import distance
from outskirts.functions.sql import aggregate, create_literal_df, literal
from outskirts.operators.joins import lookup, store
from outskirts.operators.proximity import (
    BLOCK_KEYS,
    deduplicate_locations,
    replicate_to_nearby_blocks,
    with_block,
)
from outskirts.sources.scratch import materialize

# Number of candidate sites evaluated per pass over the regions. n discs divide the plane into about n * n faces,
# which bounds the rows collected to the driver in each pass.
SHORTLIST = 64


def compute_coverage_regions(
    points: DataFrame, sites: DataFrame, radius: float
) -> DataFrame:
    """Return `(sites, weight)` point counts, grouped by the set of sites strictly within `radius`.

    Sites at the same location are deduplicated to the smallest id. Points not covered by any site have
    an empty list. Points are shuffled only if there are too many sites to broadcast.
    """
    validate_distance(radius=radius)
    replicated_sites = replicate_to_nearby_blocks(
        deduplicate_locations(
            sites.selectExpr("bigint(site_id) AS point_id", "x", "y")
        ),
        radius,
    )
    sites_by_block = aggregate(
        replicated_sites,
        BLOCK_KEYS,
        "sort_array(collect_list(struct(point_id AS id, x, y))) AS nearby",
    )
    points_with_block = with_block(points.selectExpr("point_id", "x", "y"), radius)
    covering_sites_sql = f"filter(nearby, site -> {distance('x', 'y', 'site.x', 'site.y')} < {literal(radius)}).id"
    joined = lookup(
        points_with_block, store(sites_by_block), BLOCK_KEYS, "left", spread="point_id"
    )
    return aggregate(
        joined.selectExpr(f"nvl({covering_sites_sql}, array()) AS sites"),
        ["sites"],
        "count(*) AS weight",
    )


def select_sites(
    points: DataFrame, sites: DataFrame, k: int, radius: float
) -> DataFrame:
    """Return `(pick, site_id, gained, uncovered)` for up to `k` sites, each covering the most remaining points.

    Ties are broken by smallest id, and selection stops early once no site adds coverage. `uncovered`
    counts the points not yet covered by a selected site, including those out of range of every site.
    """
    validate_count(k=k)
    return select_sites_greedily(
        materialize(compute_coverage_regions(points, sites, radius)), k
    )


def select_sites_greedily(regions: DataFrame, k: int) -> DataFrame:
    """Compute the result of `select_sites` from the materialized output of `compute_coverage_regions`."""
    total = total_weight(regions)
    gains = dict(islice(_iter_greedy_picks(regions), k))
    uncovered = (total - covered for covered in accumulate(gains.values()))
    rows = zip(range(1, k + 1), gains, gains.values(), uncovered)
    return create_literal_df(
        regions.sparkSession,
        "pick int, site_id long, gained long, uncovered long",
        rows,
    )


def total_weight(regions: DataFrame) -> int:
    """Return the total number of points in `regions`."""
    return regions.selectExpr("nvl(sum(weight), 0)").first()[0]


def top_sites_by_gain(regions: DataFrame, count: int) -> list[Row]:
    """Return `(site_id, gain)` for the `count` sites that cover the most points in `regions`, highest gain first."""
    site_gains = aggregate(
        regions.selectExpr("explode(sites) AS site_id", "weight"),
        ["site_id"],
        "sum(weight) AS gain",
    )
    return site_gains.orderBy(site_gains.gain.desc(), "site_id").take(count)


def listed(site_ids: list[int]) -> str:
    """Return a SQL array literal of site ids."""
    return f"CAST(array({', '.join(map(literal, site_ids))}) AS array<bigint>)"


def _iter_greedy_picks(regions: DataFrame) -> Iterator[tuple[int, int]]:
    """Yield `(site_id, gain)` in greedy order until no site adds coverage.

    Marginal gains never increase, so picks from the shortlist are exact as long as they outrank the
    last known gain of the best excluded site. The regions are rescanned only when that no longer holds.
    """
    selected_ids: list[int] = []
    while True:
        uncovered_regions = regions.filter(
            f"NOT arrays_overlap(sites, {listed(selected_ids)})"
        )
        top_sites = top_sites_by_gain(uncovered_regions, SHORTLIST + 1)
        if not top_sites:
            return
        shortlist, excluded_sites = [
            row.site_id for row in top_sites[:SHORTLIST]
        ], top_sites[SHORTLIST:]
        local_regions = aggregate(
            uncovered_regions,
            [f"array_intersect(sites, {listed(shortlist)})"],
            "sum(weight)",
        ).collect()
        for site_id, gain in _iter_local_greedy_picks(local_regions):
            if any(
                (-excluded.gain, excluded.site_id) < (-gain, site_id)
                for excluded in excluded_sites
            ):
                break
            selected_ids.append(site_id)
            yield site_id, gain
        if not excluded_sites:
            return


def _iter_local_greedy_picks(
    regions: list[tuple[list[int], int]],
) -> Iterator[tuple[int, int]]:
    """Yield `(site_id, gain)` in greedy order from `(sites, weight)` rows collected to the driver."""
    gains = Counter()
    for site_ids, weight in regions:
        gains.update(dict.fromkeys(site_ids, weight))
    while gains := +gains:
        best_id = min(gains, key=lambda site_id: (-gains[site_id], site_id))
        yield best_id, gains[best_id]
        for site_ids, weight in regions:
            if best_id in site_ids:
                gains.subtract(dict.fromkeys(site_ids, weight))
        regions = [region for region in regions if best_id not in region[0]]
