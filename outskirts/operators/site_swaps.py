"""Improve a site selection by swap-based local search (Teitz and Bart, 1968) and bound the optimal coverage.

An early greedy pick is often made redundant by later ones. The gain of every swap follows from three
sums over the regions of `site_selection` (Resende and Werneck, 2007): the coverage a closed site would add,
the exclusive coverage of an open site, and how much of the latter the closed site would recover. The last is
zero unless their discs overlap, so each swap needs one pass over the regions and no cross join of the sites.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from outskirts.functions.sql import aggregate, create_literal_df, with_columns
from outskirts.operators.joins import broadcast_join
from outskirts.operators.site_selection import top_sites_by_gain, listed, total_weight
from outskirts.sources.scratch import materialize, scratch_scope

_SWAP_SCHEMA = "swap int, closed_id long, opened_id long, site_ids array<long>, covered long, upper_bound long"


def swap_sites(regions: DataFrame, site_ids: Iterable[int]) -> DataFrame:
    """Return `(swap, closed_id, opened_id, site_ids, covered, upper_bound)` for each step to a local optimum.

    Swap 0 is the initial selection. Each later row applies the swap with the highest gain, until none
    improves coverage. Ties are broken by smallest id to open, then to close. No selection of the same
    size covers more than `upper_bound` points, so a row that reaches it is optimal.

    `regions` should be the materialized output of `compute_coverage_regions`. A site that appears in no
    region covers nothing. Empty `site_ids` returns no rows.
    """
    spark = regions.sparkSession
    selected_ids = sorted(set(site_ids))
    if not selected_ids:
        return create_literal_df(spark, _SWAP_SCHEMA, [])
    covered = total_weight(
        regions.filter(f"arrays_overlap(sites, {listed(selected_ids)})")
    )
    steps = [(None, None, selected_ids, covered)]
    while swap := _find_best_swap(regions, selected_ids):
        selected_ids = sorted({*selected_ids, swap.opened_id} - {swap.closed_id})
        covered = covered + swap.gain
        steps.append((swap.closed_id, swap.opened_id, selected_ids, covered))
    upper_bound = _coverage_upper_bound(regions, selected_ids)
    return create_literal_df(
        spark, _SWAP_SCHEMA, [(i, *step, upper_bound) for i, step in enumerate(steps)]
    )


def _with_covering_sites(regions: DataFrame, selected_ids: list[int]) -> DataFrame:
    """Keep regions in range of any site and add a `holders` column listing the open sites that cover them."""
    return with_columns(
        regions.filter("size(sites) > 0"),
        holders=f"array_intersect(sites, {listed(selected_ids)})",
    )


def _find_best_swap(regions: DataFrame, selected_ids: list[int]) -> Row | None:
    """Return the best swap as `(gain, opened_id, closed_id)`, or None if no swap improves coverage."""
    affected_regions = _with_covering_sites(regions, selected_ids).filter(
        "size(holders) <= 1"
    )
    site_regions = affected_regions.selectExpr(
        "explode(sites) AS opened_id", "get(holders, 0) AS holder", "weight"
    )
    with scratch_scope():
        overlap_weights = materialize(
            aggregate(site_regions, ["opened_id", "holder"], "sum(weight) AS weight")
        )
        candidates = aggregate(
            broadcast_join(
                overlap_weights,
                _compute_closure_costs(overlap_weights, selected_ids),
                ["holder"],
                null_safe=True,
            ),
            ["opened_id"],
            "sum(if(holder IS NULL, weight, 0)) AS added",
            "min(struct(alone - if(holder IS NULL, 0, weight) AS lost, closed_id)) AS cheapest",
        )
        swaps = candidates.selectExpr(
            "added - cheapest.lost AS gain", "opened_id", "cheapest.closed_id"
        )
        return swaps.filter("gain > 0").orderBy(swaps.gain.desc(), "opened_id").first()


def _compute_closure_costs(
    overlap_weights: DataFrame, selected_ids: list[int]
) -> DataFrame:
    """Return `(holder, closed_id, alone)` with the number of points that each open site covers exclusively.

    An extra row with a null `holder` names the cheapest site to close, as the fallback for candidates
    that overlap no better option.
    """
    exclusive_weights = overlap_weights.filter("opened_id = holder").select(
        "holder", "weight"
    )
    closure_costs = dict.fromkeys(selected_ids, 0) | dict(exclusive_weights.collect())
    closed_id_by_holder = {None: min(selected_ids, key=closure_costs.get)} | dict(
        zip(selected_ids, selected_ids)
    )
    rows = [
        (holder, site_id, closure_costs[site_id])
        for holder, site_id in closed_id_by_holder.items()
    ]
    return create_literal_df(
        overlap_weights.sparkSession, "holder long, closed_id long, alone long", rows
    )


def _coverage_upper_bound(regions: DataFrame, selected_ids: list[int]) -> int:
    """Return an upper bound on the points covered by any selection of the same size.

    Assume some regions are fully covered. Coverage of the rest is at most the sum of the top sites' gains,
    ignoring overlap. Applying this to regions with at least 0, 1 or 2 open sites gives three bounds,
    and the tightest is returned.
    """
    coverable_regions = _with_covering_sites(regions, selected_ids)

    def compute_bound(min_open_sites: int) -> int:
        top_sites = top_sites_by_gain(
            coverable_regions.filter(f"size(holders) < {min_open_sites}"),
            len(selected_ids),
        )
        return total_weight(
            coverable_regions.filter(f"size(holders) >= {min_open_sites}")
        ) + sum(site.gain for site in top_sites)

    return min(map(compute_bound, range(3)))
