"""Exact Euclidean minimum spanning tree (MST) of 2D points, and single-linkage clustering at any distance.

Every MST edge joins a location to its nearest neighbor in one of its cones (`kernels.cones`).
Each block of a `PointIndex` finds these edges among its own entries and keeps only their spanning forest.
Cones that extend into other blocks are also searched there. This leaves little more than one edge per
location, however far apart the locations are. Each block also confirms most of its edges as final, so
Borůvka's algorithm (`spanning_forest`) only runs on edges between locations near block boundaries.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outskirts.arguments import validate_distance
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
from outskirts.kernels.boxtree import first_k_sorted_mask
from outskirts.kernels.components import (
    contract_internal_edges,
    minimum_spanning_forest_rows,
)
from outskirts.kernels.cones import NUM_CONES
from outskirts.operators.components import connected_components
from outskirts.operators.joins import lookup, store
from outskirts.operators.point_index import PointIndex, ProbeRouting
from outskirts.operators.proximity import deduplicate_locations, join_location_results
from outskirts.operators.spanning_forest import minimum_spanning_forest
from outskirts.sources.scratch import materialize

# Distances from a far point to two close points can round to the same value, so a cone's nearest neighbor cannot
# prune that point. The neighbor is trusted up to 2^88 times its squared distance; the cone is searched again beyond that.
_PRECISION_BITS = 88
_MIN_EXPONENT = -1074
_NO_BLOCK = -1
# Thin blocks never lie entirely inside a cone, so their bounding boxes cannot bound the search radius.
# Searching the nearest few blocks first provides that bound.
_BLOCK_SEARCH_LIMITS = (2, 16)

# One row per location and cone. `note` encodes the cone index and the minimum squared distance to search.
# `other_id` is the nearest neighbor found so far and `weight` is its squared distance, or infinity if there is none.
_SEARCH_SCHEMA = (
    "point_id long, x double, y double, note long, weight double, other_id long"
)
_EDGE_COLUMNS = (
    "least(point_id, other_id) AS id_a",
    "greatest(point_id, other_id) AS id_b",
    "weight",
)


def spanning_tree(points: DataFrame) -> DataFrame:
    """Return the minimum spanning tree of all locations as `(id_a, id_b, distance)` edges with `id_a < id_b`.

    Coincident points are deduplicated to the smallest id. Pairs are ordered by squared distance in double
    precision, then by their ids. A pair is a tree edge unless earlier pairs already connect its endpoints.
    """
    candidate_edges = find_candidate_edges(PointIndex(points))
    tree = union_by_name(
        candidate_edges.filter("a IS NULL"),
        minimum_spanning_forest(candidate_edges.filter("a IS NOT NULL"), "a", "b"),
    )
    return tree.selectExpr("id_a", "id_b", "sqrt(weight) AS distance")


def single_linkage_clusters(points: DataFrame, tree: DataFrame, d: float) -> DataFrame:
    """Return `(point_id, cluster_id)` by cutting the points' materialized spanning tree at distance `d`.

    `cluster_id` is the smallest id reachable through edges shorter than `d`.
    """
    validate_distance(d=d)
    short_edges = tree.filter(f"distance < {literal(d)}").selectExpr(
        "id_a AS a", "id_b AS b"
    )
    # A point with a unique location is its own tree node, so only duplicate locations need a lookup.
    duplicate_locations = (
        deduplicate_locations(points)
        .filter("weight > 1")
        .selectExpr("x", "y", "point_id AS node")
    )
    nodes = join_location_results(
        points.selectExpr("point_id", "x", "y"), duplicate_locations, "left"
    )
    nodes = nodes.selectExpr("point_id", "nvl(node, point_id) AS node")
    labeled = lookup(
        nodes,
        store(connected_components(short_edges)),
        ["node"],
        "left",
        spread="point_id",
    )
    return labeled.selectExpr("point_id", "nvl(component, node) AS cluster_id")


def single_linkage_profile(tree: DataFrame, distances: Sequence[float]) -> DataFrame:
    """Return `(d, clusters, next_link)` with the number of clusters formed by tree edges shorter than each `d`.

    `next_link` is the distance between the two closest clusters, or null if there is only one. The
    clustering is the same for any threshold from `d` up to `next_link`. A tree without edges returns no rows.
    """
    edges_with_threshold = with_columns(
        tree, d=explode_literals(sorted(set(map(float, distances))))
    )
    next_link_sql = "min(distance) FILTER (WHERE distance >= d) AS next_link"
    return aggregate(
        edges_with_threshold,
        ["d"],
        "1 + count_if(distance >= d) AS clusters",
        next_link_sql,
    )


def find_candidate_edges(index: PointIndex) -> DataFrame:
    """Return a sparse graph `(id_a, id_b, weight, a, b)`, weighted by squared distance, that contains the entries' MST.

    Edges with null `a` and `b` are confirmed MST edges. For the others, `a` and `b` identify the
    endpoints' connected components under the confirmed edges.
    """
    if index.size < 2:
        return create_literal_df(
            index.entries().sparkSession,
            "id_a long, id_b long, weight double, a long, b long",
            [],
        )
    directory = index.directory()
    schema = (
        f"{_SEARCH_SCHEMA}, home long, linked boolean, open boolean, a long, b long"
    )
    trusted_from = math.ldexp(index.squared_extent(), 1 - _PRECISION_BITS)
    local_results = materialize(
        index.map_blocks(
            lambda *block_args: _search_local_block(
                *block_args, directory, trusted_from
            ),
            schema,
        )
    )

    remote_results = [
        _search_remote_blocks(index, directory, local_results.filter("open"))
    ]
    completed = union_by_name(remote_results[0], local_results.filter("NOT open"))
    while not (
        untrusted := completed.filter(f"weight < {literal(trusted_from)}")
    ).isEmpty():
        remote_results.append(
            completed := _search_remote_blocks(
                index, directory, _build_follow_up_searches(untrusted)
            )
        )
    # An MST edge is found from both endpoints. An endpoint that searched remote blocks is its own component's label.
    cross_block_edges = aggregate(
        union_by_name(*remote_results).filter("elsewhere"),
        _EDGE_COLUMNS,
        "min(point_id) AS a",
        "max(point_id) AS b",
    )
    return union_by_name(
        local_results.filter("linked").selectExpr(*_EDGE_COLUMNS, "a", "b"),
        cross_block_edges.filter("a != b"),
    )


def _decode_cone_and_lower_bound(note: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    biased_exponent, cone = np.divmod(note, NUM_CONES)
    return cone, np.where(
        biased_exponent > 0, np.ldexp(1.0, biased_exponent - 1 + _MIN_EXPONENT), 0
    )


def _build_follow_up_searches(searches: DataFrame) -> DataFrame:
    """Restart each cone search at the distance beyond which its current nearest neighbor is no longer trusted."""
    exponent_sql = f"nvl(floor(log2(weight)) + {_PRECISION_BITS}, {_MIN_EXPONENT})"
    note_sql = (
        f"note % {NUM_CONES} + {NUM_CONES} * ({exponent_sql} + {1 - _MIN_EXPONENT})"
    )
    return with_columns(searches, note=note_sql, weight="double('inf')", home=_NO_BLOCK)


def _route_searches(
    searches: pa.Table, directory: BlockDirectory, at_most: int | None = None
) -> Iterator[ProbeRouting]:
    """Route each search to the remote blocks that may hold an equally close or closer point in its cone, nearest first."""
    x, y, note, weight, home_block = to_numpy_columns(
        searches, "x", "y", "note", "weight", "home"
    )
    row, block, radius = directory.facing(
        x,
        y,
        *_decode_cone_and_lower_bound(note),
        np.sqrt(weight),
        at_most and at_most + 1,
    )
    row, block = row[block != home_block[row]], block[block != home_block[row]]
    if at_most:
        row, block = (
            row[within_limit := first_k_sorted_mask(row, at_most)],
            block[within_limit],
        )
    yield ProbeRouting(row, block, radius[row], note[row])


def _search_local_block(
    block_id: int, block: BlockIndex, directory: BlockDirectory, trusted_from: float
) -> pa.Table:
    """Search all cones of a block's entries locally, keeping local forest edges (`linked`) and unfinished searches.

    For edges that an unfinished search could still replace, `a` and `b` hold the endpoints' components.
    """
    ids, x, y = to_numpy_columns(block.entries, "point_id", "x", "y")
    weight, neighbor = block.nearest_in_all_cones()

    def build_searches(row: np.ndarray, cone: np.ndarray) -> pa.Table:
        result_columns = dict(
            weight=weight[row, cone],
            other_id=ids[neighbor[row, cone]],
            home=np.full(len(row), block_id),
        )
        return pa.table(
            dict(point_id=ids[row], x=x[row], y=y[row], note=cone, **result_columns)
        )

    is_untrusted = weight < trusted_from
    needs_remote_search = np.zeros(weight.shape, bool)
    for rows in block.pieces():
        boundary_rows = rows[
            directory.reaches_out(
                x[rows], y[rows], np.sqrt(weight[rows].max(axis=1)), block_id
            )
        ]
        row, cone = np.repeat(boundary_rows, NUM_CONES), np.tile(
            np.arange(NUM_CONES), len(boundary_rows)
        )
        routed = next(
            _route_searches(build_searches(row, cone), directory, at_most=1)
        ).row
        needs_remote_search[row[routed], cone[routed]] = True
    forest_edges = _build_local_forest(
        block, weight, neighbor, is_untrusted.any(axis=1)
    )
    is_unfinished = needs_remote_search | is_untrusted
    a, b = contract_internal_edges(
        forest_edges // NUM_CONES,
        neighbor.take(forest_edges),
        is_unfinished.any(axis=1),
    )
    output_indices = np.concatenate(
        [
            forest_edges,
            np.setdiff1d(
                np.flatnonzero(is_unfinished), forest_edges, assume_unique=True
            ),
        ]
    )
    a, b = (
        np.pad(labels, (0, len(output_indices) - len(forest_edges)))
        for labels in (a, b)
    )
    component_columns = dict(
        a=pa.array(ids[a], mask=a == b), b=pa.array(ids[b], mask=a == b)
    )
    is_forest_edge = np.arange(len(output_indices)) < len(forest_edges)
    return with_numpy_columns(
        build_searches(*np.divmod(output_indices, NUM_CONES)),
        linked=is_forest_edge,
        open=needs_remote_search.take(output_indices),
        **component_columns,
    )


def _build_local_forest(
    block: BlockIndex,
    weight: np.ndarray,
    neighbor: np.ndarray,
    has_untrusted_cone: np.ndarray,
) -> np.ndarray:
    """Return the edges of a block's spanning forest as flat indices `row * NUM_CONES + cone`, in edge order.

    A forest edge is found from both endpoints unless one of them has an untrusted cone. Each chunk
    drops the edges that form a cycle within it, so only about one edge per entry is held in memory.
    """

    def select_forest_edges(searches: np.ndarray) -> np.ndarray:
        endpoints = (searches // NUM_CONES).astype(neighbor.dtype), neighbor.take(
            searches
        )
        edges = pa.table(
            dict(
                weight=weight.take(searches),
                a=np.minimum(*endpoints),
                b=np.maximum(*endpoints),
                search=searches,
            )
        )
        return minimum_spanning_forest_rows(edges, ("weight", "a", "b"), "a", "b")[
            "search"
        ].to_numpy()

    def build_chunk_forest(rows: np.ndarray) -> np.ndarray:
        targets, sources = neighbor[rows], rows[:, None]
        is_mutual = (sources < targets) & (neighbor[targets] == sources[:, None]).any(
            axis=2
        )
        chunk_row, cone = np.nonzero(
            (is_mutual | has_untrusted_cone[targets]) & (weight[rows] < np.inf)
        )
        return select_forest_edges(rows[chunk_row] * NUM_CONES + cone)

    return select_forest_edges(
        np.concatenate([build_chunk_forest(rows) for rows in block.pieces()])
    )


def _search_remote_blocks(
    index: PointIndex, directory: BlockDirectory, searches: DataFrame
) -> DataFrame:
    """Update materialized `searches` with the nearest neighbor across all blocks, flagging remote matches as `elsewhere`."""

    def search_block(block: BlockIndex, block_probes: pa.Table) -> pa.Table:
        x, y, note, radius = to_numpy_columns(block_probes, "x", "y", "note", "reach")
        weight, other_id = block.nearest_in_cone(
            x, y, *_decode_cone_and_lower_bound(note), radius
        )
        return with_numpy_columns(
            block_probes.drop_columns("reach"), weight=weight, other_id=other_id
        ).filter(weight < np.inf)

    num_searches = searches.count()
    search_keys = ["point_id", "x", "y", "note"]
    bounded_searches = searches
    for max_blocks in _BLOCK_SEARCH_LIMITS:
        nearby_results = index.visit(
            bounded_searches,
            num_searches,
            partial(_route_searches, directory=directory, at_most=max_blocks),
            search_block,
            _SEARCH_SCHEMA,
        )
        bounded_searches = materialize(
            aggregate(
                union_by_name(bounded_searches, nearby_results),
                search_keys,
                "min(weight) AS weight",
                "max(home) AS home",
            )
        )
    remote_results = index.visit(
        bounded_searches,
        num_searches,
        partial(_route_searches, directory=directory),
        search_block,
        _SEARCH_SCHEMA,
    )
    best_match_sql = "min(struct(weight, other_id, home IS NULL AS elsewhere)) AS best"
    nearest = aggregate(
        union_by_name(searches, remote_results), search_keys, best_match_sql
    )
    return materialize(nearest.selectExpr("* EXCEPT (best)", "best.*"))
