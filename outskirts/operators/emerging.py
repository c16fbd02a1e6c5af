"""Classify a batch of incoming points as known, noise or members of an emerging cluster.

Neighbors are counted in bulk and linked through one representative of each dense group (see `searches`),
so no step enumerates the pairs within a dense group, whether its points are stored or incoming.
"""

from pyspark.sql import DataFrame

from outskirts.arguments import validate_count, validate_distance
from outskirts.functions.sql import aggregate, with_columns, union_by_name
from outskirts.operators.components import merge_partial_components
from outskirts.operators.joins import lookup, prefilter_by_keys, store
from outskirts.operators.point_index import PointIndex
from outskirts.operators.proximity import (
    BLOCK_KEYS,
    replicate_to_nearby_blocks,
    join_location_results,
    with_block,
)
from outskirts.operators.searches import count_within, find_partial_components
from outskirts.sources.scratch import materialize

_OUTPUT_COLUMNS = ("stored_neighbors", "status", "cluster_id")


def classify_incoming_points(
    incoming: DataFrame, stored: DataFrame, d: float, m: int
) -> DataFrame:
    """Add `stored_neighbors`, `status` and `cluster_id` to the `incoming` points, replacing them if present.

    A point is 'known' if at least `m` stored points are strictly closer than `d`, otherwise 'emerging' if
    it has at least `m` neighbors across both tables, otherwise 'noise'. Each connected component of emerging
    points forms a cluster, identified by its smallest point id; other points have a null `cluster_id`.
    The two tables' ids are unrelated.
    """
    validate_distance(d=d)
    validate_count(m=m)
    incoming_index = PointIndex(incoming)
    stored_counts = count_within(
        PointIndex(_prefilter_stored_points(stored, incoming_index, d)),
        [d],
        incoming_index.entries(),
    )
    locations = materialize(
        stored_counts.selectExpr("point_id", "x", "y", "within[0] AS stored_neighbors")
    )
    candidates = locations.filter(f"stored_neighbors < {m}")
    incoming_counts = count_within(incoming_index, [d], candidates).selectExpr(
        "point_id", "x", "y", "within[0] - 1 AS new_neighbors"
    )
    status_expr = f"if(max(stored_neighbors) + max(new_neighbors) >= {m}, 'emerging', 'noise') AS status"
    combined_counts = union_by_name(candidates, incoming_counts)
    classified = materialize(
        aggregate(
            combined_counts,
            ["point_id", "x", "y"],
            "max(stored_neighbors) AS stored_neighbors",
            status_expr,
        )
    )
    clusters = merge_partial_components(
        find_partial_components(PointIndex(classified.filter("status = 'emerging'")), d)
    )
    classified = lookup(
        classified,
        store(clusters.withColumnRenamed("node", "point_id")),
        ["point_id"],
        "left",
    )
    labelled = union_by_name(
        with_columns(
            classified,
            cluster_id="if(status = 'emerging', nvl(component, point_id), NULL)",
        ).drop("component"),
        with_columns(locations.filter(f"stored_neighbors >= {m}"), status="'known'"),
    )
    return join_location_results(incoming.drop(*_OUTPUT_COLUMNS), labelled)


def _prefilter_stored_points(
    stored: DataFrame, incoming_index: PointIndex, d: float
) -> DataFrame:
    """Return a superset of the stored points within `d` of any incoming point.

    This keeps the shuffle small when a small batch is compared with a large table.
    """
    nearby_blocks = store(
        replicate_to_nearby_blocks(incoming_index.entries(), d)
        .select(*BLOCK_KEYS)
        .distinct()
    )
    return prefilter_by_keys(
        with_block(stored.selectExpr("point_id", "x", "y"), d),
        nearby_blocks,
        BLOCK_KEYS,
    )


def describe_clusters(classified: DataFrame) -> DataFrame:
    """Summarize each cluster found by `classify_incoming_points`. The points must have an `observed_at` column.

    Returns the number of `points`, their bounding box, the time when the cluster was `first_seen`, and
    whether it is `detached`, meaning that no member has a stored neighbor.
    """
    return aggregate(
        classified.filter("status = 'emerging'"),
        ["cluster_id"],
        "count(*) AS points",
        *(
            f"{bound}({axis}) AS {bound}_{axis}"
            for axis in "xy"
            for bound in ("min", "max")
        ),
        "min(observed_at) AS first_seen",
        "max(stored_neighbors) = 0 AS detached",
    )
