"""Classify a batch of incoming points as known, noise or part of a new cluster, and report the clusters."""

from pyspark.sql import DataFrame

from outskirts.functions.geometry import is_valid_point
from outskirts.operators.emerging import classify_incoming_points, describe_clusters
from outskirts.sources.reports import write_report
from outskirts.sources.scratch import materialize, scratch_scope


def run_emerging_clusters(
    incoming: DataFrame, stored: DataFrame, d: float, m: int, *, output: str
) -> DataFrame:
    """Classify `(incoming_id, x, y, observed_at)` against the stored `(point_id, x, y)`, and return the clusters.

    Writes `points` (each incoming point with its status and cluster, partitioned by status) and
    `clusters`. Rerunning overwrites both. Rows with invalid coordinates are ignored in both inputs,
    and incoming rows are deduplicated.
    """
    valid_df = incoming.filter(is_valid_point()).selectExpr(
        "incoming_id AS point_id", "x", "y", "observed_at"
    )
    with scratch_scope():
        classified_df = classify_incoming_points(
            materialize(valid_df.distinct()), stored.filter(is_valid_point()), d, m
        )
        points = write_report(
            classified_df.withColumnRenamed("point_id", "incoming_id"),
            f"{output}/points",
            ["status"],
        )
    return write_report(describe_clusters(points), f"{output}/clusters")
