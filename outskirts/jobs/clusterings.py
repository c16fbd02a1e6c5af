"""Clustering jobs that write their tables under `output`. Rerunning a job overwrites them."""

from pyspark.sql import DataFrame

from outskirts.operators.joins import lookup, measure_size
from outskirts.operators.kcenter import choose_centers
from outskirts.operators.outliers import find_exact_outliers
from outskirts.sources.reports import write_report


def run_assignments(
    points: DataFrame, k: int, num_buckets: int, *, output: str
) -> DataFrame:
    """Write the `centers` and `assignments` tables, and return the latter as `(point_id, center_id, distance)`."""
    centers = choose_centers(points, k, num_buckets)
    write_report(centers.table(points.sparkSession).coalesce(1), f"{output}/centers")
    assignments = centers.assign(points).selectExpr(
        "point_id", "center_id", "sqrt(squared) AS distance"
    )
    return write_report(assignments, f"{output}/assignments")


def run_cleaned_clustering(
    points: DataFrame, d: float, m: int, k: int, num_buckets: int, *, output: str
) -> DataFrame:
    """Write the exact outliers to `outliers` and the inliers to `points`, and return the inliers' clusters."""
    outliers = write_report(find_exact_outliers(points, d, m), f"{output}/outliers")
    inliers = lookup(
        points, measure_size(outliers.select("point_id")), ["point_id"], "left_anti"
    )
    saved_inliers = write_report(inliers, f"{output}/points")
    return choose_centers(saved_inliers, k, num_buckets).clusters(saved_inliers)
