"""Queries for k-center clustering and for outlier detection at the clustering radius."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.sql import with_columns
from outskirts.jobs.clusterings import run_assignments, run_cleaned_clustering
from outskirts.jobs.site_plan import run_site_plan
from outskirts.jobs.vector_clusters import run_vector_clusters
from outskirts.operators import cluster_quality, cover, kcenter, robust_centers, sites
from outskirts.operators.grid_coreset import choose_many_centers
from outskirts.operators.radius_outliers import (
    find_candidates_at_radius,
    totals_at_group_radius,
)
from outskirts.operators.site_selection import (
    compute_coverage_regions,
    select_sites_greedily,
    select_sites,
)
from outskirts.operators.site_swaps import swap_sites
from outskirts.operators.sweeps import sweep_radii
from outskirts.operators.traversal import explode_picks, farthest_first_traversal
from outskirts.plans.settings import BUCKETS, NUM_CENTERS, DISTANCE, MIN_NEIGHBORS
from outskirts.sources.catalog import read_valid_points, read_table
from outskirts.sources.scratch import materialize, new_run_path


def _load_points_and_centers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, kcenter.Centers]:
    points = read_valid_points(spark, data_dir).selectExpr("point_id", "x", "y")
    return points, kcenter.choose_centers(points, NUM_CENTERS, BUCKETS)


def farthest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select centers by exact farthest-first traversal of all points, with the radius after each selection."""
    return explode_picks(
        farthest_first_traversal(read_valid_points(spark, data_dir), NUM_CENTERS)
    )


def kcenter_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coreset by running a farthest-first traversal in each bucket."""
    return kcenter.coreset(read_valid_points(spark, data_dir), NUM_CENTERS, BUCKETS)


def kcenter_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centers selected from the coreset, with the clustering radius over all points."""
    points, centers = _load_points_and_centers(spark, data_dir)
    return with_columns(centers.table(spark), radius=centers.radius(points) or 0.0)


def kcenter_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering radius as a single row."""
    points, centers = _load_points_and_centers(spark, data_dir)
    return centers.assign(points).selectExpr("sqrt(max(squared)) AS radius")


def kcenter_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the centers and each point's nearest-center assignment and distance."""
    return run_assignments(
        read_valid_points(spark, data_dir),
        NUM_CENTERS,
        BUCKETS,
        output=new_run_path(spark, "assignments"),
    )


def kcenter_radius_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the radius and mean distance for each k up to 150, to help choose k."""
    points = read_valid_points(spark, data_dir)
    return kcenter.compute_radius_curve(
        points, kcenter.choose_centers(points, k=150, buckets=128)
    )


def kcenter_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write outliers and inliers separately, then cluster the inliers."""
    points = read_valid_points(spark, data_dir)
    output = new_run_path(spark, "cleaned-points")
    return run_cleaned_clustering(
        points, DISTANCE, MIN_NEIGHBORS, NUM_CENTERS, BUCKETS, output=output
    ).drop("x", "y")


def kcenter_with_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centers that cover 99% of the points within a small radius, along with the uncovered outliers."""
    points = read_valid_points(spark, data_dir)
    centers = robust_centers.choose_robust_centers(points, NUM_CENTERS, share=0.01)
    return robust_centers.label_centers_and_outliers(points, centers, share=0.01)


def kcenter_many_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 1,000 representative points and summarize their clusters, using two scans."""
    points = read_valid_points(spark, data_dir)
    return choose_many_centers(points, 1000).clusters(points).drop("pick")


def radius_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select centers at least 5 apart such that every point is less than 5 from a center."""
    return cover.compute_radius_cover(read_valid_points(spark, data_dir), radius=5.0)


def cluster_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, radius and exact outlier count, to identify centers placed on noise."""
    points, centers = _load_points_and_centers(spark, data_dir)
    return cluster_quality.profile_cluster_outliers(
        points, centers, DISTANCE, MIN_NEIGHBORS
    )


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each cluster."""
    return cluster_quality.compute_silhouettes(
        *_load_points_and_centers(spark, data_dir)
    )


def kmeans_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the centers with ten k-means iterations, optimizing mean squared distance instead of maximum distance."""
    points, centers = _load_points_and_centers(spark, data_dir)
    return cluster_quality.compute_squared_costs(
        points, cluster_quality.refine_with_kmeans(points, centers, iterations=10)
    )


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's nearest site and the distance to it."""
    assignments = sites.assign_nearest_site(
        read_valid_points(spark, data_dir), read_valid_points(spark, data_dir, "sites")
    )
    return assignments.selectExpr("point_id", "site_id", "sqrt(squared) AS distance")


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's assigned point count, radius and farthest point."""
    return sites.summarize_site_coverage(
        read_valid_points(spark, data_dir), read_valid_points(spark, data_dir, "sites")
    )


def site_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 20 sites, placing each at the point currently farthest from its nearest site."""
    return sites.extend_sites(
        read_valid_points(spark, data_dir),
        read_valid_points(spark, data_dir, "sites"),
        additions=20,
    )


def site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 20 sites, each covering the most still-uncovered points within a radius of 25."""
    return select_sites(
        read_valid_points(spark, data_dir),
        read_valid_points(spark, data_dir, "sites"),
        k=20,
        radius=25.0,
    )


def site_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the swaps that improve `site_selection`, with an upper bound on coverage for the same number of sites."""
    points = read_valid_points(spark, data_dir)
    candidates = read_valid_points(spark, data_dir, "sites")
    regions = materialize(compute_coverage_regions(points, candidates, radius=25.0))
    return swap_sites(
        regions, [row.site_id for row in select_sites_greedily(regions, k=20).collect()]
    )


def site_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the nearest final site from `site_swaps`, write the assignments, and report load per site."""
    points = read_table(spark, data_dir, "points")
    candidates = read_table(spark, data_dir, "sites")
    return run_site_plan(
        points, candidates, k=20, radius=25.0, output=new_run_path(spark, "site-plan")
    )


def radius_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid's outlier candidates at the clustering radius, each with its exact outlier status."""
    points, centers = _load_points_and_centers(spark, data_dir)
    return find_candidates_at_radius(points, centers.radius(points), m=10)


def radius_outliers_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each data set independently and count its grid outliers at its own clustering radius."""
    points = read_valid_points(spark, data_dir).filter("set_id IS NOT NULL")
    return totals_at_group_radius(points, k=10, m=3, by=["set_id"])


def radius_outlier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run clustering and grid outlier detection for each stored parameter set that has no distance."""
    return sweep_radii(
        read_valid_points(spark, data_dir), read_table(spark, data_dir, "point_runs")
    )


def vector_kcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-center clustering on the feature vectors, write the assignments, and summarize the clusters."""
    output = new_run_path(spark, "vector-clusters")
    return run_vector_clusters(
        spark, f"{data_dir}/embeddings.parquet", NUM_CENTERS, output=output
    )
