"""Neighbor search, density and clustering queries."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.jobs.emerging_clusters import run_emerging_clusters
from outskirts.operators import density, neighbors, proximity, spanning_tree
from outskirts.plans.settings import DISTANCE, MIN_NEIGHBORS
from outskirts.sources.catalog import read_valid_points, read_table
from outskirts.sources.scratch import materialize, new_run_path


def distance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of locations less than 0.25 apart."""
    return proximity.find_pairs_within_distance(
        read_valid_points(spark, data_dir), d=0.25
    )


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's exact neighbor count as a measure of local density."""
    return neighbors.count_neighbors(read_valid_points(spark, data_dir), DISTANCE)


def neighbor_count_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each point's neighbor count, using an effective radius between 18 and 22."""
    estimates_df = neighbors.estimate_neighbor_counts(
        read_valid_points(spark, data_dir), d=20.0, slack=0.1
    )
    return estimates_df.withColumnRenamed("neighbors", "est_neighbors")


def incoming_point_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact novelty detection, classifying each incoming point against the stored points only."""
    incoming_df = read_valid_points(spark, data_dir, "incoming_points").selectExpr(
        "incoming_id AS point_id", "x", "y"
    )
    classified_df = neighbors.classify_new_points(
        incoming_df.distinct(),
        read_valid_points(spark, data_dir),
        DISTANCE,
        MIN_NEIGHBORS,
    )
    return classified_df.withColumnRenamed("point_id", "incoming_id")


def neighbor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's distance to its nearest and fifth nearest neighbors."""
    return neighbors.compute_knn_distances(
        read_valid_points(spark, data_dir), MIN_NEIGHBORS
    )


def isolation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 points by distance to their tenth nearest neighbor."""
    return neighbors.rank_by_knn_distance(
        read_valid_points(spark, data_dir), m=10, k=100
    )


def outlier_distance_for_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance thresholds that classify 0.1%, 1% and 5% of the points as outliers."""
    return neighbors.find_distance_thresholds(
        read_valid_points(spark, data_dir), MIN_NEIGHBORS, per_mille=[1, 10, 50]
    )


def outlier_nearest_inlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier's nearest inlier, to distinguish borderline outliers from remote ones."""
    return neighbors.find_nearest_inliers(
        read_valid_points(spark, data_dir), DISTANCE, MIN_NEIGHBORS
    )


def local_outlier_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's local outlier factor (LOF), based on its five nearest neighbors."""
    return neighbors.compute_local_outlier_factors(
        read_valid_points(spark, data_dir), k=5
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the inliers by density connectivity (DBSCAN) and label the outliers as border or noise."""
    return density.find_density_clusters(
        read_valid_points(spark, data_dir), DISTANCE, MIN_NEIGHBORS
    )


def emerging_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each incoming point's label (known, emerging or noise) and return the clusters of emerging points."""
    incoming_df = read_table(spark, data_dir, "incoming_points")
    stored_df = read_table(spark, data_dir, "points")
    output_path = new_run_path(spark, "emerging-clusters")
    return run_emerging_clusters(
        incoming_df, stored_df, DISTANCE, MIN_NEIGHBORS, output=output_path
    )


def point_spanning_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum spanning tree of all locations. Cutting it at a distance gives the clusters at that distance."""
    return spanning_tree.spanning_tree(read_valid_points(spark, data_dir))


def linkage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the single-linkage clusters at distances from 1/8 to 256, to help choose a threshold."""
    return spanning_tree.single_linkage_profile(
        point_spanning_tree(spark, data_dir),
        [2.0**exponent for exponent in range(-3, 9)],
    )


def linkage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to a single-linkage cluster by cutting the spanning tree at the default distance."""
    tree_df = materialize(point_spanning_tree(spark, data_dir))
    return spanning_tree.single_linkage_clusters(
        read_valid_points(spark, data_dir), tree_df, DISTANCE
    )
