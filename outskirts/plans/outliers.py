"""Queries for exact distance-based outlier detection."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.geometry import is_valid_point
from outskirts.functions.sql import with_columns
from outskirts.jobs.anomaly_model import train_and_score
from outskirts.jobs.vector_outliers import run_vector_isolation, run_vector_outliers
from outskirts.operators import outliers
from outskirts.operators.learning import fit_parameters
from outskirts.operators.peeling import peel_outliers
from outskirts.operators.sweeps import sweep_distances
from outskirts.plans.settings import DISTANCE, MIN_NEIGHBORS
from outskirts.sources.catalog import read_valid_points, read_table
from outskirts.sources.scratch import new_run_path

_TOP_OUTLIER_COLUMNS = ("place", "point_id", "x", "y", "neighbors")


def exact_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all outliers with their neighbor counts."""
    return outliers.find_exact_outliers(
        read_valid_points(spark, data_dir), DISTANCE, MIN_NEIGHBORS
    )


def top_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten outliers with the fewest neighbors."""
    return outliers.find_top_outliers(
        read_valid_points(spark, data_dir), DISTANCE, MIN_NEIGHBORS, 10
    ).selectExpr(*_TOP_OUTLIER_COLUMNS)


def uncertain_point_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact outlier status of each point that the grid classifies as uncertain."""
    candidates_df = outliers.suspects(
        read_valid_points(spark, data_dir), DISTANCE, MIN_NEIGHBORS
    )
    is_outlier_expr = f"neighbors < {MIN_NEIGHBORS} AS is_outlier"
    return candidates_df.filter("cell_class = 'uncertain'").selectExpr(
        "point_id", "n3", "n7", is_outlier_expr
    )


def outliers_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact and grid-based outlier counts, evaluating each dataset independently."""
    points_df = read_valid_points(spark, data_dir).filter("set_id IS NOT NULL")
    return outliers.compute_outlier_totals(
        points_df, DISTANCE, MIN_NEIGHBORS, ["set_id"]
    )


def top_outliers_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most isolated outliers per dataset, evaluating each dataset independently."""
    points_df = read_valid_points(spark, data_dir).filter("set_id IS NOT NULL")
    return outliers.find_top_outliers(
        points_df, DISTANCE, MIN_NEIGHBORS, 10, ["set_id"]
    ).selectExpr("set_id", *_TOP_OUTLIER_COLUMNS)


def event_outlier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sure, uncertain and exact outliers among events, using time (hours since 2024) and value as coordinates."""
    microseconds_expr = (
        "(ts - TIMESTAMP_NTZ '2024-01-01 00:00:00') div INTERVAL '0.000001' SECOND"
    )
    events_df = read_table(spark, data_dir, "events").selectExpr(
        f"({microseconds_expr}) / 3.6e9D AS x", "value AS y"
    )
    return outliers.compute_outlier_totals(
        outliers.with_point_ids(events_df.filter(is_valid_point())),
        d=10.0,
        m=MIN_NEIGHBORS,
    )


def vector_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feature vectors and write each one's exact outlier status at distance 1.17."""
    output_path = new_run_path(spark, "vector-outliers")
    return run_vector_outliers(
        spark,
        f"{data_dir}/embeddings.parquet",
        d=1.17,
        m=MIN_NEIGHBORS,
        output=output_path,
    )


def vector_isolation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 feature vectors by exact distance to their fifth nearest neighbor."""
    output_path = new_run_path(spark, "vector-isolation")
    return run_vector_isolation(
        spark,
        f"{data_dir}/embeddings.parquet",
        m=MIN_NEIGHBORS,
        n=100,
        output=output_path,
    )


def outlier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact and grid-based outlier counts for each stored parameter set that specifies a distance."""
    return sweep_distances(
        read_valid_points(spark, data_dir), read_table(spark, data_dir, "point_runs")
    )


def outlier_share_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of outliers at four distances from a sample of 10,000 points."""
    estimates_df = outliers.estimate_outlier_share(
        read_valid_points(spark, data_dir), [1, 2, 4, 8], MIN_NEIGHBORS, 10_000
    )
    return with_columns(estimates_df, d="int(d)")


def outlier_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove outliers until none remain, and return the removed points."""
    return peel_outliers(read_valid_points(spark, data_dir), DISTANCE, MIN_NEIGHBORS)


def outlier_parameter_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the distance and neighbor threshold on the reviewed points, and evaluate on a holdout set."""
    points_df = read_valid_points(spark, data_dir)
    reviews_df = read_table(spark, data_dir, "point_reviews")
    return with_columns(
        fit_parameters(points_df, reviews_df, [1, 2, 4], [1, 3, 5, 10, 20]),
        d="int(d)",
        m="int(m)",
    )


def anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the local density of the reviewed points and use it to score every point."""
    points_df = read_valid_points(spark, data_dir)
    reviews_df = read_table(spark, data_dir, "point_reviews")
    return train_and_score(
        points_df,
        reviews_df,
        [0.5, 1.0, 2.0],
        model_path=new_run_path(spark, "anomaly-model"),
    )
