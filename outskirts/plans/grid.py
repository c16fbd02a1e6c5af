"""Grid-based queries that need no distance computations."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.jobs.point_classes import run_point_classification
from outskirts.operators import density, grid, heavy_cells
from outskirts.plans.settings import DISTANCE, MIN_NEIGHBORS
from outskirts.sources.catalog import read_valid_points, read_table
from outskirts.sources.scratch import get_job_output_path


def point_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cell of each point."""
    return grid.with_cell(read_valid_points(spark, data_dir), DISTANCE).selectExpr(
        "point_id", "i", "j"
    )


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in each non-empty cell."""
    return grid.cell_counts(read_valid_points(spark, data_dir), DISTANCE)


def smallest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten non-empty cells with the fewest points."""
    return grid.smallest_cells(cell_counts(spark, data_dir), 10).selectExpr(
        "place", "i", "j", "size"
    )


def cell_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in the 3x3 and 7x7 neighborhoods of each non-empty cell."""
    return grid.with_neighborhood_counts(cell_counts(spark, data_dir))


def cell_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty cell with its neighborhood counts and outlier class."""
    return grid.classify_cells(
        read_valid_points(spark, data_dir), DISTANCE, MIN_NEIGHBORS
    )


def approx_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the definite (`sure`) and possible (`uncertain`) outliers."""
    return grid.summarize_cell_classes(cell_classes(spark, data_dir))


def point_classes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each row with its cell class and write the rows partitioned by class, overwriting any previous run."""
    output = output or get_job_output_path(spark, "point-classes", data_dir)
    classified = run_point_classification(
        read_table(spark, data_dir, "points"), DISTANCE, MIN_NEIGHBORS, output=output
    )
    return classified.selectExpr("point_id", "i", "j", "cell_class")


def grid_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cell occupancy at each power-of-two distance from 1/8 to 256, to help choose a distance threshold."""
    return grid.compute_occupancy(
        read_valid_points(spark, data_dir), range(-3, 9), sparse_size=MIN_NEIGHBORS
    )


def frequent_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspot cells containing at least 0.05% of all points, with location and data set counts."""
    return grid.find_frequent_cells(
        read_valid_points(spark, data_dir), DISTANCE, phi=0.0005
    )


def hierarchical_heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hierarchical heavy hitters: cells at any level with at least 0.2% of all points, excluding heavy descendants."""
    return heavy_cells.hierarchical_heavy_cells(
        read_valid_points(spark, data_dir), DISTANCE, phi=0.002, top_level=32
    )


def dense_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense regions as connected components of inlier cells."""
    return density.find_dense_regions(read_valid_points(spark, data_dir), d=2.0, m=10)
