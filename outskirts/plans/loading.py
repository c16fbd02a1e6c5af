"""Queries for ingesting raw lines and inspecting the layout of the point table."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.parsing import parse_points
from outskirts.jobs.point_files import PointFileLoader, validate_files
from outskirts.operators.kcenter import with_bucket
from outskirts.operators.proximity import deduplicate_locations
from outskirts.plans.settings import BUCKETS
from outskirts.sources.catalog import read_valid_points, read_table
from outskirts.sources.scratch import new_run_path


def points_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the point files into typed points."""
    parsed = parse_points(read_table(spark, data_dir, "point_lines"))
    return parsed.filter("status = 'ok'").selectExpr("line_id AS point_id", "x", "y")


def point_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the point files into point and quarantine tables, and return the load status of each line."""
    loader = PointFileLoader(spark, new_run_path(spark, "point-files"))
    loader.load(read_table(spark, data_dir, "point_lines"))
    return loader.outcomes()


def point_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each point file would pass a strict load, with its first invalid line and bounding box."""
    return validate_files(read_table(spark, data_dir, "point_lines"))


def point_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket each point is assigned to for coreset construction."""
    return with_bucket(read_valid_points(spark, data_dir), BUCKETS).selectExpr(
        "point_id", "bucket"
    )


def point_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct location, to help detect fallback coordinates."""
    locations = deduplicate_locations(read_valid_points(spark, data_dir))
    return locations.selectExpr(
        "point_id AS first_id", "x", "y", "weight AS occurrences"
    )
