"""Schemas and readers for the input tables, each stored as `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.geometry import is_valid_point

SCHEMAS = {
    "point_lines": "line_id long, file_name string, line string",
    "points": "point_id long, set_id long, x double, y double, observed_at timestamp_ntz",
    "incoming_points": "incoming_id long, x double, y double, observed_at timestamp_ntz",
    "point_changes": (
        "change_id long, point_id long, deleted boolean, x double, y double, changed_at timestamp_ntz"
    ),
    "point_reviews": "review_id long, point_id long, is_anomaly boolean",
    "sites": "site_id long, x double, y double",
    "point_runs": "run_id long, d double, m int, k int, l int",
    "item_lines": "line_id long, port long, batch_time timestamp_ntz, line string",
    "item_stream": "seq long, port long, item long, sent_at timestamp_ntz",
    "watched_items": "watch_id long, port long, item long",
    "item_runs": "run_id long, port long, n long, phi double, epsilon double, delta double",
    "events": "event_id long, ts timestamp_ntz, value double",
    "embeddings": "vec_id long, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_valid_points(
    spark: SparkSession, data_dir: str, table_name: str = "points"
) -> DataFrame:
    """Read a table with `x` and `y` columns, keeping only rows with valid coordinates."""
    return read_table(spark, data_dir, table_name).filter(is_valid_point())


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded item stream, dropping rows with a null item."""
    return read_table(spark, data_dir, "item_stream").filter("item IS NOT NULL")
