"""Queries that write tables and update them incrementally."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.sql import with_columns
from outskirts.jobs.daily_summaries import (
    DailyCoresets,
    DailyItemSummaries,
    DailyReservoirs,
)
from outskirts.jobs.point_store import PointStore, IncrementalGrid, IncrementalOutliers
from outskirts.plans.settings import DISTANCE, MIN_NEIGHBORS, STREAM_KEYS
from outskirts.sources.catalog import read_arrivals, read_valid_points, read_table
from outskirts.sources.scratch import new_run_path


def _load_point_store(spark: SparkSession, data_dir: str) -> PointStore:
    return PointStore(spark, new_run_path(spark, "point-store")).load(
        read_table(spark, data_dir, "points")
    )


def point_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the stored point table and return the updated table."""
    store = _load_point_store(spark, data_dir)
    store.merge(read_table(spark, data_dir, "point_changes"))
    return store.read()


def cell_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log to the stored grid and return the changed cells."""
    grid = IncrementalGrid(
        spark,
        new_run_path(spark, "stored-grid"),
        _load_point_store(spark, data_dir),
        DISTANCE,
    )
    grid.store.merge(read_table(spark, data_dir, "point_changes"))
    return grid.refresh()


def outlier_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points added to or removed from the stored outliers, flagging those that appear in the change log."""
    store = _load_point_store(spark, data_dir)
    changes = read_table(spark, data_dir, "point_changes")
    outliers = IncrementalOutliers(
        spark, new_run_path(spark, "stored-outliers"), store, DISTANCE, MIN_NEIGHBORS
    )
    store.merge(changes)
    # The store has no prior change history, so a change is applied for every point in the log.
    return outliers.refresh(with_touched=True)


def daily_coreset_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 centers as of each day from the stored daily coresets, and compute their exact radius."""
    points = with_columns(
        read_valid_points(spark, data_dir).filter("observed_at IS NOT NULL"),
        day="date(observed_at)",
    )
    coresets = DailyCoresets(spark, new_run_path(spark, "daily-coresets"), k=20)
    coresets.store(points)
    return coresets.audit(points)


def daily_item_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored daily summaries of 500 counters each to find the heavy hitters for the whole period."""
    summaries = DailyItemSummaries(
        spark, new_run_path(spark, "daily-items"), STREAM_KEYS, counters=500
    )
    summaries.store(with_columns(read_arrivals(spark, data_dir), day="date(sent_at)"))
    return summaries.merged()


def reservoir_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored daily reservoir samples of each stream into a uniform sample of all arrivals."""
    reservoirs = DailyReservoirs(
        spark, new_run_path(spark, "daily-reservoirs"), STREAM_KEYS, size=1000
    )
    reservoirs.store(with_columns(read_arrivals(spark, data_dir), day="date(sent_at)"))
    return reservoirs.merged()
