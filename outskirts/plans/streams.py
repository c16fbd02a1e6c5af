"""Queries that backfill a streaming job from a recorded table and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.parsing import parse_items
from outskirts.functions.sql import aggregate
from outskirts.operators.frequent import compute_stream_lengths
from outskirts.plans.settings import (
    ACCURACY,
    BUCKETS,
    NUM_CENTERS,
    DISTANCE,
    MIN_NEIGHBORS,
    STREAM_KEYS,
)
from outskirts.sources.catalog import read_arrivals, read_valid_points, read_table
from outskirts.sources.scratch import new_run_path
from outskirts.streaming.arrival_outliers import ArrivalOutliers
from outskirts.streaming.comparison import FrequentItemsComparison
from outskirts.streaming.counts import (
    DailyFrequentItems,
    FrequencyAlerts,
    ItemCounts,
    SlidingTopItems,
)
from outskirts.streaming.grid import DailyOutliers, GridOutliers
from outskirts.streaming.item_load import ItemLoad
from outskirts.streaming.job import StreamJob
from outskirts.streaming.kcenter import RunningCenters
from outskirts.streaming.samplers import (
    AdaptiveStickyCounts,
    CounterSummary,
    ReservoirSample,
    StickyCounts,
)
from outskirts.streaming.scoring import CenterAssignment, GridScoring

_ORDER_COLUMN_BY_TABLE = {
    "item_lines": "line_id",
    "item_stream": "seq",
    "points": "point_id",
    "incoming_points": "incoming_id",
}


def _backfill(job: StreamJob, data_dir: str, table_name: str) -> StreamJob:
    return job.backfill(
        read_table(job.spark, data_dir, table_name), _ORDER_COLUMN_BY_TABLE[table_name]
    )


def stream_item_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines as typed items with consecutive positions."""
    return _backfill(
        ItemLoad(spark, new_run_path(spark, "item-load")), data_dir, "item_lines"
    ).result()


def stream_frequent_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three frequent-item algorithms on the raw lines, stopping after 80% of each port's items."""
    lines_df = read_table(spark, data_dir, "item_lines")
    items_df = parse_items(lines_df).filter("item IS NOT NULL")
    lengths_df = aggregate(
        items_df, STREAM_KEYS, "(4 * count(DISTINCT line_id) + 4) div 5 AS n"
    )
    job = FrequentItemsComparison(
        spark, new_run_path(spark, "frequent-items"), lengths_df, ACCURACY
    )
    return job.backfill(lines_df, "line_id").write_report()


def stream_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact running count of each item."""
    return _backfill(
        ItemCounts(spark, new_run_path(spark, "item-counts")), data_dir, "item_stream"
    ).result()


def stream_reservoir_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of 1,000 records per stream, without requiring the stream length."""
    job = ReservoirSample(spark, new_run_path(spark, "reservoir"), phi=0.001)
    return _backfill(job, data_dir, "item_stream").result()


def stream_sticky_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sticky sampling counts for each stream."""
    lengths_df = compute_stream_lengths(read_arrivals(spark, data_dir), STREAM_KEYS)
    job = StickyCounts(spark, new_run_path(spark, "sticky"), lengths_df, ACCURACY)
    return _backfill(job, data_dir, "item_stream").result()


def stream_adaptive_sticky_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sticky sampling counts for each stream, using bounded state and without requiring the stream length."""
    job = AdaptiveStickyCounts(spark, new_run_path(spark, "adaptive-sticky"), ACCURACY)
    return _backfill(job, data_dir, "item_stream").result()


def stream_counter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's heavy hitters using 500 counters, with a deterministic error bound."""
    job = CounterSummary(
        spark, new_run_path(spark, "counters"), phi=ACCURACY.phi, epsilon=0.002
    )
    return _backfill(job, data_dir, "item_stream").result()


def stream_daily_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent items per day, updated for late-arriving data."""
    job = DailyFrequentItems(
        spark, new_run_path(spark, "daily-frequent-items"), ACCURACY.phi
    )
    return _backfill(job, data_dir, "item_stream").result()


def stream_sliding_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items across all streams in 24-hour windows that slide every six hours."""
    job = SlidingTopItems(
        spark,
        new_run_path(spark, "sliding-top-items"),
        k=10,
        duration="24 hours",
        slide="6 hours",
    )
    return _backfill(job, data_dir, "item_stream").result()


def stream_frequency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per item, at the record where its count reaches 1% of the stream length."""
    lengths_df = compute_stream_lengths(read_arrivals(spark, data_dir), STREAM_KEYS)
    job = FrequencyAlerts(
        spark, new_run_path(spark, "frequency-alerts"), lengths_df, phi=0.01
    )
    return _backfill(job, data_dir, "item_stream").result()


def stream_grid_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sure and uncertain outlier cells, updated incrementally as points arrive."""
    job = GridOutliers(
        spark, new_run_path(spark, "grid-outliers"), DISTANCE, MIN_NEIGHBORS
    )
    return _backfill(job, data_dir, "points").result()


def stream_daily_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sure and uncertain outliers per day at distance 4."""
    job = DailyOutliers(
        spark, new_run_path(spark, "daily-outliers"), d=4.0, m=MIN_NEIGHBORS
    )
    return _backfill(job, data_dir, "points").result()


def stream_arrival_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each point that is an outlier on arrival, and clear it once enough neighbors arrive."""
    job = ArrivalOutliers(
        spark, new_run_path(spark, "arrival-outliers"), DISTANCE, MIN_NEIGHBORS
    )
    return _backfill(job, data_dir, "points").result()


def stream_kcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run single-pass k-center clustering in bounded memory over all points seen so far."""
    return _backfill(
        RunningCenters(spark, new_run_path(spark, "running-centers"), NUM_CENTERS),
        data_dir,
        "points",
    ).result()


def stream_point_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming points against the stored grid of known points."""
    job = GridScoring(
        spark, new_run_path(spark, "grid-scoring"), DISTANCE, MIN_NEIGHBORS
    )
    return _backfill(
        job.fit(read_valid_points(spark, data_dir)), data_dir, "incoming_points"
    ).result()


def stream_center_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign incoming points to the stored centers and flag those outside the clustering radius."""
    job = CenterAssignment(
        spark, new_run_path(spark, "center-assignment"), NUM_CENTERS, BUCKETS
    )
    return _backfill(
        job.fit(read_valid_points(spark, data_dir)), data_dir, "incoming_points"
    ).result()
