"""Compact, persisted per-`day` summaries that can be merged to answer queries over the full period.

`store` expects the complete data for one or more days and overwrites only those days' summaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import validate_count
from outskirts.functions.sql import aggregate
from outskirts.operators.center_history import centers_as_of, radii_as_of
from outskirts.operators.frequent import (
    count_items_with_total,
    with_stream_length,
    with_total_column,
)
from outskirts.operators.sampling import merge_reservoirs, reservoir
from outskirts.operators.sketches import build_counter_summary, merge_counter_summaries
from outskirts.operators.traversal import explode_picks, farthest_first_traversal
from outskirts.sources.scratch import materialize
from outskirts.sources.tables import KeyedTable


class DailyCoresets:
    """Daily coresets of `k` farthest-first points, used to choose centers without rescanning historical data."""

    def __init__(self, spark: SparkSession, path: str, k: int):
        validate_count(k=k)
        self.k = k
        self.coresets = KeyedTable(spark, path, ["day"])

    def store(self, points: DataFrame) -> None:
        """Compute and upsert each day's coreset from points with a non-null `day`."""
        self.coresets.upsert(
            explode_picks(farthest_first_traversal(points, self.k, ["day"]))
        )

    def centers(self) -> DataFrame:
        """Return `(day, picks)` from a farthest-first traversal of all coresets up to and including each day."""
        return centers_as_of(self.coresets.read(), self.k)

    def audit(self, points: DataFrame) -> DataFrame:
        """Return `(day, points, center_ids, radius)`, with each day's covering radius over all points to date."""
        center_history = materialize(self.centers())
        counts = aggregate(points, ["day"], "count(*) AS points")
        audit_df = center_history.join(counts, "day", "left").join(
            radii_as_of(points, center_history, self.k), "day", "left"
        )
        return audit_df.selectExpr(
            "day", "nvl(points, 0) AS points", "picks.point_id AS center_ids", "radius"
        )


class DailyItemSummaries:
    """Frequency summaries with at most `counters` item counts per stream and day."""

    def __init__(
        self, spark: SparkSession, path: str, by: Sequence[str], counters: int
    ):
        validate_count(counters=counters)
        self.by, self.counters = list(by), counters
        self.summaries = KeyedTable(spark, path, ["day"])

    def store(self, events: DataFrame) -> None:
        """Summarize events by `day` and upsert the result. A null `day` is treated as its own group."""
        daily_keys = [*self.by, "day"]
        self.summaries.upsert(
            build_counter_summary(
                count_items_with_total(events, daily_keys), daily_keys, self.counters
            )
        )

    def merged(self) -> DataFrame:
        """Return `(item, n, est_freq)` per stream. Estimates never overcount, and undercount by at most `n / counters`."""
        summary = merge_counter_summaries(self.summaries.read(), self.by, self.counters)
        return with_total_column(summary, self.by).selectExpr(
            *self.by, "item", "n", "freq AS est_freq"
        )


class DailyReservoirs:
    """Uniform samples of at most `size` events per stream and day, stored with their population sizes."""

    def __init__(self, spark: SparkSession, path: str, by: Sequence[str], size: int):
        validate_count(size=size)
        self.by, self.size = list(by), size
        self.reservoirs = KeyedTable(spark, path, ["day"])

    def store(self, events: DataFrame) -> None:
        """Sample events by `day` and upsert the result. A null `day` is treated as its own group."""
        daily_keys = [*self.by, "day"]
        self.reservoirs.upsert(
            reservoir(with_stream_length(events, daily_keys), daily_keys, self.size)
        )

    def merged(self) -> DataFrame:
        """Return a single uniform sample across all streams and days, as `(slot, n, seq, item)`."""
        sample = merge_reservoirs(self.reservoirs.read(), [], self.size)
        return sample.selectExpr("slot", "n", "seq", *self.by, "item")
