"""Exact running counts of arrivals `(seq, port, item, sent_at)`, and the rankings and alerts derived from them.

No watermark is set, so late data is always counted.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import validate_count, validate_fraction
from outskirts.functions.sql import (
    aggregate,
    with_columns,
    literal,
    over_clause,
    union_by_name,
)
from outskirts.operators.frequent import (
    item_counts,
    leaders,
    max_frequent_items,
    count_items_with_total,
)
from outskirts.operators.joins import lookup, pin
from outskirts.operators.ranking import lookup_rows_by_position
from outskirts.sources.scratch import materialize
from outskirts.sources.tables import KeyedTable, Table
from outskirts.streaming.samplers import PORT_KEYS, ItemJob, KnownStreamLengths

_ITEM_KEYS = ["port", "item"]


class ItemCounts(ItemJob):
    """Maintains `(port, item, freq, first_seq, last_seq)`. Each batch upserts only the counts it changed."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "port long, item long, freq long, first_seq long, last_seq long"
        self.counts = KeyedTable(spark, f"{path}/counts", _ITEM_KEYS, schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        arrivals_df = super().prepare(stream_df)
        return aggregate(
            arrivals_df,
            _ITEM_KEYS,
            "count(*) AS freq",
            "min(seq) AS first_seq",
            "max(seq) AS last_seq",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class _TopKTracker(ItemJob):
    """Maintains the total and the top `k` counts of each group, updating only the groups present in a batch.

    Counts only increase, so a top-k item was either already in the top k or changed in this batch. The
    cost of a batch therefore scales with the counts it changed, not with the size of the state store.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, by: Sequence[str], key_schema: str, k: int
    ):
        super().__init__(spark, path)
        self.by, self.k = list(by), k
        self.board = KeyedTable(
            spark,
            f"{path}/leaders",
            by,
            f"{key_schema}, item long, freq long, place int, n long",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self.board.read(before=batch_id).selectExpr(
            *self.by, "item", "freq", "false AS changed"
        )
        # An item appears at most twice: once with its old count and once with its new count.
        candidates_df = leaders(
            union_by_name(previous_df, with_columns(batch_df, changed="true")),
            self.by,
            2 * self.k + 1,
        )
        ranked_df = with_columns(
            aggregate(
                candidates_df,
                [*self.by, "item"],
                "max(freq) AS freq",
                "any(changed) AS changed",
            ),
            changed=f"any(changed) {over_clause(self.by)}",
            place=f"row_number() {over_clause(self.by, 'freq DESC, item NULLS FIRST')} - 1",
            n=f"max(freq) {over_clause(self.by)}",
        )
        self.board.upsert(
            ranked_df.filter(f"changed AND place <= {self.k}").drop("changed"), batch_id
        )


class DailyFrequentItems(_TopKTracker):
    """Maintains `(port, day, item, n, freq)` for items that make up at least a fraction `phi` of a port's daily arrivals."""

    def __init__(self, spark: SparkSession, path: str, phi: float):
        super().__init__(
            spark, path, ["port", "day"], "port long, day date", max_frequent_items(phi)
        )
        self.phi = float(phi)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_items_with_total(
            with_columns(
                super().prepare(stream_df).filter("sent_at IS NOT NULL"),
                day="date(sent_at)",
            ),
            self.by,
        )

    def result(self) -> DataFrame:
        frequent_df = self.board.read().filter(
            f"place > 0 AND freq >= {literal(self.phi)} * n"
        )
        return frequent_df.selectExpr("port", "day", "item", "n", "freq")


class SlidingTopItems(_TopKTracker):
    """Maintains `(window_start, place, item, freq, n)` for the top `k` items per sliding window, across all ports."""

    def __init__(
        self, spark: SparkSession, path: str, k: int, duration: str, slide: str
    ):
        validate_count(k=k)
        super().__init__(spark, path, ["window_start"], "window_start timestamp_ntz", k)
        self.window = f"window(sent_at, '{duration}', '{slide}')"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_items_with_total(
            super()
            .prepare(stream_df)
            .selectExpr(f"{self.window}.start AS window_start", "item"),
            self.by,
        )

    def result(self) -> DataFrame:
        return (
            self.board.read()
            .filter("place > 0")
            .selectExpr("window_start", "place", "item", "freq", "n")
        )


class FrequencyAlerts(ItemJob):
    """Appends `(port, item, threshold, alert_seq, sent_at)` for the arrival that brings an item's count to
    `ceil(phi * n)`, in the batch containing that arrival. Batches must arrive in `seq` order.

    The counts are a streaming aggregation, so each task pre-aggregates hot keys before the shuffle, and
    the state store is queried only for the items in the batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, n: int | DataFrame, phi: float):
        super().__init__(spark, path)
        validate_fraction(phi=phi)
        self.lengths = KnownStreamLengths(n)
        self.phi = float(phi)
        schema = "port long, item long, threshold long, alert_seq long, sent_at timestamp_ntz"
        self.alerts = Table(spark, f"{path}/alerts", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Union the arrivals with the running `freq` of each of their items that has reached the lowest threshold."""
        arrivals_df = super().prepare(stream_df).select(*_ITEM_KEYS, "seq", "sent_at")
        min_threshold = ceil(self.phi * self.lengths.shortest)
        return union_by_name(
            arrivals_df,
            item_counts(arrivals_df, PORT_KEYS).filter(f"freq >= {min_threshold}"),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        counts_df = self.lengths.attach(
            materialized_df.filter("freq IS NOT NULL").select(*_ITEM_KEYS, "freq"),
            spread="item",
        )
        counts_df = with_columns(
            counts_df, threshold=f"ceil({literal(self.phi)} * n)"
        ).filter("freq >= threshold")
        # Positions count back from an item's latest arrival, so alerts from earlier batches match no row in this one.
        alert_positions_df = pin(
            counts_df.selectExpr(
                *_ITEM_KEYS, "threshold", "freq - threshold AS position"
            )
        )
        arrivals_df = lookup(
            materialized_df.filter("freq IS NULL").drop("freq"),
            alert_positions_df,
            _ITEM_KEYS,
            "left_semi",
            spread="seq",
        )
        alerts_df = lookup_rows_by_position(
            arrivals_df, _ITEM_KEYS, "seq", alert_positions_df, from_end=True
        )
        self.alerts.append(
            alerts_df.selectExpr(
                *_ITEM_KEYS, "threshold", "seq AS alert_seq", "sent_at"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
