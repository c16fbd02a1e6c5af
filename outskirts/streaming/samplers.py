"""Streaming summaries of events `(seq, port, item)` that keep a bounded state table between batches."""

from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import FrequentItemParams, validate_count, validate_fraction
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.functions.sql import aggregate, with_columns, union_by_name
from outskirts.operators import adaptive_sticky, sampling
from outskirts.operators.frequent import compute_stream_lengths, with_total_column
from outskirts.operators.joins import lookup_join, pin, localize_if_small
from outskirts.operators.sketches import merge_counter_summaries
from outskirts.sources.tables import Table
from outskirts.streaming.job import StreamJob

PORT_KEYS = ["port"]


class ItemJob(StreamJob):
    """Base class for jobs over item events. Rows with a null item are dropped, and each port is a separate stream."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("item IS NOT NULL")


class KnownStreamLengths:
    """Stream lengths known in advance: a single `n` for all ports, or a lookup table `(port, n)`."""

    def __init__(self, n: int | DataFrame):
        if isinstance(n, DataFrame):
            n = (
                pin(n)
                .selectExpr("bigint(port) AS port", "bigint(n) AS n")
                .filter("port IS NOT NULL")
            )
            if not n.filter("(n >= 1) IS NOT TRUE").isEmpty():
                raise ValueError("n must be at least 1 for every port")
        else:
            validate_count(n=n)
        self._n = n

    @cached_property
    def shortest(self) -> int:
        """The minimum `n` across ports, or 1 if the lookup table is empty."""
        return (
            self._n.selectExpr("nvl(min(n), 1)").first()[0]
            if isinstance(self._n, DataFrame)
            else self._n
        )

    def attach(self, df: DataFrame, spread: str) -> DataFrame:
        """Add the `n` column by `port`. If a lookup table is used, rows whose port is missing from it are dropped."""
        if isinstance(self._n, DataFrame):
            return lookup_join(df, self._n, PORT_KEYS, spread=spread).filter(
                "n IS NOT NULL"
            )
        return with_columns(df, n=self._n)

    def reached_by(self, seen_counts: DataFrame) -> bool:
        """Return whether every port has reached its `n`, given the counts `(port, seen)`.

        Checks the ports in the lookup table if there is one, and otherwise every port seen so far.
        """
        has_lookup_table = isinstance(self._n, DataFrame)
        ports = (
            lookup_join(self._n, seen_counts, PORT_KEYS, spread="port")
            if has_lookup_table
            else with_columns(seen_counts, n=self._n)
        )
        return not ports.isEmpty() and ports.filter("nvl(seen, 0) < n").isEmpty()


class ReservoirSample(ItemJob):
    """Maintain a uniform sample of `ceil(1 / phi)` of the `n` events seen so far, as `(port, slot, n, seq, item)`."""

    def __init__(
        self, spark: SparkSession, path: str, phi: float, seed: int = DEFAULT_SEED
    ):
        super().__init__(spark, path)
        self.size = sampling.reservoir_size(phi)
        self.seed = seed
        schema = "port long, slot int, n long, seq long, item long, priority double"
        self.sample = Table(spark, f"{path}/reservoir", schema)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        previous_lengths = self.sample.read(before=batch_id).filter("slot = 0")
        lengths = aggregate(
            union_by_name(previous_lengths, compute_stream_lengths(batch, PORT_KEYS)),
            PORT_KEYS,
            "sum(n) AS n",
        )
        self.draw(batch, pin(lengths), batch_id)

    def draw(self, events: DataFrame, lengths: DataFrame, batch_id: int) -> None:
        """Update the sample. `lengths` holds `(port, n)` for every stream and must already include `events`."""
        candidates = sampling.filter_reservoir_candidates(
            lookup_join(events, lengths, PORT_KEYS, spread="seq"),
            PORT_KEYS,
            self.size,
            self.seed,
        )
        combined = union_by_name(
            self.sample.read(before=batch_id), candidates
        ).selectExpr("port", "seq", "item", "priority")
        sample = sampling.take_lowest_priority(combined, PORT_KEYS, self.size)
        self.sample.replace(
            lookup_join(sample, lengths, PORT_KEYS, spread="seq"), batch_id
        )

    def result(self) -> DataFrame:
        return self.sample.read().selectExpr("port", "slot", "n", "seq", "item")


class StickyCounts(ItemJob):
    """Estimate item frequencies with sticky sampling, as `(port, item, n, admit_seq, est_freq, reported)`.

    Batches must arrive in `seq` order. State is kept only for admitted items.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n: int | DataFrame,
        accuracy: FrequentItemParams,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__(spark, path)
        self.lengths = KnownStreamLengths(n)
        self.accuracy = accuracy
        self.seed = seed
        self.table = Table(
            spark,
            f"{path}/sticky",
            "port long, item long, n long, threshold long, admit_seq long, est_freq long",
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.count(self.lengths.attach(batch, spread="seq"), batch_id)

    def count(self, events: DataFrame, batch_id: int) -> None:
        """Update the state table from events that already have an `n` column."""
        events = sampling.with_accuracy(events, self.accuracy)
        previous_state = self.table.read(before=batch_id)
        self.table.replace(
            sampling.build_sticky_table(events, PORT_KEYS, self.seed, previous_state),
            batch_id,
        )

    def result(self) -> DataFrame:
        return sampling.build_sticky_report(self.table.read(), PORT_KEYS)


class AdaptiveStickyCounts(ItemJob):
    """Estimate item frequencies in unbounded streams with adaptive sticky sampling.

    The result is `(port, item, n, rate, admit_seq, est_freq, reported)`. Batches must arrive in `seq` order.
    The accuracy guarantee holds after each batch, and the state size does not grow with the stream
    (see `operators.adaptive_sticky`).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        accuracy: FrequentItemParams,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__(spark, path)
        self.accuracy, self.seed = accuracy, seed
        self.lengths = Table(
            spark, f"{path}/lengths", "port long, n long, halvings long"
        )
        self.rungs = Table(
            spark,
            f"{path}/rungs",
            "port long, item long, depth long, admit_seq long, freq long",
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        event_counts = aggregate(
            union_by_name(
                self.lengths.read(before=batch_id),
                compute_stream_lengths(batch, PORT_KEYS),
            ),
            PORT_KEYS,
            "sum(n) AS n",
        )
        lengths = localize_if_small(
            self.lengths.replace(
                adaptive_sticky.with_rate_halvings(event_counts, self.accuracy),
                batch_id,
            )
        )
        previous_levels = self.rungs.read(before=batch_id)
        self.rungs.replace(
            adaptive_sticky.update_sticky_levels(
                batch, lengths, PORT_KEYS, self.seed, previous_levels
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        lengths = self.lengths.read(before=self.rungs.version + 1)
        return adaptive_sticky.build_adaptive_sticky_report(
            self.rungs.read(), lengths, PORT_KEYS, self.accuracy
        )


class CounterSummary(ItemJob):
    """Estimate item frequencies with `ceil(1 / epsilon)` counters per port, as `(port, item, n, est_freq, reported)`.

    Counts are never overestimated and are underestimated by at most `epsilon * n`, so every item with a relative
    frequency of at least `phi` is guaranteed to be reported. The stream length need not be known in advance.
    """

    def __init__(self, spark: SparkSession, path: str, phi: float, epsilon: float):
        super().__init__(spark, path)
        validate_fraction(phi=phi, epsilon=epsilon)
        self.phi = float(phi)
        self.epsilon = float(epsilon)
        self.summary = Table(
            spark, f"{path}/counters", "port long, item long, freq long"
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        increments = batch.selectExpr(
            "port", "explode(array(item, NULL)) AS item", "1L AS freq"
        )
        combined = union_by_name(self.summary.read(before=batch_id), increments)
        self.summary.replace(
            merge_counter_summaries(combined, PORT_KEYS, ceil(1 / self.epsilon)),
            batch_id,
        )

    def result(self) -> DataFrame:
        counters = with_columns(
            with_total_column(self.summary.read(), PORT_KEYS),
            phi=self.phi,
            epsilon=self.epsilon,
        )
        reported_expr = f"freq >= {sampling.REPORTING_THRESHOLD} AS reported"
        return counters.selectExpr(
            "port", "item", "n", "freq AS est_freq", reported_expr
        )
