"""Sketches of item streams, with size independent of the stream length."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, e, log

from pyspark.sql import DataFrame

from outskirts.arguments import validate_fraction
from outskirts.functions.sql import (
    aggregate,
    explode_literals,
    with_columns,
    over_clause,
)
from outskirts.operators.frequent import leaders
from outskirts.operators.joins import lookup, measure_size, store

# 2 ** 14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def build_counter_summary(
    item_counts: DataFrame, by: Sequence[str], num_counters: int
) -> DataFrame:
    """Reduce each group's item counts to at most `num_counters` items (Misra and Gries, 1982).

    Takes the output of `frequent.count_items_with_total`. The largest count that does not fit is
    subtracted from all others. Each count is then underestimated by at most `n / (num_counters + 1)`,
    a bound that holds after any number of merges (Agarwal et al., 2012).
    """
    decrement_sql = (
        f"coalesce(max(if(place > {num_counters}, freq, NULL)) {over_clause(by)}, 0)"
    )
    reduced = with_columns(
        leaders(item_counts, by, num_counters + 1),
        freq=f"if(item IS NULL, freq, freq - {decrement_sql})",
    )
    return reduced.filter("freq > 0").drop("place")


def merge_counter_summaries(
    summaries: DataFrame, by: Sequence[str], num_counters: int
) -> DataFrame:
    """Merge summaries or item counts of disjoint arrivals into one summary per group."""
    return build_counter_summary(
        aggregate(summaries, [*by, "item"], "sum(freq) AS freq"), by, num_counters
    )


@dataclass(frozen=True)
class CountMin:
    """Dimensions of a count-min sketch (Cormode and Muthukrishnan, 2005) whose counters are stored in a DataFrame."""

    depth: int
    width: int

    @classmethod
    def for_error(cls, epsilon: float, delta: float) -> "CountMin":
        """Size a sketch so that it overcounts by more than `epsilon * n` with probability at most `delta`."""
        validate_fraction(epsilon=epsilon, delta=delta)
        return cls(max(1, ceil(log(1 / delta))), ceil(e / epsilon))

    def _to_counters(self, df: DataFrame) -> DataFrame:
        return with_columns(
            with_columns(df, layer=explode_literals(range(self.depth))),
            counter=f"pmod(xxhash64(layer, item), {self.width})",
        )

    def build(self, arrivals: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return the non-zero counters of each stream's sketch as `(layer, counter, total)`."""
        return aggregate(
            self._to_counters(arrivals), [*by, "layer", "counter"], "count(*) AS total"
        )

    def estimate(
        self,
        sketches: DataFrame,
        by: Sequence[str],
        queries: DataFrame,
        query_id_col: str,
    ) -> DataFrame:
        """Add the exact stream length `n` and `est_freq`, which never undercounts, to query rows with an `item` column."""
        query_items = queries.selectExpr(*by, "item").distinct()
        counters = lookup(
            self._to_counters(query_items),
            measure_size(sketches),
            [*by, "layer", "counter"],
            "left",
            spread="item",
        )
        estimates = aggregate(
            counters, [*by, "item"], "min(coalesce(total, 0)) AS est_freq"
        )
        stream_lengths = aggregate(sketches.filter("layer = 0"), by, "sum(total) AS n")
        results = lookup(queries, stream_lengths, by, "left", spread=query_id_col)
        results = lookup(
            results, store(estimates), [*by, "item"], "left", spread=query_id_col
        )
        return with_columns(results, n="coalesce(n, 0)")


def estimate_daily_distinct_items(arrivals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `(day, arrivals, distinct_day, distinct_so_far)`, estimating distinct counts with one HyperLogLog sketch per day."""
    sketch_sql = f"hll_sketch_agg(item, {_REGISTER_BITS}) AS sketch"
    daily_sketches = aggregate(
        arrivals, [*by, "day"], "count(*) AS arrivals", sketch_sql
    )
    return daily_sketches.selectExpr(
        *by,
        "day",
        "arrivals",
        "hll_sketch_estimate(sketch) AS distinct_day",
        f"hll_sketch_estimate(hll_union_agg(sketch) {over_clause(by, 'day')}) AS distinct_so_far",
    )
