"""Exact item counts and frequent-item queries. `by` lists the key columns that identify a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outskirts.arguments import validate_fraction
from outskirts.functions.sql import (
    aggregate,
    explode_literals,
    with_columns,
    literal,
    over_clause,
)
from outskirts.operators.joins import lookup
from outskirts.operators.ranking import top_per_group
from outskirts.sources.scratch import materialize


def item_counts(arrivals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `(item, freq)` for every distinct item. Partial aggregation reduces a hot key to one row per task."""
    return aggregate(arrivals, [*by, "item"], "count(*) AS freq")


def compute_stream_lengths(arrivals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `n`, the number of arrivals in each stream."""
    return aggregate(arrivals, by, "count(*) AS n")


def with_stream_length(arrivals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `n`, the length of its stream, to each arrival."""
    return lookup(
        arrivals, compute_stream_lengths(arrivals, by), by, spread="seq", null_safe=True
    )


def count_items_with_total(arrivals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return item counts plus one total row per stream, with a null `item` and the stream length as `freq`.

    The total is at least as large as any count, so top-k selection retains it, which avoids a join.
    """
    return item_counts(
        arrivals.selectExpr(*by, "explode(array(item, NULL)) AS item"), by
    )


def leaders(counts_with_total: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return each stream's total row (`place` 0) and its `k` largest counts (ties: smaller item)."""
    return with_columns(
        top_per_group(counts_with_total, by, "freq DESC, item NULLS FIRST", k + 1),
        place="place - 1",
    )


def with_total_column(top_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert each stream's total row into a column `n`. The input must already be limited to the top counts."""
    return with_columns(top_counts, n=f"max(freq) {over_clause(by)}").filter(
        "item IS NOT NULL"
    )


def max_frequent_items(phi: float) -> int:
    """Return the maximum number of items that can each have a share `phi` of a stream, allowing for rounding."""
    validate_fraction(phi=phi)
    return int(1 / phi) + 1


def frequent_items(
    counts_with_total: DataFrame, by: Sequence[str], phi: float
) -> DataFrame:
    """Return `(item, n, freq)` for the items whose count is at least `phi * n`."""
    candidates = with_total_column(
        leaders(counts_with_total, by, max_frequent_items(phi)), by
    )
    return candidates.filter(f"freq >= {literal(phi)} * n").selectExpr(
        *by, "item", "n", "freq"
    )


def find_global_frequent_items(
    arrivals: DataFrame, frequent_per_stream: DataFrame, phi: float
) -> DataFrame:
    """Return `(item, n, freq)` for the items that are frequent across all streams combined.

    A globally frequent item is frequent in at least one stream, so only those candidates are recounted.
    """
    candidates = frequent_per_stream.selectExpr("item").distinct()
    counts = item_counts(
        lookup(arrivals, candidates, ["item"], "left_semi", spread="seq"), []
    )
    return (
        with_columns(counts, n=arrivals.count())
        .filter(f"freq >= {literal(phi)} * n")
        .selectExpr("item", "n", "freq")
    )


def top_items(arrivals: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return `(place, item, freq, share, cumulative_share)` for the `k` most frequent items."""
    top_counts = with_total_column(
        leaders(count_items_with_total(arrivals, by), by, k), by
    )
    cumulative_share_expr = (
        f"sum(freq) {over_clause(by, 'place')} / n AS cumulative_share"
    )
    return top_counts.selectExpr(
        *by, "place", "item", "freq", "freq / n AS share", cumulative_share_expr
    )


def profile_thresholds(
    arrivals: DataFrame, by: Sequence[str], thresholds_ppm: Sequence[int]
) -> DataFrame:
    """Return `(per_million, n, distinct_items, frequent_items, covered)` for each parts-per-million threshold."""
    # A stream of n arrivals has fewer than sqrt(2n) distinct counts, so this window is small.
    freq_histogram = aggregate(
        item_counts(arrivals, by), [*by, "freq"], "count(*) AS items"
    )
    freq_histogram = with_columns(
        freq_histogram, n=f"sum(freq * items) {over_clause(by)}"
    )
    is_frequent = "CAST(freq AS decimal(19)) * 1000000 >= CAST(n AS decimal(19)) * int(per_million)"
    return aggregate(
        with_columns(freq_histogram, per_million=explode_literals(thresholds_ppm)),
        [*by, "int(per_million) AS per_million", "n"],
        "sum(items) AS distinct_items",
        f"sum(if({is_frequent}, items, 0)) AS frequent_items",
        f"sum(if({is_frequent}, freq * items, 0)) AS covered",
    )


def find_daily_changes(arrivals: DataFrame, by: Sequence[str], phi: float) -> DataFrame:
    """Find the items that became or stopped being frequent from one `day` to the next.

    Returns `(day, item, trend, freq, previous_freq, share, previous_share)`, where `trend` is
    'entered' or 'left'. Consecutive days are compared only if the stream has arrivals on both.
    """
    day_keys = [*by, "day"]
    daily_counts = materialize(count_items_with_total(arrivals, day_keys))
    # Each day is used in two comparisons: its own (lag 0) and the next day's (lag 1).
    lag_exprs = [
        "* EXCEPT (day)",
        "stack(2, 0, day, 1, date_add(day, 1)) AS (lag, day)",
    ]
    candidates = (
        frequent_items(daily_counts, day_keys, phi)
        .selectExpr(*lag_exprs)
        .selectExpr(*day_keys, "item AS watched")
        .distinct()
    )
    lookup_keys = candidates.selectExpr("*", "explode(array(watched, NULL)) AS item")
    matched_counts = lookup(
        daily_counts.selectExpr(*lag_exprs),
        lookup_keys,
        [*day_keys, "item"],
        spread="item",
        null_safe=True,
    )
    day_over_day = aggregate(
        matched_counts,
        [*day_keys, "watched"],
        "sum(if(lag = 0 AND item IS NOT NULL, freq, 0)) AS today",
        "sum(if(lag = 1 AND item IS NOT NULL, freq, 0)) AS before",
        "max(freq) FILTER (WHERE lag = 0 AND item IS NULL) AS n",
        "max(freq) FILTER (WHERE lag = 1 AND item IS NULL) AS n_before",
    )
    is_frequent = f"today >= {literal(phi)} * n"
    was_frequent = f"before >= {literal(phi)} * n_before"
    return day_over_day.filter(f"({is_frequent}) != ({was_frequent})").selectExpr(
        *day_keys,
        "watched AS item",
        f"if({is_frequent}, 'entered', 'left') AS trend",
        "today AS freq",
        "before AS previous_freq",
        "today / n AS share",
        "before / n_before AS previous_share",
    )
