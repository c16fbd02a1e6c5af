"""Sticky sampling for streams of unknown length (Manku and Motwani, 2002).

The sampling rate halves each time the stream doubles, and the table is then pruned to the state that
the lower rate would have produced from the start. Every arrival has a hash-based random value that
determines its `depth`: the number of halvings it survives. An item's counter is split into levels, one
for each arrival whose depth exceeds that of the item's earlier arrivals, and each level counts the
arrivals up to the next level. A halving evicts the levels whose depth is too low. This is equivalent to
the paper's coin tossing, but the result does not depend on how the stream is batched.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from outskirts.arguments import FrequentItemParams
from outskirts.functions.draws import DEFAULT_SEED, draw
from outskirts.functions.sql import (
    aggregate,
    with_columns,
    literal,
    over_clause,
    union_by_name,
)
from outskirts.operators.frequent import compute_stream_lengths
from outskirts.operators.joins import lookup, pin
from outskirts.operators.sampling import REPORTING_THRESHOLD, with_accuracy

_DRAW_BITS = 53


def max_expected_entries(accuracy: FrequentItemParams) -> int:
    """Return the upper bound on a stream's expected table size. This many initial arrivals are always admitted."""
    return 2 * math.ceil(
        math.log(1 / (accuracy.phi * accuracy.delta)) / accuracy.epsilon
    )


def adaptive_sticky_counts(
    arrivals: DataFrame,
    by: Sequence[str],
    accuracy: FrequentItemParams,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run `build_adaptive_sticky_report` on recorded streams, matching the final state of a streaming job."""
    stream_lengths = pin(
        with_rate_halvings(compute_stream_lengths(arrivals, by), accuracy)
    )
    return build_adaptive_sticky_report(
        update_sticky_levels(arrivals, stream_lengths, by, seed),
        stream_lengths,
        by,
        accuracy,
    )


def with_rate_halvings(
    stream_lengths: DataFrame, accuracy: FrequentItemParams
) -> DataFrame:
    """Add the number of rate `halvings` after `n` arrivals: zero initially, then one per doubling of the stream."""
    capacity = literal(max_expected_entries(accuracy))
    return with_columns(
        stream_lengths,
        halvings=f"bigint(if(n <= {capacity}, 0, length(bin((n - 1) DIV {capacity}))))",
    )


def update_sticky_levels(
    arrivals: DataFrame,
    stream_lengths: DataFrame,
    by: Sequence[str],
    seed: int,
    previous_levels: DataFrame | None = None,
) -> DataFrame:
    """Return the counter levels `(item, depth, admit_seq, freq)` after processing a batch of arrivals.

    The batch must come after all arrivals counted in `previous_levels`. `stream_lengths` is a pinned
    table (see `pin`) with the `halvings` of every stream, including this batch.
    """
    item_keys = [*by, "item"]
    previous_dfs = [] if previous_levels is None else [previous_levels]
    arrivals = arrivals.selectExpr(*item_keys, "seq")
    rates = stream_lengths.selectExpr(*by, "halvings")
    depth_expr = f"{_DRAW_BITS}L - length(bin(bigint({draw('sticky', seed, *by, 'seq')} * {literal(2.0**_DRAW_BITS)})))"
    candidates = union_by_name(
        arrivals.selectExpr(
            *item_keys, f"{depth_expr} AS depth", "seq AS admit_seq", "0L AS freq"
        ),
        *previous_dfs,
    )
    retained = lookup(
        candidates,
        rates,
        by,
        "left_semi",
        spread="admit_seq",
        condition="depth >= halvings",
    )
    first_per_depth = aggregate(
        retained,
        [*item_keys, "depth"],
        "min(admit_seq) AS admit_seq",
        "sum(freq) AS freq",
    )
    running_maxima = with_columns(
        first_per_depth, deepest=f"max(depth) {over_clause(item_keys, 'admit_seq')}"
    ).filter("depth = deepest")
    levels = pin(
        with_columns(
            running_maxima.drop("deepest"),
            next_seq=f"lead(admit_seq) {over_clause(item_keys, 'admit_seq')}",
        )
    )
    in_level_range = "seq >= admit_seq AND (seq < next_seq OR next_seq IS NULL)"
    increments = lookup(
        with_columns(arrivals, freq=1),
        levels.drop("freq"),
        item_keys,
        spread="seq",
        condition=in_level_range,
    )
    return aggregate(
        union_by_name(levels, increments),
        [*item_keys, "depth", "admit_seq"],
        "sum(freq) AS freq",
    )


def build_adaptive_sticky_report(
    levels: DataFrame,
    stream_lengths: DataFrame,
    by: Sequence[str],
    accuracy: FrequentItemParams,
) -> DataFrame:
    """Return `(item, n, rate, admit_seq, est_freq, reported)` for each tracked item.

    `est_freq` is the item's exact count from `admit_seq` onward. With probability at least `1 - delta`,
    every item with a share of at least `phi` is `reported`. Items below about `phi - epsilon` never are.
    """
    tracked_items = aggregate(
        levels, [*by, "item"], "min(admit_seq) AS admit_seq", "sum(freq) AS est_freq"
    )
    return with_accuracy(
        lookup(tracked_items, stream_lengths, by, spread="item"), accuracy
    ).selectExpr(
        *by,
        "item",
        "n",
        "pow(0.5, halvings) AS rate",
        "admit_seq",
        "est_freq",
        f"est_freq >= {REPORTING_THRESHOLD} AS reported",
    )
