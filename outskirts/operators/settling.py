"""Find the stream prefix lengths at which each item is frequent, without evaluating every prefix.

A count of c meets the frequency threshold up to some maximum prefix length. An item's c-th arrival
therefore determines the lengths between the maxima for c - 1 and c: the item is frequent at those at or
after that arrival. These intervals are disjoint, so an item's history is a simple aggregation over them.

Only a few arrivals need to be ranked. Counts over epochs of doubling length prune the long tail,
and per-block counts resolve the items that are well above or below the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outskirts.arguments import validate_fraction
from outskirts.functions.sql import (
    aggregate,
    with_columns,
    literal,
    over_clause,
    union_by_name,
)
from outskirts.operators.joins import lookup, measure_size, pin, store
from outskirts.operators.ranking import with_order_block, with_block_offsets
from outskirts.sources.scratch import materialize

# Interval endpoints are paired in blocks of this many prefix lengths, to avoid skew from items that hover at the threshold.
SPELL_BLOCK = 1 << 18

_IN_EPOCH_CONDITION = "_block BETWEEN first_block AND last_block"


def compute_item_convergence(
    arrivals: DataFrame, by: Sequence[str], phi: float
) -> DataFrame:
    """Return `(item, n, first_at, lengths, is_frequent, settled_at)` for each item that is ever frequent.

    An item is frequent at prefix length t if it occurs at least `phi * t` times in the first t arrivals,
    evaluated in double precision. `first_at` is the smallest such t, `lengths` is the number of such t,
    and `is_frequent` is true if `n` is one of them. From `settled_at` on, the item's status never changes.
    """
    return convergence_from_intervals(find_frequent_intervals(arrivals, by, phi), by)


def convergence_from_intervals(intervals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the output of `find_frequent_intervals` into the result of `compute_item_convergence`."""
    return aggregate(
        intervals,
        [*by, "item", "n"],
        "min(first_at) AS first_at",
        "sum(last_at - first_at + 1) AS lengths",
        "max(last_at) = n AS is_frequent",
        "if(max(last_at) = n, max(if(enters, first_at, 1)), max(last_at) + 1) AS settled_at",
    )


def summarize_stream_convergence(
    item_convergence: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return `(n, settled_at, frequent, passing)` per stream from the output of `compute_item_convergence`.

    Stopping at or after `settled_at` finds all `frequent` items of the full stream and none of the
    `passing` items, which were only temporarily frequent.
    """
    count_exprs = [
        "count_if(is_frequent) AS frequent",
        "count_if(NOT is_frequent) AS passing",
    ]
    return aggregate(
        item_convergence, [*by, "n"], "max(settled_at) AS settled_at", *count_exprs
    )


def merge_frequent_intervals(intervals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge adjacent intervals from `find_frequent_intervals` into maximal `(item, n, first_at, last_at)` rows.

    Stopping after t arrivals reports exactly the items whose interval contains t, so the result covers
    every stopping point. The shared endpoints of adjacent intervals cancel out. The remaining endpoints
    are paired within each block, leaving at most two per block to be paired across blocks.
    """
    item_keys = [*by, "item", "n"]
    deltas = intervals.selectExpr(
        *item_keys, "stack(2, first_at, 1, last_at + 1, -1) AS (at, step)"
    )
    endpoints = aggregate(deltas, [*item_keys, "at"], "sum(step) AS step").filter(
        "step != 0"
    )
    block_window = over_clause([*item_keys, f"at DIV {SPELL_BLOCK}"], "at")
    endpoints = materialize(
        with_columns(
            endpoints,
            partner=f"if(step > 0, lead(at) {block_window}, lag(at) {block_window})",
        )
    )
    cross_block_endpoints = with_columns(
        endpoints.filter("partner IS NULL"),
        partner=f"lead(at) {over_clause(item_keys, 'at')}",
    )
    starts = union_by_name(
        endpoints.filter("partner IS NOT NULL"), cross_block_endpoints
    ).filter("step > 0")
    return starts.selectExpr(*item_keys, "at AS first_at", "partner - 1 AS last_at")


def compute_early_stop_errors(intervals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `(n, stop, reported, spurious, missed)` for stops after 1, 2, 4, ... arrivals, up to each stream's `n`.

    `reported` counts the items that are frequent at the stop. `spurious` and `missed` count the false
    positives and false negatives relative to the full stream. Accepts the output of
    `find_frequent_intervals` or `merge_frequent_intervals`.
    """
    # Bitmask of the powers of two that fall inside an interval.
    stop_mask_sql = "shiftleft(1L, length(bin(last_at))) - if(first_at = 1, 1L, shiftleft(1L, length(bin(first_at - 1))))"
    items = aggregate(
        intervals,
        [*by, "n", "item"],
        f"bit_or({stop_mask_sql}) AS stops",
        "max(last_at) = n AS is_frequent",
    )
    item_stops = items.selectExpr(
        "*", "explode(sequence(0, length(bin(n)) - 1)) AS power"
    )
    return aggregate(
        with_columns(
            item_stops,
            stop="shiftleft(1L, power)",
            is_reported="bit_get(stops, power) = 1",
        ),
        [*by, "n", "stop"],
        "count_if(is_reported) AS reported",
        "count_if(is_reported AND NOT is_frequent) AS spurious",
        "count_if(is_frequent AND NOT is_reported) AS missed",
    )


def find_frequent_intervals(
    arrivals: DataFrame, by: Sequence[str], phi: float
) -> DataFrame:
    """Return disjoint `(item, n, first_at, last_at, enters)` intervals of all prefix lengths at which an item is frequent.

    `enters` is true if there is a preceding length and the item was not frequent at it.
    """
    validate_fraction(phi=phi)
    by, phi_sql = list(by), literal(float(phi))
    arrivals = with_order_block(arrivals.selectExpr(*by, "seq", "item"), "seq")
    block_counts = materialize(_count_items_per_block(arrivals, by, phi_sql))
    # If the count before the block meets the threshold up to its last row, positions within the block do not matter.
    above_threshold = f"earlier >= {phi_sql} * (before + size - 1)"
    increments = union_by_name(
        block_counts.filter(above_threshold).selectExpr(
            *by, "item", "n", "earlier", "earlier + added AS freq", "0L AS position"
        ),
        _rank_candidate_arrivals(
            arrivals, block_counts.filter(f"NOT ({above_threshold})"), by
        ),
    )
    return increments.selectExpr(
        *by,
        "item",
        "n",
        f"greatest(position, {_max_frequent_length_sql('earlier', phi_sql)} + 1) AS first_at",
        f"{_max_frequent_length_sql('freq', phi_sql)} AS last_at",
        f"position > {_max_frequent_length_sql('earlier', phi_sql)} + 1 AS enters",
    ).filter("first_at <= last_at")


def _max_frequent_length_sql(count_sql: str, phi_sql: str) -> str:
    """Return SQL for the largest `t <= n` with `phi * t <= count`, correcting for off-by-one rounding in the quotient."""
    estimate_sql = f"floor(least({count_sql} / {phi_sql}, n))"
    return f"least({estimate_sql} + int({phi_sql} * ({estimate_sql} + 1) <= {count_sql}) - int({phi_sql} * {estimate_sql} > {count_sql}), n)"


def _count_items_per_block(
    arrivals: DataFrame, by: list[str], phi_sql: str
) -> DataFrame:
    """Return `(item, _block, n, earlier, added, before, size)` for blocks where an item may be frequent on arrival.

    `earlier` and `added` count the item's occurrences before and within the block. `before` and `size`
    are the corresponding counts for the whole stream.
    """
    blocks = with_block_offsets(
        pin(aggregate(arrivals, [*by, "_block"], "count(*) AS _rows")), by
    )
    blocks = pin(blocks.selectExpr(*by, "_block", "_before AS before", "_rows AS size"))
    item_keys = [*by, "item"]
    candidate_epochs = store(_find_candidate_epochs(arrivals, blocks, by, phi_sql))
    candidate_arrivals = lookup(
        arrivals,
        candidate_epochs,
        item_keys,
        spread="seq",
        condition=_IN_EPOCH_CONDITION,
    )
    counts = aggregate(
        candidate_arrivals,
        [*item_keys, "first_block", "n", "earlier", "_block"],
        "count(*) AS _rows",
    )
    counts = with_block_offsets(materialize(counts), [*item_keys, "first_block"])
    counts = counts.selectExpr(
        *item_keys, "_block", "n", "earlier + _before AS earlier", "_rows AS added"
    )
    return lookup(counts, blocks, [*by, "_block"]).filter(
        f"earlier + added >= {phi_sql} * (before + 1)"
    )


def _find_candidate_epochs(
    arrivals: DataFrame, blocks: DataFrame, by: list[str], phi_sql: str
) -> DataFrame:
    """Return `(item, first_block, last_block, n, earlier)` for epochs in which an item may be frequent.

    An item qualifies if its count at the end of the epoch meets the threshold at the start. A stream
    has at most 64 epochs. After the first few blocks, each epoch retains about `2 / phi` items.
    """
    epoch_aggs = [
        "min(_block) AS first_block",
        "max(_block) AS last_block",
        "min(before) AS before",
        "sum(size) AS size",
    ]
    epochs = aggregate(blocks, [*by, "length(bin(before + 1))"], *epoch_aggs)
    epochs = epochs.selectExpr(
        *by, "first_block", "last_block", "before", f"sum(size) {over_clause(by)} AS n"
    )
    arrivals_with_epoch = lookup(
        arrivals, epochs, by, spread="seq", condition=_IN_EPOCH_CONDITION
    )
    counts = aggregate(
        arrivals_with_epoch, [*epochs.columns, "item"], "count(*) AS added"
    )
    counts = with_columns(
        counts,
        earlier=f"sum(added) {over_clause([*by, 'item'], 'first_block')} - added",
    )
    return counts.filter(f"earlier + added >= {phi_sql} * (before + 1)").drop(
        "before", "added"
    )


def _rank_candidate_arrivals(
    arrivals: DataFrame, candidate_counts: DataFrame, by: list[str]
) -> DataFrame:
    """Return `(item, n, earlier, freq, position)` for each arrival counted in `candidate_counts`.

    Each window partition is limited to one block.
    """
    block_keys = [*by, "_block"]
    block_arrivals = lookup(
        arrivals,
        candidate_counts.select(*block_keys).distinct(),
        block_keys,
        "left_semi",
    )
    ranked = with_columns(
        block_arrivals, place=f"row_number() {over_clause(block_keys, 'seq')}"
    )
    candidate_arrivals = lookup(
        ranked, measure_size(candidate_counts), [*block_keys, "item"]
    )
    running_counts = with_columns(
        candidate_arrivals,
        freq=f"earlier + row_number() {over_clause([*block_keys, 'item'], 'seq')}",
    )
    return running_counts.selectExpr(
        *by, "item", "n", "freq - 1 AS earlier", "freq", "before + place AS position"
    )
