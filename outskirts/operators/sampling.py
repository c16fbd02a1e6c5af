"""Reservoir sampling and sticky sampling without sequential processing.

Both algorithms are defined one event at a time, but giving each event a hash-based random value lets
their final state be expressed as a filter and an aggregation. The result is then the same for batch
and streaming input, regardless of batch boundaries. Grouping columns are included in the hash, so
replicating the events across several values of a column in `by` gives independent samples.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from outskirts.arguments import FrequentItemParams, validate_fraction
from outskirts.functions.draws import (
    DEFAULT_SEED,
    draw,
    bottom_k_candidate_filter,
    bottom_k_accept_filter,
)
from outskirts.functions.sql import aggregate, with_columns, over_clause, union_by_name
from outskirts.operators.joins import broadcast_join, lookup, localize_if_small, store
from outskirts.operators.ranking import top_per_group
from outskirts.sources.scratch import materialize


def reservoir_size(phi: float) -> int:
    """Return the sample size at which an item with relative frequency `phi` is expected to appear once."""
    validate_fraction(phi=phi)
    return ceil(1 / phi)


def with_priority(
    events: DataFrame, by: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a hash-based `priority`. The m events with the lowest values are a uniform sample without replacement."""
    return with_columns(events, priority=draw("reservoir", seed, *by, "seq"))


def take_lowest_priority(events: DataFrame, by: Sequence[str], size: int) -> DataFrame:
    """Return the `size` events with the lowest `priority` in each stream, with a 0-based `slot`."""
    return top_per_group(events, by, "priority, seq", size).selectExpr(
        "* EXCEPT (place)", "place - 1 AS slot"
    )


def filter_reservoir_candidates(
    events: DataFrame, by: Sequence[str], size: int | str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `priority` and keep only the few events that can be in a sample of `size` from a stream of length `n`."""
    return with_priority(events, by, seed).filter(
        bottom_k_candidate_filter("priority", size, "n")
    )


def reservoir(
    events: DataFrame, by: Sequence[str], size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of `min(n, size)` events per stream, as `(slot, n, seq, item, priority)`.

    `events` must include the column `n`, the length of each stream.
    """
    sample = take_lowest_priority(
        filter_reservoir_candidates(events, by, size, seed), by, size
    )
    return sample.selectExpr(*by, "slot", "n", "seq", "item", "priority")


def select_reservoir_members(
    events: DataFrame, by: Sequence[str], size: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the `reservoir` sample as `(seq, item)`, without slots and with a per-stream `size` from a column.

    Most members have a low enough priority to be accepted outright, and are only counted. Only about
    `24 * sqrt(size)` borderline events are sorted to fill the remaining slots.
    """
    candidates = with_columns(
        filter_reservoir_candidates(events, by, size, seed),
        certain=bottom_k_accept_filter("priority", size, "n"),
    )
    candidates = materialize(
        candidates.selectExpr(
            *by, "seq", "item", "priority", "certain", f"{size} AS places"
        )
    )
    accepted = candidates.filter("certain")
    borderline = union_by_name(
        aggregate(accepted, by, "count(*) AS takes"),
        with_columns(candidates.filter("NOT certain"), takes=1),
    )
    accepted_borderline = with_columns(
        borderline, taken=f"sum(takes) {over_clause(by, 'priority NULLS FIRST, seq')}"
    ).filter("taken <= places")
    return union_by_name(accepted, accepted_borderline).selectExpr(*by, "seq", "item")


def merge_reservoirs(reservoirs: DataFrame, by: Sequence[str], size: int) -> DataFrame:
    """Merge reservoirs of at least `size` slots, sampled from disjoint sets of events, into one per group.

    The lowest priorities overall are among the lowest of each input, so the merged sample stays
    uniform even when the input streams differ in length.
    """
    stream_lengths = aggregate(reservoirs.filter("slot = 0"), by, "sum(n) AS n")
    sample = take_lowest_priority(reservoirs.drop("slot", "n"), by, size)
    return with_columns(
        union_by_name(sample, stream_lengths), n=f"max(n) {over_clause(by)}"
    ).filter("slot IS NOT NULL")


def with_accuracy(df: DataFrame, params: FrequentItemParams) -> DataFrame:
    """Add the columns `phi`, `epsilon` and `delta`."""
    return with_columns(
        df, phi=float(params.phi), epsilon=params.epsilon, delta=params.delta
    )


ADMISSION_RATE = "ln(1 / (delta * phi)) / (epsilon * n)"
REPORTING_THRESHOLD = "floor((phi - epsilon) * n)"


def filter_admitted_arrivals(
    events: DataFrame, by: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the events that admit their item to the sticky sampling table if it is not already tracked."""
    return events.filter(f"{draw('sticky', seed, *by, 'seq')} < {ADMISSION_RATE}")


def build_sticky_table(
    events: DataFrame,
    by: Sequence[str],
    seed: int = DEFAULT_SEED,
    previous_table: DataFrame | None = None,
) -> DataFrame:
    """Compute `(item, n, threshold, admit_seq, est_freq)` by sticky sampling (Manku and Motwani, 2002).

    `events` must include `n`, `phi`, `epsilon` and `delta`. Each event admits its item with a fixed
    probability, and an item is counted from its first admission onward. It is reported as frequent if
    `est_freq >= threshold`. For an incremental update, pass the table of all earlier events as `previous_table`.
    """
    entry_keys = [*by, "item", "n", "threshold"]
    previous_tables = [] if previous_table is None else [previous_table]
    admitted = with_columns(
        filter_admitted_arrivals(events, by, seed),
        threshold=REPORTING_THRESHOLD,
        admit_seq="seq",
    )
    admitted = localize_if_small(
        union_by_name(admitted, *previous_tables).selectExpr(*entry_keys, "admit_seq")
    )
    entries = aggregate(
        admitted.coalesce(1) if admitted.isLocal() else admitted,
        entry_keys,
        "min(admit_seq) AS admit_seq",
    )
    join_keys = [*by, "item"]
    join_condition = "seq >= admit_seq"
    events = events.selectExpr(*join_keys, "seq", "1L AS est_freq")
    if admitted.isLocal():
        tracked_events = broadcast_join(
            events, entries, join_keys, condition=join_condition
        )
    else:
        tracked_events = lookup(
            events, store(entries), join_keys, spread="seq", condition=join_condition
        )
    return aggregate(
        union_by_name(tracked_events, *previous_tables),
        [*entry_keys, "admit_seq"],
        "sum(est_freq) AS est_freq",
    )


def build_sticky_report(sticky_table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Flag the frequent items in a sticky sampling table, returning `(item, n, admit_seq, est_freq, reported)`."""
    return sticky_table.selectExpr(
        *by, "item", "n", "admit_seq", "est_freq", "est_freq >= threshold AS reported"
    )
