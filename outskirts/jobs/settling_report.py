"""Report how much of each recorded stream must be read before its frequent items converge."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outskirts.operators.settling import (
    merge_frequent_intervals,
    find_frequent_intervals,
    convergence_from_intervals,
    compute_early_stop_errors,
    summarize_stream_convergence,
)
from outskirts.sources.reports import write_report
from outskirts.sources.scratch import materialize, scratch_scope


def run_convergence_report(
    events: DataFrame, group_keys: Sequence[str], phi: float, *, output: str
) -> DataFrame:
    """Compute the frequent items of every prefix once, and return when each stream converges.

    Writes `items` (convergence per item), `spells` (intervals in which an item is frequent), `stops` (errors
    from stopping early) and the returned `streams`. A rerun overwrites them. Rows with a null item are ignored.
    """
    with scratch_scope():
        intervals = materialize(
            find_frequent_intervals(events.filter("item IS NOT NULL"), group_keys, phi)
        )
        item_convergence = write_report(
            convergence_from_intervals(intervals, group_keys), f"{output}/items"
        )
        merged_intervals = write_report(
            merge_frequent_intervals(intervals, group_keys), f"{output}/spells"
        )
    write_report(
        compute_early_stop_errors(merged_intervals, group_keys), f"{output}/stops"
    )
    return write_report(
        summarize_stream_convergence(item_convergence, group_keys), f"{output}/streams"
    )
