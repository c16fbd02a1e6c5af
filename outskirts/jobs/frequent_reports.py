"""Batch reports comparing the three frequent-item methods on recorded streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outskirts.arguments import FrequentItemParams
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.operators.comparison import (
    VALID_RUN_CONDITION,
    compare_methods,
    summarize_methods,
    get_reported_items,
    sweep_methods,
)
from outskirts.sources.reports import write_report


def run_frequent_items_report(
    events: DataFrame,
    by: Sequence[str],
    params: FrequentItemParams,
    *,
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write and return `report`: `(item, n, freq, is_frequent, by_reservoir, by_sticky)` for every
    item that is frequent or reported by a sampler. Also write per-method totals to `sizes`.
    """
    comparison = compare_methods(events, by, params, seed)
    write_report(summarize_methods(comparison, by), f"{output}/sizes")
    return write_report(get_reported_items(comparison, by), f"{output}/report")


def run_frequent_items_sweep(
    events: DataFrame,
    by: Sequence[str],
    runs: DataFrame,
    *,
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write and return `sizes` for the valid runs (see `sweep_methods`). Invalid runs are written to `refused`."""
    write_report(runs.filter(f"NOT ({VALID_RUN_CONDITION})"), f"{output}/refused")
    return write_report(sweep_methods(events, by, runs, seed), f"{output}/sizes")
