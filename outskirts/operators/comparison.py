"""Compare exact counting, reservoir sampling and sticky sampling on the same arrivals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outskirts.arguments import FrequentItemParams
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.functions.sql import aggregate, with_columns, over_clause, union_by_name
from outskirts.operators.frequent import (
    frequent_items,
    compute_stream_lengths,
    count_items_with_total,
    with_stream_length,
)
from outskirts.operators.joins import lookup, pin
from outskirts.operators.ranking import lookup_rows_by_position
from outskirts.operators.sampling import (
    REPORTING_THRESHOLD,
    filter_admitted_arrivals,
    reservoir,
    select_reservoir_members,
    reservoir_size,
    build_sticky_table,
    with_accuracy,
)
from outskirts.sources.scratch import materialize

VALID_RUN_CONDITION = "(0 < epsilon AND epsilon < phi AND phi <= 1 AND 0 < delta AND delta < 1 AND coalesce(n, 1) > 0) IS TRUE"


def build_method_comparison(
    counts: DataFrame,
    reservoir_sample: DataFrame,
    sticky_table: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Combine the exact `counts` `(item, freq, needed)` and both samplers' output into one comparison table.

    An item may have many rows in `counts`, and is frequent if their `freq` sums to at least `needed`.
    Each item that any method reports has a row with its `freq` and the flags `is_frequent`,
    `by_reservoir` and `by_sticky`. A stream's other items are summed into one row with a null item,
    so the result is small. `counted`, `slots` and `admitted` are the number of entries each method stores.
    """
    flag_cols = ["is_frequent", "by_reservoir", "by_sticky"]
    entries = union_by_name(
        counts.selectExpr(*by, "item", "freq", "needed"),
        reservoir_sample.selectExpr(*by, "item", "true AS by_reservoir", "1L AS slots"),
        sticky_table.selectExpr(
            *by, "item", "est_freq >= threshold AS by_sticky", "1L AS admitted"
        ),
    )
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}" for name in ("freq", "slots", "admitted")
    ]
    flag_exprs = ["sum(freq) >= max(needed)", "any(by_reservoir)", "any(by_sticky)"]
    items = aggregate(
        entries,
        [*by, "item"],
        *sum_exprs,
        *(f"({expr}) IS TRUE AS {flag}" for expr, flag in zip(flag_exprs, flag_cols)),
    )
    reported_item_expr = f"if({' OR '.join(flag_cols)}, item, NULL) AS item"
    comparison = pin(
        aggregate(
            items,
            [*by, reported_item_expr, *flag_cols],
            *sum_exprs,
            "count_if(freq > 0) AS counted",
        )
    )
    return comparison.coalesce(1) if comparison.isLocal() else comparison


def get_reported_items(comparison: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `(item, n, freq, is_frequent, by_reservoir, by_sticky)` for the items that any method reports."""
    reported = with_columns(comparison, n=f"sum(freq) {over_clause(by)}").filter(
        "item IS NOT NULL"
    )
    return reported.selectExpr(
        *by, "item", "n", "freq", "is_frequent", "by_reservoir", "by_sticky"
    )


def summarize_methods(comparison: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `(method, seen, frequent, held, reported, correct)`: each method's memory usage and accuracy."""
    # For each method: the column counting its stored entries, and the column flagging its reported items.
    method_cols = {
        "exact": ("counted", "is_frequent"),
        "reservoir": ("slots", "by_reservoir"),
        "sticky": ("admitted", "by_sticky"),
    }
    metric_structs = ", ".join(
        f"struct('{method}', coalesce(sum({size_col}), 0), count_if({flag_col}), count_if({flag_col} AND is_frequent))"
        for method, (size_col, flag_col) in method_cols.items()
    )
    totals = aggregate(
        comparison,
        by,
        "coalesce(sum(freq), 0) AS seen",
        "count_if(is_frequent) AS frequent",
        f"array({metric_structs}) AS sizes",
    )
    totals = totals.selectExpr(
        "*", "inline(sizes) AS (method, held, reported, correct)"
    )
    return totals.selectExpr(
        *by, "method", "seen", "frequent", "held", "reported", "correct"
    )


def label_reported_items(comparison: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `(method, item, mark, seen, held)`, marking true positives '+' and false positives '-'.

    A method that reports nothing has one row with a null item.
    """
    unpivoted = comparison.selectExpr(
        *by,
        "item",
        "if(is_frequent, '+', '-') AS mark",
        "stack(3, 'exact', is_frequent, 'reservoir', by_reservoir, 'sticky', by_sticky) AS (method, listed)",
    )
    labelled = summarize_methods(comparison, by).join(
        unpivoted.filter("listed"), [*by, "method"], "left"
    )
    return labelled.selectExpr(*by, "method", "item", "mark", "seen", "held")


def _run_methods(
    arrivals: DataFrame, by: Sequence[str], reservoir_sample: DataFrame, seed: int
) -> DataFrame:
    return build_method_comparison(
        with_columns(arrivals, freq=1, needed="phi * n"),
        reservoir_sample,
        build_sticky_table(arrivals, by, seed),
        by,
    )


def compare_methods(
    arrivals: DataFrame,
    by: Sequence[str],
    accuracy: FrequentItemParams,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run all three methods on complete recorded streams and return the `build_method_comparison` table."""
    arrivals = with_accuracy(with_stream_length(arrivals, by), accuracy)
    return _run_methods(
        arrivals, by, reservoir(arrivals, by, reservoir_size(accuracy.phi), seed), seed
    )


def take_stream_prefixes(
    arrivals: DataFrame, by: Sequence[str], limits: DataFrame
) -> DataFrame:
    """Join each row of `limits` to the first `n` arrivals of its stream, or to all of them if there are fewer.

    Only the `seq` at each cutoff is looked up, so the arrivals are filtered rather than sorted.
    """
    cutoffs = lookup_rows_by_position(
        arrivals.selectExpr(*by, "seq"),
        by,
        "seq",
        limits.selectExpr(*by, "n AS position").distinct(),
    )
    limits = limits.join(
        cutoffs.selectExpr(*by, "position AS n", "seq AS cut"), [*by, "n"], "left"
    )
    return lookup(
        arrivals, limits, by, spread="seq", condition="cut IS NULL OR seq < cut"
    ).drop("cut")


def sweep_methods(
    arrivals: DataFrame, by: Sequence[str], runs: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return `summarize_methods` for each valid parameter set `(run_id, n, phi, epsilon, delta)` of a stream.

    A run reads the first `n` arrivals, or all if `n` is null. Thresholds use `n` even if the stream
    is shorter. All runs are computed together, each treated as a separate stream.
    """
    stream_lengths = compute_stream_lengths(arrivals, by).withColumnRenamed(
        "n", "length"
    )
    runs = runs.filter(VALID_RUN_CONDITION).join(stream_lengths, list(by), "left")
    runs = with_columns(
        runs, n="coalesce(n, length)", seen="least(n, coalesce(length, 0))"
    )
    runs = materialize(with_columns(runs, slots="least(seen, ceil(1 / phi))"))
    prefixes = take_stream_prefixes(arrivals.selectExpr(*by, "seq", "item"), by, runs)
    reservoir_sample = select_reservoir_members(
        with_columns(prefixes, n="seen"), ["run_id"], "slots", seed
    )
    comparison = _run_methods(prefixes, ["run_id"], reservoir_sample, seed)
    return summarize_methods(
        union_by_name(comparison, runs.selectExpr("run_id")), ["run_id"]
    )


def measure_sampler_reliability(
    arrivals: DataFrame,
    by: Sequence[str],
    accuracy: FrequentItemParams,
    trials: int,
    min_share: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return `(item, n, freq, reservoir_hits, sticky_hits)`: the number of trials that report each heavy hitter.

    The trials multiply the random draws made during the scans, but not the rows that are joined or shuffled.
    """
    item_keys = [*by, "item"]
    trial_keys = [*by, "trial"]
    trial_expr = f"explode(sequence(1, {trials}))"
    reservoir_sample = reservoir(
        with_columns(with_stream_length(arrivals, by), trial=trial_expr),
        trial_keys,
        reservoir_size(accuracy.phi),
        seed,
    )

    # Sticky sampling reports an item if it is admitted while enough of its arrivals remain to reach the threshold.
    heavy_hitters = pin(
        with_accuracy(
            frequent_items(count_items_with_total(arrivals, by), by, min_share),
            accuracy,
        )
    )
    arrivals = lookup(
        arrivals.selectExpr(*item_keys, "seq"),
        heavy_hitters,
        item_keys,
        "left_semi",
        spread="seq",
    )
    admission_cutoffs = lookup_rows_by_position(
        arrivals,
        item_keys,
        "seq",
        with_columns(
            heavy_hitters, position=f"freq - greatest({REPORTING_THRESHOLD}, 1)"
        ),
    )
    arrivals_with_cutoff = lookup(
        arrivals,
        admission_cutoffs.withColumnRenamed("seq", "last_chance"),
        item_keys,
        spread="seq",
    )
    admitted = filter_admitted_arrivals(
        with_columns(
            arrivals_with_cutoff.filter("seq <= last_chance"), trial=trial_expr
        ),
        trial_keys,
        seed,
    )

    trial_results = union_by_name(
        heavy_hitters,
        reservoir_sample.selectExpr(*item_keys, "trial AS reservoir_trial"),
        admitted.selectExpr(*item_keys, "trial AS sticky_trial"),
    )
    return aggregate(
        trial_results,
        item_keys,
        "max(n) AS n",
        "max(freq) AS freq",
        "size(collect_set(reservoir_trial)) AS reservoir_hits",
        "size(collect_set(sticky_trial)) AS sticky_hits",
    ).filter("freq IS NOT NULL")
