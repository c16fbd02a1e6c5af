"""Queries on recorded item streams."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.sql import with_columns, union_by_name
from outskirts.jobs.frequent_reports import (
    run_frequent_items_report,
    run_frequent_items_sweep,
)
from outskirts.operators import (
    adaptive_sticky,
    comparison,
    frequent,
    sampling,
    settling,
    sketches,
)
from outskirts.operators.joins import pin
from outskirts.plans.settings import ACCURACY, STREAM_KEYS
from outskirts.sources.catalog import read_arrivals, read_table
from outskirts.sources.reports import write_report
from outskirts.sources.scratch import new_run_path


def _read_arrivals_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_columns(
        read_arrivals(spark, data_dir).filter("sent_at IS NOT NULL"),
        day="date(sent_at)",
    )


def _build_reservoir_sample(
    spark: SparkSession, data_dir: str, phi: float
) -> DataFrame:
    arrivals = frequent.with_stream_length(read_arrivals(spark, data_dir), STREAM_KEYS)
    return sampling.reservoir(arrivals, STREAM_KEYS, sampling.reservoir_size(phi))


def stream_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 80% of each stream's arrivals, rounded up."""
    arrivals = read_arrivals(spark, data_dir)
    limits = with_columns(
        frequent.compute_stream_lengths(arrivals, STREAM_KEYS), n="(4 * n + 4) div 5"
    )
    return comparison.take_stream_prefixes(arrivals, STREAM_KEYS, limits).selectExpr(
        "port", "seq", "item", "n"
    )


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of each item per stream."""
    return frequent.item_counts(read_arrivals(spark, data_dir), STREAM_KEYS)


def frequent_items_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact frequent items per stream and across all streams."""
    arrivals = read_arrivals(spark, data_dir)
    per_port = pin(
        frequent.frequent_items(
            frequent.count_items_with_total(arrivals, STREAM_KEYS),
            STREAM_KEYS,
            ACCURACY.phi,
        )
    )
    overall = frequent.find_global_frequent_items(arrivals, per_port, ACCURACY.phi)
    combined = union_by_name(
        with_columns(per_port, scope="'port'"), with_columns(overall, scope="'all'")
    )
    return combined.selectExpr(
        "scope", "port", "item", "n", "freq", "freq / n AS share"
    )


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent items per stream, with their cumulative share."""
    return frequent.top_items(read_arrivals(spark, data_dir), STREAM_KEYS, k=20)


def frequency_threshold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stream's frequent items, and the arrivals they account for, at six frequency thresholds."""
    thresholds_ppm = [10, 100, 1_000, 10_000, 50_000, 100_000]
    return frequent.profile_thresholds(
        read_arrivals(spark, data_dir), STREAM_KEYS, thresholds_ppm
    )


def frequent_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift by finding items that enter or leave the frequent set between consecutive days."""
    return frequent.find_daily_changes(
        _read_arrivals_with_day(spark, data_dir), STREAM_KEYS, ACCURACY.phi
    )


def frequent_item_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item frequent in any stream prefix, return when it first becomes frequent and when its status converges."""
    return settling.compute_item_convergence(
        read_arrivals(spark, data_dir), STREAM_KEYS, ACCURACY.phi
    )


def settled_stream_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefix length at which each stream's set of frequent items stops changing."""
    return settling.summarize_stream_convergence(
        frequent_item_settling(spark, data_dir), STREAM_KEYS
    )


def frequent_item_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefix-length intervals in which each item is frequent, giving the result of stopping at any length."""
    intervals = settling.find_frequent_intervals(
        read_arrivals(spark, data_dir), STREAM_KEYS, ACCURACY.phi
    )
    return settling.merge_frequent_intervals(intervals, STREAM_KEYS)


def early_stop_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false positives and negatives when stopping after 1, 2, 4, ... arrivals, to help choose an acceptable cutoff."""
    intervals = settling.find_frequent_intervals(
        read_arrivals(spark, data_dir), STREAM_KEYS, ACCURACY.phi
    )
    return settling.compute_early_stop_errors(intervals, STREAM_KEYS)


def reservoir_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a uniform sample of 1,000 arrivals from each stream."""
    return _build_reservoir_sample(spark, data_dir, phi=0.001).drop("priority")


def frequent_items_reservoir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent items as the distinct items in each stream's reservoir sample."""
    return (
        _build_reservoir_sample(spark, data_dir, ACCURACY.phi)
        .selectExpr("port", "item")
        .distinct()
    )


def sticky_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sticky-sampling table for each stream."""
    arrivals = sampling.with_accuracy(
        frequent.with_stream_length(read_arrivals(spark, data_dir), STREAM_KEYS),
        ACCURACY,
    )
    return sampling.build_sticky_report(
        sampling.build_sticky_table(arrivals, STREAM_KEYS), STREAM_KEYS
    )


def adaptive_sticky_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sticky-sampling tables for streams of unknown length, halving the sampling rate as each stream grows."""
    return adaptive_sticky.adaptive_sticky_counts(
        read_arrivals(spark, data_dir), STREAM_KEYS, ACCURACY
    )


def frequent_items_sticky(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items reported by sticky sampling, with their estimated counts."""
    return (
        sticky_counts(spark, data_dir)
        .filter("reported")
        .selectExpr("port", "item", "est_freq")
    )


def frequent_items_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each method's reported items in ascending order, labeled '+' (true positive) or '-' (false positive)."""
    method_results = comparison.compare_methods(
        read_arrivals(spark, data_dir), STREAM_KEYS, ACCURACY
    )
    return comparison.label_reported_items(method_results, STREAM_KEYS).orderBy(
        "port", "method", "item"
    )


def frequent_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact, reservoir and sticky-sampling frequent items, including false negatives."""
    output = new_run_path(spark, "frequent-items")
    return run_frequent_items_report(
        read_arrivals(spark, data_dir), STREAM_KEYS, ACCURACY, output=output
    )


def frequent_items_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the memory usage and accuracy of the three methods for each stored parameter set."""
    arrivals = read_arrivals(spark, data_dir)
    runs = read_table(spark, data_dir, "item_runs")
    return run_frequent_items_sweep(
        arrivals, STREAM_KEYS, runs, output=new_run_path(spark, "frequent-items-sweep")
    )


def sampler_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each sampler reports each item with a share of at least 1%, over 30 independent trials."""
    return comparison.measure_sampler_reliability(
        read_arrivals(spark, data_dir), STREAM_KEYS, ACCURACY, trials=30, min_share=0.01
    )


def watched_item_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fixed-size Count-Min sketch per stream and estimate watchlist item counts using only the sketches."""
    count_min = sketches.CountMin.for_error(epsilon=0.001, delta=0.003)
    counters = count_min.build(read_arrivals(spark, data_dir), STREAM_KEYS)
    stored_counters = write_report(counters, new_run_path(spark, "count-sketches"))
    return count_min.estimate(
        stored_counters,
        STREAM_KEYS,
        read_table(spark, data_dir, "watched_items"),
        "watch_id",
    )


def distinct_item_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct item counts, i.e. the number of entries exact counting would need."""
    return sketches.estimate_daily_distinct_items(
        _read_arrivals_with_day(spark, data_dir), STREAM_KEYS
    )
