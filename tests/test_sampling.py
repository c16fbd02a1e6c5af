"""Test the statistical properties of reservoir and sticky sampling, and the exact frequent-item thresholds."""

import math
from collections import Counter

from outskirts.arguments import FrequentItemParams
from outskirts.functions.sql import with_columns
from outskirts.operators.frequent import (
    frequent_items,
    count_items_with_total,
    with_stream_length,
)
from outskirts.operators.sampling import (
    merge_reservoirs,
    reservoir,
    build_sticky_table,
    with_accuracy,
)
from tests.support import make_arrivals_df, to_sorted_tuples

NUM_TRIALS = 2000


def replicate_for_trials(spark, items):
    return with_columns(
        make_arrivals_df(spark, items),
        n=len(items),
        trial=f"explode(sequence(1, {NUM_TRIALS}))",
    )


def assert_binomial(successes, probability):
    assert abs(successes - NUM_TRIALS * probability) <= 4.5 * math.sqrt(
        NUM_TRIALS * probability * (1 - probability)
    )


def test_reservoir_samples_arrivals_uniformly(spark):
    sample_counts = Counter(
        to_sorted_tuples(
            reservoir(replicate_for_trials(spark, range(40)), ["trial"], 4), "seq"
        )
    )
    for seq in range(40):
        assert_binomial(sample_counts[seq,], 4 / 40)


def test_merging_reservoirs_does_not_favor_shorter_substream(spark):
    substreams_df = with_columns(
        replicate_for_trials(spark, range(40)), part="seq < 4", n="if(seq < 4, 4L, 36L)"
    )
    merged = to_sorted_tuples(
        merge_reservoirs(reservoir(substreams_df, ["trial", "part"], 4), ["trial"], 4),
        "seq",
        "n",
    )
    for seq in range(40):
        assert_binomial(merged.count((seq, 40)), 4 / 40)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    arrivals_df = with_stream_length(make_arrivals_df(spark, range(3000)), ["port"])
    sample = to_sorted_tuples(reservoir(arrivals_df, ["port"], 10, seed=1))
    assert (
        to_sorted_tuples(reservoir(arrivals_df.repartition(7), ["port"], 10, seed=1))
        == sample
    )
    assert to_sorted_tuples(reservoir(arrivals_df, ["port"], 10, seed=2)) != sample


def test_sticky_sampling_rarely_misses_item_at_threshold(spark):
    items = [0 if seq % 4 == 0 else seq for seq in range(400)]
    arrivals_df = with_accuracy(
        replicate_for_trials(spark, items),
        FrequentItemParams(phi=0.25, epsilon=0.125, delta=0.2),
    )
    reported = to_sorted_tuples(
        build_sticky_table(arrivals_df, ["trial"]).filter("est_freq >= threshold"),
        "item",
    )
    assert set(reported) == {(0,)}
    sampling_rate = math.log(1 / (0.2 * 0.25)) / (0.125 * 400)
    assert_binomial(len(reported), 1 - (1 - sampling_rate) ** 51)


def test_frequency_threshold_uses_double_arithmetic(spark):
    counts_df = count_items_with_total(
        make_arrivals_df(spark, [1] * 7 + [2] * 25 + list(range(100, 168))), ["port"]
    )
    assert to_sorted_tuples(frequent_items(counts_df, ["port"], 0.25), "item") == [(2,)]
    # In double precision, 0.07 * 100 is slightly greater than 7.
    assert to_sorted_tuples(frequent_items(counts_df, ["port"], 0.07), "item") == [(2,)]
