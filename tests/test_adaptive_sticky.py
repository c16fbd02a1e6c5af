"""Test sticky sampling on streams of unknown length against a sequential reference and its accuracy guarantee."""

import random
from collections import Counter

import pytest

from outskirts.arguments import FrequentItemParams
from outskirts.functions.draws import DEFAULT_SEED, draw
from outskirts.operators.adaptive_sticky import (
    adaptive_sticky_counts,
    max_expected_entries,
)
from outskirts.plans import items, streams
from outskirts.plans.settings import ACCURACY
from outskirts.sources.catalog import read_arrivals
from outskirts.sources.replay import replay
from outskirts.streaming.samplers import AdaptiveStickyCounts
from tests.support import make_arrivals_df, to_sorted_tuples

COARSE_ACCURACY = FrequentItemParams(phi=0.1, epsilon=0.05, delta=0.2)


def collect_with_random_draws(arrivals_df):
    return to_sorted_tuples(
        arrivals_df.selectExpr(
            "seq", "port", "item", draw("sticky", DEFAULT_SEED, "port", "seq")
        )
    )


def reference_adaptive_sticky_counts(arrivals, accuracy):
    """Compute adaptive sticky sampling counts sequentially for each stream.

    When the sampling rate halves, each counter evicts its oldest arrivals until one has a draw below the new rate.
    """
    stream_lengths = Counter()
    rates = {}
    samples_by_key = {}
    for seq, port, item, random_draw in arrivals:
        stream_lengths[port] += 1
        if stream_lengths[port] * rates.setdefault(port, 1.0) > max_expected_entries(
            accuracy
        ):
            rates[port] /= 2
            for samples in (
                samples for key, samples in samples_by_key.items() if key[0] == port
            ):
                while samples and samples[0][1] >= rates[port]:
                    samples.pop(0)
        if samples_by_key.get((port, item)) or random_draw < rates[port]:
            samples_by_key.setdefault((port, item), []).append((seq, random_draw))
    min_support = accuracy.phi - accuracy.epsilon
    return sorted(
        (
            port,
            item,
            stream_lengths[port],
            rates[port],
            samples[0][0],
            len(samples),
            len(samples) >= int(min_support * stream_lengths[port]),
        )
        for (port, item), samples in samples_by_key.items()
        if samples
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_batch_and_streaming_match_reference(spark, run, request, tables):
    data_dir = request.getfixturevalue(tables)
    queries = [items.adaptive_sticky_counts, streams.stream_adaptive_sticky_counts]
    run.ahead(queries, data_dir)
    expected = reference_adaptive_sticky_counts(
        collect_with_random_draws(read_arrivals(spark, data_dir)), ACCURACY
    )
    assert all(to_sorted_tuples(run(query, data_dir)) == expected for query in queries)


def test_state_is_correct_and_bounded_after_each_batch(spark, tmp_path):
    rng = random.Random(0)
    arrivals_df = make_arrivals_df(
        spark, [rng.choice([7, rng.randrange(9), -step]) for step in range(4000)]
    )
    arrivals = collect_with_random_draws(arrivals_df)
    job = AdaptiveStickyCounts(spark, str(tmp_path), COARSE_ACCURACY)
    items_per_batch = []
    for stream in replay(arrivals_df, "seq", 5):
        actual = to_sorted_tuples(job.catch_up(stream).result())
        assert actual == reference_adaptive_sticky_counts(
            arrivals[: actual[0][2]], COARSE_ACCURACY
        )
        assert job.rungs.read().count() < max_expected_entries(COARSE_ACCURACY)
        items_per_batch.append({row[1] for row in actual})
    assert actual[0][2] == 4000 and items_per_batch[0] - items_per_batch[-1]


def test_sampling_rate_halves_after_stream_length_doubles(spark):
    capacity = max_expected_entries(COARSE_ACCURACY)
    expected_rates = {
        1: 1,
        capacity: 1,
        capacity + 1: 0.5,
        2 * capacity: 0.5,
        2 * capacity + 1: 0.25,
        8 * capacity: 0.125,
        8 * capacity + 1: 0.0625,
    }
    ports_df = spark.sql(f"SELECT explode(array{tuple(expected_rates)}) AS port")
    arrivals_df = ports_df.selectExpr(
        "port", "explode(sequence(1L, port)) AS seq", "7L AS item"
    )
    assert (
        dict(
            to_sorted_tuples(
                adaptive_sticky_counts(arrivals_df, ["port"], COARSE_ACCURACY),
                "n",
                "rate",
            )
        )
        == expected_rates
    )


def test_accuracy_guarantee_holds_across_independent_trials(spark):
    # Items with a relative frequency of exactly phi are most likely to be missed just after the rate halves.
    num_trials = 400
    n = 16 * max_expected_entries(COARSE_ACCURACY) + 2
    stream = [step % 10 or -step for step in range(n)]
    arrivals_df = make_arrivals_df(spark, stream).selectExpr(
        "*", f"explode(sequence(1, {num_trials})) AS trial"
    )
    rows = to_sorted_tuples(
        adaptive_sticky_counts(arrivals_df, ["trial"], COARSE_ACCURACY),
        "trial",
        "item",
        "est_freq",
        "reported",
    )
    true_counts = Counter(stream)
    assert all(
        estimate <= true_counts[item] and (item > 0 or not reported)
        for _, item, estimate, reported in rows
    )
    reported_per_trial = Counter(trial for trial, *_, reported in rows if reported)
    assert (
        num_trials * (1 - COARSE_ACCURACY.delta)
        <= list(reported_per_trial.values()).count(9)
        < num_trials
    )
    assert len(rows) / num_trials < max_expected_entries(COARSE_ACCURACY)
