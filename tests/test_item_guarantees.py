"""Check the accuracy guarantees of the sampling and approximate item queries against exact counts."""

import math
from collections import Counter, defaultdict

import pytest

from outskirts.plans import items, maintenance, streams
from outskirts.plans.items_sql import EXACT_DISTINCT_ITEMS
from outskirts.plans.streams_sql import STREAM_ITEM_LOAD
from tests.support import assert_same_rows, run_duckdb_query, to_sorted_tuples

PHI, EPSILON, DELTA = 0.05, 0.02, 0.1
SLOW_QUERIES = [
    streams.stream_frequent_items_report,
    streams.stream_reservoir_sample,
    streams.stream_sticky_counts,
    streams.stream_counter_summary,
    items.frequent_items_sweep,
    items.sampler_reliability,
    items.frequent_items_report,
    items.frequent_items_marked,
    items.watched_item_estimates,
    maintenance.reservoir_merge,
    maintenance.daily_item_summary_merge,
]


@pytest.fixture(scope="module", params=["larger_dir", "odd_dir"])
def data_dir(request, run):
    path = request.getfixturevalue(request.param)
    run.ahead(SLOW_QUERIES, path)
    return path


@pytest.fixture(scope="module")
def ports(data_dir):
    """Return each port's arrivals as `{seq: item}`, ordered by `seq`."""
    return group_by_port(
        to_sorted_tuples(
            run_duckdb_query(
                data_dir, "SELECT port, seq, item FROM item_stream WHERE item NOTNULL"
            )
        ),
        dict,
    )


@pytest.fixture(scope="module")
def counts(ports):
    return {port: Counter(arrivals.values()) for port, arrivals in ports.items()}


def group_by_port(rows, container_type=list):
    grouped = defaultdict(list)
    for port, *values in rows:
        grouped[port].append(tuple(values))
    return {port: container_type(port_rows) for port, port_rows in grouped.items()}


def admission_rate(n):
    return min(1, math.log(1 / (DELTA * PHI)) / (EPSILON * n))


def assert_looks_uniform(sample, arrivals):
    assert len(sample) == len(dict(sample)) == min(len(arrivals), 1000)
    assert set(sample) <= set(arrivals.items())
    position_by_seq = {seq: index for index, seq in enumerate(sorted(arrivals))}
    for index, (seq, _) in enumerate(sorted(sample)):
        assert abs(index / len(sample) - position_by_seq[seq] / len(arrivals)) < 0.07


def test_reservoir_is_a_uniform_sample(run, data_dir, ports):
    samples = group_by_port(to_sorted_tuples(run(items.reservoir_sample, data_dir)))
    assert samples.keys() == ports.keys()
    for port, rows in samples.items():
        assert [row[:2] for row in rows] == [
            (slot, len(ports[port])) for slot in range(len(rows))
        ]
        assert_looks_uniform([row[2:] for row in rows], ports[port])


def test_merged_reservoir_is_a_uniform_sample_across_all_ports(run, data_dir, ports):
    all_arrivals = {
        seq: (port, item)
        for port, arrivals in ports.items()
        for seq, item in arrivals.items()
    }
    rows = to_sorted_tuples(run(maintenance.reservoir_merge, data_dir))
    assert [row[:2] for row in rows] == [
        (slot, len(all_arrivals)) for slot in range(1000)
    ]
    assert_looks_uniform(
        [(seq, (port, item)) for _, _, seq, port, item in rows], all_arrivals
    )
    for port, num_sampled in Counter(row[3] for row in rows).items():
        assert abs(num_sampled / 1000 - len(ports[port]) / len(all_arrivals)) < 0.06


def test_sticky_sampling_counts_are_exact_after_admission(run, data_dir, ports, counts):
    tables = group_by_port(to_sorted_tuples(run(items.sticky_counts, data_dir)))
    for port, arrivals in ports.items():
        rate, tracked_counts = admission_rate(len(arrivals)), Counter()
        for item, n, admit_seq, est_freq, reported in tables[port]:
            tracked_counts[item] = sum(
                seq >= admit_seq and other == item for seq, other in arrivals.items()
            )
            assert (n, arrivals[admit_seq], est_freq) == (
                len(arrivals),
                item,
                tracked_counts[item],
            )
            assert reported == (est_freq >= math.floor((PHI - EPSILON) * n))
        assert max((counts[port] - tracked_counts).values(), default=0) <= (
            0 if rate == 1 else 15 / rate
        )
        expected_size = sum(1 - (1 - rate) ** freq for freq in counts[port].values())
        assert abs(len(tables[port]) - expected_size) <= 4 * math.sqrt(expected_size)


@pytest.mark.parametrize(
    ("streamed", "whole"),
    [
        (streams.stream_reservoir_sample, items.reservoir_sample),
        (streams.stream_sticky_counts, items.sticky_counts),
    ],
)
def test_streaming_result_matches_batch_result(run, data_dir, streamed, whole):
    assert_same_rows(run(streamed, data_dir), run(whole, data_dir))


def test_report_combines_exact_reservoir_and_sticky_results(run, data_dir, counts):
    reservoir_items = set(
        to_sorted_tuples(run(items.frequent_items_reservoir, data_dir))
    )
    sticky_items = set(
        to_sorted_tuples(run(items.frequent_items_sticky, data_dir), "port", "item")
    )
    expected = [
        (port, item, item_counts.total(), freq, *flags)
        for port, item_counts in counts.items()
        for item, freq in item_counts.items()
        if any(
            flags := (
                freq >= PHI * item_counts.total(),
                (port, item) in reservoir_items,
                (port, item) in sticky_items,
            )
        )
    ]
    assert_same_rows(run(items.frequent_items_report, data_dir), expected)

    marked_rows = to_sorted_tuples(
        run(items.frequent_items_marked, data_dir), "port", "method", "item", "mark"
    )
    assert [row for row in marked_rows if row[2] is not None] == sorted(
        (port, method, item, "+" if flags[0] else "-")
        for port, item, _, _, *flags in expected
        for method, is_reported in zip(["exact", "reservoir", "sticky"], flags)
        if is_reported
    )


def test_streaming_report_covers_first_80_percent_of_arrivals(run, data_dir):
    ingested = group_by_port(
        to_sorted_tuples(
            run_duckdb_query(data_dir, STREAM_ITEM_LOAD), "port", "position", "item"
        )
    )
    report = group_by_port(
        to_sorted_tuples(run(streams.stream_frequent_items_report, data_dir))
    )
    assert report.keys() == ingested.keys()
    for port, rows in report.items():
        n = math.ceil(len(ingested[port]) * 4 / 5)
        item_counts = Counter(item for _, item in ingested[port][:n])
        frequent = {item for item, freq in item_counts.items() if freq >= PHI * n}
        reported, state_sizes = defaultdict(set), {}
        for method, item, mark, stream_length, num_entries in rows:
            assert (stream_length, mark) == (
                n,
                None if item is None else "+" if item in frequent else "-",
            )
            reported[method] |= {item} - {None}
            state_sizes[method] = num_entries
        assert (reported["exact"], state_sizes["exact"], state_sizes["reservoir"]) == (
            frequent,
            len(item_counts),
            min(n, 20),
        )
        assert reported["reservoir"] and reported["reservoir"] <= item_counts.keys()
        assert len(reported["sticky"]) <= state_sizes["sticky"] <= len(item_counts)
        threshold = math.floor((PHI - EPSILON) * n)
        required_items = {
            item
            for item, freq in item_counts.items()
            if freq >= threshold + 15 / admission_rate(n)
        }
        assert (
            required_items
            <= reported["sticky"]
            <= {item for item, freq in item_counts.items() if freq >= threshold}
        )


def test_sweep_reports_metrics_for_every_valid_run(run, data_dir, ports):
    results = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(run(items.frequent_items_sweep, data_dir))
    }
    valid_runs = [
        row
        for row in to_sorted_tuples(run_duckdb_query(data_dir, "FROM item_runs"))
        if None not in row[3:]
        and 0 < row[4] < row[3] <= 1
        and 0 < row[5] < 1
        and (row[2] is None or row[2] > 0)
    ]
    assert len(results) == 3 * len(valid_runs)
    for run_id, port, n, phi, epsilon, delta in valid_runs:
        item_counts = Counter(list(ports.get(port, {}).values())[:n])
        num_seen, n = item_counts.total(), n or item_counts.total()
        num_frequent = sum(freq >= phi * n for freq in item_counts.values())
        assert results[run_id, "exact"] == (
            num_seen,
            num_frequent,
            len(item_counts),
            num_frequent,
            num_frequent,
        )
        assert results[run_id, "reservoir"][:3] == (
            num_seen,
            num_frequent,
            min(num_seen, math.ceil(1 / phi)),
        )
        rate, threshold = min(
            1, math.log(1 / (delta * phi)) / (epsilon * max(n, 1))
        ), math.floor((phi - epsilon) * n)
        required_freqs = [
            freq
            for freq in item_counts.values()
            if freq >= threshold + (rate < 1) * 15 / rate
        ]
        _, _, state_size, num_reported, num_correct = results[run_id, "sticky"]
        expected_size = sum(1 - (1 - rate) ** freq for freq in item_counts.values())
        assert abs(state_size - expected_size) <= 4 * math.sqrt(expected_size)
        assert (
            len(required_freqs)
            <= num_reported
            <= sum(freq >= threshold for freq in item_counts.values())
        )
        assert num_correct >= sum(freq >= phi * n for freq in required_freqs)
        for method in ("reservoir", "sticky"):
            _, _, state_size, num_reported, num_correct = results[run_id, method]
            assert (
                num_correct <= min(num_frequent, num_reported)
                and num_reported <= state_size
            )


def test_sampler_hit_rates_match_theoretical_probabilities(run, data_dir, counts):
    rows = to_sorted_tuples(run(items.sampler_reliability, data_dir))
    assert [row[:4] for row in rows] == sorted(
        (port, item, n, freq)
        for port, item_counts in counts.items()
        for n in [item_counts.total()]
        for item, freq in item_counts.items()
        if freq >= 0.01 * n
    )
    for _, _, n, freq, *hits in rows:
        reservoir_prob = 1 - math.comb(n - freq, min(n, 20)) / math.comb(n, min(n, 20))
        admission_trials = max(0, freq - max(1, math.floor((PHI - EPSILON) * n)) + 1)
        for num_hits, prob in zip(
            hits, (reservoir_prob, 1 - (1 - admission_rate(n)) ** admission_trials)
        ):
            assert abs(num_hits - 30 * prob) <= 5 * math.sqrt(
                30 * prob * (1 - prob)
            ) + 2 * (prob > 0)


@pytest.mark.parametrize(
    "query", [maintenance.daily_item_summary_merge, streams.stream_counter_summary]
)
def test_counter_summaries_never_overcount_and_have_bounded_undercount(
    run, data_dir, counts, query
):
    summaries = group_by_port(
        to_sorted_tuples(run(query, data_dir), "port", "item", "n", "est_freq")
    )
    for port, item_counts in counts.items():
        n, rows = item_counts.total(), summaries.get(port, [])
        estimates = {
            item: est_freq
            for item, stream_length, est_freq in rows
            if stream_length == n and est_freq >= 1
        }
        assert (
            len(estimates) == len(rows) <= 500
            and estimates.keys() <= item_counts.keys()
        )
        assert all(
            0 <= freq - estimates.get(item, 0) <= n / 501
            for item, freq in item_counts.items()
        )


def test_counter_summary_applies_threshold_without_false_negatives(
    run, data_dir, counts
):
    rows = to_sorted_tuples(run(streams.stream_counter_summary, data_dir))
    assert all(
        reported == (est_freq >= math.floor((PHI - 0.002) * n))
        for _, _, n, est_freq, reported in rows
    )
    thresholds = {
        port: PHI * item_counts.total() for port, item_counts in counts.items()
    }
    frequent = {
        (port, item)
        for port, item_counts in counts.items()
        for item in item_counts
        if item_counts[item] >= thresholds[port]
    }
    assert frequent and frequent <= {row[:2] for row in rows if row[-1]} < {
        row[:2] for row in rows
    }


def test_sketch_never_undercounts_and_rarely_exceeds_error_bound(run, data_dir, counts):
    rows = to_sorted_tuples(run(items.watched_item_estimates, data_dir))
    assert [row[:3] for row in rows] == to_sorted_tuples(
        run_duckdb_query(data_dir, "FROM watched_items")
    )
    within_bound = {}
    for _, port, item, n, est_freq in rows:
        item_counts = counts.get(port, Counter())
        assert n == item_counts.total() and (est_freq is None) == (item is None)
        if item is not None:
            assert item_counts[item] <= est_freq <= n
            within_bound[port, item] = est_freq - item_counts[item] <= 0.001 * n
    assert sum(within_bound.values()) >= 0.99 * len(within_bound)


def test_distinct_count_estimates_are_within_tolerance(run, data_dir):
    estimates = to_sorted_tuples(run(items.distinct_item_estimates, data_dir))
    for actual, expected in zip(
        estimates,
        to_sorted_tuples(run_duckdb_query(data_dir, EXACT_DISTINCT_ITEMS)),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


@pytest.mark.parametrize(
    "query",
    [
        items.frequent_items_report,
        items.frequent_items_sweep,
        items.sampler_reliability,
        maintenance.reservoir_merge,
        maintenance.daily_item_summary_merge,
        streams.stream_frequent_items_report,
    ],
)
def test_empty_input_returns_no_rows(run, empty_dir, query):
    assert run(query, empty_dir).num_rows == 0
