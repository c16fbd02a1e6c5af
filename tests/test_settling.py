"""Test frequent-item convergence against a reference that evaluates every stream prefix."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.jobs.settling_report import run_convergence_report
from outskirts.operators.settling import compute_item_convergence
from outskirts.sources.reports import read_report
from outskirts.sources.scratch import materialize
from tests.support import make_arrivals_df, to_sorted_tuples, work_done


def reference_settling(port, stream, phi):
    counts = Counter()
    frequent_at = defaultdict(set)
    n = len(stream)
    for t, current_item in enumerate(stream, 1):
        counts[current_item] += 1
        for item in (item for item, freq in counts.items() if freq >= phi * t):
            frequent_at[item].add(t)
    for item, lengths in frequent_at.items():
        mismatched_lengths = [
            t for t in range(1, n) if (t in lengths) != (n in lengths)
        ]
        yield port, item, n, min(lengths), len(lengths), n in lengths, max(
            mismatched_lengths, default=0
        ) + 1


def iter_prefix_frequent_items(stream, phi):
    counts = Counter()
    for t, current_item in enumerate(stream, 1):
        counts[current_item] += 1
        yield {item for item, freq in counts.items() if freq >= phi * t}


def plain_spells(port, sets):
    for item in set().union(*sets):
        for is_frequent, group in groupby(
            range(1, len(sets) + 1), lambda t: item in sets[t - 1]
        ):
            if is_frequent:
                lengths = list(group)
                yield port, item, len(sets), lengths[0], lengths[-1]


def plain_stop_errors(port, sets):
    for exponent in range(len(sets).bit_length()):
        reported = sets[2**exponent - 1]
        yield port, len(sets), 2**exponent, len(reported), len(
            reported - sets[-1]
        ), len(sets[-1] - reported)


def generate_synthetic_streams(phi):
    rng = random.Random(0)
    near_threshold = [int(rng.random() < phi) or -i for i in range(700)]
    at_threshold = [
        int(int(phi * (i + 1)) > int(phi * i) or i == 0) for i in range(700)
    ]
    drifting = [rng.choice([i // 150, i // 150, rng.randrange(30)]) for i in range(600)]
    initial_bursts = [
        [1] * freq + [2] * (400 - freq) for freq in (3, 7, 14, 21, 29, 57)
    ]
    return [
        near_threshold,
        at_threshold,
        drifting,
        [5],
        [1, 2] * 20 + [3] * 300 + [1] * 300,
        *initial_bursts,
    ]


@pytest.mark.parametrize(
    ("phi", "gap"),
    [
        (0.07, 2**13),
        (0.29, 2**15),
        (0.57, 1),
        (0.05, 2**50),
        (1, 2**16),
        (1e-30, 2**12),
    ],
)
def test_convergence_matches_reference_for_threshold_and_rounding_edge_cases(
    spark, phi, gap
):
    streams = dict(enumerate(generate_synthetic_streams(phi)))
    rows = [
        ((position - 90) * gap, port, item)
        for port, stream in streams.items()
        for position, item in enumerate(stream)
    ]
    result_df = compute_item_convergence(
        create_literal_df(spark, "seq long, port long, item long", rows), ["port"], phi
    )
    assert to_sorted_tuples(result_df) == sorted(
        row
        for port, stream in streams.items()
        for row in reference_settling(port, stream, phi)
    )


@pytest.mark.parametrize(("phi", "block"), [(0.07, 16), (0.57, 1)])
def test_frequent_intervals_and_early_stop_errors_match_reference_across_blocks(
    spark, tmp_path, monkeypatch, phi, block
):
    monkeypatch.setattr("outskirts.operators.settling.SPELL_BLOCK", block)
    streams = dict(enumerate([*generate_synthetic_streams(phi), list(range(64))]))
    rows = [
        (position * 2**13, port, item)
        for port, stream in streams.items()
        for position, item in enumerate([None, *stream])
    ]
    run_convergence_report(
        create_literal_df(spark, "seq long, port long, item long", rows),
        ["port"],
        phi,
        output=tmp_path,
    )
    frequent_sets_by_port = {
        port: list(iter_prefix_frequent_items(stream, phi))
        for port, stream in streams.items()
    }
    for table, reference_fn in (("spells", plain_spells), ("stops", plain_stop_errors)):
        expected = sorted(
            row
            for port, sets in frequent_sets_by_port.items()
            for row in reference_fn(port, sets)
        )
        assert to_sorted_tuples(read_report(spark, f"{tmp_path}/{table}")) == expected


def test_seven_of_100_arrivals_is_not_frequent_at_seven_percent(spark):
    result_df = compute_item_convergence(
        make_arrivals_df(spark, [1] * 7 + [2] * 93), [], 0.07
    )
    assert to_sorted_tuples(result_df) == [
        (1, 100, 1, 99, False, 100),
        (2, 100, 8, 93, True, 8),
    ]


def test_hot_item_and_long_tail_are_not_ranked_row_by_row(spark):
    item_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id < 10000 THEN 1 ELSE 2 + id % 1000 END AS item"
    arrivals_df = materialize(
        spark.range(1_000_000).selectExpr("id * 64 AS seq", "1L AS port", item_expr)
    )
    with work_done(spark) as metrics:
        actual = to_sorted_tuples(
            compute_item_convergence(arrivals_df, ["port"], 0.05),
            "item",
            "lengths",
            "settled_at",
        )
    assert actual == [(0, 1_000_000, 1), (1, 6666 * 20 - 1, 6666 * 20 + 1)]
    assert metrics["shuffled"] < 50_000
