"""Tests for streaming jobs under failures, replays and different micro-batch boundaries."""

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from outskirts.arguments import FrequentItemParams
from outskirts.cli import main
from outskirts.functions.sql import create_literal_df
from outskirts.sources.catalog import SCHEMAS, read_valid_points, read_table
from outskirts.sources.replay import replay
from outskirts.sources.text import stream_item_lines
from outskirts.streaming.arrival_outliers import ArrivalOutliers
from outskirts.streaming.comparison import FrequentItemsComparison
from outskirts.streaming.counts import (
    DailyFrequentItems,
    FrequencyAlerts,
    ItemCounts,
    SlidingTopItems,
)
from outskirts.streaming.grid import DailyOutliers, GridOutliers
from outskirts.streaming.item_load import ItemLoad
from outskirts.streaming.kcenter import RunningCenters
from outskirts.streaming.samplers import (
    AdaptiveStickyCounts,
    CounterSummary,
    ReservoirSample,
    StickyCounts,
)
from outskirts.streaming.scoring import CenterAssignment, GridScoring
from tests.support import assert_same_rows, make_points_df, stopped_at, to_sorted_tuples

ACCURACY = FrequentItemParams(phi=0.25, epsilon=0.125, delta=0.5)
THREE_BATCHES = ["7 3 7 1 7 3 9 7", "2 3 7 4 oops 3 7 5 3", "7 6 8 7 9 9 9 9"]

ITEM_LINES_SOURCE = ("item_lines", "line_id")
ARRIVALS_SOURCE = ("item_stream", "seq")
POINTS_SOURCE = ("points", "point_id")
INCOMING_POINTS_SOURCE = ("incoming_points", "incoming_id")


@pytest.mark.parametrize(
    ("kind", "arguments", "source", "last_table"),
    [
        (ItemLoad, (), ITEM_LINES_SOURCE, "items"),
        (FrequentItemsComparison, (3000, ACCURACY), ITEM_LINES_SOURCE, "sticky"),
        (ItemCounts, (), ARRIVALS_SOURCE, "counts"),
        (ReservoirSample, (0.01,), ARRIVALS_SOURCE, "reservoir"),
        (StickyCounts, (3000, ACCURACY), ARRIVALS_SOURCE, "sticky"),
        (AdaptiveStickyCounts, (ACCURACY,), ARRIVALS_SOURCE, "rungs"),
        (CounterSummary, (0.05, 0.0001), ARRIVALS_SOURCE, "counters"),
        (DailyFrequentItems, (0.03,), ARRIVALS_SOURCE, "leaders"),
        (SlidingTopItems, (8, "1 day", "12 hours"), ARRIVALS_SOURCE, "leaders"),
        (FrequencyAlerts, (2000, 0.01), ARRIVALS_SOURCE, "alerts"),
        (GridOutliers, (1.0, 5), POINTS_SOURCE, "suspects"),
        (DailyOutliers, (4.0, 5), POINTS_SOURCE, "days"),
        (ArrivalOutliers, (1.0, 5), POINTS_SOURCE, "alerts"),
        (RunningCenters, (3,), POINTS_SOURCE, "summary"),
        (GridScoring, (1.0, 5), INCOMING_POINTS_SOURCE, "scores"),
        (CenterAssignment, (5, 2), INCOMING_POINTS_SOURCE, "assigned"),
    ],
)
def test_restart_after_mid_batch_failure_matches_single_batch_run(
    spark, odd_dir, tmp_path, kind, arguments, source, last_table
):
    source_df = read_table(spark, odd_dir, source[0])
    order_col = source[1]

    def make_job(name):
        return kind(spark, f"{tmp_path}/{name}", *arguments)

    if source == INCOMING_POINTS_SOURCE:
        for name in ("stopped", "in one batch"):
            make_job(name).fit(read_valid_points(spark, odd_dir))
    replay_streams = replay(source_df, order_col, 2)
    make_job("stopped").catch_up(next(replay_streams))
    stream_df = next(replay_streams)
    with stopped_at(last_table):
        make_job("stopped").catch_up(stream_df)

    expected = to_sorted_tuples(
        make_job("in one batch").backfill(source_df, order_col, batches=1).result()
    )
    assert expected
    assert_same_rows(make_job("stopped").catch_up(stream_df).result(), expected)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the input directory as Parquet and returns a stream over all its files."""

    def append_rows(table_name, rows):
        create_literal_df(spark, SCHEMAS[table_name], rows).write.mode(
            "append"
        ).parquet(f"{tmp_path}/inbox")
        return spark.readStream.schema(SCHEMAS[table_name]).parquet(f"{tmp_path}/inbox")

    return append_rows


@pytest.fixture
def text_folder(tmp_path):
    (input_dir := tmp_path / "lines").mkdir()
    for batch_id, batch in enumerate(THREE_BATCHES):
        (path := input_dir / f"{batch_id}.txt").write_text(batch.replace(" ", "\n"))
        os.utime(path, (1000 + batch_id, 1000 + batch_id))
    return str(input_dir)


def test_replayed_lines_are_deduplicated_across_batches(spark, tmp_path, deliver):
    job = ItemLoad(spark, f"{tmp_path}/job")
    lines_by_id = {1: "5", 2: "oops", 3: "5", 4: "6"}
    for line_ids in ([2, 1, 1], [2, 3, 1], [3], [4, 2]):
        job.catch_up(
            deliver(
                "item_lines",
                [(n, 80, datetime(2025, 1, 1), lines_by_id[n]) for n in line_ids],
            )
        )
    assert to_sorted_tuples(job.result(), "position", "line_id", "item") == [
        (0, 1, 5),
        (1, 3, 5),
        (2, 4, 6),
    ]
    assert to_sorted_tuples(job.quarantine.read(), "line_id", "line") == [(2, "oops")]


def test_redelivered_points_are_scored_once(spark, tmp_path, deliver):
    job = GridScoring(spark, f"{tmp_path}/job", 1.0, 1).fit(
        make_points_df(spark, [(0, 0)])
    )
    for ids in ([0, 0], [9, 0]):
        job.catch_up(
            deliver("incoming_points", [(n, float(n), 0.0, None) for n in ids])
        )
    assert to_sorted_tuples(job.result(), "incoming_id", "cell_class") == [
        (0, "inlier"),
        (9, "sure"),
    ]


def test_outlier_cell_is_removed_when_neighbor_arrives_in_adjacent_tile(
    spark, tmp_path, deliver
):
    job = GridOutliers(spark, f"{tmp_path}/job", 1.0, 1)
    job.catch_up(deliver("points", [(1, None, -0.1, -0.1, None)]))
    assert to_sorted_tuples(job.result()) == [(-1, -1, 1, 1, 1, "sure")]
    assert (
        job.catch_up(deliver("points", [(2, None, 0.1, 0.1, None)])).result().isEmpty()
    )


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_comparison_truncates_batch_at_item_limit_and_stops(
    spark, tmp_path, text_folder, files_per_batch
):
    job = FrequentItemsComparison(spark, f"{tmp_path}/job", 20, ACCURACY)
    job.run_until_finished(
        stream_item_lines(spark, text_folder, files_per_batch=files_per_batch),
        timeout=300,
    )
    assert job.finished() and not spark.streams.active

    expected_items = [
        int(token) for token in " ".join(THREE_BATCHES).split() if token != "oops"
    ][:20]
    assert dict(to_sorted_tuples(job.counts.read(), "item", "freq")) == Counter(
        expected_items
    )
    sample = to_sorted_tuples(job.reservoir.result(), "seq", "item")
    assert len(sample) == 4 and all(expected_items[seq] == item for seq, item in sample)
    for item, admit_seq, est_freq in to_sorted_tuples(
        job.sticky.result(), "item", "admit_seq", "est_freq"
    ):
        assert expected_items[admit_seq:].count(item) == est_freq
    exact_rows = to_sorted_tuples(
        job.write_report().filter("method = 'exact'"), "item", "mark", "n", "held"
    )
    assert exact_rows == [(3, "+", 20, 9), (7, "+", 20, 9)]


def test_batches_after_item_limit_are_not_parsed(spark, tmp_path, text_folder):
    job = FrequentItemsComparison(spark, f"{tmp_path}/job", 8, ACCURACY, strict=True)
    assert job.catch_up(stream_item_lines(spark, text_folder)).finished()
    assert FrequentItemsComparison(spark, f"{tmp_path}/job", 8, ACCURACY).finished()


def test_files_in_one_batch_are_ordered_by_modification_time_then_name(spark, tmp_path):
    (input_dir := tmp_path / "lines").mkdir()
    for name, first_item, mtime in [("c", 0, 1000), ("a", 20, 2000), ("b", 40, 2000)]:
        (input_dir / name).write_text(
            "\n".join(f"{item:500}" for item in range(first_item, first_item + 20))
        )
        os.utime(input_dir / name, (mtime, mtime))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    job = ItemLoad(session, f"{tmp_path}/job").catch_up(
        stream_item_lines(session, str(input_dir))
    )
    assert job.items.version == 0 and to_sorted_tuples(
        job.result(), "position", "item"
    ) == [(n, n) for n in range(60)]


def make_port_lines(port):
    return [(10 * port + n, port, datetime(2025, 1, 1), str(port)) for n in range(4)]


def test_port_first_seen_in_later_batch_is_reported(spark, tmp_path, deliver):
    job = FrequentItemsComparison(spark, f"{tmp_path}/job", 3, ACCURACY)
    assert not job.catch_up(deliver("item_lines", make_port_lines(1))).finished()
    stream_df = deliver("item_lines", make_port_lines(2))
    expected = to_sorted_tuples(
        FrequentItemsComparison(spark, f"{tmp_path}/at once", 3, ACCURACY)
        .catch_up(stream_df)
        .result()
    )
    assert to_sorted_tuples(job.catch_up(stream_df).result()) == expected and {
        row[0] for row in expected
    } == {1, 2}


@pytest.mark.parametrize(
    ("options", "ports"), [("--available-now", {1, 2}), ("--ports 1", {1})]
)
def test_cli_includes_late_ports_unless_ports_are_specified(
    spark, tmp_path, deliver, options, ports
):
    command = f"frequent-items 3 0.5 0.1 0.1 {tmp_path}/inbox --format parquet --output {tmp_path}/job {options}"
    for port in (1, 2):
        deliver("item_lines", make_port_lines(port))
        main(command.split())
    assert {
        port
        for (port,) in to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/job/report"), "port"
        )
    } == ports


def test_timeout_with_unknown_ports_succeeds_when_item_limit_is_reached(
    spark, tmp_path, deliver
):
    job = FrequentItemsComparison(spark, f"{tmp_path}/job", 3, ACCURACY).catch_up(
        deliver("item_lines", make_port_lines(1))
    )
    job.run_until_finished(deliver("item_lines", make_port_lines(2)), timeout=1)
    assert (
        to_sorted_tuples(job.counts.read()) == [(1, 1, 3), (2, 2, 3)]
        and not spark.streams.active
    )


def test_stream_with_too_few_items_times_out(spark, tmp_path):
    (input_dir := tmp_path / "silent").mkdir()
    job = FrequentItemsComparison(spark, f"{tmp_path}/job", 20, ACCURACY)
    with pytest.raises(TimeoutError):
        job.run_until_finished(stream_item_lines(spark, str(input_dir)), timeout=1)
    assert not spark.streams.active


def test_strict_load_fails_on_a_malformed_line(spark, tmp_path, text_folder):
    job = ItemLoad(spark, f"{tmp_path}/job", strict=True)
    with pytest.raises(StreamingQueryException, match="not an integer: 'oops'"):
        job.catch_up(stream_item_lines(spark, text_folder, files_per_batch=1))
    assert job.result().count() == 8


def test_socket_and_file_sources_have_same_schema(spark, text_folder):
    # A dummy address is safe: the stream is never started, so no connection is opened.
    assert (
        stream_item_lines(spark, "tcp://items.invalid:8888").schema
        == stream_item_lines(spark, text_folder).schema
    )


def test_cli_available_now_reports_on_existing_files(spark, tmp_path, capsys):
    (input_dir := tmp_path / "lines").mkdir()
    (input_dir / "only.txt").write_text("4\n4\n4\n")
    main(
        [
            "frequent-items",
            "5",
            "0.5",
            "0.1",
            "0.1",
            str(input_dir),
            "--available-now",
            "--output",
            f"{tmp_path}/job",
        ]
    )
    assert "|exact    |4   |+   |5  |1   |" in capsys.readouterr().out


def test_backfill_stops_once_every_port_reaches_its_item_limit(spark, tmp_path):
    lines = [(n, n % 2, datetime(2025, 1, 1), str(n % 3)) for n in range(300)]
    limits_df = create_literal_df(spark, "port long, n long", [(0, 10), (1, 30)])
    job = FrequentItemsComparison(spark, f"{tmp_path}/job", limits_df, ACCURACY)
    job.backfill(
        create_literal_df(spark, SCHEMAS["item_lines"], lines), "line_id", batches=3
    )
    assert job.progress.version == 0
    assert to_sorted_tuples(job.counts.read().groupBy("port").sum("freq")) == [
        (0, 10),
        (1, 30),
    ]
