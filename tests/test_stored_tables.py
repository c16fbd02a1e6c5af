"""Tests for tables and the batch jobs that maintain them: reruns, failure recovery and out-of-order changes."""

import os
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from outskirts.functions.sql import create_literal_df, with_columns
from outskirts.jobs.anomaly_model import train_and_score
from outskirts.jobs.daily_summaries import DailyCoresets, DailyItemSummaries
from outskirts.jobs.frequent_reports import run_frequent_items_sweep
from outskirts.jobs.point_files import PointFileLoader
from outskirts.jobs.point_store import PointStore, IncrementalGrid, IncrementalOutliers
from outskirts.plans import maintenance_sql
from outskirts.sources import tables
from outskirts.sources.catalog import SCHEMAS, read_valid_points, read_table
from outskirts.sources.scratch import materialize, scratch_scope, get_shared_folder
from outskirts.sources.tables import KeyedTable, SumTable, Table
from outskirts.sources.text import read_lines
from tests.support import (
    make_arrivals_df,
    assert_same_rows,
    run_duckdb_query,
    make_points_df,
    stopped_at,
    to_sorted_tuples,
)


def test_append_overwrites_repeated_version_and_rejects_older_version(spark, tmp_path):
    for version, start in [(0, 0), (1, 10), (1, 20)]:
        Table(spark, str(tmp_path)).append(spark.range(start, start + 1), version)
    table = Table(spark, str(tmp_path))
    assert to_sorted_tuples(table.read()) == [(0,), (20,)] and to_sorted_tuples(
        table.read(before=1)
    ) == [(0,)]
    with pytest.raises(ValueError, match="cannot take 0"):
        table.append(spark.range(1), 0)


@pytest.mark.parametrize("max_parts", [1, 2, 16])
def test_upserts_and_sums_survive_compaction(spark, tmp_path, monkeypatch, max_parts):
    monkeypatch.setattr(tables, "MAX_PARTS", max_parts)
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", ["key"])
    sum_table = SumTable(spark, f"{tmp_path}/summed", ["key"])
    for rows, deleted_keys in [
        ([(1, 1), (1, 2), (2, 3), (None, 4)], []),
        ([(None, 5), (3, 6)], [2]),
        ([(3, 7)], [3]),
    ]:
        changes_df = create_literal_df(spark, "key int, value long", rows)
        keyed_table.upsert(
            changes_df, clear=create_literal_df(spark, "key int", zip(deleted_keys))
        )
        sum_table.add(changes_df)
    assert to_sorted_tuples(keyed_table.read()) == [(None, 5), (1, 1), (1, 2), (3, 7)]
    assert to_sorted_tuples(keyed_table.read(before=2)) == [
        (None, 5),
        (1, 1),
        (1, 2),
        (3, 6),
    ]
    assert to_sorted_tuples(sum_table.read()) == [(None, 9), (1, 3), (2, 3), (3, 13)]


def test_compaction_merges_small_parts_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    monkeypatch.setattr(tables, "VERSIONS_PER_FOLDER", 2)
    (table := Table(spark, str(tmp_path))).append(spark.range(100_000))
    (large_part,) = table.folders()
    for value in range(1, 8):
        table.append(spark.range(-value, 1 - value, numPartitions=1))
    table = Table(spark, str(tmp_path))
    assert table.folders()[0] == large_part and len(table.folders()) <= 3
    assert (table.read().count(), table.read(before=4).count()) == (100_007, 100_003)


def test_deletes_survive_compaction_of_latest_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    (table := KeyedTable(spark, str(tmp_path), ["id"], zone="id div 1000")).upsert(
        spark.range(100_000)
    )
    for deleted_id in range(3):
        table.upsert(spark.range(0), clear=spark.range(deleted_id, deleted_id + 1))
    assert len(table.folders()) == 2 and to_sorted_tuples(
        table.read().selectExpr("min(id)", "count(*)")
    ) == [(3, 99_997)]


def test_materialized_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (path,) = {
            uri.removeprefix("file://")
            for uri in materialize(spark.range(1).coalesce(1)).inputFiles()
        }
        assert path.startswith(
            spark.conf.get("spark.checkpoint.dir")
        ) and os.path.exists(path)
    assert not os.path.exists(path) and unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_lines_are_loaded_exactly_once_across_reloads_appends_and_failures(
    spark, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "a.txt").write_text("1,2\n1,2\nx,y\n")

    def load(split_bytes=1000):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        job = PointFileLoader(spark, str(tmp_path / "loaded"))
        job.load(spark.createDataFrame(read_lines(session, str(input_dir)).toArrow()))
        return to_sorted_tuples(
            job.outcomes().selectExpr("right(file_name, 5)", "line_id", "x")
        )

    with stopped_at("quarantine"):
        load()
    initial_rows = [("a.txt", 1, 1), ("a.txt", 2, 1), ("a.txt", 3, None)]
    assert load() == initial_rows == load(split_bytes=5)
    (input_dir / "a.txt").write_text("1,2\n1,2\nx,y\n5,6\nbad\n1,2\n")
    (input_dir / "b.txt").write_text("3,4\r\n")
    assert load(split_bytes=7) == [
        *initial_rows,
        ("a.txt", 4, 5),
        ("a.txt", 5, None),
        ("a.txt", 6, 1),
        ("b.txt", 1, 3),
    ]


def test_overlapping_batches_are_deduplicated_by_explicit_line_id(spark, tmp_path):
    job = PointFileLoader(spark, str(tmp_path))
    lines = [(n, "a.txt", f"{n},0" if n % 2 else "bad") for n in range(6)]
    for batch in (lines[1:2], lines[:4], lines[3:]):
        job.load(create_literal_df(spark, SCHEMAS["point_lines"], batch))
    assert to_sorted_tuples(job.outcomes(), "line_id", "x") == [
        (n, n if n % 2 else None) for n in range(6)
    ]


def test_merge_is_atomic_and_handles_out_of_order_changes(spark, odd_dir, tmp_path):
    changes_df = read_table(spark, odd_dir, "point_changes")
    store = PointStore(spark, str(tmp_path)).load(read_table(spark, odd_dir, "points"))
    store.merge(changes_df.filter("day(changed_at) = 3"))
    snapshot = store.read().toArrow()
    with stopped_at("points"):
        store.merge(changes_df)

    store = PointStore(spark, str(tmp_path))
    assert_same_rows(store.read().toArrow(), snapshot)
    for predicate in ("change_id >= 100", "true"):
        store.merge(changes_df.filter(predicate))
    assert_same_rows(
        store.read().toArrow(),
        run_duckdb_query(odd_dir, maintenance_sql.POINT_TABLE_MERGE),
    )


def test_stale_upsert_does_not_restore_deleted_point(spark, tmp_path):
    store = PointStore(spark, str(tmp_path)).load(
        with_columns(make_points_df(spark, [(0, 0)]), set_id=1)
    )
    for change in [
        (1, 0, True, None, None, datetime(2025, 1, 2)),
        (2, 0, False, 5.0, 5.0, datetime(2025, 1, 1)),
    ]:
        store.merge(create_literal_df(spark, SCHEMAS["point_changes"], [change]))
    assert store.read().isEmpty()


def test_incremental_refresh_applies_changes_exactly_once(spark, odd_dir, tmp_path):
    changes_df = read_table(spark, odd_dir, "point_changes")
    store = PointStore(spark, f"{tmp_path}/store").load(
        read_table(spark, odd_dir, "points")
    )

    def open_derived_tables(name):
        path = f"{tmp_path}/{name}"
        return IncrementalGrid(spark, f"{path}/grid", store, 1.0), IncrementalOutliers(
            spark, f"{path}/outliers", store, 1.0, 5
        )

    open_derived_tables("kept")
    for predicate in ("change_id % 2 = 0", "change_id % 2 = 1"):
        store.merge(changes_df.filter(predicate))
    grid, outliers = open_derived_tables("kept")
    assert_same_rows(
        grid.refresh(), run_duckdb_query(odd_dir, maintenance_sql.CELL_COUNTS_MERGE)
    )
    assert_same_rows(
        outliers.refresh(),
        run_duckdb_query(odd_dir, maintenance_sql.OUTLIER_STATUS_CHANGES).drop(
            "touched"
        ),
    )

    store.merge(changes_df)
    assert grid.refresh().isEmpty() and outliers.refresh().isEmpty()
    rebuilt_grid, rebuilt_outliers = open_derived_tables("from scratch")
    assert_same_rows(grid.cells.read(), rebuilt_grid.cells.read())
    assert_same_rows(outliers.outliers.read(), rebuilt_outliers.outliers.read())


def test_rerunning_a_day_replaces_only_its_coreset(spark, tmp_path):
    points_df = make_points_df(spark, [(0, 0), (1, 0), (9, 0), (0, 5), (0, 6), (0, 20)])
    points_df = with_columns(
        points_df, day="date_add(DATE '2025-01-01', int(point_id div 3))"
    )
    DailyCoresets(spark, str(tmp_path), k=2).store(points_df)
    coresets = DailyCoresets(spark, str(tmp_path), k=2)
    coresets.store(points_df.filter("point_id IN (3, 4)"))
    assert to_sorted_tuples(coresets.coresets.read(), "point_id") == [
        (0,),
        (2,),
        (3,),
        (4,),
    ]
    centers_df = coresets.centers().selectExpr("day", "picks.point_id")
    assert to_sorted_tuples(centers_df) == [
        (date(2025, 1, 1), [0, 2]),
        (date(2025, 1, 2), [0, 2]),
    ]


def test_rerunning_a_day_replaces_only_its_item_summaries(spark, tmp_path):
    summaries = DailyItemSummaries(spark, str(tmp_path), ["port"], counters=5)
    for day, items in [
        ("DATE '2025-01-01'", [1, 1, 2]),
        ("date(NULL)", [1, 9, 9]),
        ("date(NULL)", [2, 3]),
    ]:
        summaries.store(with_columns(make_arrivals_df(spark, items), day=day))
    assert to_sorted_tuples(summaries.merged()) == [
        (1, 1, 5, 2),
        (1, 2, 5, 2),
        (1, 3, 5, 1),
    ]


def test_sweep_quarantines_invalid_runs(spark, tmp_path):
    runs_df = create_literal_df(
        spark,
        SCHEMAS["item_runs"],
        [(1, 1, 2, 0.5, 0.1, 0.1), (2, 1, 2, None, 0.1, 0.1)],
    )
    sizes_df = run_frequent_items_sweep(
        make_arrivals_df(spark, [4, 4, 5]), ["port"], runs_df, output=str(tmp_path)
    )
    assert to_sorted_tuples(sizes_df, "run_id", "method", "held") == [
        (1, "exact", 1),
        (1, "reservoir", 2),
        (1, "sticky", 1),
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/refused"), "run_id") == [
        (2,)
    ]


def test_holdout_labels_do_not_leak_into_saved_model(spark, sample_dir, tmp_path):
    points_df = read_valid_points(spark, sample_dir)
    reviews_df = read_table(spark, sample_dir, "point_reviews")

    def score_with_labels(model_name, label_expr):
        return train_and_score(
            points_df,
            with_columns(reviews_df, is_anomaly=label_expr),
            [1.0],
            model_path=f"{tmp_path}/{model_name}",
        )

    assert_same_rows(
        score_with_labels("given", "is_anomaly"),
        score_with_labels("flipped", "is_anomaly != (point_id % 5 = 0)"),
    )
    assert (
        len(
            set(
                to_sorted_tuples(
                    score_with_labels("one-sided", "point_id % 5 = 0"), "score"
                )
            )
        )
        == 1
    )
