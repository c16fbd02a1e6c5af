"""Test incremental outlier refresh: its cost, change log edge cases and recovery from interruption."""

from datetime import datetime

import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.jobs.point_store import PointStore, IncrementalOutliers
from outskirts.operators.outliers import find_exact_outliers
from outskirts.sources.catalog import SCHEMAS
from tests.support import stopped_at, to_sorted_tuples, work_done


def stored(spark, path, points):
    rows = [(point_id, 1, x, y, None) for point_id, x, y in points]
    return PointStore(spark, f"{path}/store").load(
        create_literal_df(spark, SCHEMAS["points"], rows)
    )


def make_upserts_df(spark, day, points):
    rows = [
        (change_id, point_id, False, x, y, datetime(2025, 1, day))
        for change_id, (point_id, x, y) in enumerate(points)
    ]
    return create_literal_df(spark, SCHEMAS["point_changes"], rows)


def test_initial_build_aggregates_cells_before_shuffle(spark, tmp_path):
    coord_exprs = "id % 100 / 3D AS x", "id div 2000 / 3D AS y"
    dense_df = spark.range(200_000).selectExpr(
        "id AS point_id", "1L AS set_id", *coord_exprs
    )
    store = PointStore(spark, f"{tmp_path}/store").load(dense_df)
    with work_done(spark) as metrics:
        assert (
            IncrementalOutliers(spark, f"{tmp_path}/list", store, 1.0, 5)
            .outliers.read()
            .isEmpty()
        )
    # Each point is shuffled once, to write the copy used for spatial lookups.
    assert metrics["shuffled"] < 1.15 * 200_000


def test_scattered_change_log_triggers_few_spark_jobs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("outskirts.operators.zones.LISTED_ZONES", 1)
    store = stored(
        spark, tmp_path, [(point_id, 100.0 * point_id, 0.0) for point_id in range(10)]
    )
    outlier_view = IncrementalOutliers(spark, f"{tmp_path}/list", store, 1.0, 1)
    with work_done(spark) as metrics:
        store.merge(make_upserts_df(spark, 1, [(0, 900.5, 0.0), (1, 800.5, 0.0)]))
        assert to_sorted_tuples(outlier_view.refresh()) == [
            (point_id, "outlier", "inlier") for point_id in (0, 1, 8, 9)
        ]
    assert metrics["jobs"] <= 50


def test_large_change_log_skips_zone_scan(spark, tmp_path):
    store = stored(spark, tmp_path, [(1, 0.0, 0.0), (1, 0.0, 0.0), (None, 5.0, 0.0)])
    num_changes = 70_000
    change_exprs = (
        "id AS change_id",
        "id AS point_id",
        "id > 1 AS deleted",
        "id + 0D AS x",
        "double(NULL) AS y",
    )
    spark.range(num_changes).selectExpr(
        *change_exprs, "TIMESTAMP_NTZ '2025-01-01' AS changed_at"
    ).write.parquet(f"{tmp_path}/log")
    changes_df = spark.read.parquet(f"{tmp_path}/log")
    with work_done(spark) as metrics:
        store.merge(changes_df)
    assert to_sorted_tuples(store.read(), "point_id", "x") == [
        (None, 5.0),
        (0, 0.0),
        (1, 1.0),
        (1, 1.0),
    ]
    assert metrics["read"] < 5.5 * num_changes


def test_widespread_changes_to_large_table_refresh_without_copying(
    spark, tmp_path, monkeypatch
):
    grid_rows = [
        (point_id, point_id % 100 * 0.9, point_id // 100 * 0.9)
        for point_id in range(10_000)
    ]
    edge_case_rows = [*grid_rows[:3], (None, -0.5, 0.9), (10_000, None, 0.0)]
    changes_df = make_upserts_df(
        spark, 1, [(point_id, x + 0.3, y) for point_id, x, y in grid_rows[::97]] * 2
    )

    def merge_and_refresh(path):
        store = stored(spark, path, grid_rows + edge_case_rows)
        outlier_view = IncrementalOutliers(spark, f"{path}/list", store, 1.0, 4)
        store.merge(changes_df)
        with work_done(spark) as metrics:
            report = to_sorted_tuples(outlier_view.refresh())
        return report, to_sorted_tuples(outlier_view.outliers.read()), metrics

    *broadcast_result, _ = merge_and_refresh(tmp_path / "broadcast")
    monkeypatch.setattr("outskirts.operators.joins.BROADCAST_BYTES", 0)
    *shuffle_result, metrics = merge_and_refresh(tmp_path / "shuffled")
    assert broadcast_result[0] and shuffle_result == broadcast_result
    assert metrics["read"] < 4 * len(grid_rows)


def test_refresh_handles_duplicate_rows_and_null_ids_and_coordinates(spark, tmp_path):
    duplicate_rows = [(1, 0.0, 0.0), (2, 10.0, 0.0), (3, 20.0, 0.0)] * 2
    unique_rows = [(4, 0.1, 0.0), (5, 30.0, 0.0), (6, None, 0.0), (None, 20.1, 0.0)]
    store = stored(spark, tmp_path, duplicate_rows + unique_rows)
    outlier_view = IncrementalOutliers(spark, f"{tmp_path}/list", store, 1.0, 1)
    store.merge(
        make_upserts_df(
            spark,
            1,
            [(1, 10.1, 0.0), (5, float("nan"), 0.0), (6, 40.0, 0.0), (7, None, None)]
            * 2,
        )
    )
    assert to_sorted_tuples(outlier_view.refresh()) == [
        (4, "inlier", "outlier"),
        (5, "outlier", "absent"),
        (6, "absent", "outlier"),
    ]


@pytest.mark.parametrize("table", ["places", "outliers"])
def test_interrupted_refresh_recovers_after_further_changes(spark, tmp_path, table):
    store = stored(
        spark, tmp_path, [(1, 0.0, 0.0), (2, 0.5, 0.0), (3, 10.0, 0.0), (4, 20.0, 0.0)]
    )

    def open_outlier_view():
        return IncrementalOutliers(spark, f"{tmp_path}/list", store, 1.0, 1)

    initial_view = open_outlier_view()
    store.merge(make_upserts_df(spark, 1, [(2, 10.5, 0.0)]))
    with stopped_at(table):
        initial_view.refresh()
    store.merge(make_upserts_df(spark, 2, [(2, 20.5, 0.0)]))
    assert to_sorted_tuples(open_outlier_view().refresh()) == [
        (1, "inlier", "outlier"),
        (4, "outlier", "inlier"),
    ]
    assert to_sorted_tuples(open_outlier_view().outliers.read()) == to_sorted_tuples(
        find_exact_outliers(store.read(), 1.0, 1).drop("neighbors")
    )
