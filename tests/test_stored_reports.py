"""Tests for batch job reports and their auxiliary tables, read back as plain Parquet."""

import os
from collections import Counter

import numpy as np
import pytest

from outskirts.arguments import FrequentItemParams
from outskirts.cli import main
from outskirts.jobs.clusterings import run_assignments, run_cleaned_clustering
from outskirts.jobs.frequent_reports import run_frequent_items_report
from outskirts.jobs.outlier_reports import run_outlier_report, run_radius_outlier_report
from outskirts.jobs.point_classes import run_point_classification
from outskirts.plans import (
    clustering_sql,
    grid,
    grid_sql,
    items_sql,
    neighbors_sql,
    outliers_sql,
)
from outskirts.sources.catalog import read_valid_points
from outskirts.sources.files import move
from outskirts.sources.reports import read_report, write_report
from tests.support import (
    pairwise_distances,
    make_arrivals_df,
    run_duckdb_query,
    reference_farthest_first,
    make_points_df,
    to_sorted_tuples,
)


def test_classification_rerun_overwrites_output_partitioned_by_class(spark, tmp_path):
    for coords in ([(0, 0), (9, 9)], [(1, 1), (1, 1), (float("nan"), 0)]):
        run_point_classification(
            make_points_df(spark, coords), 1.0, 1, output=str(tmp_path)
        )
    stored = to_sorted_tuples(
        spark.read.parquet(str(tmp_path)), "point_id", "cell_class"
    )
    assert stored == [(0, "inlier"), (1, "inlier"), (2, "invalid")]
    assert {name for name in os.listdir(tmp_path) if "=" in name} == {
        "cell_class=inlier",
        "cell_class=invalid",
    }


def test_point_classes_query_reuses_output_directory(spark, sample_dir):
    first_dirs, second_dirs = (
        set(map(os.path.dirname, grid.point_classes(spark, sample_dir).inputFiles()))
        for _ in range(2)
    )
    assert first_dirs == second_dirs


def test_write_report_keeps_previous_report_on_failure_and_rejects_non_report_directory(
    spark, tmp_path
):
    write_report(spark.range(2), f"{tmp_path}/report")
    with pytest.raises(Exception, match="on purpose"):
        write_report(
            spark.range(1).selectExpr("bigint(raise_error('on purpose')) AS id"),
            f"{tmp_path}/report",
        )
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/report")) == [(0,), (1,)]
    with pytest.raises(FileExistsError, match="is no report"):
        write_report(spark.range(1), str(tmp_path))


@pytest.fixture(scope="module")
def places(spark, sample_dir):
    return np.array(to_sorted_tuples(read_valid_points(spark, sample_dir), "x", "y"))


@pytest.fixture
def point_file(places, tmp_path):
    (path := tmp_path / "points.txt").write_text(
        "\n".join(["x,y", *(f"{x!r},{y!r}" for x, y in places.tolist())])
    )
    return str(path)


def test_outlier_report_on_sample_points(spark, sample_dir, point_file, tmp_path):
    run_outlier_report(spark, point_file, 1.0, 5, 10, 3, output=str(tmp_path))
    ((num_points, _, num_sure, num_uncertain),) = to_sorted_tuples(
        run_duckdb_query(sample_dir, grid_sql.APPROX_OUTLIERS)
    )
    outliers = to_sorted_tuples(
        run_duckdb_query(sample_dir, outliers_sql.EXACT_OUTLIERS), "neighbors", "x", "y"
    )
    cells = to_sorted_tuples(run_duckdb_query(sample_dir, grid_sql.SMALLEST_CELLS))
    totals = {
        "points": num_points,
        "rejected": 1,
        "outliers": len(outliers),
        "sure": num_sure,
        "uncertain": num_uncertain,
    }
    expected = [
        (section, 1, value, None, None, None, None) for section, value in totals.items()
    ]
    expected += [
        ("outlier", rank, *row, None, None)
        for rank, row in enumerate(outliers[:10], start=1)
    ]
    expected += [("cell", rank, size, None, None, i, j) for rank, i, j, size in cells]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/report")
    ) == to_sorted_tuples(expected)


def test_radius_outlier_report_on_sample_points(spark, places, point_file, tmp_path):
    run_radius_outlier_report(spark, point_file, 10, 50, 8, output=str(tmp_path))
    rows = to_sorted_tuples(spark.read.parquet(f"{tmp_path}/report"))
    distances = pairwise_distances(places, np.array([row[1:3] for row in rows]))
    ((num_points, radius, num_sure, num_uncertain),) = {row[3:] for row in rows}
    assert (len(rows), num_points) == (50, len(places)) and not distances.min(
        axis=0
    ).any()
    assert (
        radius
        == distances.min(axis=1).max()
        <= 4 * reference_farthest_first(places, 50)[1]
    )
    cells = np.floor(places / (radius / (2 * np.sqrt(2))))
    n3, n7 = (
        (np.abs(cells[:, None] - cells).max(axis=2) <= max_offset).sum(axis=1)
        for max_offset in (1, 3)
    )
    assert (num_sure, num_uncertain) == (
        (n7 <= 10).sum(),
        ((n7 > 10) & (n3 <= 10)).sum(),
    )


def test_assignments_job_writes_centers(spark, sample_dir, tmp_path):
    run_assignments(read_valid_points(spark, sample_dir), 50, 64, output=str(tmp_path))
    expected = run_duckdb_query(sample_dir, clustering_sql.KCENTER_CENTERS).drop(
        "radius"
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/centers")
    ) == to_sorted_tuples(expected)


def test_cleaned_clustering_writes_outliers_and_inliers_separately(
    spark, sample_dir, tmp_path
):
    points_df = read_valid_points(spark, sample_dir)
    run_cleaned_clustering(points_df, 1.0, 5, 3, 2, output=str(tmp_path))
    outliers = to_sorted_tuples(
        run_duckdb_query(sample_dir, outliers_sql.EXACT_OUTLIERS)
    )
    outlier_ids = {row[0] for row in outliers}
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/outliers")) == outliers
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/points")) == [
        row for row in to_sorted_tuples(points_df) if row[0] not in outlier_ids
    ]


def test_frequent_items_report_writes_size_of_each_method(spark, tmp_path):
    items = [7] * 6 + [3] * 3 + list(range(10, 17))
    params = FrequentItemParams(phi=0.25, epsilon=0.125, delta=0.1)
    report = to_sorted_tuples(
        run_frequent_items_report(
            make_arrivals_df(spark, items), ["port"], params, output=str(tmp_path)
        )
    )
    sampled_items = {item for _, item, *_, in_reservoir, _ in report if in_reservoir}
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/sizes")) == [
        (1, "exact", 16, 1, len(Counter(items)), 1, 1),
        (1, "reservoir", 16, 1, 4, len(sampled_items), 7 in sampled_items),
        (1, "sticky", 16, 1, len(Counter(items)), 2, 1),
    ]


def test_partially_committed_report_is_unreadable_until_rerun(
    spark, tmp_path, monkeypatch
):
    def move_or_fail(session, src_path, dst_path):
        if "/rows/part-00001" in src_path:
            raise OSError("stopped on purpose")
        move(session, src_path, dst_path)

    path = f"{tmp_path}/report"
    write_report(spark.range(3), path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr("outskirts.sources.reports.move", move_or_fail)
        write_report(spark.range(0, 10, 1, 2), path)
    with pytest.raises(FileNotFoundError, match="no complete report"):
        read_report(spark, path)
    write_report(spark.range(0, 10, 1, 2), path)
    assert read_report(spark, path).count() == 10


@pytest.mark.parametrize(
    ("command", "tables"),
    [
        (
            "select-sites {0}/points.parquet {0}/sites.parquet 20 25",
            {"picks": clustering_sql.SITE_SELECTION},
        ),
        (
            "spanning-tree {0}/points.parquet --cut 1",
            {
                "links": neighbors_sql.POINT_SPANNING_TREE,
                "clusters": neighbors_sql.LINKAGE_CLUSTERS,
            },
        ),
        (
            "settling {0}/item_stream.parquet 0.05",
            {
                "items": items_sql.FREQUENT_ITEM_SETTLING,
                "streams": items_sql.SETTLED_STREAM_LENGTHS,
            },
        ),
    ],
)
def test_cli_commands_on_parquet_input_write_results(
    spark, odd_dir, tmp_path, command, tables
):
    main([*command.format(odd_dir).split(), "--output", str(tmp_path)])
    for name, sql in tables.items():
        assert to_sorted_tuples(
            read_report(spark, f"{tmp_path}/{name}")
        ) == to_sorted_tuples(run_duckdb_query(odd_dir, sql))
