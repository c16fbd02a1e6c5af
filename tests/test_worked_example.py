"""End-to-end tests of the jobs and CLI on a 15-point dataset small enough to verify by hand."""

import pytest

from outskirts.cli import main
from outskirts.functions.parsing import MalformedLineError
from outskirts.jobs.outlier_reports import run_outlier_report, run_radius_outlier_report
from outskirts.operators.neighbors import count_neighbors
from outskirts.operators.outliers import find_top_outliers, compute_outlier_totals
from outskirts.sources.files import exists
from tests.support import make_points_df, to_sorted_tuples

# Example points, in input file order.
EXAMPLE_POINTS = [
    (0.4, 0.9),
    (0.5, 4.1),
    (0.8, 0.91),
    (0.81, 1.1),
    (1.1, 5.0),
    (1.11, 5.1),
    (1.5, 1.1),
    (1.52, 1.11),
    (1.53, 1.12),
    (1.54, 1.13),
    (1.51, 3.2),
    (1.52, 3.6),
    (3.21, 4.6),
    (4.11, 4.11),
    (4.32, 4.3),
]
EXAMPLE_LINES = [f"{x},{y}" for x, y in EXAMPLE_POINTS]


@pytest.fixture
def text_file(tmp_path):
    def write_lines(lines):
        path = tmp_path / "example points.txt"
        path.write_text("\n".join(lines))
        return str(path)

    return write_lines


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_neighbor_counts(spark):
    counts = to_sorted_tuples(
        count_neighbors(make_points_df(spark, EXAMPLE_POINTS), 1.0)
    )
    assert [count for _, count in counts] == [
        2,
        0,
        6,
        6,
        1,
        1,
        5,
        5,
        5,
        5,
        1,
        1,
        0,
        1,
        1,
    ]


def test_top_outliers(spark):
    top_outliers = to_sorted_tuples(
        find_top_outliers(make_points_df(spark, EXAMPLE_POINTS), 1.0, 3, k=5),
        "place",
        "point_id",
    )
    assert top_outliers == list(enumerate([1, 12, 4, 5, 10], start=1))


@pytest.mark.parametrize(
    ("d", "m", "cells", "outliers", "sure", "uncertain"),
    [
        (1, 2, 11, 8, 0, 8),
        (1, 1, 11, 2, 0, 2),
        (0.5, 2, 11, 8, 8, 3),
        (2, 5, 10, 7, 3, 6),
    ],
)
def test_outlier_totals(spark, d, m, cells, outliers, sure, uncertain):
    assert to_sorted_tuples(
        compute_outlier_totals(make_points_df(spark, EXAMPLE_POINTS), d, m)
    ) == [(15, cells, outliers, sure, uncertain)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_outlier_report(spark, text_file, output, partitions):
    report_df = run_outlier_report(
        spark,
        text_file(["x,y", *EXAMPLE_LINES, "", "1,2,3"]),
        1.0,
        3,
        2,
        partitions,
        output=output,
    )
    assert [
        tuple(value for value in row if value is not None)
        for row in to_sorted_tuples(report_df)
    ] == [
        ("cell", 1, 1, 1, 2),
        ("cell", 2, 1, 1, 11),
        ("outlier", 1, 0, 0.5, 4.1),
        ("outlier", 2, 0, 3.21, 4.6),
        ("outliers", 1, 9),
        ("points", 1, 15),
        ("rejected", 1, 3),
        ("sure", 1, 7),
        ("uncertain", 1, 4),
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{output}/report")) == to_sorted_tuples(
        report_df
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert to_sorted_tuples(quarantine_df, "status", "line") == [
        ("blank", ""),
        ("fields", "1,2,3"),
        ("number", "x,y"),
    ]


@pytest.mark.parametrize(
    ("k", "buckets", "picks", "radius", "sure", "uncertain"),
    [
        (1, 1, [0], 5.189065426452051, 0, 2),
        (3, 1, [0, 14, 5], 1.9416487838947594, 1, 8),
        (3, 2, [0, 14, 4], 1.846104005737488, 2, 7),
        (5, 2, [0, 14, 5, 10, 1], 1.1629703349613008, 7, 4),
    ],
)
def test_radius_outlier_report(
    spark, text_file, output, k, buckets, picks, radius, sure, uncertain
):
    report_df = run_radius_outlier_report(
        spark, text_file(EXAMPLE_LINES), 3, k, buckets, output=output, strict=True
    )
    expected = [
        (rank, *EXAMPLE_POINTS[point_id], 15, radius, sure, uncertain)
        for rank, point_id in enumerate(picks, start=1)
    ]
    assert to_sorted_tuples(report_df) == expected


def test_zero_radius_is_logged(spark, text_file, output, caplog):
    report_df = run_radius_outlier_report(
        spark, text_file(["0,0", "3,4", "3,4"]), 1, 3, 1, output=output
    )
    assert to_sorted_tuples(report_df) == [
        (1, 0, 0, 3, 0, None, None),
        (2, 3, 4, 3, 0, None, None),
    ]
    assert "the radius is 0" in caplog.text


def test_input_without_points_is_logged(spark, text_file, output, caplog):
    assert (
        to_sorted_tuples(
            run_radius_outlier_report(spark, text_file(["x,y"]), 1, 3, 1, output=output)
        )
        == []
    )
    assert "holds no points" in caplog.text


@pytest.mark.parametrize("line", ["", "1,", "1,2,3", "a,b", "nan,1", "2e9,0"])
def test_strict_mode_fails_on_a_malformed_line(spark, text_file, output, line):
    with pytest.raises(MalformedLineError, match="not a point"):
        run_outlier_report(
            spark,
            text_file([line, *EXAMPLE_LINES]),
            1.0,
            3,
            2,
            1,
            output=output,
            strict=True,
        )
    assert not exists(spark, f"{output}/report")


@pytest.mark.parametrize(
    "arguments",
    [
        "outliers nowhere 0 3 2 1",
        "outliers nowhere nan 3 2 1",
        "outliers nowhere 1 0 2 1",
        "outliers nowhere 1 3 2 0",
        "radius-outliers nowhere 3 -1 1",
        "frequent-items 0 0.1 0.05 0.1 nowhere",
        "frequent-items 9 0.1 0.1 0.1 nowhere",
        "frequent-items 9 1.5 0.1 0.1 nowhere",
        "frequent-items 9 0.1 0.05 1 nowhere",
        "frequent-items 9 0.1 0.05 0.1 tcp://no-port",
    ],
)
def test_invalid_arguments_are_rejected_before_reading_input(spark, capsys, arguments):
    with pytest.raises(SystemExit, match="1"):
        main(arguments.split())
    assert "got" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "arguments", "printed"),
    [
        ("outliers", "1 3 2 2", "|uncertain|1    |4 "),
        ("radius-outliers", "3 3 1", "1.9416487838947594"),
    ],
)
def test_cli_prints_report(spark, text_file, output, capsys, job, arguments, printed):
    main([job, text_file(EXAMPLE_LINES), *arguments.split(), "--output", output])
    assert printed in capsys.readouterr().out
