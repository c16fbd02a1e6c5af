"""Compute the centers and their radius as of each `day`, avoiding a cost quadratic in the number of days."""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from outskirts.functions.sql import (
    aggregate,
    create_literal_df,
    explode_literals,
    with_columns,
    union_by_name,
)
from outskirts.kernels.batches import (
    to_numpy_columns,
    chunks,
    build_list_array,
    records,
)
from outskirts.kernels.centers import NearestCenterIndex, DatedBoxIndex, farthest_first
from outskirts.operators.joins import pages
from outskirts.sources.scratch import materialize

# Maximum number of tasks that the days are partitioned across.
PERIODS = 16
# Maximum number of centers evaluated per scan of the points; a longer history takes more scans.
PICKS_PER_SCAN = 200_000
_CHUNK_ROWS = 200_000


def centers_as_of(coresets: DataFrame, k: int) -> DataFrame:
    """Return `(day, picks)`: the farthest-first traversal of all coreset points up to and including each day.

    Each day contributes at most `k` points. The previous centers are reused if a traversal of just those
    centers and the new day's points leaves them unchanged. Otherwise the full history is traversed again,
    which becomes rarer as the history grows.
    """

    def compute_period_centers(period: pa.Table) -> pa.Table:
        ids, x, y, point_days = to_numpy_columns(
            period.sort_by("point_id"), "point_id", "x", "y", "since"
        )

        def select_centers(rows: np.ndarray) -> np.ndarray:
            return rows[
                farthest_first(x[rows], y[rows], np.full(len(rows), np.inf), k)[0]
            ]

        period_rows = np.flatnonzero(
            point_days > start_by_end[period["until"][0].as_py()]
        )
        period_rows = period_rows[np.argsort(point_days[period_rows])]
        days, day_offsets = np.unique(point_days[period_rows], return_index=True)
        daily_centers = []
        for day, new_rows in zip(days, np.split(period_rows, day_offsets[1:])):
            unchanged = daily_centers and np.array_equal(
                daily_centers[-1],
                select_centers(np.union1d(daily_centers[-1], new_rows)),
            )
            daily_centers.append(
                daily_centers[-1]
                if unchanged
                else select_centers(np.flatnonzero(point_days <= day))
            )
        rows = np.concatenate(daily_centers)
        center_lists = build_list_array(
            [len(centers) for centers in daily_centers],
            records(point_id=ids[rows], x=x[rows], y=y[rows]),
        )
        return pa.table({"day": pa.array(days, pa.date32()), "picks": center_lists})

    dated_points = coresets.selectExpr("unix_date(day) AS since", "point_id", "x", "y")
    quantiles = ", ".join(str(step / PERIODS) for step in range(1, PERIODS + 1))
    period_ends = sorted(
        set(
            dated_points.selectExpr(
                f"percentile_approx(since, array({quantiles}))"
            ).first()[0]
            or [0]
        )
    )
    start_by_end = dict(zip(period_ends, [-np.inf, *period_ends]))
    periods = (
        with_columns(dated_points, until=explode_literals(period_ends))
        .filter("since <= until")
        .groupBy("until")
    )
    return periods.applyInArrow(
        compute_period_centers,
        "day date, picks array<struct<point_id: long, x: double, y: double>>",
    )


def radii_as_of(points: DataFrame, history: DataFrame, k: int) -> DataFrame:
    """Return `(day, radius)` for each day of `history`.

    The radius is the maximum distance from any point up to that day to the nearest of that day's `picks`.
    """
    centers = history.selectExpr("unix_date(day) AS day", "picks.x", "picks.y").orderBy(
        "day"
    )
    dated_points = points.selectExpr("unix_date(day) AS day", "x", "y")
    page_radii = [
        materialize(_compute_page_radii(dated_points, page))
        for page in pages(centers, max(PICKS_PER_SCAN // k, 1))
    ]
    return union_by_name(
        create_literal_df(points.sparkSession, "day date, radius double", []),
        *page_radii,
    )


def _compute_page_radii(points: DataFrame, page: Sequence[Row]) -> DataFrame:
    """Compute the radius for each day in one page of the history.

    Consecutive days with the same centers are evaluated once, skipping boxes that cannot increase the radius.
    """
    days = np.array([row.day for row in page], np.int32)
    runs = []
    for (x, y), day_indices in groupby(
        range(len(page)), lambda i: (page[i].x, page[i].y)
    ):
        first, *rest = day_indices
        runs.append(
            (
                NearestCenterIndex(np.array(x), np.array(y)),
                range(first, first + 1 + len(rest)),
            )
        )

    def compute_max_squared_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        max_squared = np.zeros(len(days))
        for chunk in chunks(batches, _CHUNK_ROWS):
            point_days, x, y = to_numpy_columns(chunk, "day", "x", "y")
            box_index = DatedBoxIndex(x, y, np.searchsorted(days, point_days))
            for center_index, day_range in runs:
                box_index.raise_gaps(center_index, day_range, max_squared)
        yield pa.record_batch({"day": pa.array(days, pa.date32()), "most": max_squared})

    return aggregate(
        points.mapInArrow(compute_max_squared_distances, "day date, most double"),
        ["day"],
        "sqrt(max(most)) AS radius",
    )
