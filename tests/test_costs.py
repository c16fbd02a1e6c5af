"""Read and shuffle costs: processing a small batch or change must not scale with the size of the stored state."""

from datetime import datetime

import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.jobs.point_store import PointStore, IncrementalGrid, IncrementalOutliers
from outskirts.operators.joins import lookup, store
from outskirts.plans import streams
from outskirts.sources.catalog import SCHEMAS
from outskirts.sources.scratch import materialize
from outskirts.streaming.arrival_outliers import ArrivalOutliers
from outskirts.streaming.counts import FrequencyAlerts
from outskirts.streaming.grid import DailyOutliers, GridOutliers
from outskirts.streaming.scoring import GridScoring
from tests.support import to_sorted_tuples, work_done

NUM_ROWS = 100_000


def lattice(spark, start, stop):
    """Return isolated points spaced 1.5 apart, with extra columns so they also serve as a stream of distinct items."""
    return spark.range(start, stop).selectExpr(
        *(f"id AS {name}" for name in ("point_id", "incoming_id", "seq")),
        f"id % {NUM_ROWS} % 300 * 1.5D AS x",
        f"id % {NUM_ROWS} div 300 * 1.5D AS y",
        f"id % {NUM_ROWS} AS item",
        *(f"1L AS {name}" for name in ("set_id", "port")),
        *(
            f"TIMESTAMP_NTZ '2025-01-01' AS {name}"
            for name in ("observed_at", "sent_at")
        ),
    )


@pytest.mark.parametrize(
    ("kind", "arguments", "outcome", "expected"),
    [
        (ArrivalOutliers, (1.0, 1), "count(cleared_by)", 1000),
        (GridOutliers, (1.0, 1), "count(*)", NUM_ROWS - 1000),
        (DailyOutliers, (1.0, 1), "max(sure)", NUM_ROWS - 1000),
        (FrequencyAlerts, (200, 0.01), "count(*)", 1000),
    ],
)
def test_micro_batch_cost_scales_with_batch_size_not_state_size(
    spark, tmp_path, kind, arguments, outcome, expected
):
    job = kind(spark, f"{tmp_path}/job", *arguments)

    def append_and_read_stream(df):
        df.write.mode("append").parquet(f"{tmp_path}/inbox")
        return spark.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")

    job.catch_up(append_and_read_stream(lattice(spark, 0, NUM_ROWS)))
    for offset, batch_size in [(0, 1), (1, 999)]:
        stream_df = append_and_read_stream(
            lattice(
                spark, NUM_ROWS + 97 * offset, NUM_ROWS + 97 * (offset + batch_size)
            ).filter("item % 97 = 0")
        )
        with work_done(spark) as metrics:
            job.catch_up(stream_df)
        assert (
            batch_size <= metrics["read"] < 25 * batch_size + 100
            and metrics["shuffled"] < 10 * batch_size + 100
        )
    assert to_sorted_tuples(job.result().selectExpr(outcome)) == [(expected,)]


def test_scoring_single_row_avoids_full_grid_scan(spark, tmp_path):
    job = GridScoring(spark, str(tmp_path), 1.0, 1).fit(lattice(spark, 0, NUM_ROWS))
    with work_done(spark) as metrics:
        job.update(job.prepare(lattice(spark, NUM_ROWS + 50_123, NUM_ROWS + 50_124)), 1)
    assert 0 < metrics["read"] < NUM_ROWS / 20 and metrics["shuffled"] < NUM_ROWS / 20
    assert to_sorted_tuples(job.result(), "n7") == [(2,)]


def test_single_row_change_log_avoids_full_table_scans(spark, tmp_path):
    point_store = PointStore(spark, f"{tmp_path}/store").load(
        lattice(spark, 0, NUM_ROWS)
    )
    grid_job = IncrementalGrid(spark, f"{tmp_path}/grid", point_store, 1.0)
    outlier_job = IncrementalOutliers(spark, f"{tmp_path}/list", point_store, 1.0, 1)
    changes_df = create_literal_df(
        spark,
        SCHEMAS["point_changes"],
        [(1, 50_123, False, 0.1, 0.0, datetime(2025, 1, 1))],
    )
    with work_done(spark) as metrics:
        point_store.merge(changes_df)
        cells = to_sorted_tuples(grid_job.refresh(), "old_size", "new_size")
        outliers = to_sorted_tuples(outlier_job.refresh())
    assert cells == [(1, 0), (1, 2)] and outliers == [
        (0, "outlier", "inlier"),
        (50_123, "outlier", "inlier"),
    ]
    assert 0 < metrics["read"] < NUM_ROWS / 5 and metrics["shuffled"] < NUM_ROWS / 100


def test_lookup_computes_large_table_once_and_avoids_shuffle_for_small_table(spark):
    df = materialize(spark.range(NUM_ROWS))
    with work_done(spark) as metrics:
        assert (
            lookup(df, df.groupBy("id").count(), ["id"], spread="id").count()
            == NUM_ROWS
        )
    assert NUM_ROWS <= metrics["shuffled"] < 3 * NUM_ROWS
    with work_done(spark) as metrics:
        assert lookup(df, store(spark.range(1)), ["id"], spread="id").count() == 1
    assert metrics["shuffled"] < 100


def test_streaming_frequent_items_report_has_bounded_job_count(spark, sample_dir):
    with work_done(spark) as metrics:
        streams.stream_frequent_items_report(spark, sample_dir).collect()
    assert metrics["jobs"] <= 60
