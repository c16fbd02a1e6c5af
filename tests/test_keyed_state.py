"""State store contents and map-side pre-aggregation in the streaming jobs."""

import numpy as np
import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.kernels.crowds import neighbor_coreset_mask
from outskirts.streaming.arrival_outliers import ArrivalOutliers
from outskirts.streaming.grid import GridOutliers
from outskirts.streaming.state import STATE_STORE_CONFIG
from tests.support import pairwise_distances, to_sorted_tuples, work_done

POINT_SCHEMA = "point_id long, x double, y double"


def generate_dense_point_sets():
    rng = np.random.default_rng(0)
    raster = np.indices((150, 150)).reshape(2, -1).T
    return {
        "blob": rng.normal(0, 0.05, (20_000, 2)),
        "raster": raster / 1e4 + 0.12,
        "speck far out": raster * 2.0**-20 + 1e8,
        "patch of many distances": rng.uniform(-2, 2, (60_000, 2)),
    }


@pytest.mark.parametrize("crowd", generate_dense_point_sets())
def test_coreset_preserves_capped_neighbor_counts(crowd):
    points = generate_dense_point_sets()[crowd]
    coreset = points[neighbor_coreset_mask(*points.T, 1.0, 3)]
    assert len(coreset) < len(points) / 5
    # Position the probes so that only the outermost points in a given direction are in range.
    angles = np.linspace(0, 2 * np.pi, 40, endpoint=False)
    directions = np.column_stack([np.cos(angles), np.sin(angles)])
    outermost = points[np.argsort(points @ directions.T, axis=0)[-4:]]
    probes = np.vstack([*(outermost + directions * (1 - 1e-7)), points[::997]])
    full_counts, coreset_counts = (
        (pairwise_distances(probes, coords) < 1).sum(axis=1).clip(max=3)
        for coords in (points, coreset)
    )
    assert full_counts.tolist() == coreset_counts.tolist() and {1, 2, 3} <= set(
        full_counts
    )


def reference_alerts(ids, coords, query_indices, d, m):
    for i in query_indices:
        neighbor_ids = [
            ids[j]
            for j in np.flatnonzero(pairwise_distances(coords[[i]], coords) < d)
            if j != i
        ]
        if (
            num_earlier := sum(neighbor_id < ids[i] for neighbor_id in neighbor_ids)
        ) < m:
            yield ids[i], num_earlier, (
                neighbor_ids[m - 1] if len(neighbor_ids) >= m else None
            )


def test_alerts_near_dense_cluster_report_exact_cleared_by_id(spark, tmp_path):
    dense_cluster = generate_dense_point_sets()["raster"] - 0.13
    angles = np.linspace(0, 2 * np.pi, 5, endpoint=False)
    ring = np.column_stack([np.cos(angles), np.sin(angles)])
    coords = np.vstack(
        [ring, dense_cluster, ring * -1.003, ring * -1.0115, ring * 1.011]
    )
    ids = [2**62 + 3 * i + 1 for i in range(len(coords))]
    history_df = create_literal_df(spark, POINT_SCHEMA, zip(ids, *coords.T.tolist()))
    actual = to_sorted_tuples(
        ArrivalOutliers(spark, str(tmp_path), 1.0, 6)
        .backfill(history_df, "point_id")
        .result()
    )
    assert actual == list(
        reference_alerts(
            ids, coords, [*range(20), *range(len(coords) - 15, len(coords))], 1.0, 6
        )
    )
    assert max(cleared_by or 0 for *_, cleared_by in actual) > ids[5000]


@pytest.mark.parametrize("kind", [GridOutliers, ArrivalOutliers])
def test_hot_tile_is_preaggregated_before_shuffle_and_stored_off_heap(
    spark, tmp_path, kind
):
    dense_df = spark.range(360_000).selectExpr(
        "id AS point_id", "id % 600 / 1e4D AS x", "id div 600 / 1e4D AS y"
    )
    dense_df.coalesce(1).write.parquet(f"{tmp_path}/inbox")
    job = kind(spark, f"{tmp_path}/job", 1.0, 2)
    with work_done(spark) as metrics:
        query = job.start(
            spark.readStream.schema(POINT_SCHEMA).parquet(f"{tmp_path}/inbox"),
            availableNow=True,
        )
        query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    # The cluster lies at a tile corner, so each of the four adjacent tiles receives its boundary points.
    assert state_operator.numRowsTotal == 4 and metrics["shuffled"] / 4 < 360_000 / 20
    assert "rocksdbPutCount" in state_operator.customMetrics and not any(
        spark.conf.get(name, None) for name in STATE_STORE_CONFIG
    )
