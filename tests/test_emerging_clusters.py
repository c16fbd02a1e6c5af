"""Check incoming point statuses and clusters against an all-pairs reference, and verify the job's output tables."""

import numpy as np
import pytest

from outskirts.cli import main
from outskirts.operators.emerging import classify_incoming_points
from outskirts.plans.common_sql import INCOMING_POINTS, POINTS
from outskirts.plans.neighbors_sql import EMERGING_CLUSTERS
from outskirts.sources.scratch import materialize
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    run_duckdb_query,
    make_points_df,
    to_sorted_tuples,
    work_done,
)

STATUS_COLUMNS = ("stored_neighbors", "status", "cluster_id")


def reference_statuses(ids, incoming, stored, d, m):
    stored_neighbors = (pairwise_distances(incoming, stored) < d).sum(axis=1)
    adjacency = pairwise_distances(incoming, incoming) < d
    status = np.select(
        [stored_neighbors >= m, stored_neighbors + adjacency.sum(axis=1) - 1 >= m],
        ["known", "emerging"],
        "noise",
    )
    cluster_ids = {}
    for root in np.flatnonzero(status == "emerging"):
        stack = [root]
        while stack:
            if (point := stack.pop()) not in cluster_ids:
                cluster_ids[point] = ids[root]
                stack += np.flatnonzero(
                    adjacency[point] & (status == "emerging")
                ).tolist()
    return [
        (ids[point], stored_neighbors[point], status[point], cluster_ids.get(point))
        for point in range(len(ids))
    ]


@pytest.mark.parametrize("with_ground", [True, False])
def test_chains_dense_clusters_and_isolated_pairs_match_reference(
    spark, monkeypatch, with_ground
):
    monkeypatch.setattr("outskirts.operators.point_index.MIN_BLOCK_ROWS", 30)
    rng = np.random.default_rng(0)
    chain = [(0.25 * step, 50.0) for step in range(800)]
    isolated_pair = [(-50.0, -50.0), (-49.1, -50.0)]
    incoming = rng.permutation(
        [
            *chain,
            *isolated_pair,
            *rng.integers(0, 30, (400, 2)) / 2,
            *rng.normal(-9, 0.01, (200, 2)),
        ]
    )
    # Stored points split the chain in two and bring one point of the isolated pair up to the neighbor threshold.
    stored = np.array(
        [
            *[(100.0, 50.0)] * 5,
            *[(-50.5, -50.0)] * 4,
            *rng.integers(0, 16, (200, 2)) / 2,
        ]
    )
    stored = stored if with_ground else stored[:0]
    classified_df = classify_incoming_points(
        make_points_df(spark, incoming), make_points_df(spark, stored), 1.0, 5
    )
    actual = to_sorted_tuples(classified_df, "point_id", *STATUS_COLUMNS)
    assert actual == reference_statuses(range(len(incoming)), incoming, stored, 1.0, 5)
    chain_cluster_ids = {
        row[-1] for row, (_, y) in zip(actual, incoming) if y == 50
    } - {None}
    assert len(chain_cluster_ids) == 1 + with_ground


def test_dense_incoming_cluster_avoids_pairwise_join_and_shuffle_of_distant_stored_points(
    spark,
):
    incoming_df = spark.range(100_000).selectExpr(
        "id AS point_id", "id % 300 / 1e4D AS x", "id div 300 / 1e4D AS y"
    )
    stored_df = spark.range(3_000_000).selectExpr(
        "id AS point_id", "id % 2000 * 2D AS x", "id div 2000 * 2D AS y"
    )
    incoming_df = materialize(incoming_df.selectExpr("*", "'given' AS status"))
    with work_done(spark) as metrics:
        actual = to_sorted_tuples(
            classify_incoming_points(incoming_df, stored_df, 1.0, 5)
            .groupBy(*STATUS_COLUMNS)
            .count()
        )
    assert actual == [(1, "emerging", 0, 100_000)] and metrics["shuffled"] < 1_500_000


def test_cli_writes_each_point_once_and_overwrites_on_rerun(spark, odd_dir, tmp_path):
    input_paths = [
        f"{odd_dir}/{name}.parquet" for name in ("incoming_points", "points")
    ]
    for m in ("2", "5"):
        main(["emerging-clusters", *input_paths, "1", m, "--output", str(tmp_path)])
    incoming = to_sorted_tuples(
        run_duckdb_query(odd_dir, f"WITH {INCOMING_POINTS} FROM incoming")
    )
    stored = np.array(
        to_sorted_tuples(run_duckdb_query(odd_dir, f"WITH {POINTS} SELECT x, y FROM p"))
    )
    expected = reference_statuses(
        [row[0] for row in incoming],
        np.array([row[1:] for row in incoming]),
        stored,
        1.0,
        5,
    )
    assert (
        to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/points"), "incoming_id", *STATUS_COLUMNS
        )
        == expected
    )
    assert {row[2] for row in expected} == {"known", "emerging", "noise"}
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/clusters").toArrow(),
        run_duckdb_query(odd_dir, EMERGING_CLUSTERS),
    )
