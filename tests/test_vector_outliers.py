"""Tests for vector outlier detection: correctness against a brute-force reference, pivot pruning and early termination."""

import numpy as np
import pyarrow as pa
import pytest

from outskirts.cli import main
from outskirts.kernels.vectors import count_neighbors
from outskirts.operators import vector_index
from outskirts.operators.vector_outliers import vector_outliers
from outskirts.plans.outliers_sql import VECTOR_OUTLIERS
from tests.support import run_duckdb_query, to_sorted_tuples, make_vectors_df


def reference_neighbor_counts(queries, targets, d):
    squared_distances = sum(
        (queries[:, None, axis] - targets[:, axis]) ** 2
        for axis in range(targets.shape[1])
    )
    return (np.sqrt(squared_distances) < d).sum(axis=1)


def reference_outliers(vectors, d, m):
    return [
        (vec_id, count - 1)
        for vec_id, count in enumerate(reference_neighbor_counts(vectors, vectors, d))
        if count <= m
    ]


@pytest.mark.parametrize("offset", [0, 1e4, 1e9])
def test_neighbor_counts_are_exact_at_distance_threshold_for_any_offset(offset):
    rng = np.random.default_rng(0)
    lattice = rng.integers(0, 3, (400, 6)) * 0.1 + offset
    vectors = np.vstack(
        [
            np.zeros(6),
            np.nextafter(lattice, lattice + rng.integers(-1, 2, lattice.shape)),
        ]
    )
    assert (
        count_neighbors(vectors, vectors, 0.2).tolist()
        == reference_neighbor_counts(vectors, vectors, 0.2).tolist()
    )


def test_pivots_prune_most_blocks_on_clustered_data(spark, visits):
    rng = np.random.default_rng(1)
    centers = rng.normal(0, 5, (30, 16))[rng.integers(0, 30, 3000)]
    vectors = centers + rng.normal(0, 0.2, centers.shape) * rng.choice(
        [1, 1, 1, 2], (3000, 1)
    )
    expected = reference_outliers(vectors, 1.0, 5)
    assert (
        to_sorted_tuples(vector_outliers(make_vectors_df(spark, vectors), 1.0, 5))
        == expected
    )
    assert len(expected) > 500 and sum(visits) < len(expected) * (3000 / 50) / 5


def test_inliers_are_pruned_early_on_unclustered_data(spark, visits):
    vectors = np.random.default_rng(2).normal(size=(3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:30] *= np.linspace(1.15, 1.5, 30)[:, None]
    expected = reference_outliers(vectors, 1.2, 3)
    assert (
        to_sorted_tuples(vector_outliers(make_vectors_df(spark, vectors), 1.2, 3))
        == expected
    )
    assert {count for _, count in expected} == {0, 1, 2} and sum(visits) < 3000


@pytest.mark.usefixtures("visits")
@pytest.mark.parametrize("seed", [0, 1])
def test_results_with_ties_and_duplicates_are_independent_of_pivots(spark, seed):
    lattice = np.random.default_rng(3).integers(0, 7, (500, 4)) + np.repeat(
        [[0], [9e8]], 250, axis=0
    )
    vectors = np.vstack([lattice, np.full((250, 4), 3.0)])
    assert to_sorted_tuples(
        vector_outliers(make_vectors_df(spark, vectors), 2.0, 6, seed)
    ) == reference_outliers(vectors, 2.0, 6)


def test_block_visits_are_independent_of_shuffle_partition_count(
    spark, visits, monkeypatch
):
    monkeypatch.setattr(vector_index, "SHARD_BLOCKS", 2)
    vectors = np.vstack(
        [np.random.default_rng(4).normal(size=(400, 8)), np.zeros((200, 8))]
    )
    visits_per_run = []
    for num_partitions in (2, 37):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert to_sorted_tuples(
            vector_outliers(make_vectors_df(session, vectors), 3.0, 5)
        ) == reference_outliers(vectors, 3.0, 5)
        visits_per_run.append(visits.copy())
        visits.clear()
    assert visits_per_run[0] == visits_per_run[1] and sum(visits_per_run[0]) > 0


def test_cli_writes_status_for_every_row(spark, odd_dir, tmp_path, capsys):
    spark.read.parquet(f"{odd_dir}/embeddings.parquet").toDF(
        "id", "the features"
    ).write.parquet(f"{tmp_path}/in")
    command = [
        "vector-outliers",
        f"{tmp_path}/in",
        "1.17",
        "5",
        "--output",
        f"{tmp_path}/out",
        "--key",
        "id",
    ]
    main([*command, "--column", "the features"])
    stored = to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/verdicts"), "vec_id", "status", "neighbors"
    )
    assert stored == to_sorted_tuples(run_duckdb_query(odd_dir, VECTOR_OUTLIERS))
    assert "|invalid|NULL     |14   |" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(command)
    assert "no column 'embedding' of arrays" in capsys.readouterr().err
