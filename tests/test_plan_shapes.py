"""Test the physical plan properties that queries need to scale to large, skewed input."""

import pytest

from outskirts.operators.grid import cell_counts
from outskirts.operators.joins import add_salt, salted_join
from outskirts.operators.neighbors import count_neighbors
from outskirts.operators.outliers import find_exact_outliers
from outskirts.plans import clustering, grid, items, neighbors, outliers
from outskirts.sources.catalog import read_valid_points
from tests.support import to_sorted_tuples


@pytest.fixture
def explain(capsys):
    def get_plan_text(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


@pytest.mark.parametrize(
    "query",
    [
        grid.cell_classes,
        outliers.exact_outliers,
        outliers.outlier_sweep,
        neighbors.distance_pairs,
        neighbors.neighbor_counts,
        clustering.kcenter_coreset,
        clustering.site_coverage,
        items.sticky_counts,
        items.sampler_reliability,
    ],
)
def test_plan_has_no_cross_join_or_row_at_a_time_udf(spark, sample_dir, explain, query):
    plan = explain(query(spark, sample_dir))
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


def test_scan_prunes_columns_and_pushes_down_coordinate_filter(
    spark, sample_dir, explain
):
    plan = explain(cell_counts(read_valid_points(spark, sample_dir), 1.0))
    assert "ReadSchema: struct<x:double,y:double>" in plan
    assert "LessThanOrEqual(x,1.0E9)" in plan and "partial_count" in plan


def test_exact_outliers_avoids_sort_merge_join_with_few_candidates(
    spark, sample_dir, explain
):
    assert "SortMergeJoin" not in explain(outliers.exact_outliers(spark, sample_dir))


def test_exact_outliers_reuses_points_exchange_for_both_joins(
    spark, sample_dir, explain, monkeypatch
):
    monkeypatch.setattr("outskirts.operators.joins.BROADCAST_BYTES", 0)
    outliers_df = outliers.exact_outliers(spark, sample_dir)
    outliers_df.collect()
    assert any(
        "ReusedExchange [point_id" in line
        for line in explain(outliers_df, "simple").splitlines()
    )


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, explain):
    plan = explain(items.reservoir_sample(spark, sample_dir), "simple")
    assert plan.count("row_number(), 1000, Partial") == 2


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(900_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100000) AS key"
    )
    joined_df = salted_join(
        skewed_df, session.range(100_000).toDF("key"), ["key"], spread="id"
    )
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 900_000 and max(partition_sizes) < 900_000 / 5


def test_salted_join_spreads_high_fanout_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = session.range(6_000).selectExpr("id", "if(id < 3000, 0, id) AS key")
    right_df = session.range(30_000).selectExpr(
        "if(id BETWEEN 3000 AND 5999, id, 0) AS key"
    )
    joined_df = salted_join(left_df, right_df, ["key"], spread="id", crowded=True)
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert (
        sum(partition_sizes) == 3_000 * 27_000 + 3_000
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_add_salt_handles_tens_of_thousands_of_hot_keys(spark):
    keys_df = spark.range(60_000).selectExpr("id", "id AS key")
    _, replicated_df = add_salt(
        keys_df,
        keys_df.drop("id"),
        ["key"],
        keys_df.selectExpr("key", "2L AS _shards"),
        spread="id",
    )
    assert replicated_df.count() == 120_000


def test_dense_cluster_of_distinct_points_avoids_pairwise_comparison(spark):
    dense_df = spark.range(250_000).selectExpr(
        "id AS point_id", "id % 500 / 1e4D AS x", "id div 500 / 1e4D AS y"
    )
    points_df = dense_df.unionByName(
        spark.sql("SELECT -1L AS point_id, 1.0498D AS x, 0.1D AS y")
    )
    assert to_sorted_tuples(
        find_exact_outliers(points_df, 1.0, 5), "point_id", "neighbors"
    ) == [(-1, 0)]
    assert to_sorted_tuples(
        count_neighbors(points_df, 1.0).groupBy("neighbors").count()
    ) == [(0, 1), (249_999, 250_000)]
