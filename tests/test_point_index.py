"""Test that point index blocks are compact and balanced for any data distribution and partition count."""

import numpy as np
import pyarrow as pa
import pytest

from outskirts.kernels.regions import KdTreePartitioner
from outskirts.operators import point_index
from outskirts.operators.point_index import PointIndex
from outskirts.operators.searches import count_within
from tests.support import pairwise_distances, make_points_df, to_sorted_tuples


def generate_point_distributions():
    rng = np.random.default_rng(0)
    positions = np.arange(64_000.0)
    return {
        "square": rng.uniform(0, 1, (64_000, 2)),
        "upright line": np.column_stack([np.zeros_like(positions), positions]),
        "level line": np.column_stack([positions, np.zeros_like(positions)]),
        "two columns": np.column_stack([positions % 2 * 1e6, positions]),
        "speck among strays": np.vstack(
            [rng.normal(0, 1e-6, (24_000, 2)), rng.standard_cauchy((40_000, 2))]
        ),
    }


@pytest.mark.parametrize("shape", generate_point_distributions())
def test_regions_built_from_sample_are_balanced_on_full_data(shape):
    coords = np.random.default_rng(1).permutation(generate_point_distributions()[shape])
    sizes = np.bincount(KdTreePartitioner(*coords[:2048].T, depth=5).of(*coords.T))
    assert len(sizes) == 32 and 1000 < sizes.min() and sizes.max() < 3000


def test_elongated_data_is_split_on_its_longer_axis():
    coords = np.random.default_rng(2).uniform(0, [1, 64], (8000, 2))
    region_ids = KdTreePartitioner(*coords.T, depth=6).of(*coords.T)
    assert (
        max(np.ptp(coords[region_ids == region_id, 1]) for region_id in range(64)) < 2
    )


def build_index_boxes(spark, num_partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # A third of the points are at the origin; the rest form a regular grid.
    coord_exprs = [
        f"if(id < 40000, double(id {operator} 200), 0D) AS {axis}"
        for operator, axis in zip(["%", "div"], "xy")
    ]
    return PointIndex(
        session.range(60_000).selectExpr("id AS point_id", *coord_exprs)
    )._boxes


def test_blocks_are_independent_of_partition_count(spark):
    boxes = build_index_boxes(spark, 2)
    assert to_sorted_tuples(boxes) == to_sorted_tuples(build_index_boxes(spark, 53))
    for min_x, max_x, min_y, max_y, size in to_sorted_tuples(
        boxes, "min_x", "max_x", "min_y", "max_y", "size"
    ):
        assert size > 700 and 1 / 3 < (max_x - min_x) / (max_y - min_y) < 3


@pytest.mark.usefixtures("small_limits")
def test_regions_split_into_multiple_blocks_when_region_count_is_capped(
    spark, monkeypatch
):
    monkeypatch.setattr(point_index, "MAX_REGIONS", 4)
    coords = np.random.default_rng(3).integers(0, 40, (900, 2)) / 4
    index = PointIndex(make_points_df(spark, coords))
    block_ids, sizes = zip(*to_sorted_tuples(index._boxes, "block", "size"))
    assert len(set(block_ids)) == len(block_ids) > 16 and max(sizes) <= 32
    expected = (pairwise_distances(coords, coords) < 1).sum(axis=1)
    actual = to_sorted_tuples(count_within(index, [1.0]), "point_id", "within")
    assert actual == [
        (first_id, [expected[first_id]])
        for first_id in sorted(np.unique(coords, axis=0, return_index=True)[1])
    ]


def test_entries_per_task_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(point_index, "TASK_ENTRIES", 2_000)
    monkeypatch.setattr(point_index, "BLOCK_ROWS", 2_000)
    index = PointIndex(
        spark.range(64_000).selectExpr(
            "id AS point_id", "id % 250 + 0D AS x", "id div 250 + 0D AS y"
        )
    )
    entries_df = index.map_blocks(
        lambda _, block: pa.table(block.entries.select(["point_id"])), "point_id long"
    )
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(
            entries_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) <= 4_000
