"""A block-partitioned spatial index for queries that a grid with a fixed cell size cannot support.

A sample of the locations is used to partition the plane into compact regions of about one block each,
regardless of density skew or the number of shuffle partitions. A query (see `searches`) shuffles each
probe only to the blocks whose bounding box can affect its result.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from outskirts.functions.draws import DEFAULT_SEED, draw
from outskirts.functions.sql import aggregate, with_columns, union_by_name
from outskirts.kernels.batches import (
    to_numpy_columns,
    chunks,
    build_list_array,
    records,
    split_on_value_change,
    stream_groups,
    flatten_struct_lists,
)
from outskirts.kernels.blocks import BBOX_COLUMNS, BlockIndex, BlockDirectory
from outskirts.kernels.regions import KdTreePartitioner
from outskirts.operators.joins import add_salt
from outskirts.operators.proximity import deduplicate_locations
from outskirts.sources.scratch import materialize

# Lower and upper bounds on the target block size. No block exceeds twice the target.
MIN_BLOCK_ROWS = 2_000
BLOCK_ROWS = 100_000
# Every task receives all bounding boxes, so the block size grows to keep the block count within this limit.
MAX_BLOCKS = 1_000_000
# Target rows per task. A block that receives more probes is replicated across several tasks.
TASK_ROWS = 2_000_000
# Target index entries per task. Arrow counts a block as one row, so they may all arrive in one batch.
TASK_ENTRIES = 250_000
# Limits the sample collected to the driver. Beyond this, each region is split into several blocks along y.
MAX_REGIONS = 1 << 15

_SAMPLED_PER_REGION = 64
_BLOCKS_PER_CORE = 4
_PROBES_AT_ONCE = 10_000
_BLOCKS = """block long, min_x double, min_y double, max_x double, max_y double, weight long, size long,
             entries array<struct<point_id: long, x: double, y: double, weight: long>>"""
_VISITS = "block long, visitors array<struct<point_id: long, x: double, y: double, reach: double, note: long>>"


class ProbeRouting(NamedTuple):
    """Maps probe row indices to target blocks. `reach` and `note` may be scalars that apply to all rows."""

    row: np.ndarray
    block: np.ndarray | int
    reach: np.ndarray | float
    note: np.ndarray | int = 0


RouteFn = Callable[[pa.Table], Iterable[ProbeRouting]]
BlockQueryFn = Callable[[BlockIndex, pa.Table], pa.Table]


class PointIndex:
    """Spatial index of distinct locations as `(point_id, x, y, weight)` entries, materialized as one row per block.

    Locations whose smallest `point_id` appears in `without` are excluded. If `weighted` is false, each
    location has weight 1 regardless of how many points share it.
    """

    def __init__(
        self, points: DataFrame, without: DataFrame | None = None, weighted: bool = True
    ):
        entries = (
            deduplicate_locations(points)
            if weighted
            else with_columns(deduplicate_locations(points), weight=1)
        )
        if without is not None:
            entries = entries.join(without, "point_id", "left_anti")
        self._cores = points.sparkSession.sparkContext.defaultParallelism
        max_rows = points.count()
        balanced_block_rows = max_rows // (_BLOCKS_PER_CORE * self._cores)
        block_rows = max(
            MIN_BLOCK_ROWS,
            min(balanced_block_rows, BLOCK_ROWS),
            max_rows // MAX_BLOCKS + 1,
        )
        self._blocks = materialize(
            _pack_blocks(
                entries, _sample_regions(points, max_rows, block_rows), 2 * block_rows
            )
        )
        self._boxes = self._blocks.drop("entries").toArrow()
        self.size = sum(self._boxes["size"].to_pylist())

    def entries(self) -> DataFrame:
        """Return one row per index entry."""
        return self._blocks.selectExpr("inline(entries)")

    def directory(self, min_size: int = 1) -> BlockDirectory:
        """Return the blocks with at least `min_size` entries, falling back to the largest. The index must not be empty."""
        (sizes,) = to_numpy_columns(self._boxes, "size")
        return BlockDirectory(self._boxes.filter(sizes >= min(min_size, sizes.max())))

    def squared_extent(self) -> float:
        """Return an upper bound on the squared distance between any two entries. The index must not be empty."""
        min_x, min_y, max_x, max_y = to_numpy_columns(self._boxes, *BBOX_COLUMNS)
        return float(
            (max_x.max() - min_x.min()) ** 2 + (max_y.max() - min_y.min()) ** 2
        )

    def map_blocks(
        self, func: Callable[[int, BlockIndex], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each block's id and contents."""
        return self.flat_map_blocks(
            lambda block_id, block: [func(block_id, block)], schema
        )

    def flat_map_blocks(
        self, func: Callable[[int, BlockIndex], Iterable[pa.Table]], schema: str
    ) -> DataFrame:
        """Like `map_blocks`, but `func` yields its output in chunks."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, row in split_on_value_change(batches, "block"):
                for result in func(
                    block_id, BlockIndex(flatten_struct_lists(row["entries"]))
                ):
                    yield from result.to_batches()

        return self._dealt(
            self._blocks.selectExpr("block", "entries"), 0, "block"
        ).mapInArrow(process_partition, schema)

    def visit(
        self,
        probes: DataFrame,
        max_probes: int,
        route_fn: RouteFn,
        query_fn: BlockQueryFn,
        schema: str,
    ) -> DataFrame:
        """Route probes to blocks with `route_fn`, then pass them to `query_fn` as `(point_id, x, y, reach, note)`.

        Each task loads one block at a time and streams that block's probes through `query_fn`.
        """
        routed_probes = _route_probes(probes, route_fn)
        blocks = self._blocks.selectExpr("block", "entries")
        partition_expr = "block"
        if max_probes > TASK_ROWS:
            routed_probes = materialize(routed_probes)
            shard_counts = aggregate(
                routed_probes,
                ["block"],
                f"ceil(sum(size(visitors)) / {TASK_ROWS}) AS _shards",
            )
            routed_probes, blocks = add_salt(
                routed_probes,
                blocks,
                ["block"],
                shard_counts,
                spread="visitors[0].point_id",
            )
            partition_expr += " + _salt"

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, group in groupby(
                split_on_value_change(batches, "block"), itemgetter(0)
            ):
                block_batches = map(itemgetter(1), group)
                first_batch, block = next(block_batches), None
                probe_batches = (
                    flatten_struct_lists(batch["visitors"])
                    for batch in chain([first_batch], block_batches)
                )
                for probe_chunk in chunks(probe_batches, _PROBES_AT_ONCE):
                    block = block or BlockIndex(
                        flatten_struct_lists(first_batch["entries"][:1])
                    )
                    yield from query_fn(block, probe_chunk).to_batches()

        partitioned_df = self._dealt(
            union_by_name(blocks, routed_probes), max_probes, partition_expr
        )
        return partitioned_df.sortWithinPartitions(
            "block", expr("entries IS NULL")
        ).mapInArrow(query_partition, schema)

    def _dealt(
        self, rows: DataFrame, num_probes: int, partition_expr: str
    ) -> DataFrame:
        """Repartition `rows` by `partition_expr`, with enough partitions for the blocks and `num_probes` probes."""
        min_partitions = min(
            max(self._cores, self.size // TASK_ENTRIES), self._boxes.num_rows
        )
        num_partitions = max(min_partitions, (num_probes + self.size) // TASK_ROWS)
        return rows.repartitionById(
            num_partitions, expr(f"int(({partition_expr}) % {num_partitions})")
        )


def _sample_regions(
    points: DataFrame, count: int, block_rows: int
) -> KdTreePartitioner:
    """Sample `count` points to build regions of about `block_rows` locations. Duplicates do not bias the sample."""
    if count <= block_rows:
        return KdTreePartitioner(np.empty(0), np.empty(0), depth=0)
    sample_size = min(
        min(math.ceil(count / block_rows), MAX_REGIONS) * _SAMPLED_PER_REGION, count
    )
    sample = points.filter(
        f"{draw('regions', DEFAULT_SEED, 'x + 0D, y + 0D')} * {count} < {sample_size}"
    )
    x, y = to_numpy_columns(
        deduplicate_locations(sample).select("x", "y").limit(2 * sample_size).toArrow(),
        "x",
        "y",
    )
    num_regions = min(
        len(x) * count / sample_size / block_rows, len(x) / 2, MAX_REGIONS
    )
    return KdTreePartitioner(x, y, depth=round(math.log2(max(num_regions, 1))))


def _pack_blocks(
    entries: DataFrame, partitioner: KdTreePartitioner, max_block_rows: int
) -> DataFrame:
    """Pack entries into one row per block. Block ids are interleaved across regions to balance the load on tasks."""

    def get_region_ids(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(partitioner.of(np.asarray(x), np.asarray(y)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (region_id,), region_batches in stream_groups(batches, "region"):
            for chunk_index, block in enumerate(chunks(region_batches, max_block_rows)):
                ids, x, y, weights = to_numpy_columns(
                    block, "point_id", "x", "y", "weight"
                )
                bbox = dict(zip(BBOX_COLUMNS, (x.min(), y.min(), x.max(), y.max())))
                metadata = dict(
                    block=chunk_index * partitioner.count + region_id,
                    **bbox,
                    weight=weights.sum(),
                    size=len(ids),
                )
                packed_entries = build_list_array(
                    [len(ids)], records(point_id=ids, x=x, y=y, weight=weights)
                )
                yield pa.RecordBatch.from_pylist([metadata]).append_column(
                    "entries", packed_entries
                )

    region_col = (
        arrow_udf(get_region_ids, "long")("x", "y") if partitioner.count > 1 else lit(0)
    )
    partitioned_df = entries.withColumn("region", region_col).repartition("region")
    return partitioned_df.sortWithinPartitions("region", "y", "x").mapInArrow(
        pack_partition, _BLOCKS
    )


def _route_probes(probes: DataFrame, route_fn: RouteFn) -> DataFrame:
    """Assign probes to blocks with `route_fn`, packing them into one row per block and batch."""

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, _PROBES_AT_ONCE):
            routings = (np.broadcast_arrays(*routing) for routing in route_fn(batch))
            row, block, reach, note = map(np.concatenate, zip(*routings))
            order = np.argsort(block, kind="stable")
            ids, x, y = to_numpy_columns(batch.take(row[order]), "point_id", "x", "y")
            probe_records = records(
                point_id=ids,
                x=x,
                y=y,
                reach=reach[order].astype(float),
                note=note[order],
            )
            block_ids, probe_counts = np.unique(block, return_counts=True)
            yield pa.record_batch(
                {
                    "block": block_ids,
                    "visitors": build_list_array(probe_counts, probe_records),
                }
            )

    return probes.mapInArrow(route_partition, _VISITS)
