"""A pivot-based block index over vectors of any length, for searches where a grid would have too many cells.

Each vector is assigned to the cell of its nearest pivot, and each cell is split into concentric rings of
bounded size, called blocks. A search starts in a vector's own (home) block. Unresolved vectors then query other
blocks in progressively wider rounds, using the triangle inequality to prune cells and rings that are too far away.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outskirts.functions.draws import draw
from outskirts.functions.sql import aggregate, with_columns, union_by_name
from outskirts.kernels.batches import (
    to_numpy_columns,
    chunks,
    split_on_value_change,
    stream_groups,
    with_numpy_columns,
)
from outskirts.kernels.vectors import PivotCells, to_matrix, nearest_pivots
from outskirts.operators.joins import (
    add_salt,
    lookup,
    measure_size,
    pin,
    prefilter_by_keys,
    store,
)
from outskirts.operators.ranking import with_block_offsets, with_position
from outskirts.sources.scratch import materialize

# Maximum vectors and elements per block. A block with a single vector may exceed the element limit.
BLOCK_ROWS = 4_096
BLOCK_ELEMENTS = 1 << 20
# A cell with more blocks than this is sharded across several tasks.
SHARD_BLOCKS = 16
# Pivots are sent to every task, so their count and total elements are limited too.
MAX_PIVOTS = 1 << 14
PIVOT_ELEMENTS = 1 << 22
# Target number of query vectors per task. A block with more is replicated across several tasks.
TASK_VISITORS = 100_000

_WIDENING = 4
# A block id stores its ring in this many low bits and its shard in the higher bits.
_RING_BITS = 16
_VECTOR = "vec_id long, vector array<double>"
_STOPS = "stops array<struct<cell: long, low: double, high: double>>"

# Maps the vectors of one block to one value per vector.
LocalSearchFn = Callable[[np.ndarray], np.ndarray | pa.Array]
# Maps query vectors, a block's vectors and each query's search radius to `(query row indices, values)`.
BlockQueryFn = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def _rows_per_block(length: int) -> int:
    return max(min(BLOCK_ROWS, BLOCK_ELEMENTS // length), 1)


def _sample_pivots(vectors: DataFrame, seed: int) -> dict[int, np.ndarray]:
    """Sample about one pivot per block, keyed by length. Lengths with no sample use the origin as their only pivot."""
    ((row_count, avg_length),) = vectors.selectExpr(
        "count(*)", "ceil(nvl(avg(size(vector)), 1))"
    ).collect()
    num_pivots = min(
        math.ceil(row_count / _rows_per_block(avg_length)),
        MAX_PIVOTS,
        PIVOT_ELEMENTS // (2 * avg_length),
    )
    sampled = vectors.filter(
        f"size(vector) <= {2 * avg_length} AND {draw('pivots', seed, 'vec_id')} * {row_count} < {num_pivots}"
    )
    distinct_pivots = {
        tuple(row.vector) for row in sampled.orderBy("vec_id").take(num_pivots)
    }
    return {
        length: np.array(list(group))
        for length, group in groupby(sorted(sorted(distinct_pivots), key=len), len)
    }


class VectorIndex:
    """An index of valid `(vec_id, vector)` rows, materialized by block in `members`.

    The `found` column holds each vector's `local_search_fn` result within its own block, and `kind` is
    its SQL type. `seed` controls pivot sampling, which affects performance but not results.
    `rings` lists each `block` with its `length` and `cell`, the minimum (`inner`) and maximum (`outer`)
    distance of its vectors from the pivot, and its `position` among all blocks in that order.
    """

    def __init__(
        self, vectors: DataFrame, local_search_fn: LocalSearchFn, kind: str, seed: int
    ):
        pivots = _sample_pivots(vectors, seed)
        self.members = materialize(
            _split_into_blocks(
                materialize(_assign_to_pivots(vectors, pivots)), local_search_fn, kind
            )
        )
        rings = aggregate(
            self.members,
            ["block", "length", "cell"],
            "min(gap) AS inner",
            "max(gap) AS outer",
        )
        self.rings = store(with_position(materialize(rings), [], "block"))
        self._cells = self._describe_cells(pivots)

    def _describe_cells(self, pivots: dict[int, np.ndarray]) -> dict[int, PivotCells]:
        cells = {
            length: PivotCells(pivot_matrix, *np.zeros((3, len(pivot_matrix))))
            for length, pivot_matrix in pivots.items()
        }
        rings_with_pivots = self.rings.rows.filter(self.rings.rows.length.isin(*pivots))
        extents = aggregate(
            rings_with_pivots,
            ["length", "cell"],
            "max(outer)",
            "min(position)",
            "max(position)",
        )
        for length, cell, *extent in extents.collect():
            (
                cells[length].radii[cell],
                cells[length].first[cell],
                cells[length].last[cell],
            ) = extent
        return cells

    def suspects(self, condition: str) -> DataFrame:
        """Materialize `(vec_id, vector, length, home, found)` for the members matching `condition`."""
        block_positions = measure_size(
            self.rings.rows.selectExpr("block", "position AS home")
        )
        candidates = lookup(self.members.filter(condition), block_positions, ["block"])
        return materialize(
            candidates.select("vec_id", "vector", "length", "home", "found")
        )

    def rounds(self) -> Iterator[range]:
        """Yield progressively wider ranges of offsets from a home block, together covering every other block once."""
        steps = range(1, 2)
        while steps.start < self.rings.count:
            yield steps
            steps = range(steps.stop, steps.stop * _WIDENING)

    def visits(self, candidates: DataFrame, steps: range) -> DataFrame:
        """Return `(block, vec_id, vector, reach)` for blocks at offsets `steps` that may be within a candidate's `reach`."""
        cells = self._cells

        def route_to_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for length, batch in split_on_value_change(batches, "length"):
                pivot_cells = cells.get(length) or PivotCells(
                    np.zeros((1, length)), *np.array([[np.inf], [0], [np.inf]])
                )
                for rows, cell_ranges in pivot_cells.in_reach(
                    to_matrix(batch["vector"]),
                    *to_numpy_columns(batch, "home", "reach"),
                    steps,
                ):
                    yield batch[rows].append_column("stops", cell_ranges)

        sorted_candidates = candidates.select(
            "vec_id", "vector", "length", "home", "reach"
        ).sortWithinPartitions("length")
        cell_queries = sorted_candidates.mapInArrow(
            route_to_cells, f"{_VECTOR}, length long, home long, reach double, {_STOPS}"
        )
        join_condition = f"abs(position - home) BETWEEN {steps[0]} AND {steps[-1]} AND inner <= high AND outer >= low"
        cell_queries = cell_queries.selectExpr("* EXCEPT (stops)", "inline(stops)")
        block_queries = lookup(
            cell_queries,
            self.rings,
            ["length", "cell"],
            spread="vec_id",
            condition=join_condition,
        )
        return block_queries.select("block", "vec_id", "vector", "reach")

    def visit(
        self, candidates: DataFrame, steps: range, query_fn: BlockQueryFn, kind: str
    ) -> DataFrame:
        """Apply `query_fn` to the `visits` and return `(vec_id, value)`. A task holds one block and streams its queries."""

        def query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loaded_block = block_vectors = None
            for (block, _, is_query), group_batches in stream_groups(
                batches, "block", "_salt", "visiting"
            ):
                if not is_query:
                    loaded_block = block
                    block_vectors = np.concatenate(
                        [to_matrix(batch["vector"]) for batch in group_batches]
                    )
                elif block == loaded_block:
                    for batch in group_batches:
                        rows, values = query_fn(
                            to_matrix(batch["vector"]),
                            block_vectors,
                            *to_numpy_columns(batch, "reach"),
                        )
                        yield pa.record_batch(
                            {"vec_id": batch["vec_id"].take(rows), "value": values}
                        )

        # Routing is computed twice rather than materialized. Rounding can only affect queries that would match nothing.
        queries = self.visits(candidates, steps)
        block_loads = store(
            aggregate(queries, ["block"], f"count(*) / {TASK_VISITORS} AS load")
        )
        block_members = prefilter_by_keys(
            self.members.select("block", "vec_id", "vector"), block_loads, ["block"]
        )
        shard_counts = block_loads.rows.selectExpr("block", "ceil(load) AS _shards")
        queries, block_members = add_salt(
            queries, block_members, ["block"], shard_counts, spread="vec_id"
        )
        parallelism = candidates.sparkSession.sparkContext.defaultParallelism
        num_tasks = (
            block_loads.rows.selectExpr(
                f"ceil(sum(load + {BLOCK_ROWS / TASK_VISITORS}))"
            ).first()[0]
            or 1
        )
        combined = union_by_name(
            with_columns(block_members, visiting=0), with_columns(queries, visiting=1)
        )
        combined = combined.repartition(
            max(num_tasks, min(parallelism, block_loads.count)), "block", "_salt"
        )
        return combined.sortWithinPartitions("block", "_salt", "visiting").mapInArrow(
            query_blocks, f"vec_id long, value {kind}"
        )


def _assign_to_pivots(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Add each vector's `length`, the `cell` of its nearest pivot, and its distance to that pivot (`gap`)."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in split_on_value_change(batches, "length"):
            cell_ids, distances = nearest_pivots(
                to_matrix(batch["vector"]), pivots.get(length, np.zeros((1, length)))
            )
            yield from with_numpy_columns(
                batch, cell=cell_ids, gap=distances
            ).to_batches()

    with_length = vectors.selectExpr(
        "vec_id", "vector", "bigint(size(vector)) AS length"
    ).sortWithinPartitions("length")
    return with_length.mapInArrow(
        assign_batches, f"{_VECTOR}, length long, cell long, gap double"
    )


def _with_shards(assigned: DataFrame) -> DataFrame:
    """Add each vector's `shard` and that shard's `expected` row count. Shards are numbered in cell order.

    A small cell is a single shard. A large cell is hash-partitioned by id, which spreads out even identical vectors.
    """
    block_rows = f"greatest(least({BLOCK_ROWS}, {BLOCK_ELEMENTS} DIV max(length)), 1)"
    keyed = with_columns(assigned, _block=f"length * {MAX_PIVOTS} + cell")
    cell_sizes = aggregate(
        keyed,
        ["_block"],
        "count(*) AS size",
        f"ceil(count(*) / {block_rows} / {SHARD_BLOCKS}) AS _rows",
    )
    shard_expr = "_before + pmod(xxhash64(vec_id), _rows) AS shard"
    with_offsets = lookup(
        keyed, with_block_offsets(pin(cell_sizes), []), ["_block"], spread="vec_id"
    )
    return with_offsets.selectExpr(
        *assigned.columns, shard_expr, "ceil(size / _rows) AS expected"
    )


def _split_into_blocks(
    assigned: DataFrame, local_search_fn: LocalSearchFn, kind: str
) -> DataFrame:
    """Add each vector's `block` and its local search result within that block (`found`).

    Each shard is split into equal-sized rings, so the blocks depend only on the vectors and not on the partitioning.
    """

    def split_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard, length, expected_rows), shard_batches in stream_groups(
            batches, "shard", "length", "expected"
        ):
            num_rings = math.ceil(expected_rows / _rows_per_block(length))
            for block_id, block in enumerate(
                chunks(shard_batches, math.ceil(expected_rows / num_rings)),
                shard << _RING_BITS,
            ):
                new_columns = dict(
                    block=np.full(block.num_rows, block_id),
                    found=local_search_fn(to_matrix(block["vector"])),
                )
                yield from with_numpy_columns(
                    block.drop_columns(["shard", "expected"]), **new_columns
                ).to_batches()

    schema = f"{_VECTOR}, length long, cell long, gap double, block long, found {kind}"
    sharded = _with_shards(assigned).repartition("shard")
    return sharded.sortWithinPartitions("shard", "gap", "vec_id").mapInArrow(
        split_shards, schema
    )
