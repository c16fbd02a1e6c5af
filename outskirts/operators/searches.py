"""Exact spatial searches over a `PointIndex` that avoid enumerating all pairs in dense clusters.

Probes are query points with schema `(point_id, x, y)` and default to the index's own entries. An entry
at the same location as a probe is matched like any other.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outskirts.arguments import validate_count, validate_distance
from outskirts.functions.sql import (
    aggregate,
    create_literal_df,
    with_columns,
    literal,
    union_by_name,
)
from outskirts.kernels.batches import to_numpy_columns, with_numpy_columns
from outskirts.kernels.blocks import BlockIndex
from outskirts.operators.point_index import PointIndex, ProbeRouting
from outskirts.sources.scratch import materialize

_COUNT_PENDING = -1
_PROBE_SCHEMA = "point_id long, x double, y double, reach double, note long"
_NEAREST_FIELD = "nearest array<struct<distance: double, point_id: long>>"

_BlockSearch = Callable[[int, BlockIndex], Iterable[pa.Table]]


class BlockPostprocessor(NamedTuple):
    """A transform over all `(point_id, nearest)` rows resolved within one block, and the extra `columns` it adds."""

    run: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]]
    columns: str


def _probes(index: PointIndex, probes: DataFrame | None) -> tuple[DataFrame, int]:
    if probes is None:
        return index.entries().drop("weight"), index.size
    return probes.selectExpr("point_id", "x", "y"), probes.count()


def count_within(
    index: PointIndex, distances: Sequence[float], probes: DataFrame | None = None
) -> DataFrame:
    """Return `(point_id, x, y, within)` with the total weight of entries strictly within each distance.

    Groups of entries that lie entirely in range, from a few entries up to many blocks, are counted in bulk.
    """
    validate_distance(d=min(distances))
    probes, num_probes = _probes(index, probes)
    if not index.size:
        return with_columns(probes, within=f"array_repeat(0L, {len(distances)})")
    directory = index.directory()

    def route(batch: pa.Table) -> Iterator[ProbeRouting]:
        ids, x, y = to_numpy_columns(batch, "point_id", "x", "y")
        for d in set(distances):
            bulk_weight = np.zeros(len(x), np.int64)
            needs_search = np.zeros(len(x), bool)
            for row, block, weight in directory.within(x, y, d):
                np.add.at(bulk_weight, row, weight)
                needs_search[row[weight == 0]] = True
                yield ProbeRouting(
                    row[weight == 0], block[weight == 0], d, note=_COUNT_PENDING
                )
            # Totals from fully contained blocks need no search, so they can be routed through any block.
            bulk_rows = np.flatnonzero((bulk_weight > 0) | ~needs_search)
            yield ProbeRouting(
                bulk_rows,
                directory.blocks[ids[0] % len(directory.blocks)],
                d,
                note=bulk_weight[bulk_rows],
            )

    def count_in_block(block: BlockIndex, block_probes: pa.Table) -> pa.Table:
        x, y, radius, note = to_numpy_columns(block_probes, "x", "y", "reach", "note")
        weight = note.copy()
        for d in set(distances):
            is_pending = (radius == d) & (note == _COUNT_PENDING)
            weight[is_pending] = block.weight_within(x[is_pending], y[is_pending], d)
        return with_numpy_columns(block_probes, weight=weight)

    partial_counts = index.visit(
        probes, num_probes, route, count_in_block, f"{_PROBE_SCHEMA}, weight long"
    )
    totals_sql = ", ".join(
        f"sum(if(reach = {literal(d)}, weight, 0))" for d in distances
    )
    return aggregate(
        partial_counts,
        ["point_id"],
        "max(x) AS x",
        "max(y) AS y",
        f"array({totals_sql}) AS within",
    )


def find_nearest(
    index: PointIndex,
    k: int,
    probes: DataFrame | None = None,
    squared: bool = False,
    digest: BlockPostprocessor | None = None,
) -> DataFrame:
    """Return `(point_id, x, y, nearest)` with each probe's `k` nearest neighbors, at any distance.

    `nearest` holds `(distance, point_id)` in ascending order, with each entry repeated according to
    its weight. If `squared` is set, squared distances are compared and returned. Each probe searches
    its home block first, and other blocks only if they could improve the result. Entries must have
    distinct locations. An empty index returns no rows.

    When the probes are the index's own entries, they are searched in place, and `digest` can reduce
    each block's results before they are materialized. Columns missing from a row are null.
    """
    validate_count(k=k)
    is_self_query = probes is None
    if digest and not is_self_query:
        raise ValueError("a digest applies only to the index's own entries")
    probes, num_probes = _probes(index, probes)
    extra_fields = f", {digest.columns}" if digest else ""
    if not index.size:
        return create_literal_df(
            probes.sparkSession,
            f"point_id long, x double, y double, {_NEAREST_FIELD}{extra_fields}",
            [],
        )
    directory = index.directory()
    home_directory = index.directory(min_size=k)

    def route_to_home_block(batch: pa.Table) -> Iterator[ProbeRouting]:
        home_block = home_directory.home(*to_numpy_columns(batch, "x", "y"))
        yield ProbeRouting(
            np.arange(len(home_block)), home_block, np.inf, note=home_block
        )

    def route_to_remote_blocks(batch: pa.Table) -> Iterator[ProbeRouting]:
        x, y, radius, home_block = to_numpy_columns(batch, "x", "y", "reach", "note")
        for row, block in directory.touching(x, y, radius):
            is_remote = block != home_block[row]
            yield ProbeRouting(row[is_remote], block[is_remote], radius[row[is_remote]])

    def search_block(block: BlockIndex, block_probes: pa.Table) -> pa.Table:
        nearest, radius = block.nearest(
            *to_numpy_columns(block_probes, "x", "y", "reach"), k, squared
        )
        return with_numpy_columns(block_probes, reach=radius, nearest=nearest)

    def search_home_block(block: BlockIndex, block_probes: pa.Table) -> pa.Table:
        results = search_block(block, block_probes)
        is_resolved = np.ones(block_probes.num_rows, bool)
        for routing in route_to_remote_blocks(results):
            is_resolved[routing.row] = False
        return with_numpy_columns(results, settled=is_resolved)

    def search_entries(block_id: int, block: BlockIndex) -> Iterator[pa.Table]:
        for rows in block.pieces():
            entries = block.entries.select(["point_id", "x", "y"]).take(rows)
            radius = np.full(len(rows), np.inf)
            home_block = np.full(len(rows), block_id)
            yield search_home_block(
                block, with_numpy_columns(entries, reach=radius, note=home_block)
            )

    schema = f"{_PROBE_SCHEMA}, {_NEAREST_FIELD}"
    local_schema = f"{schema}, settled boolean{extra_fields}"
    if is_self_query:
        search_fn = (
            _with_postprocessor(search_entries, digest, local_schema)
            if digest
            else search_entries
        )
        local_results = materialize(index.flat_map_blocks(search_fn, local_schema))
    else:
        local_results = materialize(
            index.visit(
                probes, num_probes, route_to_home_block, search_home_block, local_schema
            )
        )
    unresolved = local_results.where("NOT settled")
    remote_results = index.visit(
        unresolved.drop("nearest"),
        num_probes,
        route_to_remote_blocks,
        search_block,
        schema,
    ).where("size(nearest) > 0")
    top_k_sql = f"slice(sort_array(flatten(collect_list(nearest))), 1, {k}) AS nearest"
    merged = aggregate(
        union_by_name(unresolved, remote_results), ["point_id", "x", "y"], top_k_sql
    )
    return union_by_name(
        local_results.where("settled").drop("reach", "note", "settled"), merged
    )


def _with_postprocessor(
    search_fn: _BlockSearch, digest: BlockPostprocessor, schema: str
) -> _BlockSearch:
    """Wrap `search_fn` so that its resolved rows pass through `digest`.

    Unresolved rows are emitted last, so scans that filter for them can skip the resolved rows.
    """
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def align_to_schema(rows: pa.Table) -> pa.Table:
        return pa.concat_tables([empty_table, rows], promote_options="default")

    def run(block_id: int, block: BlockIndex) -> Iterator[pa.Table]:
        unresolved = []

        def iter_resolved_batches() -> Iterator[pa.RecordBatch]:
            for results in search_fn(block_id, block):
                (is_resolved,) = to_numpy_columns(results, "settled")
                unresolved.append(results.filter(~is_resolved))
                yield from results.select(["point_id", "nearest"]).filter(
                    is_resolved
                ).to_batches()

        for rows in digest.run(iter_resolved_batches()):
            yield align_to_schema(
                with_numpy_columns(rows, settled=np.ones(rows.num_rows, bool))
            )
        yield align_to_schema(pa.concat_tables(unresolved))

    return run


def find_partial_components(index: PointIndex, d: float) -> DataFrame:
    """Return `(node, part)` rows that connect all entries closer than `d`, for `merge_partial_components`.

    A clique of mutual neighbors needs one edge per entry instead of one per pair, and each block
    merges its edges locally before emitting rows. A partial component is labeled with its smallest id.
    """
    probes, num_probes = _probes(index, None)
    if not index.size:
        return probes.selectExpr("point_id AS node", "point_id AS part")
    directory = index.directory()

    def route(batch: pa.Table) -> Iterator[ProbeRouting]:
        return (
            ProbeRouting(row, block, d)
            for row, block, _ in directory.within(*to_numpy_columns(batch, "x", "y"), d)
        )

    def find_block_components(block: BlockIndex, block_probes: pa.Table) -> pa.Table:
        return block.parts(*to_numpy_columns(block_probes, "point_id", "x", "y"), d)

    return index.visit(
        probes, num_probes, route, find_block_components, "node long, part long"
    )
