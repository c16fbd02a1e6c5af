"""Connected components by repeated graph contraction, for paths of any length.

Each task contracts a bounded chunk of edges into partial components (`part`). Nodes that belong to several
partial components become the edges of a much smaller graph between them, which is solved recursively.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outskirts.functions.sql import aggregate, with_columns, over_clause
from outskirts.kernels.batches import to_numpy_columns, chunks
from outskirts.kernels.components import label_components
from outskirts.operators.joins import broadcast_join, lookup, pin, store
from outskirts.sources.scratch import materialize

CHUNK_EDGES = 500_000


def _contract_chunk(
    edges: pa.Table, a_rank_col: str = "a", b_rank_col: str = "b"
) -> pa.Table:
    """Return `(node, part)` for a chunk of edges. Each partial component is identified by its lowest-ranked node."""
    endpoints = np.concatenate(to_numpy_columns(edges, "a", "b"))
    ranks = np.concatenate(to_numpy_columns(edges, a_rank_col, b_rank_col))
    _, first_indices, dense_ids = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    roots = label_components(*np.split(dense_ids, 2), len(first_indices))
    return pa.table(
        {"node": endpoints[first_indices], "part": endpoints[first_indices][roots]}
    )


def contract_edges(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Contract edges `(a, b)` into `(node, part)` rows, chunk by chunk within each partition.

    Nodes are ranked by a one-to-one hash that changes with `depth`, so that a long path shrinks by
    a constant factor even if its ids are in order and its edges are scattered across chunks.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, CHUNK_EDGES):
            yield from _contract_chunk(chunk, "a_rank", "b_rank").to_batches()

    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64({depth}, a) AS a_rank", f"xxhash64({depth}, b) AS b_rank"
    )
    return ranked_edges.mapInArrow(contract_partition, "node long, part long")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each endpoint of the edges `(a, b)`. A component's id is its smallest node."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, CHUNK_EDGES):
            yield from _contract_chunk(chunk).to_batches()

    return merge_partial_components(
        edges.selectExpr("bigint(a) AS a", "bigint(b) AS b").mapInArrow(
            contract_partition, "node long, part long"
        )
    )


def merge_partial_components(
    partial_components: DataFrame, depth: int = 0
) -> DataFrame:
    """Return `(node, component)` from `(node, part)` rows by merging partial components that share a node.

    A component's id is the smallest `part` it contains.
    """
    node_window = over_clause(["node"], "part")
    memberships = materialize(
        with_columns(
            partial_components,
            first_part=f"first(part) {node_window}",
            copy=f"row_number() {node_window}",
        )
    )
    contracted_edges = pin(
        memberships.filter("part != first_part")
        .selectExpr("first_part AS a", "part AS b")
        .distinct()
    )
    nodes = memberships.filter("copy = 1").selectExpr("node", "part")
    if contracted_edges.isLocal():
        merged = _contract_chunk(contracted_edges.toArrow()).rename_columns(
            ["part", "component"]
        )
        labelled = broadcast_join(
            nodes,
            partial_components.sparkSession.createDataFrame(merged),
            ["part"],
            "left",
        )
    else:
        merged = materialize(
            merge_partial_components(
                contract_edges(contracted_edges.sort("a"), depth + 1), depth + 1
            )
        )
        component_ids = aggregate(merged, ["component"], "min(node) AS smallest")
        merged = lookup(merged, store(component_ids), ["component"], spread="node")
        merged = merged.selectExpr("node AS part", "smallest AS component")
        labelled = lookup(nodes, store(merged), ["part"], "left", spread="node")
    return labelled.selectExpr("node", "coalesce(component, part) AS component")
