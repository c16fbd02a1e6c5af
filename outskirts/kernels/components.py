"""Connected components and spanning forests of one bounded chunk of edges."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from outskirts.kernels.batches import to_numpy_columns


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node from 0 to `num_nodes - 1` with the smallest node in its connected component."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root


def minimum_spanning_forest_rows(
    edges: pa.Table, sort_cols: Sequence[str], *endpoint_cols: str
) -> pa.Table:
    """Return the edges of the minimum spanning forest, using Boruvka's algorithm.

    An edge is kept if no path of edges that sort earlier by `sort_cols` connects its two endpoints.
    """
    edges = edges.sort_by([(name, "ascending") for name in sort_cols])
    nodes, node_ids = np.unique(
        np.concatenate(to_numpy_columns(edges, *endpoint_cols)), return_inverse=True
    )
    (src, dst), rows, in_forest = (
        np.split(node_ids, 2),
        np.arange(edges.num_rows),
        np.zeros(edges.num_rows, bool),
    )
    while (is_crossing := src != dst).any():
        src = src[is_crossing]
        dst = dst[is_crossing]
        rows = rows[is_crossing]
        min_edges = np.full(len(nodes), len(rows))
        np.minimum.at(
            min_edges, np.concatenate([src, dst]), np.tile(np.arange(len(rows)), 2)
        )
        min_edges = min_edges[min_edges < len(rows)]
        in_forest[rows[min_edges]] = True
        root = label_components(src[min_edges], dst[min_edges], len(nodes))
        src, dst = root[src], root[dst]
    return edges.filter(in_forest)


def contract_internal_edges(
    src: np.ndarray, dst: np.ndarray, is_boundary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract the edges of a sorted forest that no edge between boundary nodes could replace.

    These safe edges stay in the forest even if all boundary nodes are merged. They never connect two
    boundary nodes, so each boundary node labels its own component. Returns the relabeled endpoints of
    all edges, where a contracted edge has become a self-loop.
    """
    merged_ids = np.where(is_boundary, -1, np.arange(len(is_boundary)))
    edges = pa.table(
        {"place": np.arange(len(src)), "a": merged_ids[src], "b": merged_ids[dst]}
    )
    (safe_edges,) = to_numpy_columns(
        minimum_spanning_forest_rows(edges, ["place"], "a", "b"), "place"
    )
    root = label_components(src[safe_edges], dst[safe_edges], len(is_boundary))
    labels = np.arange(len(is_boundary))
    labels[root[is_boundary]] = np.flatnonzero(is_boundary)
    return labels[root[src]], labels[root[dst]]
