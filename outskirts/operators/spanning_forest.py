"""Minimum spanning forests using Borůvka's algorithm.

In each round, every component is contracted along its minimum-weight edge, which at least halves the
number of components. Each round therefore works on a much smaller graph than the previous one.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from outskirts.functions.sql import aggregate, union_by_name
from outskirts.kernels.batches import chunks
from outskirts.kernels.components import minimum_spanning_forest_rows
from outskirts.operators.components import contract_edges, merge_partial_components
from outskirts.operators.joins import SizedFrame, lookup, store
from outskirts.sources.scratch import materialize

# Once at most this many edges remain, a single task runs the remaining rounds.
TASK_EDGES = 500_000

_EDGE = ("weight", "id_a", "id_b")


def minimum_spanning_forest(
    edges: DataFrame, a: str = "id_a", b: str = "id_b"
) -> DataFrame:
    """Return the edges `(id_a, id_b, weight)` of the minimum spanning forest.

    Edges are ordered by weight, then `id_a`, then `id_b`, so the forest is unique. Duplicate edges
    count once and self-loops are ignored. If part of the forest is already contracted, `a` and `b`
    name the columns that hold the component of each endpoint.
    """
    normalized_edges = edges.selectExpr(
        "double(weight) AS weight", "id_a", "id_b", f"{a} AS a", f"{b} AS b"
    )
    remaining_edges = store(normalized_edges.filter("a != b"))
    taken = []
    while remaining_edges.count > TASK_EDGES:
        taken.append(_lightest(remaining_edges.rows))
        remaining_edges = _contract_graph(remaining_edges.rows, taken[-1])

    def compute_local_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, TASK_EDGES):
            yield from minimum_spanning_forest_rows(chunk, _EDGE, "a", "b").to_batches()

    final_edges = remaining_edges.rows.coalesce(1).mapInArrow(
        compute_local_forest, remaining_edges.rows.schema
    )
    return union_by_name(*taken, final_edges).select("id_a", "id_b", "weight")


def _lightest(edges: DataFrame) -> DataFrame:
    """Return the minimum edge of each component. Partial aggregation limits skew from high-degree components."""
    incident_edges = edges.selectExpr(
        "explode(array(a, b)) AS component", f"struct({', '.join(_EDGE)}, a, b) AS edge"
    )
    return materialize(
        aggregate(incident_edges, ["component"], "min(edge) AS edge")
        .select("edge.*")
        .distinct()
    )


def _contract_graph(edges: DataFrame, taken: DataFrame) -> SizedFrame:
    """Contract the `taken` edges and keep the minimum edge between each pair of resulting components."""
    components = store(merge_partial_components(contract_edges(taken)))
    for endpoint_col in "ab":
        edges = lookup(
            edges.withColumnRenamed(endpoint_col, "node"),
            components,
            ["node"],
            spread="id_a, id_b",
        )
        edges = edges.drop("node").withColumnRenamed("component", endpoint_col)
    pair_keys = ["least(a, b) AS a", "greatest(a, b) AS b"]
    min_edges = aggregate(
        edges.filter("a != b"), pair_keys, f"min(struct({', '.join(_EDGE)})) AS edge"
    )
    return store(min_edges.select("edge.*", "a", "b"))
