"""Find the top-n vectors by distance to their m-th nearest neighbor, without scoring every vector.

The neighbors found so far give an upper bound on a vector's score. Before each `VectorIndex` round, the
few vectors with the highest bounds are scored exactly in one scan. The n-th best exact score is a
non-decreasing cutoff, and a vector is pruned as soon as its bound falls below it (Ramaswamy, Rastogi
and Shim, 2000; Bay and Schwabacher, 2003). Most vectors are pruned after searching only their own block.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc

from outskirts.arguments import validate_count
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.functions.sql import (
    aggregate,
    create_literal_df,
    with_columns,
    literal,
    union_by_name,
)
from outskirts.kernels.batches import build_list_array, split_on_value_change
from outskirts.kernels.vectors import to_matrix, knn_distances
from outskirts.operators.joins import lookup, store
from outskirts.operators.ranking import top_per_group
from outskirts.operators.vector_index import VectorIndex
from outskirts.sources.scratch import materialize

# Candidates scored exactly before each round, per requested result. They are sent to every task.
CANDIDATES_PER_RESULT = 2
# Pruning saves more block queries in wider rounds, so they score extra candidates, up to this limit.
MAX_EXTRA_CANDIDATES = 1_024

# `found` holds the m smallest distances so far, sorted ascending and padded with infinity.
_UPPER_BOUND_SQL = "element_at(found, -1)"


def find_top_vector_outliers(
    vectors: DataFrame, m: int, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return `(place, vec_id, distance)` for the `n` valid `(vec_id, vector)` rows farthest from their `m`-th neighbor.

    The result is exact, and ties go to the smallest id. Only vectors of the same length can be neighbors, and
    duplicates count separately. A vector with fewer than `m` others of its length is not ranked. Vectors with
    a `distance` of at least d are the outliers at d, so the last row gives a d that yields about `n` outliers.
    """
    validate_count(m=m, n=n)

    def compute_local_knn(block: np.ndarray) -> pa.Array:
        return build_list_array(
            np.full(len(block), m), knn_distances(block, block, m + 1)[:, 1:].ravel()
        )

    index = VectorIndex(
        _filter_by_length_count(vectors, m), compute_local_knn, "array<double>", seed
    )
    candidates, top_scores = index.members, []
    for steps in index.rounds():
        with_bounds = candidates.selectExpr(
            "vec_id", "vector", "length", f"{_UPPER_BOUND_SQL} AS bound"
        )
        num_to_score = min(
            CANDIDATES_PER_RESULT * n * len(steps),
            CANDIDATES_PER_RESULT * n + MAX_EXTRA_CANDIDATES,
        )
        if not (
            top_candidates := with_bounds.orderBy(desc("bound"), "vec_id").take(
                num_to_score
            )
        ):
            break
        top_scores = sorted(
            [*top_scores, *_compute_exact_scores(top_candidates, index.members, m)],
            key=lambda row: (-row.value, row.vec_id),
        )[:n]
        meets_cutoff = _ranks_at_or_before_sql(
            top_scores[-1].value, top_scores[-1].vec_id
        )
        is_unresolved = f"{meets_cutoff} AND NOT {_ranks_at_or_before_sql(top_candidates[-1].bound, top_candidates[-1].vec_id)}"
        candidates = (
            index.suspects(is_unresolved)
            if candidates is index.members
            else candidates.filter(is_unresolved)
        )
        if candidates.isEmpty():
            break
        candidates = materialize(
            _refine_candidate_bounds(index, candidates, steps, m).filter(meets_cutoff)
        )
    scored = create_literal_df(
        vectors.sparkSession, "vec_id long, distance double", top_scores
    )
    final_scores = union_by_name(
        scored, candidates.selectExpr("vec_id", f"{_UPPER_BOUND_SQL} AS distance")
    )
    return top_per_group(final_scores, [], "distance DESC, vec_id", n).select(
        "place", "vec_id", "distance"
    )


def _ranks_at_or_before_sql(distance: float, vec_id: int) -> str:
    """Return a SQL predicate for whether a vector's upper bound ranks it at or before `(distance, vec_id)`."""
    distance_sql = literal(distance) if distance < np.inf else "double('inf')"
    return f"({_UPPER_BOUND_SQL} > {distance_sql} OR {_UPPER_BOUND_SQL} = {distance_sql} AND vec_id <= {literal(vec_id)})"


def _filter_by_length_count(vectors: DataFrame, m: int) -> DataFrame:
    """Keep the vectors that share their length with at least `m` others."""
    with_length = vectors.selectExpr("vec_id", "vector", "size(vector) AS length")
    rare_lengths = aggregate(with_length, ["length"], "count(*) AS vectors").filter(
        f"vectors <= {m}"
    )
    return lookup(with_length, rare_lengths, ["length"], "left_anti", spread="vec_id")


def _compute_exact_scores(
    candidates: list[Row], members: DataFrame, m: int
) -> list[Row]:
    """Return exact scores as `(vec_id, value)`. No vectors are shuffled; each task emits `m + 1` values per candidate."""
    ids, queries = {}, {}
    for length, group in groupby(
        sorted(candidates, key=lambda row: row.length), lambda row: row.length
    ):
        ids[length], queries[length] = map(
            np.array, zip(*((row.vec_id, row.vector) for row in group))
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_distances = {
            length: np.full((len(ids[length]), m + 1), np.inf) for length in ids
        }
        for length, batch in split_on_value_change(batches, "length"):
            batch_distances = knn_distances(
                queries[length],
                to_matrix(batch["vector"]),
                m + 1,
                best_distances[length][:, -1],
            )
            best_distances[length] = np.sort(
                np.hstack([best_distances[length], batch_distances])
            )[:, : m + 1]
        for length, distances in best_distances.items():
            yield pa.record_batch(
                {"vec_id": np.repeat(ids[length], m + 1), "value": distances.ravel()}
            )

    same_length_members = members.select("length", "vector").filter(
        col("length").isin(*ids)
    )
    nearest = top_per_group(
        same_length_members.mapInArrow(search_partition, "vec_id long, value double"),
        ["vec_id"],
        "value",
        m + 1,
    )
    # Each candidate matches itself at rank 1, so its m-th neighbor is at rank m + 1.
    return nearest.filter(f"place = {m + 1}").select("vec_id", "value").collect()


def _refine_candidate_bounds(
    index: VectorIndex, candidates: DataFrame, steps: range, m: int
) -> DataFrame:
    """Tighten each candidate's bound by querying the blocks at offsets `steps`, using that bound as the search radius."""

    def find_closer_neighbors(
        queries: np.ndarray, block_vectors: np.ndarray, search_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = knn_distances(queries, block_vectors, m, search_radii)
        return np.nonzero(distances < np.inf)[0], distances[distances < np.inf]

    matches = index.visit(
        with_columns(candidates, reach=_UPPER_BOUND_SQL).filter("reach > 0"),
        steps,
        find_closer_neighbors,
        "double",
    )
    new_distances = aggregate(
        top_per_group(matches, ["vec_id"], "value", m),
        ["vec_id"],
        "collect_list(value) AS added",
    )
    joined = lookup(candidates, store(new_distances), ["vec_id"], "left")
    return with_columns(
        joined, found=f"slice(sort_array(concat(found, nvl(added, array()))), 1, {m})"
    ).drop("added")
