"""Exact distance-based outlier detection for vectors of any length.

Most vectors find `m` neighbors in their own `VectorIndex` block. The rest query other blocks and
are pruned as soon as they have enough neighbors (Bay and Schwabacher, 2003).

An inlier therefore scans only a few blocks regardless of table size. An outlier must scan every block
that cannot be pruned, which for data with no cluster structure is every block of its vector length.
"""

import numpy as np
from pyspark.sql import DataFrame

from outskirts.arguments import validate_count, validate_distance
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.functions.geometry import is_valid_vector
from outskirts.functions.sql import aggregate, with_columns
from outskirts.kernels.vectors import count_neighbors
from outskirts.operators.joins import lookup, store
from outskirts.operators.vector_index import VectorIndex
from outskirts.sources.scratch import materialize


def classify_vector_outliers(
    df: DataFrame, d: float, m: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return `(vec_id, status, neighbors)` for every `(vec_id, embedding)` row. Ids must be unique.

    `status` is 'invalid' if the vector is null, empty or has a null, NaN or out-of-range element; such
    rows do not affect other rows. Otherwise it is 'outlier' or 'inlier'. `neighbors` is set only for outliers.
    """
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_valid = is_valid_vector("vector")
    outliers = store(vector_outliers(df.filter(is_valid), d, m, seed))
    joined = lookup(
        df.selectExpr("vec_id", f"{is_valid} AS valid"), outliers, ["vec_id"], "left"
    )
    status_expr = "CASE WHEN neighbors IS NOT NULL THEN 'outlier' WHEN valid THEN 'inlier' ELSE 'invalid' END AS status"
    return joined.selectExpr("vec_id", status_expr, "neighbors")


def vector_outliers(
    vectors: DataFrame, d: float, m: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return `(vec_id, neighbors)` for valid `(vec_id, vector)` rows with fewer than `m` others strictly closer than `d`.

    Only vectors of the same length can be neighbors, and duplicates count separately. `seed` controls
    pivot sampling, which affects performance but not the result.
    """
    validate_distance(d=d)
    validate_count(m=m)

    def count_block_neighbors(
        queries: np.ndarray, block_vectors: np.ndarray, _: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = count_neighbors(queries, block_vectors, d)
        return np.flatnonzero(counts), counts[counts > 0]

    index = VectorIndex(
        vectors, lambda block: count_neighbors(block, block, d) - 1, "long", seed
    )
    candidates = index.suspects(f"found < {m}")
    for steps in index.rounds():
        if candidates.isEmpty():
            break
        block_counts = index.visit(
            with_columns(candidates, reach=float(d)),
            steps,
            count_block_neighbors,
            "long",
        )
        joined = lookup(
            candidates,
            store(aggregate(block_counts, ["vec_id"], "sum(value) AS added")),
            ["vec_id"],
            "left",
        )
        candidates = materialize(
            with_columns(joined, found="found + nvl(added, 0)")
            .drop("added")
            .filter(f"found < {m}")
        )
    return candidates.selectExpr("vec_id", "found AS neighbors")
