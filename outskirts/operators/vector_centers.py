"""k-center clustering of equal-length vectors using a coreset tree.

Vectors are hashed into buckets that fit in one task, and a farthest-first traversal keeps k per bucket.
This repeats on the picks until they fit in a single bucket, whose picks are the centers. A traversal
covers any subset within twice the optimal radius of the full dataset, so L levels give a
2L-approximation (Malkomes et al., 2015). Each level shrinks the table by a factor of bucket size / k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import validate_count
from outskirts.functions.sql import aggregate, create_literal_df, with_columns
from outskirts.kernels.batches import stream_groups, with_numpy_columns
from outskirts.kernels.vectors import to_matrix, nearest_targets, farthest_first_vectors
from outskirts.operators.joins import broadcast_join
from outskirts.sources.scratch import materialize

# Buckets are sized for about BUCKET_ELEMENTS elements, but for at least _LEAST_SHRINKING * k vectors.
BUCKET_ELEMENTS = 1 << 21
_LEAST_SHRINKING = 4


@dataclass(frozen=True)
class VectorCenters:
    """Centers in pick order. `gaps` holds each one's distance to the nearest earlier center and is non-increasing."""

    ids: list[int]
    vectors: list[list[float]]
    gaps: list[float]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return `(pick, center_id, gap, vector)` rows, with `pick` starting at 1. The first gap is infinite."""
        rows = zip(count(1), self.ids, self.gaps, self.vectors)
        return create_literal_df(
            spark, "pick int, center_id long, gap double, vector array<double>", rows
        )

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return `(vec_id, center_id, distance)` for the exact nearest center, without a shuffle. Earlier centers win ties."""
        ids = np.array(self.ids)
        centers = np.array(self.vectors)

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nearest_idx, distances = nearest_targets(
                    to_matrix(batch["vector"]), centers
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "center_id": ids[nearest_idx],
                        "distance": distances,
                    }
                )

        return vectors.select("vec_id", "vector").mapInArrow(
            assign_batches, "vec_id long, center_id long, distance double"
        )


def filter_most_common_length(vectors: DataFrame) -> DataFrame:
    """Keep the rows whose `vector` has the most common length. Ties go to the greatest length."""
    length_counts = aggregate(
        vectors, ["size(vector) AS length"], "count(*) AS vectors"
    )
    return vectors.filter(
        f"size(vector) = {length_counts.selectExpr('nvl(max((vectors, length)).length, 0)').first()[0]}"
    )


def choose_vector_centers(vectors: DataFrame, k: int) -> VectorCenters:
    """Select `k` centers from valid `(vec_id, vector)` rows, or all distinct vectors if there are fewer.

    Ids must be unique and all vectors must have the same length. Every traversal starts at its smallest
    id and breaks ties by id, and buckets are hashed by id. The centers are therefore independent of row
    order and partitioning, and duplicate vectors cause no bucket skew.
    """
    validate_count(k=k)
    row_count, min_length, max_length = vectors.selectExpr(
        "count(*)", "min(size(vector))", "max(size(vector))"
    ).first()
    if min_length != max_length:
        raise ValueError(
            f"all vectors must have one length, got {min_length} to {max_length}"
        )
    bucket_rows = max(BUCKET_ELEMENTS // (max_length or 1), _LEAST_SHRINKING * k)
    level = 0
    while row_count > bucket_rows:
        vectors = materialize(
            _traverse_buckets(vectors, k, math.ceil(row_count / bucket_rows), level)
        )
        row_count, level = vectors.count(), level + 1
    picks = _traverse_buckets(vectors, k, 1, level).toArrow().sort_by("pick")
    return VectorCenters(
        *(picks[name].to_pylist() for name in ("vec_id", "vector", "gap"))
    )


def describe_vector_clusters(
    assignments: DataFrame, centers: VectorCenters
) -> DataFrame:
    """Return `(pick, center_id, size, cluster_radius, radius, least_radius)` per center, from the output of `assign`.

    `radius` covers all vectors. `least_radius` is a lower bound on the radius for this number of centers: the
    centers and the farthest vector are pairwise at least twice that far apart, and two of them must share a center.
    """
    clusters = aggregate(
        assignments,
        ["center_id"],
        "count(*) AS size",
        "max(distance) AS cluster_radius",
    )
    joined = broadcast_join(
        clusters, centers.table(assignments.sparkSession).drop("vector"), ["center_id"]
    )
    with_global_stats = with_columns(
        joined, radius="max(cluster_radius) OVER ()", gap="min(gap) OVER ()"
    )
    lower_bound_expr = "least(radius, gap) / 2 AS least_radius"
    return with_global_stats.selectExpr(
        "pick", "center_id", "size", "cluster_radius", "radius", lower_bound_expr
    )


def _traverse_buckets(
    vectors: DataFrame, k: int, buckets: int, level: int
) -> DataFrame:
    """Run a farthest-first traversal in each hash bucket and return `(vec_id, vector, pick, gap)`."""

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in stream_groups(batches, "bucket"):
            bucket = pa.Table.from_batches(bucket_batches).drop_columns("bucket")
            indices, gaps = farthest_first_vectors(to_matrix(bucket["vector"]), k)
            yield from with_numpy_columns(
                bucket.take(indices), pick=np.arange(len(indices)), gap=np.array(gaps)
            ).to_batches()

    bucketed = vectors.selectExpr(
        "vec_id", "vector", f"pmod(xxhash64({level}, vec_id), {buckets}) AS bucket"
    )
    sorted_df = bucketed.repartition("bucket").sortWithinPartitions("bucket", "vec_id")
    return sorted_df.mapInArrow(
        traverse_partition, "vec_id long, vector array<double>, pick long, gap double"
    )
