"""Cluster a Parquet table of feature vectors and write the centers, assignments and cluster summaries."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import validate_count
from outskirts.operators.vector_centers import (
    choose_vector_centers,
    describe_vector_clusters,
    filter_most_common_length,
)
from outskirts.sources.reports import write_report
from outskirts.sources.scratch import scratch_scope
from outskirts.sources.vectors import read_vectors, filter_valid_vectors


def run_vector_clusters(
    spark: SparkSession,
    path: str,
    k: int,
    *,
    output: str,
    key: str = "vec_id",
    column: str = "embedding",
) -> DataFrame:
    """Write `centers`, `assignments` and `clusters`, and return `clusters`. A rerun overwrites them.

    Only valid vectors of the most common length are clustered, since distances to the others are
    undefined. If there are no valid vectors, all three tables are empty.
    """
    validate_count(k=k)
    vectors = filter_most_common_length(
        filter_valid_vectors(read_vectors(spark, path, key, column))
    )
    with scratch_scope():
        centers = choose_vector_centers(vectors, k)
    write_report(centers.table(spark), f"{output}/centers")
    assignments = write_report(centers.assign(vectors), f"{output}/assignments")
    return write_report(
        describe_vector_clusters(assignments, centers), f"{output}/clusters"
    )
