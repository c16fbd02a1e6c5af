"""Classify outliers in a Parquet table of feature vectors, or rank its most isolated vectors."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import validate_count, validate_distance
from outskirts.operators.vector_isolation import find_top_vector_outliers
from outskirts.operators.vector_outliers import classify_vector_outliers
from outskirts.sources.reports import write_report
from outskirts.sources.scratch import scratch_scope
from outskirts.sources.vectors import read_vectors, filter_valid_vectors


def run_vector_outliers(
    spark: SparkSession,
    path: str,
    d: float,
    m: int,
    *,
    output: str,
    key: str = "vec_id",
    column: str = "embedding",
) -> DataFrame:
    """Write and return `verdicts`: `(vec_id, status, neighbors)`, partitioned by status. A rerun overwrites it.

    `key` names a unique integer column, and `column` names a numeric array column.
    """
    validate_distance(d=d)
    validate_count(m=m)
    with scratch_scope():
        classified = classify_vector_outliers(
            read_vectors(spark, path, key, column), d, m
        )
        return write_report(classified, f"{output}/verdicts", ["status"])


def run_vector_isolation(
    spark: SparkSession,
    path: str,
    m: int,
    n: int,
    *,
    output: str,
    key: str = "vec_id",
    column: str = "embedding",
) -> DataFrame:
    """Write and return `ranking`: the `n` valid vectors whose `m`-th neighbor is farthest. A rerun overwrites it."""
    with scratch_scope():
        ranking = find_top_vector_outliers(
            filter_valid_vectors(read_vectors(spark, path, key, column)), m, n
        )
        return write_report(ranking, f"{output}/ranking")
