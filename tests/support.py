"""Shared test helpers."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Executor, Future
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.sql import create_literal_df
from outskirts.sources.catalog import SCHEMAS
from outskirts.sources.files import publish_text

SMALL_LIMITS = {
    "operators.center_history.PICKS_PER_SCAN": 50,
    "operators.components.CHUNK_EDGES": 40,
    "operators.cover.CANDIDATES_PER_SQUARE": 2,
    "operators.grid_coreset.MERGED_PER_TASK": 3,
    "operators.heavy_cells.CELLS_PER_SCAN": 5_000,
    "operators.joins.BROADCAST_BYTES": 100,
    "operators.joins.COLLECT_ROWS": 2,
    "operators.joins.INLINE_ROWS": 1,
    "operators.joins.SHARD_ROWS": 10,
    "operators.peeling.WAVES_PER_PASS": 4,
    "operators.point_index.BLOCK_ROWS": 16,
    "operators.point_index.MIN_BLOCK_ROWS": 16,
    "operators.point_index.TASK_ROWS": 60,
    "operators.settling.SPELL_BLOCK": 8,
    "operators.site_selection.SHORTLIST": 1,
    "operators.spanning_forest.TASK_EDGES": 60,
    "operators.sweeps.PAGE_SIZE": 2,
    "operators.traversal.BROADCAST_PICKS": 60,
    "operators.traversal.CHUNK_ROWS": 100,
    "operators.vector_index.BLOCK_ROWS": 40,
    "operators.vector_index.SHARD_BLOCKS": 2,
    "operators.vector_index.TASK_VISITORS": 30,
    "operators.zones.LISTED_ZONES": 1,
    "sources.tables.MAX_PARTS": 1,
    "streaming.state.FOLD_ROWS": 25,
}

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


class QueryRunner:
    """Run each predefined query once per data directory and cache the result.

    Small queries spend most of their time waiting, so they benefit from running concurrently.
    """

    def __init__(self, spark: SparkSession, pool: Executor):
        self._spark, self._pool = spark, pool
        self._results: dict[tuple, Future] = {}

    def ahead(self, queries: Iterable[Callable], data_dir: str) -> None:
        """Submit queries in the background to prefetch their results."""
        for query in queries:
            if (query, data_dir) not in self._results:
                self._results[query, data_dir] = self._pool.submit(
                    self._collect, query, data_dir
                )

    def _collect(self, query: Callable, data_dir: str) -> pa.Table:
        return query(self._spark, data_dir).toArrow()

    def __call__(self, query: Callable, data_dir: str) -> pa.Table:
        self.ahead([query], data_dir)
        return self._results[query, data_dir].result()


@contextmanager
def stopped_at(table: str):
    """Inject a failure between writing and committing rows to `table`, and expect the block to raise it."""

    def publish_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if f"/{table}/_commits/" in path:
            raise OSError("stopped on purpose")
        publish_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr("outskirts.sources.tables.publish_text", publish_or_fail)
        yield


@contextmanager
def work_done(spark: SparkSession):
    """Yield a counter that is populated on exit with the block's Spark metrics: `jobs`, rows `read` and `shuffled`."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    scheduler = jvm_context.dagScheduler()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = scheduler.numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, scheduler.numTotalJobs())
    metrics["jobs"] = len(job_ids)
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from the status store first, so their info may be missing.
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every catalog table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[type_name]
                for column, type_name in map(str.split, ddl.split(","))
            }
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the tables in `data_dir` and any additional named Arrow tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def make_points_df(spark: SparkSession, coordinates: Iterable) -> DataFrame:
    """Create a points DataFrame, using each point's index in `coordinates` as its `point_id`."""
    rows = [
        (point_id, float(x), float(y)) for point_id, (x, y) in enumerate(coordinates)
    ]
    return create_literal_df(spark, "point_id long, x double, y double", rows)


def make_vectors_df(spark: SparkSession, vectors: Iterable) -> DataFrame:
    """Create a vectors DataFrame, using each vector's index as its `vec_id`."""
    return create_literal_df(
        spark, "vec_id long, vector array<double>", enumerate(vectors)
    )


def pairwise_vector_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances between the rows of `a` and `b`, summing squares in dimension order."""
    return np.sqrt(
        sum((a[:, None, axis] - b[:, axis]) ** 2 for axis in range(a.shape[1]))
    )


def make_arrivals_df(
    spark: SparkSession, items: Iterable[int], port: int = 1
) -> DataFrame:
    """Create an arrivals DataFrame for a single stream, using each item's index as its `seq`."""
    rows = [(seq, port, item) for seq, item in enumerate(items)]
    return create_literal_df(spark, "seq long, port long, item long", rows)


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances between the 2D points in `a` and `b`."""
    return np.sqrt(
        (a[:, None, 0] - b[None, :, 0]) ** 2 + (a[:, None, 1] - b[None, :, 1]) ** 2
    )


def reference_farthest_first(points: np.ndarray, k: int) -> tuple[list[int], float]:
    """Run the textbook farthest-first traversal and return the center indices and their covering radius."""
    center_indices = []
    min_sq_dist = np.full(len(points), np.inf)
    while len(center_indices) < k and min_sq_dist.max() > 0:
        center_indices.append(int(min_sq_dist.argmax()))
        min_sq_dist = np.minimum(
            min_sq_dist, ((points - points[center_indices[-1]]) ** 2).sum(axis=1)
        )
    return center_indices, math.sqrt(min_sq_dist.max())


def to_sorted_tuples(
    rows: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> list[tuple]:
    """Return the rows as a sorted list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(rows[name].to_pylist() for name in columns or rows.column_names))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return 0, value is None
    return 1, value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance because summation order can vary."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} instead of {right}"
