"""Scratch space on the cluster's shared storage, so that no job depends on an executor's local disk."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outskirts.sources.files import TemporaryFolder

# Intermediate data is written once and read only a few times, so favor speed over file size. A single row
# may hold a whole block of points, so check the row group size starting from the first row.
_INTERMEDIATE_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

_application_folders: dict[str, TemporaryFolder] = {}
_intermediate_folders = ContextVar("intermediate_folders", default=_application_folders)
_folders_lock = threading.Lock()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="outskirts-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


def new_run_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for the tables of one job run. Data written there is not cleaned up."""
    return f"{get_shared_folder(spark)}/outskirts/{label}-{uuid.uuid4().hex}"


def get_job_output_path(spark: SparkSession, label: str, source: str) -> str:
    """Return a deterministic job output path, identical for every run over the same `source`."""
    return f"{get_shared_folder(spark)}/outskirts/{label}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique temporary path, deleted when the application or the enclosing `scratch_scope` exits."""
    folders = _intermediate_folders.get()
    parent = f"{get_shared_folder(spark)}/outskirts"
    with _folders_lock:
        if parent not in folders:
            folders[parent] = TemporaryFolder(spark, parent)
    return f"{folders[parent].path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created in the block on exit. Write or collect results before then."""
    folders: dict[str, TemporaryFolder] = {}
    token = _intermediate_folders.set(folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in folders.values():
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and return a DataFrame that reads them back.

    This truncates the lineage, tolerates executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_intermediate_path(spark)
    rows.write.options(**_INTERMEDIATE_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `rows` and return the result along with aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation,
            *(F.expr(expr).alias(name) for name, expr in metric_exprs.items()),
        )
    )
    return materialized_df, observation.get
