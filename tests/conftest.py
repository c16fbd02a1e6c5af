"""Fixtures for the shared Spark session, sample tables and edge-case tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from outskirts.operators import vector_index
from tests.odd_tables import generate_edge_case_tables
from tests.support import SMALL_LIMITS, QueryRunner, write_tables

# Without Hadoop's native library, the default checkpoint file manager spawns several processes for every file.
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config(
            "spark.sql.streaming.checkpointFileManagerClass",
            _FS_CHECKPOINT_FILE_MANAGER,
        )
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="module")
def run(spark):
    with ThreadPoolExecutor(4) as pool:
        yield QueryRunner(spark, pool)
        pool.shutdown(cancel_futures=True)


def _get_sample_data_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small_limits(monkeypatch):
    """Lower every size limit so that a few hundred rows exercise the code paths meant for billions."""
    for name, value in SMALL_LIMITS.items():
        monkeypatch.setattr(f"outskirts.{name}", value)


@pytest.fixture
def visits(monkeypatch):
    """Set the block size to 50 vectors and record the row count of each round's `VectorIndex.visits` call."""
    visit_counts = []
    original_visits = vector_index.VectorIndex.visits

    def visits_spy(*args):
        visit_counts.append((visits_df := original_visits(*args)).count())
        return visits_df

    monkeypatch.setattr(vector_index, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vector_index.VectorIndex, "visits", visits_spy)
    return visit_counts
