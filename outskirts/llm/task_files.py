"""Binary file I/O from within Spark tasks, on any file system that Arrow supports.

A task may fail or run twice. Each file is therefore written to a temporary path and renamed only once
it is complete. The final name includes a content hash, so retries are idempotent. The source of truth
is the table of file names that Spark commits.
"""

import math
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from xxhash import xxh3_64

TASK_BYTES = 128 << 20


def write_file(
    dir_uri: str, stem: str, suffix: str, content: Iterable[bytes]
) -> tuple[str, int]:
    """Stream `content` to a new file under `dir_uri` and return the file's name and size."""
    fs, path = FileSystem.from_uri(dir_uri)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    hasher = xxh3_64()
    size = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in content:
            size += stream.write(chunk)
            hasher.update(chunk)
    name = f"{stem}-{hasher.hexdigest()}{suffix}"
    fs.move(temp_path, f"{path}/{name}")
    return name, size


def open_file(dir_uri: str, name: str) -> pa.NativeFile:
    """Open a file under `dir_uri` for random-access reads of its raw bytes."""
    fs, path = FileSystem.from_uri(dir_uri)
    return fs.open_input_file(f"{path}/{name}")


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing for parallel reads, based on total `size` and the default parallelism."""
    ((num_files, total_bytes),) = files_df.selectExpr(
        "count(*)", "nvl(sum(size), 0)"
    ).collect()
    target_partitions = max(
        2 * files_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / TASK_BYTES),
    )
    return files_df.repartition(max(min(num_files, target_partitions), 1))
