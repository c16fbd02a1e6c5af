"""Read and write batch job results as plain Parquet folders that are replaced on rerun."""

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from outskirts.sources.files import TemporaryFolder, exists, list_names, move

# Parquet readers ignore folders whose name starts with an underscore.
SUPERSEDED_NAME = "_superseded"
_REPORT_ENTRY_PATTERN = re.compile(r"part-.*\.parquet|[^_.][^=]*=.*|_SUCCESS")


def write_report(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet to `path`, replacing any existing report, and return the stored data.

    An existing report stays in place until the new one is staged, and is then archived under `_superseded`
    in the same folder. The swap is not atomic, so a crash during it leaves a partial report without
    `_SUCCESS`: `read_report` rejects it, and a rerun repairs it. Raises `FileExistsError` if the folder
    contains anything other than a report.
    """
    spark = df.sparkSession
    writer = df.write.partitionBy(*partition_by)
    if not exists(spark, path):
        writer.parquet(path)
    else:
        existing_names = [
            name
            for name in list_names(spark, path)
            if name == "_SUCCESS" or name[0] not in "_."
        ]
        if unexpected_names := [
            name for name in existing_names if not _REPORT_ENTRY_PATTERN.fullmatch(name)
        ]:
            raise FileExistsError(
                f"{path} is no report: it holds {unexpected_names[0]}"
            )
        staging = TemporaryFolder(spark, path, "_incoming")
        writer.parquet(f"{staging.path}/rows")
        archive_path = f"{path}/{SUPERSEDED_NAME}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        # Move the old `_SUCCESS` out first and the new one in last, so a partial swap is never marked complete.
        for name in sorted(existing_names, key=lambda name: name != "_SUCCESS"):
            move(spark, f"{path}/{name}", f"{archive_path}/{name}")
        for name in sorted(
            list_names(spark, f"{staging.path}/rows"),
            key=lambda name: name == "_SUCCESS",
        ):
            move(spark, f"{staging.path}/rows/{name}", f"{path}/{name}")
        staging.remove()
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored report, raising `FileNotFoundError` if its `_SUCCESS` marker is missing."""
    if not exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no complete report")
    return spark.read.parquet(path)
