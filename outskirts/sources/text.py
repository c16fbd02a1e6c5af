"""Raw text sources: point files and streams of item lines."""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import validate_count
from outskirts.functions.sql import aggregate, with_columns, over_clause
from outskirts.operators.joins import lookup
from outskirts.sources.catalog import SCHEMAS
from outskirts.sources.scratch import materialize

# A split is a contiguous range of a file that one task reads sequentially. Sorting by split preserves line order.
_SPLIT_EXPR_TEMPLATE = (
    "CAST(({}) AS struct<modified: timestamp, path: string, offset: long>) AS split"
)
_FILE_SPLIT_EXPR = _SPLIT_EXPR_TEMPLATE.format(
    "_metadata.file_modification_time, _metadata.file_path, _metadata.file_block_start"
)
_SINGLE_PORT_METADATA = {"single_port": True}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless text files as `(line_id, file_name, line, split)`, including blank lines.

    `line_id` is unique and increases within each split. It depends on how Spark splits the
    files, so materialize the rows before relying on it, or use `assign_line_ids`.
    """
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file_name",
        "value AS line",
        _FILE_SPLIT_EXPR,
    )


def assign_line_ids(
    lines_df: DataFrame, group_cols: Sequence[str], first: int = 1
) -> DataFrame:
    """Replace the `split` column of freshly read lines with a sequential `line_id`, starting at `first` in each group.

    Files are ordered by modification time and then by path, regardless of how Spark splits them.
    Only the list of splits is sorted, not the lines.
    """
    if "line_id" not in lines_df.columns:
        lines_df = with_columns(lines_df, line_id="monotonically_increasing_id()")
    lines_df = materialize(lines_df)
    splits_df = aggregate(
        lines_df,
        [*group_cols, "split"],
        "min(line_id) AS first_id",
        "count(*) AS lines",
    )
    offsets_df = splits_df.selectExpr(
        "split",
        f"{first}L + sum(lines) {over_clause(group_cols, 'split')} - lines - first_id AS _shift",
    )
    joined_df = lookup(lines_df, offsets_df, ["split"], spread="line_id")
    return with_columns(joined_df, line_id="line_id + _shift").drop("split", "_shift")


def stream_item_lines(
    spark: SparkSession,
    source: str,
    file_format: str = "text",
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream item lines from `tcp://host:port` or from a landing folder.

    Parquet files hold recorded lines for any number of ports and include `line_id`. A socket or a
    folder of text files is a single port, whose lines have a `split` instead (see `assign_line_ids`).
    Sockets are not replayable, so only the file sources can resume after a restart.
    """
    validate_count(files_per_batch=files_per_batch)
    url = urlsplit(source)
    if url.scheme == "tcp":
        if not url.hostname or not url.port:
            raise ValueError(
                f"a socket source is written tcp://host:port, got {source!r}"
            )
        # Spark distributes a batch's lines across partitions; use a single partition to preserve their order.
        options = {"host": url.hostname, "port": url.port, "numPartitions": 1}
        raw_df = spark.readStream.format("socket").options(**options).load()
        port = url.port
        split_expr = _SPLIT_EXPR_TEMPLATE.format("timestamp_seconds(0), '', 0")
    elif file_format == "text":
        raw_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
            source
        )
        port = 0
        split_expr = _FILE_SPLIT_EXPR
    elif file_format == "parquet":
        return spark.readStream.schema(SCHEMAS["item_lines"]).parquet(source)
    else:
        raise ValueError(
            f"file_format must be 'text' or 'parquet', got {file_format!r}"
        )
    lines_df = raw_df.selectExpr(
        f"{port}L AS port",
        "localtimestamp() AS batch_time",
        "value AS line",
        split_expr,
    )
    return lines_df.withMetadata("port", _SINGLE_PORT_METADATA)


def has_single_port(lines_df: DataFrame) -> bool:
    """Return whether the source of `lines_df` is guaranteed to have only one port."""
    return lines_df.schema["port"].metadata == _SINGLE_PORT_METADATA
