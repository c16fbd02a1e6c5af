"""Write web pages to WARC archives and read archives back record by record."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outskirts.arguments import validate_count
from outskirts.functions.sql import aggregate, with_columns
from outskirts.kernels.batches import chunks
from outskirts.llm.task_files import open_file, write_file, repartition_files
from outskirts.llm.warc_format import CorruptRecordError, encode_record, read_records
from outskirts.operators.joins import lookup, store
from outskirts.sources.files import exists, get_qualified_uri

RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, date string, url string, page_id long, "
    "refers_to long, payload_digest string, payload_bytes long, payload binary, error string"
)
_MANIFEST_DIR = "manifest"
_FILES_SCHEMA = "name string, size long"
_BATCH_BYTES = 8 << 20


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> None:
    """Write one record per `(page_id, url, html)` row to `.warc.gz` files in a new directory at `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response, and the others as revisits that refer to it. The writer rolls over to a new file at
    `archive_bytes`. The `manifest` table lists the files, and is written only if all tasks succeed.

    Payloads are never truncated, and a null payload is written as empty. Spaces, control and non-ASCII
    characters in a URL are percent-encoded, and a missing URL becomes `about:blank`. A null id ranks
    below all others, and duplicate rows produce duplicate records. Other columns are ignored, and empty
    input produces an empty manifest.
    """
    validate_count(archive_bytes=archive_bytes)
    output_uri = get_qualified_uri(pages_df.sparkSession, path)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def take_until_size_limit(members: Iterator[bytes]) -> Iterator[bytes]:
        remaining_bytes = archive_bytes
        while remaining_bytes > 0 and (member := next(members, None)):
            remaining_bytes -= len(member)
            yield member

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            encode_record(row, date, compression_level)
            for chunk in chunks(batches, 256)
            for row in chunk.to_pylist()
        )
        for file_index, first_member in enumerate(members):
            stem = f"pages-{TaskContext.get().partitionId():05d}-{file_index:03d}"
            name, size = write_file(
                output_uri,
                stem,
                ".warc.gz",
                take_until_size_limit(chain([first_member], members)),
            )
            yield pa.record_batch({"name": [name], "size": [size]})

    _plan_records(pages_df, min_revisit_bytes).mapInArrow(
        write_partition, _FILES_SCHEMA
    ).write.parquet(f"{path}/{_MANIFEST_DIR}")


def _plan_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the pages with their payload size and digest and, for revisits, the response's page id in `refers_to`."""
    payloads_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(nvl(html, '')) AS payload"
    )
    # SHA-1 collisions can be crafted, so deduplicate payloads by SHA-256.
    payloads_df = with_columns(
        payloads_df,
        payload_bytes="bigint(length(payload))",
        content="unhex(sha2(payload, 256))",
    )
    eligible_df = payloads_df.where(f"payload_bytes >= {int(min_revisit_bytes)}")
    payload_groups_df = aggregate(
        eligible_df, ["content"], "max(page_id) AS response", "count(*) AS pages"
    )
    duplicates_df = store(payload_groups_df.where("pages > 1").drop("pages"))
    joined_df = lookup(
        payloads_df, duplicates_df, ["content"], "left", spread="page_id, url"
    )
    return with_columns(joined_df, refers_to="nullif(response, page_id)").selectExpr(
        "page_id",
        "url",
        "payload_bytes",
        "refers_to",
        "unhex(sha1(payload)) AS sha1",
        "if(refers_to IS NULL, payload, NULL) AS payload",
    )


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, payloads: bool = True
) -> DataFrame:
    """Read the archives in the manifest at `path`, or all `.warc.gz` files if there is none, as `RECORD_SCHEMA` rows.

    Each task streams whole files and holds one record in memory at a time, plus its buffered output
    rows. Framing, block digests and payload digests are verified. A corrupt record fails the job if
    `strict`; otherwise it becomes a row with an `error`, and reading resumes after it. A revisit has the
    size and digest of the payload it refers to, and a null `payload`. If `payloads` is false, `payload` is
    null for all records. Digests are base32 SHA-1, or null for a revisit that declares no SHA-1.
    """
    input_uri = get_qualified_uri(spark, path)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_archive(name: str) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        with open_file(input_uri, name) as stream:
            for record in read_records(stream):
                if strict and "error" in record:
                    raise CorruptRecordError(
                        f"{name} at byte {record['offset']}: {record['error']}"
                    )
                rows.append(
                    record
                    | {
                        "archive": name,
                        "payload": record.get("payload") if payloads else None,
                    }
                )
                buffered_bytes += 1024 + len(rows[-1]["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                yield from read_archive(name)

    if exists(spark, f"{path}/{_MANIFEST_DIR}"):
        files_df = spark.read.schema(_FILES_SCHEMA).parquet(f"{path}/{_MANIFEST_DIR}")
    else:
        listing_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.warc.gz")
            .load(path)
        )
        files_df = listing_df.selectExpr(
            "substring_index(path, '/', -1) AS name", "length AS size"
        )
    return repartition_files(files_df).mapInArrow(read_partition, RECORD_SCHEMA)
