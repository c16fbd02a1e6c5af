"""Store a corpus as one ordered stream of token ids, in bit-plane shuffled files (see `plane_format`)."""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from outskirts.arguments import validate_count
from outskirts.functions.sql import with_columns, over_clause
from outskirts.llm.pieces import Encoder
from outskirts.llm.plane_format import DOCUMENT_DTYPE, ShardReader, ShardWriter
from outskirts.llm.task_files import (
    TASK_BYTES,
    open_file,
    write_file,
    repartition_files,
)
from outskirts.llm.words import (
    SLICE_BYTES,
    split_bytes,
    lengths_to_offsets,
    slice_by_size,
)
from outskirts.sources.files import exists, get_qualified_uri
from outskirts.sources.scratch import materialize

_INDEX_DIR = "index"
_SHARDS_SCHEMA = "shard long, name string, size long, n_documents long, n_ids long"
_IDS_PER_BATCH = 2 << 20


def write_token_store(
    docs_df: DataFrame,
    path: str,
    encode: Encoder,
    end_id: int,
    shards: int | None = None,
    block_ids: int = 1 << 17,
    plane_bits: int = 8,
    compression_level: int = 1,
) -> None:
    """Tokenize each `(doc_id, text)` row, append `end_id`, and write a new store at `path` in `doc_id` order.

    Documents are range-partitioned by id into `shards` files. The default is one per 128 MB of text,
    but no fewer than `spark.sql.shuffle.partitions`.
    Blocks of `block_ids` token ids are transposed into planes of `plane_bits` bits (8 or 1). The `index`
    table lists each file with its `start` offset in the stream, and is written only if all tasks succeed.

    Texts are never truncated. A null or empty text produces only `end_id`. Rows with a null `doc_id`
    come first, and rows with a duplicate `doc_id` are all written, ordered by a hash of their text. Other
    columns are ignored, and empty input produces an empty index.
    """
    validate_count(block_ids=block_ids)
    if plane_bits not in (1, 8) or not 0 <= end_id < 1 << 32:
        raise ValueError(
            f"need planes of 1 or 8 bits and an unsigned 32-bit end id, got {plane_bits} and {end_id}"
        )
    if exists(docs_df.sparkSession, f"{path}/{_INDEX_DIR}"):
        raise FileExistsError(f"{path} holds a token store already")
    output_uri = get_qualified_uri(docs_df.sparkSession, path)

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        token_ids = encode(batch["text"])
        lengths = token_ids.value_lengths().to_numpy()
        documents = np.zeros(len(batch), DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
        )
        documents["n_ids"] = lengths + 1
        return documents, np.insert(
            token_ids.flatten().to_numpy().astype("<u4"), np.cumsum(lengths), end_id
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in slice_by_size(
                batch, pc.binary_length(batch["text"]), SLICE_BYTES
            )
        )
        for first_chunk in chunks:
            shard_id = TaskContext.get().partitionId()
            writer = ShardWriter(block_ids, plane_bits, compression_level)
            content = writer.content(map(encode_batch, chain([first_chunk], chunks)))
            name, size = write_file(
                output_uri, f"ids-{shard_id:06d}", ".planes", content
            )
            counts = {
                "n_documents": len(writer.documents),
                "n_ids": writer.documents["n_ids"].sum(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "name": name, "size": size} | counts]
            )

    # Sort before tokenizing, because range partitioning evaluates its input a second time to sample the bounds.
    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text")
    sort_keys = ["doc_id", xxhash64("text")]
    partitioned_df = texts_df.repartitionByRange(
        shards or _estimate_num_shards(texts_df), *sort_keys
    )
    shards_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
            write_partition, _SHARDS_SCHEMA
        )
    )
    with_columns(
        shards_df, start=f"sum(n_ids) {over_clause([], 'shard')} - n_ids"
    ).write.parquet(f"{path}/{_INDEX_DIR}")


def _estimate_num_shards(texts_df: DataFrame) -> int:
    total_bytes = texts_df.selectExpr(
        "nvl(sum(nvl(octet_length(text), 0) + 1), 0)"
    ).first()[0]
    return max(
        math.ceil(total_bytes / TASK_BYTES),
        int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def read_token_store(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` for documents whose start offset in the stream is in `[start, stop)`.

    `ids` holds little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`. Only the files
    and chunks in that range are read. Every plane has a checksum, so corrupt data fails the job.
    """
    input_uri, stop = get_qualified_uri(spark, path), (
        np.iinfo(np.int64).max if stop is None else stop
    )

    def read_shard(reader: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
        documents = reader.documents
        doc_ids = pa.array(documents["doc_id"], mask=~documents["has_id"])
        starts = shard_start + lengths_to_offsets(documents["n_ids"])[:-1]
        all_docs = pa.record_batch(
            {"doc_id": doc_ids, "start": starts, "n_tokens": documents["n_ids"]}
        )
        docs_in_range = all_docs[slice(*np.searchsorted(starts, [start, stop]))]
        for chunk in slice_by_size(
            docs_in_range, docs_in_range["n_tokens"], _IDS_PER_BATCH
        ):
            local_start = chunk["start"][0].as_py() - shard_start
            offsets = lengths_to_offsets(chunk["n_tokens"].to_numpy())
            yield chunk.append_column(
                "ids",
                split_bytes(
                    reader.ids(local_start, local_start + offsets[-1]), 4 * offsets
                ).cast(pa.binary()),
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(input_uri, shard["name"]) as stream:
                yield from read_shard(ShardReader(stream), shard["start"])

    index_df = spark.read.schema(f"{_SHARDS_SCHEMA}, start long").parquet(
        f"{path}/{_INDEX_DIR}"
    )
    overlapping_shards_df = index_df.filter(
        f"start < {stop} AND start + n_ids > {start}"
    )
    return repartition_files(overlapping_shards_df).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
