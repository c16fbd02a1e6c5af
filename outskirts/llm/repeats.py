"""Exact substring deduplication (Lee et al., 2022): removes every long substring that occurs more than once.

`SuffixIndex` finds the suffixes that share a prefix (their `head`) with another suffix. Only the text around
those suffixes is re-read and compared byte by byte to determine which of their windows are true duplicates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_max,
    array_min,
    array_prepend,
    col,
    greatest,
    inline,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from outskirts.arguments import validate_count
from outskirts.functions.sql import aggregate, with_columns, over_clause, union_by_name
from outskirts.kernels.batches import (
    to_numpy_columns,
    chunks,
    flatten_struct_lists,
    rebatch_by_group,
)
from outskirts.llm.corpus import deduplicate_by_id
from outskirts.llm.expressions import let, null_to_empty
from outskirts.llm.suffix_index import SuffixIndex
from outskirts.llm.suffixes import SuffixSamplingConfig, find_unique_windows
from outskirts.llm.task_files import TASK_BYTES
from outskirts.llm.words import concat_text_bytes
from outskirts.operators.joins import (
    lookup,
    measure_size,
    merge_join,
    prefilter_by_keys,
    store,
)
from outskirts.sources.scratch import new_intermediate_path, materialize

# Maximum suffixes with the same head to compare in one task. Larger runs are distributed by window to avoid skew.
RUN_SUFFIXES = 2_000
# Texts are joined to their matched suffixes in overlapping segments, so row size is independent of document length.
SEGMENT_BYTES = 2_048

# The range of UTF-8 continuation bytes. A character has at most three.
_CONTINUATION = (b"\x80", b"\xbf")
_MAX_BUCKETS = 100_000
_CONTEXTS_AT_ONCE = 20_000
_SEGMENT = ("doc_id", "base")
_CONTEXT = "run long, context binary, lead int, doc_id long, first int"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, batches: int = 4
) -> DataFrame:
    """Add `removed` and `kept` to `(doc_id, text)` by applying `remove_spans` to the result of `find_duplicate_spans`.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also occurs elsewhere in the UTF-8
    texts, in the same document or another. All occurrences are removed, including overlapping ones, and
    substrings never cross documents. The corpus is added to a new index in `batches` batches; the number
    does not affect the result.

    Texts are never truncated, and null text is treated as empty. Rows with the same id are deduplicated,
    keeping the greatest text. Rows with a null id are not compared and have nothing removed. Existing columns
    with the same names are overwritten and all others pass through. Empty input returns an empty DataFrame.
    """
    validate_count(min_bytes=min_bytes, batches=batches)
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    total_bytes = texts.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
    num_buckets = min(
        max(math.ceil(total_bytes / TASK_BYTES), spark.sparkContext.defaultParallelism),
        _MAX_BUCKETS,
    )
    index = SuffixIndex(
        spark,
        new_intermediate_path(spark),
        SuffixSamplingConfig(min_bytes, math.ceil(min_bytes / 5)),
        num_buckets,
    )
    for batch in range(batches):
        index.add(texts.filter(f"pmod(xxhash64(doc_id), {batches}) = {batch}"))
    return remove_spans(docs, find_duplicate_spans(texts, index))


def find_duplicate_spans(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Return `(doc_id, removed)` for documents with a duplicate window. `docs` must include all indexed documents.

    `removed` is the sorted list of maximal byte ranges `(start, end)` covered by such windows; ends are exclusive.
    """
    window = index.sampling.window
    suffixes = _group_by_segment(index.matches())
    candidates = suffixes.selectExpr("doc_id", "inline(found)")
    segments = _join_segment_text(suffixes, docs, window)
    unique_windows = union_by_name(
        _unique_windows_by_run(
            _extract_contexts(segments, "NOT suffix.crowded", window), index.sampling
        ),
        _unique_windows_by_hash(
            _extract_contexts(segments, "suffix.crowded", window), window
        ),
    )
    # Subtracting unique windows from the candidates avoids joining frequent substrings back to their documents.
    deltas = union_by_name(
        candidates.selectExpr(
            "doc_id",
            "stack(2, position - lead, 1, position - lead + windows, -1) AS (at, step)",
        ),
        unique_windows.selectExpr(
            "doc_id", "stack(2, first, -1, stop, 1) AS (at, step)"
        ),
    )
    return _spans_from_deltas(deltas, window)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each row's `removed` spans and its remaining bytes as `kept`. Spans may split a multi-byte character."""
    packed = docs.drop("removed", "kept").select("doc_id", struct("*").alias("row"))
    joined = with_columns(
        lookup(packed, store(spans), ["doc_id"], "left"),
        removed="nvl(removed, array())",
    )
    kept = let(
        null_to_empty("row.text").cast("binary"),
        lambda data: _bytes_outside_spans(data, col("removed")).cast("binary"),
    )
    return joined.select("row.*", "removed", kept.alias("kept"))


def rebuild_documents(cut: DataFrame) -> DataFrame:
    """Convert the output of `remove_duplicate_substrings` or `remove_spans` to documents with deduplicated `text`.

    A character is dropped only if all its bytes are `removed`, so the text stays valid UTF-8 and partial
    characters never combine into a new one. Null text stays null, and fully duplicated text becomes empty.
    `removed` and `kept` are dropped and all other columns pass through. Empty input returns an empty DataFrame.
    """

    def rebuild_text(data: Column) -> Column:
        def char_boundaries(first: Column, last: Column) -> Column:
            return F.filter(
                sequence(first, last),
                lambda pos: ~substring(data, pos + 1, 1).between(*_CONTINUATION),
            )

        def align_span(span: Column) -> Column:
            start = array_min(char_boundaries(span.start, span.start + 3))
            end = array_max(char_boundaries(greatest(span.end - 3, lit(0)), span.end))
            return struct(start.alias("start"), end.alias("end"))

        return _bytes_outside_spans(
            data,
            F.filter(
                transform("removed", align_span), lambda span: span.start < span.end
            ),
        )

    text = when(col("text").isNotNull(), let(col("text").cast("binary"), rebuild_text))
    return cut.withColumn("text", text).drop("removed", "kept")


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the given sorted spans into a string."""
    ends = array_prepend(spans.end, 0)
    starts = array_append(spans.start, length(data))
    gaps = zip_with(ends, starts, lambda end, start: data.substr(end + 1, start - end))
    return array_join(gaps.cast("array<string>"), "")


def _group_by_segment(matches: DataFrame) -> DataFrame:
    """Return `(doc_id, base, found)` with the distinct suffixes whose windows start in each segment.

    Suffixes in runs larger than `RUN_SUFFIXES` are flagged as `crowded`.
    """
    skewed_runs = store(
        matches.groupBy("run").count().filter(f"count > {RUN_SUFFIXES}")
    )
    flagged = with_columns(
        lookup(matches, skewed_runs, ["run"], "left", spread="doc_id, position"),
        crowded="count IS NOT NULL",
    )
    base_sql = f"int((position - lead) DIV {SEGMENT_BYTES} * {SEGMENT_BYTES}) AS base"
    found_sql = "collect_set((run, crowded, position, lead, windows)) AS found"
    return materialize(aggregate(flagged, ["doc_id", base_sql], found_sql))


def _join_segment_text(suffixes: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """Add each segment's `text` as bytes, overlapping the next segment enough to cover all its suffixes' windows."""

    def split_into_segments(data: Column) -> Column:
        bases = sequence(lit(0), length(data), lit(SEGMENT_BYTES))
        return transform(
            bases,
            lambda base: struct(
                base, substring(data, base + 1, SEGMENT_BYTES + 2 * window)
            ),
        )

    segments = docs.select(
        "doc_id",
        inline(let(col("text").cast("binary"), split_into_segments)).alias(
            "base", "text"
        ),
    )
    candidate_segments = prefilter_by_keys(
        segments, measure_size(suffixes.select(*_SEGMENT)), _SEGMENT
    )
    return merge_join(candidate_segments, suffixes, _SEGMENT)


def _extract_contexts(segments: DataFrame, predicate: str, window: int) -> DataFrame:
    """Return `(run, context, lead, doc_id, first)` for each suffix that matches `predicate`.

    `context` is the text spanned by the suffix's windows, and `first` is its byte offset in the document.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, offsets), row_idx = (
                concat_text_bytes(batch["text"]),
                batch["found"].value_parent_indices(),
            )
            for chunk in chunks(
                [flatten_struct_lists(batch["found"]).append_column("row", row_idx)],
                _CONTEXTS_AT_ONCE,
            ):
                run, position, lead, windows, row_idx = to_numpy_columns(
                    chunk, "run", "position", "lead", "windows", "row"
                )
                starts = offsets[row_idx] + (position - lead) % SEGMENT_BYTES
                slices = map(
                    slice, starts.tolist(), (starts + windows + window - 1).tolist()
                )
                context = pa.array(map(data.__getitem__, slices), pa.binary())
                doc_id = batch["doc_id"].take(row_idx)
                yield pa.record_batch(
                    dict(
                        run=run,
                        context=context,
                        lead=lead,
                        doc_id=doc_id,
                        first=position - lead,
                    )
                )

    return with_columns(
        segments, found=f"filter(found, suffix -> {predicate})"
    ).mapInArrow(extract, _CONTEXT)


def _unique_windows_by_run(
    contexts: DataFrame, sampling: SuffixSamplingConfig
) -> DataFrame:
    """Return `(doc_id, first, stop)` ranges of windows that occur only once, for contexts with non-skewed heads."""

    def compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in rebatch_by_group(batches, ["run"]):
            doc_ids, starts, leads = to_numpy_columns(rows, "doc_id", "first", "lead")
            row_idx, first, stop = find_unique_windows(
                rows["context"].combine_chunks(), leads, sampling
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_idx],
                    "first": starts[row_idx] + first,
                    "stop": starts[row_idx] + stop,
                }
            )

    partitioned = contexts.repartition("run").sortWithinPartitions("run")
    return partitioned.mapInArrow(
        compare_contexts, "doc_id long, first long, stop long"
    )


def _unique_windows_by_hash(contexts: DataFrame, window: int) -> DataFrame:
    """Return `(doc_id, first, stop)` ranges of windows that occur only once, for contexts with skewed heads.

    Identical contexts are deduplicated first, which leaves those at the edges of very frequent passages.
    Their windows are then counted by a 128-bit hash.
    """
    location_aggs = ["min(doc_id) AS doc_id", "min(first) AS first"]
    distinct_contexts = aggregate(
        contexts, ["context"], "count(*) AS copies", *location_aggs
    )
    windows = distinct_contexts.selectExpr(
        "*", f"explode(sequence(0, length(context) - {window})) AS offset"
    )
    hash_keys = [
        f"xxhash64({half}, substring(context, offset + 1, {window})) AS half_{half}"
        for half in range(2)
    ]
    window_counts = aggregate(
        with_columns(windows, first="first + offset"),
        hash_keys,
        "sum(copies) AS copies",
        *location_aggs,
    )
    return window_counts.filter("copies = 1").selectExpr(
        "doc_id", "first", "first + 1 AS stop"
    )


def _spans_from_deltas(steps: DataFrame, window: int) -> DataFrame:
    """Build `(doc_id, removed)` from `(doc_id, at, step)` deltas, whose running sum is 1 where a duplicate window starts."""
    edges = aggregate(steps, ["doc_id", "int(at) AS at"], "sum(step) AS step").filter(
        "step != 0"
    )
    over_doc = over_clause(["doc_id"], "at")
    # Merge across short gaps between window starts, since the preceding windows still cover those bytes.
    gap = f"if(step > 0, at - lag(at) {over_doc}, lead(at) {over_doc} - at)"
    bounds = [
        "sort_array(collect_list(if(step > 0, at, NULL))) AS start",
        f"sort_array(collect_list(if(step < 0, at + {window - 1}, NULL))) AS end",
    ]
    spans = aggregate(
        with_columns(edges, gap=gap).filter(f"gap IS NULL OR gap >= {window}"),
        ["doc_id"],
        *bounds,
    )
    return spans.selectExpr("doc_id", "arrays_zip(start, end) AS removed")
