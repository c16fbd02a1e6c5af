"""Helpers for rebatching Arrow data and converting it to and from NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

ArrowData = pa.Table | pa.RecordBatch


def to_numpy_columns(rows: ArrowData, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [rows.column(name).to_numpy(zero_copy_only=False) for name in names]


def with_numpy_columns(rows: ArrowData, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Add or replace columns."""
    return pa.table(dict(zip(rows.column_names, rows.columns)) | columns)


def records(**fields: np.ndarray) -> pa.StructArray:
    """Build a struct array from one NumPy array per field."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], names=list(fields)
    )


def build_list_array(
    lengths: Iterable[int], values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def flatten_struct_lists(column: pa.ListArray) -> pa.RecordBatch:
    """Flatten a column of struct lists into a record batch with one row per struct."""
    return pa.RecordBatch.from_struct_array(column.flatten())


def chunks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Rebatch into tables of `rows` rows. The last may be shorter, but none is empty."""
    buffer, num_buffered = [], 0
    for batch in batches:
        while num_buffered + batch.num_rows >= rows:
            yield pa.Table.from_batches([*buffer, batch.slice(0, rows - num_buffered)])
            buffer, num_buffered, batch = [], 0, batch.slice(rows - num_buffered)
        buffer.append(batch)
        num_buffered += batch.num_rows
    if num_buffered:
        yield pa.Table.from_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group is split; groups must be small.

    Yields each table with the group index of each row, so that one call can process many groups.
    """
    buffer = []
    for chunk in chunks(batches, 20_000):
        table = pa.concat_tables([*buffer, chunk])
        is_group_start = np.zeros(table.num_rows, bool)
        for key in keys:
            codes = (
                table[key]
                .combine_chunks()
                .dictionary_encode("encode")
                .indices.to_numpy()
            )
            is_group_start[1:] |= codes[1:] != codes[:-1]
        group_ids = np.cumsum(is_group_start)
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        if last_group_start:
            yield table.slice(0, last_group_start), group_ids[:last_group_start]
        buffer = [table.slice(last_group_start)]
    for table in buffer:
        yield table, np.zeros(table.num_rows, int)


def split_on_value_change(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever the integer column `key` changes, and yield `(value, slice)` pairs."""
    for batch in batches:
        (values,) = to_numpy_columns(batch, key)
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(values)) + 1), len(values)]
        ):
            if stop > start:
                yield int(values[start]), batch.slice(start, stop - start)


def stream_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by the integer columns `keys` and yield `(key values, batches)` without buffering."""
    for value, group in groupby(split_on_value_change(batches, keys[0]), itemgetter(0)):
        group_batches = map(itemgetter(1), group)
        for subgroup_values, subgroup_batches in (
            stream_groups(group_batches, *keys[1:])
            if keys[1:]
            else [((), group_batches)]
        ):
            yield (value, *subgroup_values), subgroup_batches
