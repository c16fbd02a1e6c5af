"""Suffix sampling, suffix sorting and exact match extension for a batch of texts.

A window is a substring of the minimum match length. Its anchor (minimizer) is the position of the lowest
hash near its start, so equal windows have their anchors at the same offset, and adjacent windows usually
share one. Sorting only the suffixes at the anchors therefore groups all equal windows together, at a small
fraction of a full suffix array's size (Grabowski and Raniszewski, 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from outskirts.arguments import validate_count
from outskirts.llm.words import split_bytes, concat_text_bytes

# Batch sizes for computing window anchors and for sorting suffixes.
_WINDOWS_AT_ONCE = 1 << 16
_RUN_SUFFIXES = 1 << 17
_HASHED_BYTES = 8
_MIXER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SuffixSamplingConfig:
    """Sampling parameters: matches span at least `window` bytes, and suffixes are sorted by their first `depth` bytes.

    A greater depth distinguishes more suffixes without reading their texts, but needs more anchors and storage.
    """

    window: int
    depth: int

    def __post_init__(self) -> None:
        validate_count(window=self.window, depth=self.depth)
        if self.depth > self.window:
            raise ValueError(f"the depth must not exceed the window, got {self}")

    @property
    def reach(self) -> int:
        """The maximum anchor offset within a window that still leaves `depth` bytes for the sort key."""
        return self.window - self.depth


def _find_minimizers(
    data: bytes, start: int, stop: int, config: SuffixSamplingConfig
) -> np.ndarray:
    """Return the anchor of each window starting in `[start, stop)`. Hash ties resolve to the leftmost position."""
    num_positions = stop - start + config.reach
    padded = data[start : start + num_positions + _HASHED_BYTES].ljust(
        num_positions + _HASHED_BYTES
    )
    hashes = np.ndarray(num_positions, "<u8", padded, strides=1) << np.uint64(
        8 * max(_HASHED_BYTES - config.depth, 0)
    )
    hashes ^= hashes >> np.uint64(29)
    hashes *= _MIXER
    hashes.view("<u4")[::2] = np.arange(num_positions, dtype=np.uint32)
    span = 1
    while step := min(span, config.reach + 1 - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes.view("<u4")[::2]


def sample_suffixes(
    data: bytes, offsets: np.ndarray, config: SuffixSamplingConfig
) -> tuple[np.ndarray, ...]:
    """Return `(row, anchor, first, stop)`: each anchor in the concatenated texts and the range of its window starts."""
    num_windows = len(data) - config.window + 1
    anchor_chunks = [np.empty(0, int)]
    first_window_chunks = [np.empty(0, int)]
    for start in range(0, num_windows, _WINDOWS_AT_ONCE):
        minimizers = _find_minimizers(
            data, start, min(start + _WINDOWS_AT_ONCE, num_windows), config
        )
        change_points = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        )
        anchor_chunks.append(start + minimizers[change_points].astype(int))
        first_window_chunks.append(start + change_points)
    anchor, first_index = np.unique(np.concatenate(anchor_chunks), return_index=True)
    bounds = np.append(np.concatenate(first_window_chunks)[first_index], num_windows)
    row = np.searchsorted(offsets, anchor, "right") - 1
    first = np.maximum(bounds[:-1], offsets[row])
    stop = np.minimum(bounds[1:], offsets[row + 1] - config.window + 1)
    return tuple(column[first < stop] for column in (row, anchor, first, stop))


def _argsort_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and their longest common prefix (LCP) array in that order."""
    width = strings.shape[1]
    order = np.argsort(
        np.ascontiguousarray(strings).view(f"S{width}")[:, 0], kind="stable"
    )
    sorted_strings = strings[order]
    mismatches = sorted_strings[1:] != sorted_strings[:-1]
    return order, np.concatenate(
        [[0], np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)]
    )


def build_sorted_runs(
    doc_ids: np.ndarray, texts: pa.Array, config: SuffixSamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield sorted runs of sampled suffixes as `(head, doc_id, position, lead, windows, matched, spare)`.

    The first of a suffix's `windows` starts `lead` bytes before its `position`. `matched` flags suffixes
    that share their `head` with another in the same run, and `spare` flags all but the first of each such group.
    """
    data, offsets = concat_text_bytes(texts)
    suffixes = np.array(sample_suffixes(data, offsets, config))
    for start in range(0, suffixes.shape[1], _RUN_SUFFIXES):
        run = suffixes[:, start : start + _RUN_SUFFIXES]
        prefixes = sliding_window_view(np.frombuffer(data, np.uint8), config.depth)[
            run[1]
        ]
        order, lcp = _argsort_with_lcp(prefixes)
        (row, anchor, first, stop), is_duplicate = run[:, order], lcp == config.depth
        position_columns = {
            "position": anchor - offsets[row],
            "lead": anchor - first,
            "windows": stop - first,
        }
        yield pa.record_batch(
            {
                "head": split_bytes(
                    prefixes[order], np.arange(len(row) + 1) * config.depth
                ).cast(pa.binary())
            }
            | {"doc_id": doc_ids[row]}
            | {
                name: values.astype(np.int32)
                for name, values in position_columns.items()
            }
            | {
                "matched": is_duplicate | np.append(is_duplicate[1:], False),
                "spare": is_duplicate,
            }
        )


def find_unique_windows(
    contexts: pa.Array, anchor_offsets: np.ndarray, config: SuffixSamplingConfig
) -> tuple[np.ndarray, ...]:
    """Return `(row, first, stop)` for each range of windows that occur in only one context.

    A context is the text covered by one suffix's windows, and `anchor_offsets` locates the suffix within it.
    Two windows are equal if their contexts match far enough both forward and backward from the anchor.
    The LCP arrays of a forward and a backward sort determine this for all offsets at once.
    """
    (data, offsets), max_offset = concat_text_bytes(contexts), config.reach
    padded = np.frombuffer(bytes(max_offset) + data + bytes(max_offset), np.uint8)
    # Align all anchors in one column. Bytes outside a context are never part of that context's windows.
    aligned = sliding_window_view(padded, max_offset + config.window)[
        offsets[:-1] + anchor_offsets
    ]
    (forward_order, forward_lcp), (backward_order, backward_lcp) = _argsort_with_lcp(
        aligned[:, max_offset:]
    ), _argsort_with_lcp(aligned[:, max_offset::-1])
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)
    window_counts = np.diff(offsets) - config.window + 1
    is_unique = np.zeros((len(anchor_offsets), max_offset + 3), bool)
    for offset in range(max_offset + 1):
        rows = np.flatnonzero(
            (offset <= anchor_offsets) & (offset > anchor_offsets - window_counts)
        )
        forward_group = np.cumsum(forward_lcp < config.window - offset)
        backward_group = np.cumsum(backward_lcp <= offset)
        group_keys = (
            forward_group[forward_rank[rows]] * (len(anchor_offsets) + 1)
            + backward_group[backward_rank[rows]]
        )
        _, first_index, group_sizes = np.unique(
            group_keys, return_index=True, return_counts=True
        )
        rows = rows[first_index[group_sizes == 1]]
        is_unique[rows, anchor_offsets[rows] - offset + 1] = True
    row, boundary = np.nonzero(is_unique[:, 1:] != is_unique[:, :-1])
    return row[::2], boundary[::2], boundary[1::2]
