"""Vectorized word tokenization of text batches, operating on UTF-8 bytes without a Python object per word."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 << 20


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps the bytes in a character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


def slice_by_size(
    values: pa.Array, sizes: pa.Array, target_size: int
) -> Iterator[pa.Array]:
    """Split a column into contiguous slices whose total size exceeds `target_size` by at most one row's size."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    ):
        if stop > start:
            yield values.slice(start, stop - start)


def make_text_udf(
    transform: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `transform` to a few megabytes of whole texts at a time."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(
                transform, slice_by_size(texts, pc.binary_length(texts), SLICE_BYTES)
            )
            # The Python worker is reused across batches and tasks, and would otherwise retain their memory.
            pa.default_memory_pool().release_unused()

    return arrow_udf(transform_batches, return_type)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their boundary offsets. Nulls are treated as empty strings."""
    binary_texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order. The words of text `i` are at `offsets[i]:offsets[i + 1]`."""

    values: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, hashing each distinct word only once."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[encoded.indices.to_numpy()]


def tokenize(
    data: bytes, offsets: np.ndarray, word_byte_table: bytes
) -> TokenizedTexts:
    """Split each text from `concat_text_bytes` into words: maximal runs of the bytes marked in `word_byte_table`."""
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    lengths = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - starts
    separators = bytes(value for value in range(256) if not word_byte_table[value])
    values = split_bytes(data.translate(None, separators), lengths_to_offsets(lengths))
    return TokenizedTexts(values, starts, lengths, np.searchsorted(starts, offsets))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash of every n-gram of `ngram_size` consecutive words."""
    ngram_hashes = np.full(
        max(len(word_hashes) - ngram_size + 1, 0), ngram_size, np.uint64
    )
    for offset in range(ngram_size):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes ^= word_hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes
