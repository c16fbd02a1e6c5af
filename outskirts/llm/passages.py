"""Splits texts into passages and encodes each as a vocabulary-free feature vector."""

import re

import numpy as np
import pyarrow as pa

from outskirts.llm.words import (
    NON_SPACE,
    tokenize,
    lengths_to_offsets,
    hash_ngrams,
    concat_text_bytes,
)

PASSAGE_WORDS = 64

# A byte's class is the index of the first pattern that matches it.
_BYTE_CLASS_PATTERNS = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb" ",
    rb"\s",
    rb"\.",
    rb"[,;:]",
    rb"[!?]",
    rb"[-'\"()]",
    rb"[|/\\]",
    rb"[!-~]",
    rb".",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        byte_class
        for byte_class, pattern in enumerate(_BYTE_CLASS_PATTERNS)
        if re.fullmatch(pattern, bytes([value]))
    )
    for value in range(256)
)
_LENGTH_BIN_EDGES = (2, 3, 4, 5, 7, 9, 13, 21)
_WORD_BUCKETS = 64

# Vector layout: relative passage length, then surface features, then hashed word frequencies.
SURFACE_FEATURE_SLICE = slice(
    1, 1 + len(_BYTE_CLASS_PATTERNS) + len(_LENGTH_BIN_EDGES) + 1 + 3
)
NUM_FEATURES = SURFACE_FEATURE_SLICE.stop + _WORD_BUCKETS


def _duplicate_mask(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    keys = hashes + group_ids.astype(np.uint64)
    order = np.argsort(keys)
    tie_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[tie_indices]] = is_duplicate[order[tie_indices + 1]] = True
    return is_duplicate


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of `NUM_FEATURES` values per passage, and the row offsets of each text.

    Each text is split evenly into passages of about `PASSAGE_WORDS` words. A text with no words gives one empty passage.
    """
    data, byte_offsets = concat_text_bytes(texts)
    words = tokenize(data, byte_offsets, NON_SPACE)
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum((word_counts + PASSAGE_WORDS // 2) // PASSAGE_WORDS, 1)
    offsets = lengths_to_offsets(passage_counts)
    passage_ids = np.arange(offsets[-1])
    text_ids = np.repeat(np.arange(len(passage_counts)), passage_counts)
    index_in_text = passage_ids - offsets[text_ids]
    first_word = (
        words.offsets[text_ids]
        + index_in_text * word_counts[text_ids] // passage_counts[text_ids]
    )
    first_byte = np.where(
        index_in_text == 0,
        byte_offsets[text_ids],
        np.append(words.starts, 0)[first_word],
    )
    n_words = np.diff(first_word, append=len(words.starts))
    n_bytes = np.diff(first_byte, append=len(data))

    def normalized_histogram(
        bin_ids: np.ndarray, n_bins: int, sizes: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(
            np.repeat(passage_ids * n_bins, sizes) + bin_ids,
            minlength=len(passage_ids) * n_bins,
        )
        return counts.reshape(-1, n_bins) / np.maximum(sizes, 1)[:, None]

    hashes = words.hashes()
    word_passage_ids = np.repeat(passage_ids, n_words)
    word_text_ids = text_ids[word_passage_ids]
    repeats_previous, repeated_trigram = np.zeros((2, len(hashes)), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        word_text_ids[1:] == word_text_ids[:-1]
    )
    trigram_starts = np.flatnonzero(word_text_ids[2:] == word_text_ids[:-2])
    repeated_trigram[trigram_starts] = _duplicate_mask(
        hash_ngrams(hashes, 3)[trigram_starts], word_text_ids[trigram_starts]
    )
    columns = [
        np.minimum(n_words / PASSAGE_WORDS, 1)[:, None],
        normalized_histogram(
            np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8),
            len(_BYTE_CLASS_PATTERNS),
            n_bytes,
        ),
        normalized_histogram(
            np.searchsorted(_LENGTH_BIN_EDGES, words.lengths, "right"),
            len(_LENGTH_BIN_EDGES) + 1,
            n_words,
        ),
        *(
            normalized_histogram(mask, 2, n_words)[:, 1:]
            for mask in (
                repeats_previous,
                repeated_trigram,
                _duplicate_mask(hashes, word_passage_ids),
            )
        ),
        normalized_histogram(
            (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS, n_words
        ),
    ]
    vectors = np.hstack(columns, dtype=np.float32)
    # The square root stabilizes variance, so low and high frequencies have similar sampling noise.
    vectors[:, SURFACE_FEATURE_SLICE] **= 0.5
    return vectors, offsets
