"""Shingle sets as sorted arrays of 64-bit hashes, and pairwise comparison of the sets within one tile."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from outskirts.kernels.batches import to_numpy_columns
from outskirts.llm.words import NON_SPACE, tokenize, hash_ngrams, concat_text_bytes

_BITS_PER_SHINGLE = 3


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's lowercased `width`-word shingles.

    A text with fewer words yields a single shingle, and a text with no words yields an empty set.
    """
    data, offsets = concat_text_bytes(texts)
    words = tokenize(data.lower(), offsets, NON_SPACE)
    word_hashes = words.hashes()
    shingle_hashes = hash_ngrams(word_hashes, width).view(np.int64)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]
        elif end > start:
            yield hash_ngrams(word_hashes[start:end], end - start).view(np.int64)
        else:
            yield shingle_hashes[:0]


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a set's bitmap signature by toggling the bit that each shingle hashes to. Its length is a power of two.

    Shared shingles toggle the same bits, so the Hamming distance between two signatures is at most the
    size of their sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    num_bits = max(1 << (len(shingles) * _BITS_PER_SHINGLE).bit_length(), 64)
    return np.packbits(
        np.bincount(shingles % num_bits, minlength=num_bits) & 1
    ).tobytes()


def align_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """Stack bitmaps as rows of 64-bit words. XOR-folding longer ones is equivalent to building them at the shortest length."""
    num_words = min(map(len, bitmaps)) // 8
    return np.stack(
        [
            np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, num_words))
            for bits in bitmaps
        ]
    )


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return int(np.count_nonzero(b.take(np.searchsorted(b, a), mode="clip") == a))


class ComparisonCell:
    """Compares each probe set with each target set, given rows of `(size, bitmap, group, probe, target)`.

    `group` identifies sets already known to be connected. A pair is a candidate only if it is not yet
    connected and passes the size and bitmap filters.
    """

    def __init__(self, members: pa.Table, threshold: Fraction):
        self._sizes, groups, self._probes, self._targets = to_numpy_columns(
            members, "size", "group", "probe", "target"
        )
        self._groups = groups.copy()
        self._signatures = align_bitmaps(members["bitmap"].to_pylist())
        self._part = threshold.numerator
        self._whole = threshold.numerator + threshold.denominator

    def hopeful(self) -> np.ndarray:
        """Return a boolean mask of the sets that appear in any candidate pair. Does not require the shingles."""
        is_candidate = np.zeros(len(self._sizes), bool)
        for probe, candidates, _ in self._candidates():
            is_candidate[candidates], is_candidate[probe] = (
                True,
                is_candidate[probe] or len(candidates) > 0,
            )
            if is_candidate.all():
                break
        return is_candidate

    def spanning_links(self, sets: Sequence[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the similarity graph, skipping pairs that are already connected."""
        groups = self._groups
        for probe, candidates, min_overlap in self._candidates():
            while len(candidates):
                target, candidates = candidates[0], candidates[1:]
                if overlap(sets[probe], sets[target]) >= min_overlap[target]:
                    groups[groups == groups[target]] = groups[probe]
                    candidates = candidates[groups[candidates] != groups[probe]]
                    yield probe, target

    def _candidates(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe, its candidate targets, and the minimum overlap it requires with each set."""
        sizes = self._sizes
        groups = self._groups
        targets = self._targets
        probed = np.zeros(len(self._sizes), bool)
        for probe in np.flatnonzero(self._probes):
            min_overlap = -(-(sizes + sizes[probe]) * self._part // self._whole)
            size_mask = np.minimum(sizes, sizes[probe]) >= min_overlap
            candidates = np.flatnonzero(
                targets
                & size_mask
                & (groups != groups[probe])
                & ~(probed & targets[probe])
            )
            probed[probe] = True
            hamming = np.bitwise_count(
                self._signatures[candidates] ^ self._signatures[probe]
            ).sum(axis=1, dtype=np.int64)
            yield probe, candidates[
                (sizes[candidates] + sizes[probe] - hamming) // 2
                >= min_overlap[candidates]
            ], min_overlap
