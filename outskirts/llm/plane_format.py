"""The `.planes` file format: blocks of token ids, transposed into separately compressed byte or bit planes.

The high bits of token ids are mostly zero and the low bits are nearly random, so they compress better
separately. All numbers are little-endian.

    magic | planes of chunk 0 | planes of chunk 1 | ... | documents | chunk index | trailer

A plane is one zstandard frame holding the same byte or bit of every id in a block. Planes are stored least
significant first, and all-zero high planes are omitted. The document table (`DOCUMENT_DTYPE`) and the chunk
index (`CHUNK_DTYPE`) are one frame each, and the trailer stores their offsets.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import zstandard

from outskirts.llm.words import lengths_to_offsets

MAGIC = b"IDPLANE1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<i8")])
CHUNK_DTYPE = np.dtype(
    [("offset", "<i8"), ("n_ids", "<i8"), ("plane_sizes", "<u4", 32)]
)
# Document table offset, chunk index offset, ids per block, bits per plane, magic.
_TRAILER_FORMAT = "<qqqq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


def split_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Transpose 32-bit ids into as many byte or bit planes as the largest id requires."""
    used_bits = int(ids.max()).bit_length()
    id_bytes = ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    byte_planes = np.ascontiguousarray(id_bytes.T[: (used_bits + 7) // 8])
    if plane_bits == 8:
        return [plane.tobytes() for plane in byte_planes]
    return [
        np.packbits(byte_planes[bit // 8] >> bit % 8 & 1).tobytes()
        for bit in range(used_bits)
    ]


def join_planes(planes: Iterable[bytes], count: int, plane_bits: int) -> np.ndarray:
    """Reconstruct `count` ids from their planes. This is the inverse of `split_planes`."""
    id_bytes = np.zeros((count, 4), np.uint8)
    for index, plane in enumerate(np.frombuffer(plane, np.uint8) for plane in planes):
        if plane_bits == 8:
            id_bytes[:, index] = plane
        else:
            id_bytes[:, index // 8] |= np.unpackbits(plane, count=count) << index % 8
    return id_bytes.view("<u4").ravel()


class ShardWriter:
    """Serializes documents to one file. Keeps all document lengths in memory, but buffers only about one batch of ids."""

    def __init__(self, block_ids: int, plane_bits: int, level: int):
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._compress = zstandard.ZstdCompressor(level, write_checksum=True).compress
        self._chunks: list[tuple] = []
        self._position = len(MAGIC)
        self.documents = np.zeros(0, DOCUMENT_DTYPE)

    def content(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[bytes]:
        """Yield the file's bytes, given batches of `DOCUMENT_DTYPE` rows and their concatenated token ids."""
        yield MAGIC
        document_batches = [self.documents]
        buffer = np.zeros(0, "<u4")
        for documents, ids in batches:
            document_batches.append(documents)
            buffer = np.concatenate([buffer, ids])
            while len(buffer) >= self._block_ids:
                yield self._chunk(buffer[: self._block_ids])
                buffer = buffer[self._block_ids :]
        if len(buffer):
            yield self._chunk(buffer)
        self.documents = np.concatenate(document_batches)
        yield (documents_frame := self._compress(self.documents.tobytes()))
        yield self._compress(np.array(self._chunks, CHUNK_DTYPE).tobytes())
        index_offset = self._position + len(documents_frame)
        yield struct.pack(
            _TRAILER_FORMAT,
            self._position,
            index_offset,
            self._block_ids,
            self._plane_bits,
            MAGIC,
        )

    def _chunk(self, ids: np.ndarray) -> bytes:
        frames = [
            self._compress(plane) for plane in split_planes(ids, self._plane_bits)
        ]
        sizes = [len(frame) for frame in frames]
        self._chunks.append((self._position, len(ids), sizes + [0] * (32 - len(sizes))))
        self._position += sum(sizes)
        return b"".join(frames)


class ShardReader:
    """Random-access reader that decompresses only the chunks covering the requested range of token ids."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompress = zstandard.ZstdDecompressor().decompress
        trailer_offset = stream.seek(0, 2) - _TRAILER_BYTES
        trailer = (
            self._read(trailer_offset, _TRAILER_BYTES) if trailer_offset > 0 else b""
        )
        if not trailer.endswith(MAGIC):
            raise ValueError("not a complete .planes file")
        documents_offset, index_offset, self._block_ids, self._plane_bits, _ = (
            struct.unpack(_TRAILER_FORMAT, trailer)
        )
        self.documents = np.frombuffer(
            self._decompress(
                self._read(documents_offset, index_offset - documents_offset)
            ),
            DOCUMENT_DTYPE,
        )
        self.chunks = np.frombuffer(
            self._decompress(self._read(index_offset, trailer_offset - index_offset)),
            CHUNK_DTYPE,
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)

    def _block(self, chunk: np.void) -> np.ndarray:
        plane_offsets = lengths_to_offsets(np.trim_zeros(chunk["plane_sizes"])).tolist()
        data = self._read(int(chunk["offset"]), plane_offsets[-1])
        planes = (
            self._decompress(data[start:stop])
            for start, stop in zip(plane_offsets, plane_offsets[1:])
        )
        return join_planes(planes, int(chunk["n_ids"]), self._plane_bits)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)` in the file."""
        first_chunk, offset_in_chunk = divmod(start, self._block_ids)
        blocks = map(
            self._block, self.chunks[first_chunk : -(-stop // self._block_ids)]
        )
        return np.concatenate([np.zeros(0, "<u4"), *blocks])[
            offset_in_chunk : offset_in_chunk + stop - start
        ]
