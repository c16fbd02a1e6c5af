"""Batch tokenization that splits texts into pieces and encodes each distinct piece only once."""

import gc
import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from outskirts.llm.words import build_byte_class_table, split_bytes, concat_text_bytes

# Maps an array of texts to an array of token id lists.
Encoder = Callable[[pa.Array], pa.ListArray]

_CACHE_CHUNKS = 256

_SPACE = build_byte_class_table(rb"[ \t\r\n]")
_LETTER = build_byte_class_table(rb"[A-Za-z]")
_PUNCTUATION = build_byte_class_table(rb"[!-/:-@]")
_WHITESPACE_LEAD_BYTES = build_byte_class_table(rb"[\x09-\x0D\x1C-\x20\xC2\xE1-\xE3]")

# Tokenizer steps that never depend on context across piece boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. `directory` defaults to the `TOKENIZER_DIR` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def distribute_tokenizer[T](
    spark: SparkSession, path: str, build: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer file and return a getter that lazily calls `build(content)` once per executor process."""
    broadcast = spark.sparkContext.broadcast(
        {"content": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["content"])
        return cache["built"]

    return get_or_build


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def supports_piecewise_encoding(spec: dict) -> bool:
    """Return whether encoding piece by piece is guaranteed to match encoding the full text (see `PieceEncoder`)."""
    normalizers = _steps(spec["normalizer"], "normalizers")
    pre_tokenizers = _steps(spec["pre_tokenizer"], "pretokenizers")
    for token in spec["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["normalized"]
            or token["content"].split() != [token["content"]]
        ):
            return False
    if not pre_tokenizers or any(
        step != _WORD_SPLIT and step["type"] != "ByteLevel" for step in pre_tokenizers
    ):
        return False
    if any(step.get("add_prefix_space") for step in pre_tokenizers):
        return False
    if pre_tokenizers[0] == _WORD_SPLIT:
        return all(step in _LOCAL_NORMALIZERS for step in normalizers)
    return pre_tokenizers[0].get("use_regex", True) and not normalizers


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Pause garbage collection. Encoding creates many small objects but no cycles, and each GC pass would scan everything cached."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


class PieceEncoder:
    """An `Encoder` that caches up to `cache_bytes` of encoded pieces and calls `encode` only on cache misses, in sorted order.

    A piece starts at the last whitespace character before a word, or at punctuation that follows a letter.
    If the tokenizer described by `spec` is not known to split at these boundaries, each text is a single piece.
    """

    def __init__(
        self,
        spec: dict,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        cache_bytes: int,
    ):
        self._encode = encode
        self.cache_bytes = cache_bytes
        self._known = pa.schema(
            {"piece": pa.binary(), "ids": pa.binary()}
        ).empty_table()
        # Never split inside an added token, or just before one, where whitespace is encoded separately from what follows.
        added_bytes = "".join(
            token["content"] for token in spec["added_tokens"]
        ).encode()
        added_first_bytes = {
            token["content"].encode()[0] for token in spec["added_tokens"]
        }
        begins_word = bytes(
            not _WHITESPACE_LEAD_BYTES[byte] and byte not in added_first_bytes
            for byte in range(256)
        )
        ends_word = bytes(
            _PUNCTUATION[byte] and byte not in added_bytes for byte in range(256)
        )
        self._classes = (
            (_SPACE, begins_word, _LETTER, ends_word)
            if supports_piecewise_encoding(spec)
            else [bytes(256)] * 4
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = concat_text_bytes(texts)
        is_space, begins_word, is_letter, ends_word = (
            np.frombuffer(data.translate(table), bool) for table in self._classes
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_space[:-1] & begins_word[1:]
        is_boundary[1:-1] |= is_letter[:-1] & ends_word[1:]
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = split_bytes(data, piece_offsets).dictionary_encode()
        with _gc_disabled():
            id_bytes, id_byte_offsets = concat_text_bytes(
                self._packed(pieces.dictionary.cast(pa.binary())).take(pieces.indices)
            )
        offsets = id_byte_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(id_bytes, np.int32)
        )

    def _packed(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece as packed bytes, encoding and caching any new pieces."""
        # Build the hash table on the few requested pieces and probe it with the many cached ones, so it fits in the CPU cache.
        positions = pc.index_in(self._known["piece"], value_set=distinct_pieces)
        is_miss = np.ones(len(distinct_pieces), bool)
        is_miss[hit_indices := positions.drop_null().to_numpy()] = False
        miss_indices = np.flatnonzero(is_miss)[
            pc.sort_indices(distinct_pieces.filter(is_miss)).to_numpy()
        ]
        new_pieces = distinct_pieces.take(miss_indices)
        texts = [
            piece.decode(errors="replace")
            for piece in new_pieces.to_numpy(zero_copy_only=False)
        ]
        encoded = pa.array(list(self._encode(texts)), pa.list_(pa.int32()))
        new_ids = split_bytes(
            encoded.values.to_numpy(), 4 * encoded.offsets.to_numpy()
        ).cast(pa.binary())
        packed = pa.concat_arrays(
            [*self._known["ids"].filter(positions.is_valid()).chunks, new_ids]
        )

        self._known = pa.concat_tables(
            [self._known, pa.table({"piece": new_pieces, "ids": new_ids})]
        )
        while (
            self._known.nbytes > self.cache_bytes
            or self._known["ids"].num_chunks > _CACHE_CHUNKS
        ):
            # Evict the newer half, since frequent pieces tend to be seen early.
            batches = self._known.to_batches()
            self._known = pa.Table.from_batches(
                batches[: len(batches) // 2], self._known.schema
            )
        return packed.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def build_huggingface_encoder(spark: SparkSession, path: str) -> Encoder:
    """Build a full-text encoder using the `tokenizers` library, with no added special tokens, truncation or padding."""

    def build_encoder(content: str) -> PieceEncoder:
        # A Spark task gets one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(pieces: list[str]) -> Iterable[list[int]]:
            for batch in batched(pieces, 4096):
                yield from (
                    encoding.ids
                    for encoding in tokenizer.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                )

        return PieceEncoder(json.loads(content), encode, cache_bytes=40 << 20)

    get_encoder = distribute_tokenizer(spark, path, build_encoder)
    return lambda texts: get_encoder()(texts)
