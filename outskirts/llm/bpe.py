"""BPE encoding and decoding of whole texts, matching the output of the `tokenizers` library.

Texts are split into words by the tokenizer file's own normalizer and pre-tokenizer. Token ids are computed
from a trie of the distinct words in each batch (`bpe_trie`). No shuffle is required.
"""

import json
import re
from collections.abc import Callable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from outskirts.llm.bpe_trie import TrieBpe
from outskirts.llm.pieces import (
    PieceEncoder,
    distribute_tokenizer,
    supports_piecewise_encoding,
)
from outskirts.llm.words import lengths_to_offsets, slice_by_size, make_text_udf

# Size of each Python worker's cache of encoded words. A larger cache is faster and does not affect results.
CACHE_BYTES = 64 << 20

_IDS_PER_SLICE = 1 << 19
_TRIE_PIECES = 512
_ADDED_TOKEN_MATCH_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")
_EMPTY_VOCABULARY = {
    "added_tokens": [],
    "model": {"type": "BPE", "vocab": {}, "merges": []},
}


def encode_texts(
    docs: DataFrame, tokenizer_path: str, cache_bytes: int = CACHE_BYTES
) -> DataFrame:
    """Add an `ids` column with the token ids of `text`, without inserting special tokens, truncating or padding.

    A special token that appears literally in a text is mapped to its id. Each row is encoded independently
    and in full, and a null or empty text produces no ids. An existing `ids` column is replaced, all other
    columns pass through, and empty input produces an empty DataFrame.
    """
    get_encoder = distribute_tokenizer(
        docs.sparkSession,
        tokenizer_path,
        lambda content: build_trie_encoder(content, cache_bytes),
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each expression that reads `ids`.
    encode_udf = make_text_udf(
        lambda texts: get_encoder()(texts), "array<int>"
    ).asNondeterministic()
    return docs.withColumn("ids", encode_udf("text"))


def decode_ids(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a `decoded` column with the text for each row's `ids`, including special tokens.

    Null and unknown ids are skipped, and a null list is treated as empty. An existing `decoded` column is
    replaced, all other columns pass through, and empty input produces an empty DataFrame.
    """
    get_decoder = distribute_tokenizer(docs.sparkSession, tokenizer_path, table_decoder)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from map(
                get_decoder(), slice_by_size(ids, ids.value_lengths(), _IDS_PER_SLICE)
            )

    return docs.withColumn("decoded", decode("ids"))


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, cache_bytes: int = CACHE_BYTES
) -> DataFrame:
    """Apply `encode_texts` and then `decode_ids`, using one Python worker per task instead of two.

    Each row is processed independently and in full; a null or empty text produces no ids and decodes to an
    empty string. Existing `ids` and `decoded` columns are replaced, all other columns pass through, and
    empty input produces an empty DataFrame.
    """
    get_codec = distribute_tokenizer(
        docs.sparkSession,
        tokenizer_path,
        lambda content: (
            build_trie_encoder(content, cache_bytes),
            table_decoder(content),
        ),
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        encode, decode = get_codec()
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    round_trip_df = docs.withColumn(
        "ids",
        make_text_udf(
            round_trip, "ids array<int>, decoded string"
        ).asNondeterministic()("text"),
    )
    return round_trip_df.withColumns(
        {name: round_trip_df["ids"][name] for name in ("ids", "decoded")}
    )


def build_trie_encoder(content: str, cache_bytes: int = CACHE_BYTES) -> PieceEncoder:
    """Build an encoder from the JSON content of a tokenizer file."""
    spec = json.loads(content)
    if any(
        token[flag]
        for token in spec["added_tokens"]
        for flag in _ADDED_TOKEN_MATCH_FLAGS
    ):
        raise ValueError("need added tokens that match as they are written")
    model = TrieBpe(spec["model"])
    preprocessor = Tokenizer.from_str(json.dumps(spec | _EMPTY_VOCABULARY))
    normalize = (
        preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
    )
    pre_tokenize = (
        preprocessor.pre_tokenizer.pre_tokenize_str
        if preprocessor.pre_tokenizer
        else lambda text: [(text, None)]
    )
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    added_token_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
    )

    def split_words(text: str) -> list[str]:
        return (
            [word for word, _ in pre_tokenize(normalize(text)) if word] if text else []
        )

    letter_map = (
        _build_latin1_letter_map(split_words)
        if supports_piecewise_encoding(spec) and not any(map(str.isalpha, added_tokens))
        else {}
    )
    letters = "".join(map(chr, letter_map)).strip()
    is_plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch

    def split_piece(piece: str) -> list[str | int]:
        """Split a piece into words, interleaved with the ids of any added tokens."""
        if is_plain_word(piece):
            return [piece.translate(letter_map)]
        first, *rest = added_token_pattern.split(piece)
        segments = split_words(first)
        for token, text in batched(rest, 2):
            segments += [added_tokens[token], *split_words(text)]
        return segments

    def encode(pieces: list[str]) -> Iterator[list[int]]:
        # Batching bounds the size of each trie. Pieces arrive sorted, so those in one batch share prefixes.
        for batch in batched(pieces, _TRIE_PIECES):
            segments_per_piece = list(map(split_piece, batch))
            ids = model.encode(
                segment
                for segment in chain.from_iterable(segments_per_piece)
                if isinstance(segment, str)
            )
            ids |= {token_id: [token_id] for token_id in added_tokens.values()}
            for segments in segments_per_piece:
                yield (
                    ids[segments[0]]
                    if len(segments) == 1
                    else [token_id for segment in segments for token_id in ids[segment]]
                )

    return PieceEncoder(spec, encode, cache_bytes)


def _build_latin1_letter_map(split_words: Callable[[str], list[str]]) -> dict[int, str]:
    """Map a leading space, and each Latin-1 letter that does not split a word, to its `split_words` output.

    These letters never combine with each other, so a word made of them can be translated with this table alone.
    """
    words_by_code = {
        code: split_words(f"a{chr(code)}a")
        for code in range(256)
        if chr(code).isalpha()
    }
    letter_map = {
        code: words[0][1:-1] for code, words in words_by_code.items() if len(words) == 1
    }
    return letter_map | {ord(" "): split_words(" a")[0][:-1]}


def _build_byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Printable bytes are unchanged, and the rest are numbered from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }


def table_decoder(content: str) -> Callable[[pa.ListArray], pa.Array]:
    """Build a lookup-table decoder from the JSON content of a tokenizer file.

    If the file specifies no decoder, tokens are joined with spaces.
    """
    spec = json.loads(content)
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(
            f"need a byte-level decoder or none, got {spec['decoder']['type']}"
        )
    alphabet, separator = (
        (_build_byte_alphabet(), b"") if spec["decoder"] else ({}, b" ")
    )

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )

    vocabulary = spec["model"]["vocab"] | {
        token["content"]: token["id"] for token in spec["added_tokens"]
    }
    bytes_by_id = {
        token_id: token_to_bytes(token) for token, token_id in vocabulary.items()
    }
    lookup_table = pa.array(
        [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
        pa.binary(),
    )
    is_token = lookup_table.is_valid().to_numpy(zero_copy_only=False)

    def decode(rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy()
        is_known = is_token[ids.clip(-1, len(lookup_table) - 1)]
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), lookup_table.take(ids[is_known])
            ),
            separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return decode
