"""Tests for trie-based BPE and batch tokenization, using the `tokenizers` library as the reference."""

import json
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from outskirts.functions.sql import create_literal_df
from outskirts.llm.bpe import (
    decode_ids,
    encode_and_decode,
    encode_texts,
    table_decoder,
    build_trie_encoder,
)
from outskirts.llm.bpe_trie import TrieBpe
from tests.llm.odd_corpus import TEXTS
from tests.support import to_sorted_tuples

FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\u0085\x1c'.!<1éΣİ中😀\u0301",
    "  ",
    "'s",
    "the",
    "A",
    "aa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def codec(tokenizer_path):
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return (
        Tokenizer.from_str(tokenizer_json),
        build_trie_encoder(tokenizer_json),
        table_decoder(tokenizer_json),
    )


def assert_matches_reference_tokenizer(codec, texts):
    reference, encode, decode = codec
    ids = encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert ids.to_pylist() == [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_edge_case_texts_match_reference(codec):
    assert_matches_reference_tokenizer(codec, [*TEXTS, "a" * 50_001])


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_arbitrary_texts_match_reference(codec, texts):
    assert_matches_reference_tokenizer(codec, texts)


def test_cache_eviction_does_not_change_output(codec, monkeypatch):
    monkeypatch.setattr(codec[1], "cache_bytes", 300)
    for text in TEXTS[5:15]:
        assert_matches_reference_tokenizer(codec, [text])


def test_texts_are_not_split_when_normalizer_can_match_across_spaces(tokenizer_path):
    spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer_json = json.dumps(
        spec
        | {
            "normalizer": {
                "type": "Replace",
                "pattern": {"String": "one two"},
                "content": "3",
            }
        }
    )
    assert_matches_reference_tokenizer(
        (
            Tokenizer.from_str(tokenizer_json),
            build_trie_encoder(tokenizer_json),
            table_decoder(tokenizer_json),
        ),
        TEXTS[:10],
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_bytes(codec):
    reference, _, decode = codec
    token_ids = pa.array(
        [None, [], [None, 5, 10**6, -3], [160, 161, 5]], pa.list_(pa.int32())
    )
    assert decode(token_ids).to_pylist() == [
        "",
        "",
        reference.decode([5]),
        reference.decode([160, 161, 5]),
    ]


@pytest.mark.parametrize("seed", range(25))
def test_all_short_words_match_reference_with_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        if "".join(pair := (rng.choice(tokens), rng.choice(tokens))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    words = [
        "".join(letters)
        for length in range(1, 10)
        for letters in product("ab", repeat=length)
    ] + ["a?b", "?"]
    reference = BPE(vocabulary, merges)
    expected = {
        word: [token.id for token in reference.tokenize(word)] for word in words
    }
    assert TrieBpe({"vocab": vocabulary, "merges": merges}).encode(words) == expected


def test_shared_prefix_is_traversed_once(monkeypatch):
    model = TrieBpe({"vocab": {"a": 0, "b": 1, "c": 2}, "merges": []})
    steps = []

    class StepSpy:
        def __getitem__(self, tail):
            steps.append(tail)
            return model._step(tail)

    monkeypatch.setattr(model, "_steps", StepSpy())
    model.encode(["a" * 100 + suffix for suffix in ("", "b", "c", "bc")])
    assert len(steps) == 103


def test_rejects_unsupported_models():
    vocabulary = {"a": 0, "aa": 1, "aaa": 2}
    with pytest.raises(ValueError, match="comes before"):
        TrieBpe({"vocab": vocabulary, "merges": ["aa a", "a a"]})
    with pytest.raises(ValueError, match="dropout"):
        TrieBpe({"vocab": vocabulary, "merges": [], "dropout": 0.1})


def test_preserves_rows_and_other_columns_and_encodes_once(
    spark, tokenizer_path, codec, capsys
):
    rows = [("A b", "x", 0, 1)] * 2 + [[None] * 4]
    docs = create_literal_df(
        spark, "text string, ids string, decoded int, other int", rows
    )
    decoded = decode_ids(encode_texts(docs, tokenizer_path), tokenizer_path)
    ids = codec[0].encode("A b").ids
    assert to_sorted_tuples(decoded) == [
        (None, [], "", None),
        *[("A b", ids, codec[0].decode(ids), 1)] * 2,
    ]
    assert to_sorted_tuples(
        encode_and_decode(docs, tokenizer_path)
    ) == to_sorted_tuples(decoded)
    decoded.explain()
    assert capsys.readouterr().out.count("apply(text") == 1


@pytest.mark.parametrize("cache_bytes", [0, 1 << 20])
def test_all_latin_character_pairs_match_reference(tokenizer_path, cache_bytes):
    chars = [*map(chr, range(0x20, 0x100)), "\u0301", "\u030c"]
    texts = [
        separator.join(first + second for second in chars)
        for first in chars
        for separator in (" ", "\n")
    ]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(tokenizer_path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    encode = build_trie_encoder(
        Path(tokenizer_path).read_text(encoding="utf-8"), cache_bytes
    )
    assert encode(pa.array(texts[::3])).to_pylist() == expected[::3]
    assert encode(pa.array(texts)).to_pylist() == expected
