"""Fixtures for corpus directories, tokenizer files and reduced size limits."""

import pytest

from outskirts.llm.pieces import resolve_tokenizer_path
from outskirts.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.odd_corpus import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def tokenizer_path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Force the join strategies used for tables that are too large to broadcast."""
    monkeypatch.setattr("outskirts.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("outskirts.operators.joins.SHARD_ROWS", 10)
