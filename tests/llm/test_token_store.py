"""Test the byte/bit-plane shard format and the token store."""

import io

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from outskirts.functions.sql import create_literal_df
from outskirts.llm.plane_format import (
    DOCUMENT_DTYPE,
    ShardReader,
    ShardWriter,
    split_planes,
)
from outskirts.llm.token_store import read_token_store, write_token_store
from tests.support import to_sorted_tuples


def shard(token_ids: np.ndarray, ids_per_block: int, plane_bits: int) -> bytes:
    batches = [
        (np.array([(0, True, len(part))], DOCUMENT_DTYPE), part.astype("<u4"))
        for part in np.array_split(token_ids, 3)
    ]
    return b"".join(ShardWriter(ids_per_block, plane_bits, level=3).content(batches))


def code_points(texts):
    return pa.array(
        [list(map(ord, text or "")) for text in texts.to_pylist()], pa.list_(pa.int32())
    )


def test_split_planes_produces_byte_or_bit_planes():
    assert split_planes(np.array([0x0102, 0x0003]), 8) == [b"\x02\x03", b"\x01\x00"]
    assert split_planes(np.array([0b01, 0b11, 0b10]), 1) == [
        bytes([0b11000000]),
        bytes([0b01100000]),
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("limit", [1, 2, 257, 50_257, 2**32])
def test_token_ranges_round_trip(plane_bits, limit):
    token_ids = np.random.default_rng(limit).integers(0, limit, 1003)
    reader = ShardReader(io.BytesIO(shard(token_ids, 100, plane_bits)))
    assert reader.chunks["n_ids"].tolist() == [100] * 10 + [3]
    for start, stop in [
        (0, 1003),
        (0, 0),
        (99, 101),
        (100, 200),
        (555, 556),
        (1000, 1003),
    ]:
        assert reader.ids(start, stop).tolist() == token_ids[start:stop].tolist()


def test_planes_compress_better_than_raw_token_ids():
    token_ids = np.random.default_rng(0).integers(0, 50_000, 200_000)
    assert len(shard(token_ids, 1 << 16, 8)) < 0.9 * len(
        zstandard.compress(token_ids.astype("<u4").tobytes())
    )


def test_corruption_is_detected_and_isolated_to_its_chunk():
    # The corruption is synthetic, injected for this test.
    content = bytearray(shard(np.arange(200), 100, 8))
    content[40] ^= 1
    reader = ShardReader(io.BytesIO(content))
    assert reader.ids(100, 200).tolist() == list(range(100, 200))
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(io.BytesIO(content[:-1]))


def test_documents_are_sorted_by_id_across_shards(spark, tmp_path):
    rows = [(n * 7 % 40, "ab" * (n % 5), "x") for n in range(40)]
    rows += [(None, "é", "x"), (50, None, "x")] + [(51, "z", "x")] * 2
    docs_df = create_literal_df(spark, "doc_id long, text string, start string", rows)
    write_token_store(
        docs_df,
        str(tmp_path),
        code_points,
        end_id=2**32 - 1,
        shards=4,
        block_ids=8,
        plane_bits=1,
    )
    expected, start = [], 0
    for doc_id, text, _ in to_sorted_tuples(rows):
        token_ids = np.array([*map(ord, text or ""), 2**32 - 1], "<u4")
        expected.append((doc_id, start, len(token_ids), token_ids.tobytes()))
        start += len(token_ids)
    assert to_sorted_tuples(read_token_store(spark, str(tmp_path))) == expected
    assert to_sorted_tuples(read_token_store(spark, str(tmp_path), 30, 90)) == [
        row for row in expected if 30 <= row[1] < 90
    ]
    assert len(list(tmp_path.glob("*.planes"))) == 4
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), code_points, end_id=0)


def test_shard_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("outskirts.llm.token_store.TASK_BYTES", 1000)
    write_token_store(
        spark.range(200).selectExpr("id AS doc_id", "space(99) AS text"),
        str(tmp_path),
        code_points,
        0,
    )
    assert len(list(tmp_path.glob("*.planes"))) == 20
