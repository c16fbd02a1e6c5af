"""Test substring deduplication against brute-force window counts, and check the suffix index layout."""

import random
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.llm import repeats, suffixes
from outskirts.llm.repeats import (
    rebuild_documents,
    remove_duplicate_substrings,
    find_duplicate_spans,
    remove_spans,
)
from outskirts.llm.suffix_index import SuffixIndex
from outskirts.llm.suffixes import SuffixSamplingConfig, build_sorted_runs
from tests.llm import brute_force
from tests.llm.odd_corpus import generate_words
from tests.support import to_sorted_tuples, work_done

DOCS_SCHEMA = "doc_id long, text string"


def generate_overlapping_texts(seed: int, num_docs: int, width: int) -> dict[int, str]:
    """Generate texts that share substrings of about `width` bytes, plus one passage common to many of them."""
    rng = random.Random(seed)
    passage = " ".join(generate_words(0, width))
    texts = ["ab" * width, "\0" * width]
    while len(texts) < num_docs:
        fragments = [
            " ".join(generate_words(rng.random(), width // 2)),
            passage if rng.random() < 0.4 else "",
        ]
        for source in rng.choices(texts, k=3):
            fragments.append(
                source[
                    (start := rng.randrange(len(source))) : start
                    + rng.randint(width * 3 // 4, width + 3)
                ]
            )
        texts.append("".join(rng.sample(fragments, len(fragments))))
    return dict(zip(rng.sample(range(-900, 900), num_docs), texts))


def collect_spans(df, *columns):
    rows = to_sorted_tuples(
        df.selectExpr(
            "doc_id",
            "transform(removed, span -> array(span.start, span.end))",
            *columns,
        )
    )
    return [(doc_id, list(map(tuple, spans)), *rest) for doc_id, spans, *rest in rows]


@pytest.mark.parametrize(
    "sampling",
    [
        SuffixSamplingConfig(1, 1),
        SuffixSamplingConfig(9, 2),
        SuffixSamplingConfig(30, 30),
        SuffixSamplingConfig(200, 40),
    ],
)
def test_each_window_maps_to_one_suffix_and_equal_windows_share_a_prefix(
    monkeypatch, sampling
):
    monkeypatch.setattr(suffixes, "_WINDOWS_AT_ONCE", 333)
    texts = [
        None,
        "",
        *generate_overlapping_texts(0, 30, max(sampling.window, 4)).values(),
        "x" * (sampling.window - 1),
    ]
    (run,) = build_sorted_runs(np.arange(len(texts)), pa.array(texts), sampling)
    prefixes = run["head"].to_pylist()
    encoded_texts = [(text or "").encode() for text in texts]
    window_starts = []
    anchor_offsets = {}
    for prefix, row, position, lead, num_windows, *_ in to_sorted_tuples(pa.table(run)):
        assert encoded_texts[row][position : position + sampling.depth] == prefix
        for start in range(position - lead, position - lead + num_windows):
            assert (
                anchor_offsets.setdefault(
                    encoded_texts[row][start : start + sampling.window],
                    position - start,
                )
                == position - start
            )
            window_starts.append((row, start))
    window_counts = (len(text) - sampling.window + 1 for text in encoded_texts)
    assert sorted(window_starts) == [
        (row, start)
        for row, count in enumerate(window_counts)
        for start in range(count)
    ]
    assert prefixes == sorted(prefixes) and run["spare"].to_pylist().count(
        False
    ) == len(set(prefixes))


@pytest.mark.parametrize(
    ("width", "batches", "run_suffixes"),
    [(200, 2, 2000), (23, 3, 5), (4, 1, 30), (1, 1, 30)],
)
def test_deduplication_near_minimum_length_matches_brute_force(
    spark, monkeypatch, width, batches, run_suffixes
):
    monkeypatch.setattr(repeats, "RUN_SUFFIXES", run_suffixes)
    monkeypatch.setattr(repeats, "SEGMENT_BYTES", 100)
    texts = generate_overlapping_texts(width, 150, max(width, 4)) | {1000: "Q"}
    expected = brute_force.removed_spans(texts, width)
    assert (
        collect_spans(
            remove_duplicate_substrings(
                create_literal_df(spark, DOCS_SCHEMA, texts.items()), width, batches
            ),
            "kept",
        )
        == expected
    )
    assert any(spans for _, spans, _ in expected) and any(kept for *_, kept in expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        (1, "abcdXefgh"),
        (1, "abcdXefgh"),
        (2, "<abcdefgh>"),
        (3, "aaaaa"),
        (3, "a"),
        (4, "bbbb"),
        (5, None),
    ]
    rows += [
        (6, "12"),
        (7, "34"),
        (8, "1234"),
        (9, "xyzé"),
        (10, "xyzè"),
        (None, "abcd"),
    ]
    docs_df = create_literal_df(spark, DOCS_SCHEMA, rows).selectExpr(
        "*", "7 AS row", "8 AS removed", "9 AS kept"
    )
    assert collect_spans(remove_duplicate_substrings(docs_df, 4, 2), "kept", "row") == [
        (None, [], b"abcd", 7),
        (1, [(0, 4), (5, 9)], b"X", 7),
        (2, [(1, 9)], b"<>", 7),
        (3, [(0, 5)], b"", 7),
        *((doc_id, [], (text or "").encode(), 7) for doc_id, text in rows[5:10]),
        (9, [(0, 4)], b"\xa9", 7),
        (10, [(0, 4)], b"\xa8", 7),
    ]


def test_rebuild_documents_drops_only_fully_removed_characters(spark):
    text = "😀é€aè😁"
    byte_ranges = list(
        pairwise(accumulate((len(character.encode()) for character in text), initial=0))
    )
    boundary_sets = [
        boundaries
        for count in (0, 2, 4)
        for boundaries in combinations(range(byte_ranges[-1][1] + 1), count)
    ]
    spans = [
        list(zip(boundaries[::2], boundaries[1::2])) for boundaries in boundary_sets
    ]

    def get_remaining_text(removed_spans):
        removed_mask = [
            any(start <= char_start and char_end <= end for start, end in removed_spans)
            for char_start, char_end in byte_ranges
        ]
        return "".join(
            character
            for character, is_removed in zip(text, removed_mask)
            if not is_removed
        )

    docs_df = create_literal_df(
        spark,
        DOCS_SCHEMA,
        [(-2, None), (-1, ""), *((doc_id, text) for doc_id in range(len(spans)))],
    )
    spans_df = create_literal_df(
        spark,
        "doc_id long, removed array<struct<start int, end int>>",
        enumerate(spans),
    )
    actual = to_sorted_tuples(
        rebuild_documents(remove_spans(docs_df.selectExpr("*", "7 AS start"), spans_df))
    )
    assert actual == [
        (-2, None, 7),
        (-1, "", 7),
        *(
            (doc_id, get_remaining_text(doc_spans), 7)
            for doc_id, doc_spans in enumerate(spans)
        ),
    ]


def test_levels_merge_logarithmically_and_only_new_suffixes_are_shuffled(
    spark, tmp_path
):
    texts = {
        n: " ".join([*generate_words(n, 300), *generate_words(1000 + n % 70, 9)])
        for n in range(120)
    }
    docs_df = create_literal_df(spark, DOCS_SCHEMA, texts.items())
    path = tmp_path / "an index"
    level_sizes = []
    for batch_start in range(0, 120, 20):
        with work_done(spark) as metrics:
            index = SuffixIndex(spark, str(path), SuffixSamplingConfig(40, 16), 3).add(
                docs_df.filter(f"doc_id DIV 20 * 20 = {batch_start}")
            )
        assert metrics["shuffled"] <= index.levels[-1].suffixes + 8
        level_sizes.append(
            [
                round(level.suffixes / index.levels[-1].suffixes)
                for level in index.levels
            ]
        )
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1], [4, 1, 1]]
    assert collect_spans(find_duplicate_spans(docs_df, index)) == [
        row[:2] for row in brute_force.removed_spans(texts, 40) if row[1]
    ]
    buckets = [
        pq.read_table(file)["head"].to_pylist()
        for file in (path / index.levels[0].name).glob("*.parquet")
    ]
    assert len(buckets) == 3 and all(
        prefixes == sorted(prefixes) for prefixes in buckets
    )
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, str(path), SuffixSamplingConfig(40, 16), 4)


def test_failed_batch_does_not_match_itself_on_retry(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped on purpose")

    docs_df = create_literal_df(
        spark, DOCS_SCHEMA, [(1, " ".join(generate_words(0, 200)))]
    )
    index = SuffixIndex(spark, str(tmp_path), SuffixSamplingConfig(60, 30), 2)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr("outskirts.llm.suffix_index.publish_text", fail_publish)
        index.add(docs_df)
    assert (
        find_duplicate_spans(docs_df, index).isEmpty()
        and index.add(docs_df).matches().isEmpty()
        and len(index.levels) == 1
    )
