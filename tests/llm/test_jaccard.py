"""Test the Jaccard similarity join against brute force, including with split tiles and broadcasts disabled."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.llm import jaccard, jaccard_tiles, shingles
from outskirts.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from outskirts.operators.joins import lookup
from tests.llm import brute_force
from tests.llm.odd_corpus import BASE_WORDS, replace_words, generate_words
from tests.support import assert_same_rows, to_sorted_tuples

DOCS_SCHEMA = "doc_id long, text string"


def generate_near_duplicate_texts(seed: int) -> dict[int, str]:
    """Generate texts by random substitutions, deletions and insertions, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(12):
        variants = [generate_words(cluster_id, rng.choice([3, 8, 12, 30, 60, 150]))]
        for _ in range(rng.choice([3, 10, 50])):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words) + 1)
            n_deleted, n_inserted = rng.choices(range(len(words) // 4 + 2), k=2)
            words[position : position + n_deleted] = generate_words(
                rng.randrange(5), n_inserted
            )
            variants.append(words)
        texts += map(" ".join, variants)
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold"), [(5, Fraction(3, 4)), (2, Fraction(2, 5))]
)
def test_groups_match_brute_force_when_tiles_are_split(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard, "PART_DOCUMENTS", 3)
    monkeypatch.setattr(jaccard_tiles, "RARE_HOLDERS", 2)
    texts = generate_near_duplicate_texts(width)
    groups_df = near_duplicate_groups(
        create_literal_df(spark, DOCS_SCHEMA, texts.items()), width, float(threshold)
    )
    assert_same_rows(
        groups_df, brute_force.near_duplicate_groups(texts, width, threshold)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_similarity_threshold_is_inclusive_at_every_document_size(spark):
    texts = {}
    for n in range(1, 40):
        words = [f"{n}-{i}" for i in range(4 * n + 4)]
        texts |= {
            3 * n: " ".join(words),
            3 * n + 1: " ".join(words[n:]),
            3 * n + 2: " ".join(words[: -n - 1]),
        }
    groups_df = near_duplicate_groups(
        create_literal_df(spark, DOCS_SCHEMA, texts.items())
    )
    assert to_sorted_tuples(groups_df, "doc_id", "component_id") == [
        (n, n - (n % 3 == 1)) for n in texts
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    text = " ".join(BASE_WORDS)
    near_duplicate = " ".join(replace_words(BASE_WORDS, 9))
    rows = [
        (1, text, 1, 1),
        (1, text, 1, 1),
        (2, near_duplicate, 2, 2),
        (3, "a", 3, 3),
        (3, "b", 4, 4),
        (4, "B", 5, 5),
    ]
    rows += [(5, None, 6, 6), (5, None, 6, 6), (6, "", 7, 7), (None, text, 8, 8)]
    docs = create_literal_df(spark, f"{DOCS_SCHEMA}, component int, row int", rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and to_sorted_tuples(
        deduped_df, "row"
    ) == [(1,), (4,), (6,), (7,), (8,)]


def generate_overlapping_sets(n_sets, n_shared, n_unique):
    rng = np.random.default_rng(0)
    shared_hashes = rng.integers(-(2**63), 2**63, n_shared)
    return [
        np.sort(np.append(shared_hashes, rng.integers(-(2**63), 2**63, n_unique)))
        for _ in range(n_sets)
    ]


def test_bitmap_bound_never_underestimates_overlap():
    sets = [*generate_overlapping_sets(20, 50, 9), *generate_overlapping_sets(20, 3, 1)]
    bitmaps = shingles.align_bitmaps(list(map(shingles.bitmap, sets)))
    for a, b in np.ndindex(40, 40):
        hamming_distance = int(np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum())
        assert (len(sets[a]) + len(sets[b]) - hamming_distance) // 2 >= len(
            np.intersect1d(sets[a], sets[b])
        )


@pytest.mark.parametrize(
    ("own", "links", "intersections"), [(5, 299, 299), (120, 0, 0)]
)
def test_tile_comparison_avoids_all_pairs_intersection(
    monkeypatch, own, links, intersections
):
    overlap_calls = []
    original_overlap = shingles.overlap
    all_true = np.ones(300, bool)
    monkeypatch.setattr(
        shingles,
        "overlap",
        lambda a, b: overlap_calls.append(1) or original_overlap(a, b),
    )
    sets = generate_overlapping_sets(300, 200, own)
    columns = {
        "size": list(map(len, sets)),
        "bitmap": list(map(shingles.bitmap, sets)),
        "group": np.arange(300),
    }
    cell = shingles.ComparisonCell(
        pa.table(columns | {"probe": all_true, "target": all_true}), Fraction(3, 4)
    )
    assert set(cell.hopeful()) == {links > 0}
    assert (len(list(cell.spanning_links(sets))), len(overlap_calls)) == (
        links,
        intersections,
    )


def test_bitmap_filter_prunes_templated_documents_before_shingle_lookup(
    spark, monkeypatch
):
    def counting_lookup(df, table, *args, **kwargs):
        if "bitmap" in df.columns:
            lookup_row_counts["shingles" in df.columns] += table.count
        return lookup(df, table, *args, **kwargs)

    lookup_row_counts = Counter()
    rng = random.Random(0)
    monkeypatch.setattr(jaccard, "lookup", counting_lookup)
    monkeypatch.setattr(jaccard, "PART_DOCUMENTS", 40)
    texts = [
        [
            word
            for slot in range(24)
            for word in generate_words(4 * slot + rng.randrange(4), 8)
        ]
        for _ in range(400)
    ]
    texts = dict(
        enumerate(
            map(
                " ".join,
                [*texts, replace_words(texts[0], 9), replace_words(texts[1], 50, 90)],
            )
        )
    )
    groups_df = near_duplicate_groups(
        create_literal_df(spark, DOCS_SCHEMA, texts.items())
    )
    assert_same_rows(groups_df, brute_force.near_duplicate_groups(texts))
    assert 4 <= lookup_row_counts[True] < lookup_row_counts[False] / 100
