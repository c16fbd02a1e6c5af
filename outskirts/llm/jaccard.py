"""Exact near-duplicate clustering using an n-gram Jaccard similarity join over size-banded tiles.

Identical shingle sets are deduplicated, and the rest are assigned to tiles (`jaccard_tiles`). Within a
tile, hashed bitmaps give an upper bound on each overlap before the sorted sets are intersected
(`shingles`). Pairs that are already connected are skipped, so n near duplicates cost about n intersections.
"""

import math
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from xxhash import xxh3_128_digest

from outskirts.arguments import validate_count, validate_fraction
from outskirts.functions.sql import aggregate, with_columns, union_by_name
from outskirts.kernels.batches import to_numpy_columns, records
from outskirts.llm.corpus import deduplicate_by_id
from outskirts.llm.jaccard_tiles import (
    SimilarityConfig,
    prefilter_shingle_sets,
    assign_size_band_tiles,
)
from outskirts.llm.shingles import ComparisonCell, shingle_sets
from outskirts.llm.words import make_text_udf
from outskirts.operators.components import contract_edges, merge_partial_components
from outskirts.operators.joins import SizedFrame, lookup, store
from outskirts.sources.scratch import materialize

# Tiles above these limits are split into partitions, and a task compares at most two partitions.
PART_DOCUMENTS = 1024
PART_SHINGLES = 1 << 20
# Keep repartitioning while a cross-partition comparison would cost this many times more.
_REDEAL_FACTOR = 4


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id)` for each document in `(doc_id, text)`.

    A document's shingle set holds its distinct n-grams of `shingle_words` words, split on ASCII whitespace
    and with A to Z lowercased; a shorter text is a single shingle. Documents are linked if the Jaccard
    similarity of their sets is at least `threshold`, and `component_id` is the smallest id in the connected
    component. There are no false negatives; shingles are compared by their 64-bit hashes.

    Texts are never truncated. A null or blank text has no shingles and no links. Rows with the same id
    are deduplicated, keeping the greatest text. A row with a null id has no links and a null
    component. Other columns are ignored, and empty input produces empty output.
    """
    sizes, duplicates = _find_components(
        deduplicate_by_id(docs.select("doc_id", "text")), shingle_words, threshold
    )
    labelled = lookup(sizes, duplicates, ["doc_id"], "left")
    return labelled.selectExpr(
        "doc_id", "size AS n_shingles", "nvl(component, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, with all its columns.

    Rows with a blank text or a null id belong to no group and are kept.
    """
    docs = deduplicate_by_id(docs)
    _, duplicates = _find_components(
        docs.select("doc_id", "text"), shingle_words, threshold
    )
    return lookup(
        docs.select("doc_id", struct("*").alias("row")),
        duplicates,
        ["doc_id"],
        "left_anti",
    ).select("row.*")


def _find_components(
    docs: DataFrame, shingle_words: int, threshold: float
) -> tuple[DataFrame, SizedFrame]:
    """Return every document's set `size`, and the `component` of those that are not its smallest id."""
    validate_count(shingle_words=shingle_words)
    validate_fraction(threshold=threshold)
    config = SimilarityConfig(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    fingerprints = _compute_fingerprints(docs, shingle_words)
    linkable = fingerprints.filter("doc_id IS NOT NULL AND size > 0")
    exact_duplicates = _find_exact_duplicates(linkable)

    def drop_exact_duplicates(df: DataFrame) -> DataFrame:
        return lookup(
            df.filter("doc_id IS NOT NULL"), exact_duplicates, ["doc_id"], "left_anti"
        )

    sets = prefilter_shingle_sets(
        drop_exact_duplicates(docs),
        drop_exact_duplicates(linkable.select("doc_id", "size")),
        config,
    )
    groups = _cluster_tiles(
        assign_size_band_tiles(sets, config.threshold), sets, config.threshold
    )
    component_ids = store(aggregate(groups.rows, ["group"], "min(doc_id) AS component"))
    linked = store(
        lookup(groups.rows, component_ids, ["group"], spread="doc_id").selectExpr(
            "doc_id AS original", "component"
        )
    )
    labelled_exact_duplicates = lookup(
        exact_duplicates.rows, linked, ["original"], "left", spread="doc_id"
    )
    duplicates = union_by_name(
        linked.rows.filter("original != component").selectExpr(
            "original AS doc_id", "component"
        ),
        labelled_exact_duplicates.selectExpr(
            "doc_id", "nvl(component, original) AS component"
        ),
    )
    return fingerprints.select("doc_id", "size"), store(duplicates)


def _compute_fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Return `(doc_id, size, high, low)`: each shingle set's size and the two halves of its 128-bit digest."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, width))
        digests = np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64)
        return records(
            size=np.array([len(shingles) for shingles in sets]),
            high=digests[::2],
            low=digests[1::2],
        )

    fingerprint_udf = make_text_udf(fingerprint_batch, "size long, high long, low long")
    return materialize(
        docs.select("doc_id", fingerprint_udf("text").alias("print")).select(
            "doc_id", "print.*"
        )
    )


def _find_exact_duplicates(fingerprints: DataFrame) -> SizedFrame:
    """Return `(doc_id, original)` for documents with the same shingle set as a document with a smaller id."""
    digest_groups = aggregate(
        fingerprints, ["high", "low"], "min(doc_id) AS original", "count(*) AS members"
    )
    members = lookup(
        fingerprints,
        store(digest_groups.filter("members > 1").drop("members")),
        ["high", "low"],
        spread="doc_id",
    )
    return store(members.filter("doc_id != original").select("doc_id", "original"))


def _num_parts_sql(condition: str = "true") -> str:
    """Build SQL for the number of partitions needed by the tile members that match `condition`."""
    weight = f"least(greatest(1 / {PART_DOCUMENTS}, size / {PART_SHINGLES}), 1)"
    return f"ceil(sum(if({condition}, {weight}, 0)))"


def _cluster_tiles(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction
) -> SizedFrame:
    """Return `(doc_id, group)` for documents with at least one link.

    Documents are first compared within each partition of a tile. That fully resolves small tiles, and
    repartitioning a large tile connects its partitions at linear cost. Groups that remain disconnected
    are then compared across partitions.
    """
    partition_counts = store(aggregate(tiles, ["tile"], f"{_num_parts_sql()} AS parts"))
    tiles = lookup(tiles, partition_counts, ["tile"], spread="doc_id")
    links = _find_similar_pairs(
        _dealt(with_columns(tiles, group="doc_id"), 0), sets, threshold
    )
    groups = _groups(links)
    num_split_parts = (
        partition_counts.rows.filter("parts > 1").agg(F.sum("parts")).first()[0]
    )
    if not num_split_parts:
        return groups

    prev_num_cells = math.inf
    for seed in count(1):
        members = with_columns(
            lookup(tiles.filter("parts > 1"), groups, ["doc_id"], "left"),
            group="nvl(group, doc_id)",
        )
        cross_group_cells, num_cells = _build_cross_group_cells(members)
        if not num_cells:
            return groups
        if (
            num_cells <= _REDEAL_FACTOR * num_split_parts
            or num_cells > prev_num_cells / 2
        ):
            return _groups(
                union_by_name(
                    links, _find_similar_pairs(cross_group_cells, sets, threshold)
                )
            )
        links = union_by_name(
            links, _find_similar_pairs(_dealt(members, seed), sets, threshold)
        )
        groups, prev_num_cells = _groups(links), num_cells


def _dealt(members: DataFrame, seed: int) -> DataFrame:
    """Hash-partition each tile into cells, pairing each partition's hosts with its other members."""
    cell_expr = (
        f"struct(tile, pmod(xxhash64({seed}, tile, doc_id), parts) AS part) AS cell"
    )
    return members.selectExpr(
        cell_expr, "doc_id", "group", "host AS probe", "true AS target"
    )


def _build_cross_group_cells(members: DataFrame) -> tuple[DataFrame, int]:
    """Return cells that pair every host of a tile with every member of another group, and the cell count.

    Pairs within the tile's largest group (its `core`) are skipped by using two grids: non-core
    hosts against all members, and core hosts against non-core members that are not hosts.
    """
    group_sizes = aggregate(members, ["tile", "group"], "count(*) AS members")
    largest_groups = aggregate(
        group_sizes,
        ["tile"],
        "max(struct(members, group)).group AS core",
        "count(*) AS groups",
    )
    members = lookup(
        members,
        store(largest_groups.filter("groups > 1").drop("groups")),
        ["tile"],
        spread="doc_id",
    )
    roles_expr = """inline(array(
        (0, true, host AND group != core), (0, false, true),
        (1, true, host AND group = core), (1, false, NOT host AND group != core)
    )) AS (grid, probe, plays)"""
    grid_members = materialize(
        members.selectExpr("tile", "doc_id", "size", "group", roles_expr).filter(
            "plays"
        )
    )
    grids = aggregate(
        grid_members,
        ["tile", "grid"],
        f"{_num_parts_sql('probe')} AS height",
        f"{_num_parts_sql('NOT probe')} AS width",
    )
    grids = store(grids.filter("height > 0 AND width > 0"))
    replicated = lookup(
        grid_members, grids, ["tile", "grid"], spread="doc_id"
    ).selectExpr(
        "*",
        "pmod(xxhash64(doc_id), if(probe, height, width)) AS own",
        "explode(sequence(0L, if(probe, width, height) - 1)) AS other",
    )
    cell_expr = "struct(tile, grid, if(probe, own, other) AS down, if(probe, other, own) AS across) AS cell"
    cells = replicated.selectExpr(
        cell_expr, "doc_id", "group", "probe", "NOT probe AS target"
    )
    return cells, grids.rows.selectExpr("nvl(sum(height * width), 0)").first()[0]


def _find_similar_pairs(
    cells: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return links `(a, b)` that connect all similar probes and targets in each cell.

    A set may belong to many cells, so only its bitmap is shuffled at first. Its shingles are sent only to
    the cells where it still has a candidate match after the bitmap filter.
    """

    def filter_candidates(cell: pa.Table) -> pa.Table:
        return cell.filter(ComparisonCell(cell, threshold).hopeful()).drop_columns(
            ["size", "bitmap"]
        )

    def verify_candidates(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        ids, shingles = to_numpy_columns(cell, "doc_id", "shingles")
        pairs = np.array(
            list(ComparisonCell(cell, threshold).spanning_links(shingles)), int
        ).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    cell_keys = cells.schema["cell"].dataType.names
    members = store(cells.select("doc_id", "cell.*", "group", "probe", "target"))
    with_bitmaps = lookup(sets.drop("shingles"), members, ["doc_id"])
    candidates = lookup(
        sets,
        store(
            with_bitmaps.groupBy(*cell_keys).applyInArrow(
                filter_candidates, members.rows.schema
            )
        ),
        ["doc_id"],
    )
    return materialize(
        candidates.groupBy(*cell_keys).applyInArrow(verify_candidates, "a long, b long")
    )


def _groups(links: DataFrame) -> SizedFrame:
    """Return the connected components of `links` as `(doc_id, group)`, where `group` is the id of one member."""
    return store(
        merge_partial_components(contract_edges(links)).toDF("doc_id", "group")
    )
