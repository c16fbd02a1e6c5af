"""Candidate generation for the Jaccard join: exact filters that assign documents to size-banded tiles.

Comparing all pairs in a size band is quadratic in the corpus size. Two similar sets must share one of
their first few shingles under any fixed ordering (prefix filtering; Bayardo, Ma and Srikant, 2007), so each
band is split into tiles by those shingles. None of these filters produces false negatives.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode

from outskirts.functions.sql import aggregate, with_columns, literal, over_clause
from outskirts.kernels.batches import build_list_array
from outskirts.llm.shingles import bitmap, shingle_sets
from outskirts.llm.words import make_text_udf
from outskirts.operators.joins import lookup, measure_size, salted_join, store
from outskirts.sources.scratch import materialize

# Shingles with at most this document frequency rank as equally rare, which keeps the rank table small.
RARE_HOLDERS = 16
# Extra fraction of a set that the prefilter reads, beyond the fraction that a similar set may be missing.
_SCREEN_MARGIN = Fraction(1, 16)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are similar if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`."""

    width: int
    threshold: Fraction


def _ceil_fraction_sql(size: str, share: Fraction) -> str:
    """Build SQL for `ceil(size * share)` using integer arithmetic."""
    return f"((bigint({size}) * {share.numerator} + {share.denominator - 1}) DIV {share.denominator})"


def _shingle_prefix(width: int, share: Fraction) -> Column:
    """Return the first `share` of the shingles of `text`, in ascending hash order."""

    def extract_prefixes(texts: pa.Array) -> pa.Array:
        prefixes = [
            shingles[: math.ceil(len(shingles) * share)]
            for shingles in shingle_sets(texts, width)
        ]
        return build_list_array(
            [len(prefix) for prefix in prefixes], np.concatenate(prefixes)
        )

    return make_text_udf(extract_prefixes, "array<long>")("text")


def _shingles_with_bitmap(width: int) -> Column:
    """Return a struct of all `shingles` of `text` and their `bitmap`."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, width))
        columns = [
            build_list_array(list(map(len, sets)), np.concatenate(sets)),
            pa.array(map(bitmap, sets), pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["shingles", "bitmap"])

    return make_text_udf(shingle_batch, "shingles array<long>, bitmap binary")("text")


def _document_frequencies(postings: DataFrame) -> DataFrame:
    """Return each shingle's document frequency (`holders`) and smallest `doc_id`. Partial aggregation limits skew."""
    return aggregate(
        postings, ["shingle"], "count(*) AS holders", "min(doc_id) AS doc_id"
    )


def prefilter_shingle_sets(
    docs: DataFrame, sizes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `(doc_id, size, shingles, bitmap)` for documents that share enough shingles to have a possible match.

    Only a prefix of each set is shuffled: as many of its lowest hashes as a similar set may be missing,
    plus a margin. The prefixes of two similar sets have at least as many shingles in common as the
    smaller margin holds. Most documents share fewer, so their sets are never materialized.
    """
    prefix_fraction = min(1 - config.threshold + _SCREEN_MARGIN, Fraction(1))
    margin = prefix_fraction - (1 - config.threshold)
    postings = docs.select(
        "doc_id",
        explode(_shingle_prefix(config.width, prefix_fraction)).alias("shingle"),
    )
    unshared_counts = aggregate(
        _document_frequencies(postings).filter("holders = 1"),
        ["doc_id"],
        "count(*) AS unshared",
    )
    min_overlap = _ceil_fraction_sql(
        _ceil_fraction_sql("size", config.threshold), margin
    )
    candidates = sizes.join(unshared_counts, "doc_id", "left").filter(
        f"{_ceil_fraction_sql('size', prefix_fraction)} - nvl(unshared, 0) >= {min_overlap}"
    )
    candidate_docs = lookup(
        docs, store(candidates.select("doc_id", "size")), ["doc_id"]
    )
    shingled = candidate_docs.select(
        "doc_id", "size", _shingles_with_bitmap(config.width).alias("set")
    )
    return materialize(shingled.select("doc_id", "size", "set.*"))


def _prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(doc_id, size, shingle, place)` for each set's rarest shingles: one more than a similar set may be missing."""

    def to_postings(df: DataFrame) -> DataFrame:
        return df.selectExpr("doc_id", "size", "explode(shingles) AS shingle")

    # One aggregation yields both the unshared shingle count per document and the frequency of each common shingle.
    frequencies = _document_frequencies(to_postings(sets)).filter(
        f"holders = 1 OR holders > {RARE_HOLDERS}"
    )
    keyed_frequencies = with_columns(
        frequencies,
        doc_id="if(holders = 1, doc_id, NULL)",
        shingle="if(holders > 1, shingle, NULL)",
    )
    totals = materialize(
        aggregate(keyed_frequencies, ["doc_id", "shingle"], "sum(holders) AS total")
    )
    unshared_counts = measure_size(
        totals.filter("doc_id IS NOT NULL").selectExpr("doc_id", "total AS unshared")
    )
    common_shingles = measure_size(
        totals.filter("shingle IS NOT NULL").selectExpr("shingle", "total AS holders")
    )

    max_missing = f"size - {_ceil_fraction_sql('size', threshold)}"
    candidates = lookup(sets, unshared_counts, ["doc_id"], "left").filter(
        f"nvl(unshared, 0) <= {max_missing}"
    )
    with_frequencies = lookup(
        to_postings(candidates), common_shingles, ["shingle"], "left", spread="doc_id"
    )
    ranked = with_columns(
        with_frequencies,
        place=f"row_number() {over_clause(['doc_id'], 'holders NULLS FIRST, shingle')}",
    )
    return materialize(ranked.filter(f"place <= {max_missing} + 1").drop("holders"))


def assign_size_band_tiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(tile, doc_id, size, host)`, such that any two similar sets share a tile in which one is a host.

    Each set is replicated to every band that may hold a smaller, similar set. It is a host (the indexed side)
    in its own band, for the shorter prefix that suffices against sets at least as large. All shingles of a band
    with the same smallest host id form one tile, so near duplicates share a few tiles rather than one per shingle.
    """

    def band_sql(size: str) -> str:
        return f"floor(ln({size}) / {literal(math.log(max(1 / threshold, 1.1)))})"

    bands_expr = f"explode(sequence({band_sql(_ceil_fraction_sql('size', threshold))}, {band_sql('size')})) AS band"
    max_missing = (
        f"size - {_ceil_fraction_sql('size', 2 * threshold / (1 + threshold))}"
    )
    postings = _prefixes(sets, threshold).selectExpr("*", bands_expr)
    postings = with_columns(
        postings, host=f"band = {band_sql('size')} AND place <= {max_missing} + 1"
    ).drop("place")
    shingle_tiles = aggregate(
        postings,
        ["shingle", "band"],
        "min(if(host, doc_id, NULL)) AS tile",
        "count(*) AS visitors",
    )
    shingle_tiles = shingle_tiles.filter("visitors > 1 AND tile IS NOT NULL").drop(
        "visitors"
    )
    members = salted_join(postings, shingle_tiles, ["shingle", "band"], spread="doc_id")
    return materialize(
        aggregate(members, ["tile", "doc_id", "size"], "max(host) AS host")
    )
