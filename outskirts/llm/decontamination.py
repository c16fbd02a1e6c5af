"""Detect benchmark contamination with a prefix-filtered set similarity join, using built-in Spark functions.

Each window of a benchmark item is represented as a set of word shingles with their offsets. A document
span that contains enough of these shingles must contain one of the rarest few, so only those are joined.
The offset of a joined shingle determines a single candidate span, which is then verified word by word.

The corpus is tokenized once to locate occurrences of benchmark shingles. These provide both the shingle
frequencies and the candidates, and only documents with a candidate are tokenized again.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from outskirts.arguments import validate_count, validate_fraction
from outskirts.functions.sql import aggregate, with_columns, over_clause, union_by_name
from outskirts.llm.expressions import (
    find_all_matches,
    ascii_lower,
    covered_length,
    let,
    null_to_empty,
)
from outskirts.operators.joins import (
    SizedFrame,
    broadcast_join,
    lookup,
    measure_size,
    store,
)
from outskirts.sources.scratch import materialize

SHINGLE_WORDS = 4
# Documents are searched in overlapping segments so that exploded and joined rows don't carry the full text.
SEGMENT_WORDS = 256

_WORD = r"[a-z\x80-\x{10FFFF}0-9]+"
# Maximum number of 64-bit slots in a broadcast Bloom filter of benchmark shingles, and the shingles per slot
# that keep the false positive rate below 1%. Larger benchmarks use multiple filters, with one scan per filter.
FILTER_SLOTS = 1 << 21
_SHINGLES_PER_SLOT = 4
# Rows with the same id and text have the same result, so this works as a join key even with duplicate ids.
_DOCUMENT = ["doc_id", "text_hash"]


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Return `(doc_id, n_words, n_hit, spans, item_ids)` for each `(doc_id, text)` row in `docs`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an `(item_id, text)` benchmark item, or the entire item if it
    is shorter. It matches a document span of the same length if at least a `containment` fraction of
    its shingles appear at the same offsets; the default requires an exact match. `spans` lists the
    matches as zero-based, end-exclusive word positions, and `n_hit` counts the words they cover.

    Texts are never truncated, and null texts have no words. Duplicate rows and rows with a null id are
    each evaluated on their own text. `item_ids` is deduplicated; items with a null id count toward
    matches but are not listed. An empty benchmark matches nothing, and empty input produces empty
    output. Other columns are ignored.
    """
    search = _OverlapSearch(docs, benchmark, window_words, containment)
    phrases = search.found.selectExpr(*_DOCUMENT, "explode(phrases) AS phrase")
    matched_items = lookup(
        phrases, measure_size(search.owners), ["phrase"], spread="doc_id, text_hash"
    ).drop("phrase")
    overlaps = aggregate(
        union_by_name(search.found.drop("phrases"), matched_items),
        _DOCUMENT,
        "any_value(spans, true) AS spans",
        "sort_array(collect_set(item_id)) AS item_ids",
    )
    word_counts = search.places.filter("n_words IS NOT NULL")
    result = lookup(word_counts, store(overlaps), _DOCUMENT, "left", null_safe=True)
    result = with_columns(
        result,
        n_words="bigint(n_words)",
        spans="nvl(spans, array())",
        item_ids="nvl(item_ids, array())",
    )
    return result.select(
        "doc_id",
        "n_words",
        covered_length(col("spans")).alias("n_hit"),
        "spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Drop rows in which `find_benchmark_overlap` finds a match, preserving all columns regardless of name.

    Texts are never truncated, and rows with null or empty text are kept. Duplicate rows and rows with a
    null id are each evaluated on their own text. An empty benchmark drops nothing, and empty input
    produces empty output.
    """
    contaminated_keys = measure_size(
        _OverlapSearch(docs, benchmark, window_words, containment).found.select(
            *_DOCUMENT
        )
    )
    keyed_docs = _select_with_doc_key(docs, struct("*").alias("row"))
    return lookup(
        keyed_docs, contaminated_keys, _DOCUMENT, "left_anti", null_safe=True
    ).select("row.*")


def _select_with_doc_key(docs: DataFrame, content: Column) -> DataFrame:
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), content)


def _tokenize_words() -> Column:
    return find_all_matches(ascii_lower(null_to_empty("text")), _WORD)


def _shingle_hash_sql(words: str, position: str, width: int) -> str:
    """Build SQL that hashes `width` words starting at `position`. A hash collision only adds a candidate."""
    return f"xxhash64({width}, {', '.join(f'get({words}, {position} + {offset})' for offset in range(width))})"


class _OverlapSearch:
    """Run an overlap search and hold its materialized intermediate results.

    Attributes:
        owners: `(item_id, phrase)`, where a phrase is the words of a window joined by spaces.
        places: `(doc_id, text_hash, position, room, shingle, n_words)` for possible shingle occurrences.
        found: `(doc_id, text_hash, spans, phrases)` for documents that match at least one window.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        window_words: int,
        containment: float,
    ):
        validate_count(window_words=window_words)
        validate_fraction(containment=containment)
        self._window_words = window_words
        self._texts = _select_with_doc_key(docs, col("text"))
        self.owners = materialize(self._item_windows(benchmark))
        shingles = materialize(self._window_shingles(containment))
        n_filters = (
            math.ceil(
                shingles.select("shingle").distinct().count()
                / (FILTER_SLOTS * _SHINGLES_PER_SLOT)
            )
            or 1
        )
        self.places = union_by_name(
            *(
                materialize(self._places(shingles, part, n_filters))
                for part in range(n_filters)
            )
        )
        matches = self._verified(self._candidates(self._prefixes(shingles)))
        self.found = materialize(
            aggregate(
                matches,
                _DOCUMENT,
                "sort_array(collect_set(span)) AS spans",
                "collect_set(phrase) AS phrases",
            )
        )

    def _item_windows(self, benchmark: DataFrame) -> DataFrame:
        def build_phrases(words: Column) -> Column:
            starts = sequence(
                lit(1), greatest(size(words) - self._window_words + 1, lit(1))
            )
            return transform(
                starts,
                lambda start: array_join(
                    F.slice(words, start, self._window_words), " "
                ),
            )

        windows = benchmark.select(
            "item_id", explode(let(_tokenize_words(), build_phrases)).alias("phrase")
        )
        return windows.filter("phrase != ''").distinct()

    def _window_shingles(self, containment: float) -> DataFrame:
        """Return `(phrase, length, width, needed, offset, shingle)` for each shingle of each window.

        `needed` is the minimum number of the window's shingles required for a match.
        """
        windows = with_columns(
            self.owners.select("phrase").distinct(), words="split(phrase, ' ')"
        )
        windows = with_columns(
            windows, length="size(words)", width=f"least(size(words), {SHINGLE_WORDS})"
        )
        min_matches = f"greatest(ceil((length - width + 1) * {containment:.12f} - 0.000000001), 1)"
        shingles = with_columns(
            windows, needed=min_matches, offset="explode(sequence(0, length - width))"
        )
        hash_cases = (
            f"WHEN {width} THEN {_shingle_hash_sql('words', 'offset', width)}"
            for width in range(1, SHINGLE_WORDS + 1)
        )
        return with_columns(
            shingles, shingle=f"CASE width {' '.join(hash_cases)} END"
        ).drop("words")

    def _segments(self, texts: DataFrame) -> DataFrame:
        """Split texts into `(doc_id, text_hash, n_words, base, words)` segments.

        Segments start every `SEGMENT_WORDS` words and overlap enough for any window to fit within one.
        """

        def split_into_segments(words: Column) -> Column:
            bases = sequence(
                lit(0), greatest(size(words) - 1, lit(0)), lit(SEGMENT_WORDS)
            )
            length = SEGMENT_WORDS + self._window_words - 1
            return transform(
                bases,
                lambda base: struct(
                    size(words), base, F.slice(words, base + 1, length)
                ),
            )

        return texts.select(
            *_DOCUMENT,
            inline(let(_tokenize_words(), split_into_segments)).alias(
                "n_words", "base", "words"
            ),
        )

    def _places(self, shingles: DataFrame, part: int, parts: int) -> DataFrame:
        """Find document positions that pass the Bloom filter for one hash partition of the benchmark shingles.

        `room` is the number of words from the position to the end of the document. The first position of
        each input row is always emitted in one of the partitions, and only that row has a non-null `n_words`.
        """
        widths = sorted(
            row.width for row in shingles.select("width").distinct().collect()
        ) or [SHINGLE_WORDS]
        offsets = f"explode(sequence(0, least(greatest(size(words), 1), {SEGMENT_WORDS}) - 1))"
        hashes = [_shingle_hash_sql("words", "step", width) for width in widths]
        positions = with_columns(self._segments(self._texts), step=offsets)
        positions = positions.selectExpr(
            "* EXCEPT (words)",
            f"posexplode(array({', '.join(hashes)})) AS (kind, shingle)",
        )

        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (32, 38, 44)
        )
        slot = f"shingle & {FILTER_SLOTS - 1}"
        in_partition = f"pmod(shiftright(shingle, 50), {parts}) = {part}"
        positions = positions.filter(in_partition)
        bloom_filter = aggregate(
            shingles.filter(in_partition),
            [f"{slot} AS slot"],
            f"bit_or({bits}) AS mask",
        )
        probed = broadcast_join(
            with_columns(positions, slot=slot, first="base + step + kind = 0"),
            bloom_filter,
            ["slot"],
            "left",
        )
        return probed.filter(f"first OR (mask & ({bits})) = ({bits})").selectExpr(
            *_DOCUMENT,
            "base + step AS position",
            "n_words - base - step AS room",
            "shingle",
            "if(first, n_words, NULL) AS n_words",
        )

    def _prefixes(self, shingles: DataFrame) -> SizedFrame:
        """Select each window's rarest shingles by corpus frequency, taking one more than a match may be missing."""
        shingle_keys = measure_size(shingles.select("shingle"))
        counts = lookup(
            self.places.groupBy("shingle").count(),
            shingle_keys,
            ["shingle"],
            "left_semi",
        )
        with_counts = lookup(
            shingles, store(counts), ["shingle"], "left", spread="phrase"
        )
        ranked = with_columns(
            with_counts,
            place=f"row_number() {over_clause(['phrase'], 'count NULLS FIRST, offset')}",
        )
        # Shingles absent from the corpus count toward the prefix length but don't need to be joined.
        return store(
            ranked.filter(
                "place <= length - width + 2 - needed AND count IS NOT NULL"
            ).drop("place", "count")
        )

    def _candidates(self, prefixes: SizedFrame) -> SizedFrame:
        """Find spans that contain a prefix shingle at the expected offset and lie within the document bounds."""
        in_bounds = "position >= offset AND room >= length - offset"
        joined = lookup(
            self.places,
            prefixes,
            ["shingle"],
            spread="doc_id, text_hash, position",
            condition=in_bounds,
        )
        start = f"(position - offset) % {SEGMENT_WORDS}"
        span_columns = [f"position - offset - {start} AS base", f"{start} AS start"]
        return store(
            joined.selectExpr(
                *_DOCUMENT, *span_columns, "phrase", "length", "width", "needed"
            ).distinct()
        )

    def _verified(self, candidates: SizedFrame) -> DataFrame:
        """Return `(doc_id, text_hash, phrase, span)` for candidates that meet the containment threshold."""
        candidate_keys = measure_size(candidates.rows.select(*_DOCUMENT))
        candidate_docs = lookup(
            self._texts, candidate_keys, _DOCUMENT, "left_semi", null_safe=True
        )
        candidate_spans = lookup(
            self._segments(candidate_docs),
            candidates,
            [*_DOCUMENT, "base"],
            null_safe=True,
        )
        is_shingle_match = (
            "i -> slice(words, start + i, width) = slice(split(phrase, ' '), i, width)"
        )
        matches = candidate_spans.filter(
            f"size(filter(sequence(1, length - width + 1), {is_shingle_match})) >= needed"
        )
        return matches.selectExpr(
            *_DOCUMENT,
            "phrase",
            "(base + start AS start, base + start + length AS end) AS span",
        )
