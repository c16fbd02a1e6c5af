"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modeled as bags of hashed word n-grams. The log ratio of the two models is a small
lookup array, from which each document's log importance weight is computed. Adding Gumbel noise to the
weights and taking the top scores samples documents without replacement, in proportion to exp(weight).
All scores are integers in thousandths of a nat, so results don't depend on summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from outskirts.arguments import validate_count, validate_fraction
from outskirts.functions.sql import aggregate, with_columns, union_by_name
from outskirts.kernels.batches import records
from outskirts.llm.top_scores import rank_top_fraction
from outskirts.llm.words import ALPHANUMERIC, make_text_udf
from outskirts.operators.joins import lookup, store
from outskirts.sources.scratch import materialize

_UNITS = 1000
# Translation table that lowercases A-Z and maps word separator bytes to spaces.
_PLAIN = bytes(
    value if ALPHANUMERIC[value] else ord(" ") for value in range(256)
).lower()
# Approximate chunk size for tokenizing long texts.
_STRETCH_BYTES = 1 << 18


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps space-joined n-grams of up to `longest` words to their CRC-32 modulo `buckets`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        validate_count(longest=self.longest, buckets=self.buckets)

    def of(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """For each chunk of `text`, yield its word count and the bucket indices of the n-grams that end in it."""
        normalized = text.translate(_PLAIN) + b" "
        start = 0
        carryover = []
        while start < len(normalized):
            stop = normalized.index(b" ", min(start + _STRETCH_BYTES, len(text))) + 1
            words = carryover + normalized[start:stop].split()
            ngram_hashes = list(map(crc32, words))
            checksums = ngram_hashes[len(carryover) :]
            for offset in range(1, self.longest):
                # CRC-32 can be computed incrementally, which avoids building the n-gram strings.
                ngram_hashes = list(
                    map(
                        crc32,
                        islice(words, offset, None),
                        map(crc32, repeat(b" "), ngram_hashes),
                    )
                )
                checksums += ngram_hashes[max(len(carryover) - offset, 0) :]
            yield len(words) - len(carryover), np.array(
                checksums, np.int64
            ) % self.buckets
            start = stop
            carryover = words[max(len(words) - self.longest + 1, 0) :]


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
    features: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Score each `(doc_id, text)` row against the `target` texts and rank the sampled documents.

    Returns `(doc_id, n_words, n_features, weight, score, rank)` for every input row. Among documents with
    at least `min_words` words, the top `share` by score (rounded down) is sampled and given a `rank`
    starting at 1, with ties going to the smaller id. The noise is derived from a hash of `seed` and the id.

    Texts are never truncated; null or empty texts have no features and a weight of 0. Duplicate rows are
    counted and ranked separately. Rows with a null id contribute to the model but have no score and are
    never sampled. An empty target is treated as a uniform distribution, and empty input produces empty
    output. Other columns are ignored.
    """
    validate_fraction(share=share)
    log_ratios = bucket_log_ratios(
        count_features(target, features), count_features(docs, features)
    )
    uniform = f"(bigint(conv(left(sha2(concat('{seed:d}:', doc_id), 256), 8), 16, 10)) + 0.5D) / {2**32}D"
    weighted = add_importance_weights(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), log_ratios, features
    ).drop("text")
    scored = materialize(
        with_columns(weighted, score=f"weight + floor(-{_UNITS} * ln(-ln({uniform})))")
    )
    is_eligible = f"n_words >= {min_words:d} AND doc_id IS NOT NULL"
    ranked = rank_top_fraction(
        scored.filter(is_eligible), Fraction(share).limit_denominator(10**12)
    )
    return union_by_name(ranked, scored.filter(f"NOT ({is_eligible})"))


def compute_kl_divergences(
    docs: DataFrame,
    sample: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
) -> tuple[float, float]:
    """Return `(KL(target || docs), KL(target || sampled docs))`, where `sample` is the output of `resample`.

    The Kullback-Leibler divergences are computed over feature distributions, in nats and with add-one
    smoothing. The reduction from the first to the second helps evaluate a sampling fraction or target
    before training a model. All rows with a sampled id are counted, including duplicates, and an empty
    table has a uniform distribution.
    """

    def compute_distribution(texts: DataFrame) -> np.ndarray:
        counts = count_features(texts, features) + 1
        return counts / counts.sum()

    sampled_ids = store(sample.filter("rank IS NOT NULL").select("doc_id").distinct())
    sampled_docs = lookup(
        docs.select("doc_id", "text"), sampled_ids, ["doc_id"], "left_semi"
    )
    target_probs = compute_distribution(target)
    return tuple(
        float(target_probs @ np.log(target_probs / compute_distribution(texts)))
        for texts in (docs, sampled_docs)
    )


def count_features(docs: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count the features per hash bucket across the `text` column. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in _iter_text_bytes(batch["text"]):
                for _, buckets in features.of(text):
                    np.add.at(counts, buckets, 1)
        yield pa.record_batch(
            {"bucket": np.arange(len(counts)), "freq": counts}
        ).filter(counts > 0)

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, freq long"
    )
    totals = aggregate(partial_counts, ["bucket"], "sum(freq) AS freq").toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["freq"].to_numpy()
    return counts


def bucket_log_ratios(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-source log probability ratio, with add-one smoothing.

    Values are in thousandths of a nat, rounded down.
    """
    target_total, source_total = (
        float(counts.sum() + len(counts)) for counts in (target, source)
    )
    ratios = (target + 1) * source_total / ((source + 1) * target_total)
    return np.floor(_UNITS * np.log(ratios)).astype(np.int64)


def add_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: HashedNgrams
) -> DataFrame:
    """Add or replace the `n_words`, `n_features` and `weight` columns.

    `weight` is the mean log ratio of the document's features, rounded down, or 0 if it has no features.
    """

    def compute_stats(text: bytes) -> tuple[int, int, int]:
        n_words = n_features = total = 0
        for word_count, buckets in features.of(text):
            n_words = n_words + word_count
            n_features = n_features + len(buckets)
            total = total + int(log_ratios[buckets].sum())
        return n_words, n_features, total // max(n_features, 1)

    def compute_batch_stats(texts: pa.Array) -> pa.Array:
        n_words, n_features, weight = np.array(
            list(map(compute_stats, _iter_text_bytes(texts)))
        ).T
        return records(n_words=n_words, n_features=n_features, weight=weight)

    stats = make_text_udf(
        compute_batch_stats, "n_words long, n_features long, weight long"
    )("text").alias("measured")
    with_stats = docs.drop("n_words", "n_features", "weight").select(
        struct("*").alias("row"), stats
    )
    return with_stats.select("row.*", "measured.*")


def _iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
