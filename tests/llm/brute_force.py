"""Brute-force reference implementations that compute each corpus query's expected result from `{id: text}`."""

import hashlib
import html
import math
import re
import struct
import zlib
from base64 import b32encode
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from outskirts.llm.pieces import resolve_tokenizer_path
from outskirts.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER

TextsById = dict[int, str | None]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def windows(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingles(words: list[str], width: int) -> set[tuple]:
    return set(windows(words, min(width, len(words)))) if words else set()


def archive_records(pages: TextsById) -> list[tuple]:
    payloads = {page_id: (page or "").encode() for page_id, page in pages.items()}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    return [
        (page_id, len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]


def stored_token_ids(texts: TextsById) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    rows = []
    offset = 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        rows.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return rows


def extract_article_text(page: str | None) -> str:
    """Extract the text of a page whose content is a single plain `article` element."""
    article = re.search("<article>(.*)</article>", page or "", re.DOTALL)
    blocks = (
        re.split("</?(?:p|h1)>", article[1].replace("<b>", "").replace("<br>", " "))
        if article
        else []
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_extract_digits(match)) <= 19
        and _is_luhn_valid(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_RULES.items()
        if {"email": "@", "ip": "."}.get(pii_type, "") in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def personal_data(texts: TextsById) -> list[tuple]:
    rows = []
    for doc_id, text in texts.items():
        spans = find_pii_spans(text)
        type_counts, serialized_spans = Counter(span[0] for span in spans), ",".join(
            ":".join(map(str, span)) for span in spans
        )
        rows.append(
            (
                doc_id,
                *(type_counts[pii_type] for pii_type in _PII_RULES),
                sha256(serialized_spans),
                serialized_spans,
            )
        )
    return rows


def text_statistics(texts: TextsById) -> list[tuple]:
    rows = []
    for doc_id, text in texts.items():
        words, lines = split_on_whitespace(text), [
            line for line in (text or "").split("\n") if split_on_whitespace(line)
        ]
        trigram_counts = Counter(windows(words, 3))
        repeat_starts = [
            start
            for start, window in enumerate(windows(words, 3))
            if trigram_counts[window] > 1
        ]
        repeated_word_count = len(
            {start + offset for start in repeat_starts for offset in range(3)}
        )
        symbol_count, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
            words
        ) < 50 or 2 * repeated_word_count > len(words)
        rows.append(
            (
                doc_id,
                len(words),
                sum(map(len, words)),
                symbol_count,
                len(lines) - len(set(lines)),
                repeated_word_count,
                failed,
            )
        )
    return rows


def license_phrases(texts: TextsById) -> list[tuple]:
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    rows = []
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        matches = {
            start: label
            for phrase, label in phrases.items()
            for start, window in enumerate(windows(words, len(phrase.split())))
            if " ".join(window) == phrase
        }
        position_range = min(matches, default=None), max(matches, default=None)
        rows.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_range,
                ",".join(sorted(set(matches.values()))),
            )
        )
    return rows


def benchmark_overlap(texts: TextsById, benchmark_items: TextsById) -> list[tuple]:
    item_ids_by_ngram: dict[tuple, set[str]] = {}
    for item_id, text in benchmark_items.items():
        for window in shingles(tokenize_words(text), 10):
            item_ids_by_ngram.setdefault(window, set()).add(str(item_id))
    rows = []
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, window in enumerate(windows(words, width)):
                if window in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids_by_ngram[window]
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_item_ids),
                sha256(",".join(sorted(matched_item_ids))),
                bool(matched_positions),
            )
        )
    return rows


def bpe_digests(texts: TextsById) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    rows = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        rows.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    return rows


def near_duplicate_groups(
    texts: TextsById, width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(split_on_whitespace(lowercase_ascii(text)), width)
        for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and overlap
            >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and groups[a] is not groups[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id])) for doc_id in texts
    ]


def removed_spans(
    texts: TextsById, width: int = 200
) -> list[tuple[int, list[tuple], bytes]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[start : start + width]
        for data in encoded.values()
        for start in range(len(data) - width + 1)
    )
    rows = []
    for doc_id, data in sorted(encoded.items()):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                removal_mask[start : start + width] = b"x" * width
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return rows


def repeated_substrings(texts: TextsById) -> list[tuple]:
    rows = []
    for doc_id, spans, retained_bytes in removed_spans(texts):
        size = len((texts[doc_id] or "").encode())
        rows.append(
            (
                doc_id,
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    return rows


def whitened_embeddings(vectors: dict[int, list | None]) -> list[tuple]:
    """Return all columns except the identity error. Each principal axis is signed so its largest-magnitude entry is positive."""
    finite_vectors = {
        i: v
        for i, v in vectors.items()
        if v and all(c is not None and math.isfinite(c) for c in v)
    }
    if not finite_vectors:
        return []
    ((dimension, n),) = Counter(map(len, finite_vectors.values())).most_common(1)
    quantized = {
        i: [math.floor(1024 * c) + 100_000 for c in vector]
        for i, vector in finite_vectors.items()
        if len(vector) == dimension
    }
    centered = n * np.array(list(quantized.values()), object) - np.array(
        list(quantized.values()), object
    ).sum(axis=0)
    covariance = (centered.T @ centered / n**3).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    rows = []
    for component, variance, axis in zip(range(1, 9), variances[::-1], axes.T[::-1]):
        values = (
            centered.astype(float)
            / n
            @ axis
            * np.sign(max(axis, key=abs))
            / math.sqrt(variance)
        )
        explained_variance_ratio = variance / np.trace(covariance)
        rows += [
            (i, component, n, row @ row, value, explained_variance_ratio)
            for i, row, value in zip(quantized, centered, values)
        ]
    return rows


def hash_ngram_features(
    text: str | None, max_n: int = 2, num_buckets: int = 10_000
) -> list[int]:
    words = tokenize_words(text)
    return [
        zlib.crc32(" ".join(ngram).encode()) % num_buckets
        for n in range(max_n)
        for ngram in windows(words, n + 1)
    ]


def importance_sample(texts: TextsById, target_texts: list[str | None]) -> list[tuple]:
    features = {doc_id: hash_ngram_features(text) for doc_id, text in texts.items()}
    source_counts = Counter(
        bucket for buckets in features.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngram_features(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows = []
    for doc_id, buckets in features.items():
        weight = (
            sum(log_ratios[bucket] for bucket in buckets) // len(buckets)
            if buckets
            else 0
        )
        gumbel_noise = -1000 * math.log(
            -math.log((int(sha256(f"7:{doc_id}")[:8], 16) + 0.5) / 2**32)
        )
        rows.append((doc_id, len(buckets), weight, weight + math.floor(gumbel_noise)))
    eligible = sorted(
        (-score, doc_id)
        for doc_id, _, _, score in rows
        if len(tokenize_words(texts[doc_id])) >= 20
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(eligible[: 25 * len(eligible) // 100], 1)
    }
    return [(*row, ranks.get(row[0])) for row in rows]
