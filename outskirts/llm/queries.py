"""Predefined queries over a corpus directory, each called as `query(spark, data_dir)`.

Queries return counts and digests instead of large outputs, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
)

from outskirts.llm import (
    bpe,
    decontamination,
    importance,
    jaccard,
    pii,
    quality_rules,
    token_store,
    warc,
    whitening,
)
from outskirts.llm.corpus import read_table
from outskirts.llm.license_rules import PHRASE_KIND
from outskirts.llm.licenses import scan_licenses
from outskirts.llm.main_text import extract_main_text, fit_block_classifier
from outskirts.llm.pieces import build_huggingface_encoder, resolve_tokenizer_path
from outskirts.llm.quality_classifier import fit_quality_model, score_quality
from outskirts.llm.repeats import remove_duplicate_substrings
from outskirts.sources.scratch import new_intermediate_path, materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# Hold out a third of the documents from classifier training so that accuracy can be measured.
HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def _join_with_commas(values: Column) -> Column:
    return array_join(values, ",")


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record metadata."""
    archive_dir = new_intermediate_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset, token count and checksum."""
    store_dir = new_intermediate_path(spark)
    encode = build_huggingface_encoder(
        spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), store_dir, encode, END_ID
    )
    stored = token_store.read_token_store(spark, store_dir)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, using a classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")
    )
    scored = score_quality(docs, model)
    return scored.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the high-precision kinds."""
    high_precision_kinds = [
        recognizer.kind for recognizer in pii.HIGH_PRECISION_RECOGNIZERS
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return _join_with_commas(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            )
        )

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_precision_kinds
        ),
        sha2(format_spans(filter_spans(*high_precision_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the cutoffs calibrated for its language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    statistics = materialize(quality_rules.add_text_statistics(docs).drop("text"))
    cutoffs = quality_rules.calibrate_cutoffs(
        statistics, read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.apply_cutoffs(statistics, cutoffs).select(
        "doc_id", *count_cols, "base_failed", "kept"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license mentions: the positions of the four base phrases, and all matched labels."""

    def format_labels(matches: Column) -> Column:
        return _join_with_commas(sort_array(array_distinct(matches["label"])))

    scanned = scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses.*"
    )
    phrases = F.filter("matches", lambda match: match["kind"] == PHRASE_KIND)
    return scanned.select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["start"]).alias("first_word"),
        array_max(phrases["start"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            _join_with_commas(sort_array(col("item_ids").cast("array<string>"))), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE token ids and of the decoded text."""
    path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), path
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each valid embedding on the top eight components, and report the error from identity covariance.

    `deviation` grows quadratically with `n` and is null if it overflows 64 bits.
    """
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(embeddings, components=8, scale=1024, shift=100_000)
    whitened = materialize(whitening.whiten(embeddings, model).drop("embedding"))
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        col("deviation").try_cast("long"),
        "whitened",
        lit(model.explained.tolist())[col("axis")].alias("explained"),
        lit(whitening.identity_error(whitened, len(model.variances))).alias(
            "identity_error"
        ),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark, and rank the 25% selected by importance resampling."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return importance.resample(docs, benchmark, share=0.25, min_words=20, seed=7).drop(
        "n_words"
    )
