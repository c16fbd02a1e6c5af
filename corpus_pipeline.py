"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact PII and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing `labels`
and `benchmark`. All stages except the last preserve the input columns. Every stage processes the full
text, accepts empty input, and handles edge cases as documented by its underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from outskirts.llm.bpe import encode_and_decode
from outskirts.llm.corpus import read_table
from outskirts.llm.decontamination import drop_contaminated
from outskirts.llm.jaccard import drop_near_duplicates
from outskirts.llm.pieces import resolve_tokenizer_path
from outskirts.llm.pii import redact_pii
from outskirts.llm.quality_classifier import drop_low_quality, fit_quality_model
from outskirts.llm.queries import HELD_OUT, WORD_TOKENIZER
from outskirts.sources.scratch import new_intermediate_path
from outskirts.sources.session import in_own_session

# With full documents, Spark's default Arrow batch size uses over 100 MB of off-heap memory per task.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "512k"}
# Earlier stages leave the executor heaps fully expanded, so use a smaller BPE cache than when running standalone.
_BPE_CACHE_BYTES = 20 << 20


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null and blank texts are scored as typical documents. If there are no labels, all rows are kept.
    """
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT ({HELD_OUT})")
    with in_own_session(docs, _SMALL_ARROW_BATCH_CONF) as docs:
        return drop_low_quality(docs, fit_quality_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id. Blank texts and null ids are kept."""
    with in_own_session(docs, _SMALL_ARROW_BATCH_CONF) as docs:
        return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute `n_chars` if present. No rows are dropped; null-text rows are unchanged."""
    redacted_df = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `(doc_id, ids, n_tokens, decoded_sha256)` per row. Null text has no token ids and decodes as empty."""
    with in_own_session(
        docs.select("doc_id", "text"), _SMALL_ARROW_BATCH_CONF
    ) as texts:
        encoded = encode_and_decode(
            texts, resolve_tokenizer_path(WORD_TOKENIZER), _BPE_CACHE_BYTES
        )
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_intermediate_path(spark)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
