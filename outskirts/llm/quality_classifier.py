"""A quality classifier that applies attention over all passages of a text, trained on document-level labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from outskirts.arguments import validate_count
from outskirts.functions.draws import DEFAULT_SEED, draw
from outskirts.functions.sql import aggregate, with_columns, over_clause
from outskirts.llm.attention import Activations, Weights, forward, train
from outskirts.llm.corpus import clean_quality_labels
from outskirts.llm.passages import NUM_FEATURES, SURFACE_FEATURE_SLICE, encode_passages
from outskirts.llm.words import split_bytes, concat_text_bytes, make_text_udf
from outskirts.operators.joins import broadcast_join
from outskirts.sources.scratch import materialize

_PASSAGE_BYTES = 4 * NUM_FEATURES
# Floor the scale so that a feature with near-zero variance in the training sample does not blow up at inference.
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling parameters and network weights. The model has a fixed size."""

    center: np.ndarray
    scale: np.ndarray
    weights: Weights

    def read(self, texts: pa.Array) -> Activations:
        """Run the forward pass, returning each text's `probability` of being good and each passage's `attention`."""
        passages, offsets = encode_passages(texts)
        return forward(
            self.weights, _standardize(passages, self.center, self.scale), offsets
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, rounded so it does not depend on other rows in the batch."""
        return make_text_udf(
            lambda texts: pa.array(self.read(texts).probability.round(9)), "double"
        )(text)


def _standardize(
    passages: np.ndarray, center: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Center and scale passage features. Short passages are weak evidence, so shrink them slightly toward the center."""
    return (passages - center) / scale * passages[:, :1] ** 0.25


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_passages: int = 80_000,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Train on the full texts in `(doc_id, text)`, using `(doc_id, quality)` labels of 1 (good) or 0.

    Training uses a hash-based sample of at most `max_documents` labeled documents. If the sample exceeds
    `max_passages` passages, the longest documents are dropped. Features come from the text only. Null,
    conflicting and unmatched labels are ignored, and duplicate ids count once. Unless both classes are
    present, the model predicts the smoothed positive rate for every text, or 0.5 if there are no labels.
    """
    validate_count(max_documents=max_documents, max_passages=max_passages)
    texts_df = docs.select("doc_id", "text")
    matched_labels_df = clean_quality_labels(labels).join(
        texts_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(
        expr(draw("quality sample", seed, "doc_id")), "doc_id"
    ).limit(max_documents)
    sample_df = aggregate(
        broadcast_join(texts_df, sampled_labels_df, ["doc_id"]),
        ["doc_id", "good"],
        "max(text) AS text",
    )
    bags_df = materialize(
        sample_df.select(
            "doc_id",
            "good",
            make_text_udf(_serialize_passages, "binary")("text").alias("bag"),
        )
    )

    sizes_df = bags_df.selectExpr(
        "doc_id", f"length(bag) DIV {_PASSAGE_BYTES} AS passages"
    )
    within_budget_df = with_columns(
        sizes_df, total=f"sum(passages) {over_clause([], 'passages, doc_id')}"
    ).filter(f"total <= {max_passages}")
    train_table = (
        broadcast_join(bags_df, within_budget_df, ["doc_id"], "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    data, byte_offsets = concat_text_bytes(train_table["bag"].combine_chunks())
    passages = np.frombuffer(data, np.float32).reshape(-1, NUM_FEATURES)

    center = np.zeros(NUM_FEATURES, np.float32)
    scale = np.ones(NUM_FEATURES, np.float32)
    if len(passages):
        center, scale[SURFACE_FEATURE_SLICE] = np.median(passages, axis=0), np.maximum(
            passages[:, SURFACE_FEATURE_SLICE].std(axis=0), _MIN_SCALE
        )
    weights = train(
        _standardize(passages, center, scale),
        byte_offsets // _PASSAGE_BYTES,
        train_table["good"].to_numpy(),
        seed,
    )
    return QualityModel(center, scale, weights)


def _serialize_passages(texts: pa.Array) -> pa.Array:
    passages, offsets = encode_passages(texts)
    return split_bytes(passages.tobytes(), offsets * _PASSAGE_BYTES).cast(pa.binary())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability that the full `text` is good.

    Rows are scored independently, so identical texts get identical scores. Null or blank text is treated
    as one empty passage and scores like a typical passage. An existing `score` column is replaced and all
    others are preserved. Empty input gives empty output.
    """
    return docs.withColumn("score", model.score("text"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose `score_quality` score is at least `min_score`, preserving all columns regardless of name.

    Each row is scored independently on its full text, so duplicate rows are kept or dropped together.
    Null or blank text scores like a typical passage. Empty input gives empty output.
    """
    return docs.filter(model.score("text") >= min_score)
