"""Train, save and apply the anomaly model."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from outskirts.operators.learning import (
    apply_classifier,
    build_density_features,
    train_classifier,
    with_labels,
)
from outskirts.sources.scratch import materialize


def train_and_score(
    points: DataFrame,
    reviews: DataFrame,
    distances: Sequence[float],
    *,
    model_path: str
) -> DataFrame:
    """Train and save a model, then reload it and return `(point_id, split, score)` for every point.

    `model_path` must not already exist. Density features are computed from all points, but only
    labels in the 'train' split are used for training.
    """
    examples = materialize(
        with_labels(build_density_features(points, distances), reviews)
    )
    train_classifier(examples.filter("split = 'train'")).save(model_path)
    scored_df = apply_classifier(
        PipelineModel.load(model_path), examples.drop("is_anomaly")
    )
    return scored_df.selectExpr("point_id", "split", "score")
