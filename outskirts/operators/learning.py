"""Supervised anomaly detection using labels from reviewed points."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from outskirts.functions.sql import (
    aggregate,
    explode_literals,
    with_columns,
    over_clause,
    union_by_name,
)
from outskirts.operators.neighbors import count_points_within
from outskirts.operators.point_index import PointIndex
from outskirts.operators.searches import count_within
from outskirts.sources.scratch import materialize

# Labelled points whose ID is a multiple of this value are held out as the test set.
HOLD_OUT_EVERY = 5
_REGULARIZATION = 0.001


def with_labels(points: DataFrame, reviews: DataFrame, how: str = "left") -> DataFrame:
    """Add `is_anomaly`, the latest non-null review label, and `split`: 'train', 'test' or 'unlabelled'."""
    labelled_reviews = reviews.filter("is_anomaly IS NOT NULL")
    labels = aggregate(
        labelled_reviews, ["point_id"], "max_by(is_anomaly, review_id) AS is_anomaly"
    )
    return with_columns(
        points.join(labels, "point_id", how),
        split=f"""CASE WHEN is_anomaly IS NULL THEN 'unlabelled'
                       WHEN point_id % {HOLD_OUT_EVERY} = 0 THEN 'test'
                       ELSE 'train' END""",
    )


def fit_parameters(
    points: DataFrame,
    reviews: DataFrame,
    distances: Sequence[float],
    thresholds: Sequence[int],
) -> DataFrame:
    """Grid search `d` and `m` against the review labels and return `(d, m, train_f1, test_f1, chosen)`.

    `chosen` marks the pair with the best training F1 score (ties: smaller `d`, then smaller `m`).
    """
    points = points.selectExpr("point_id", "x", "y")
    labelled_points = materialize(with_labels(points, reviews, "inner"))
    counts = count_within(PointIndex(points), distances, labelled_points)
    labelled_points = labelled_points.join(
        counts.selectExpr("point_id", "within"), "point_id"
    )
    # An all-null placeholder row affects no counts, but ensures every pair appears even if nothing is labelled.
    evaluation_df = union_by_name(
        labelled_points, points.sparkSession.sql("SELECT string(NULL) AS split")
    )
    evaluation_df = evaluation_df.selectExpr(
        "*", f"pos{explode_literals(distances)} AS (ring, d)"
    ).selectExpr("*", f"{explode_literals(thresholds)} AS m")

    def build_f1_sql(split: str) -> str:
        in_split = f"split = '{split}'"
        numerator = f"2 * count_if({in_split} AND flagged AND is_anomaly)"
        denominator = (
            f"count_if({in_split} AND flagged) + count_if({in_split} AND is_anomaly)"
        )
        return f"coalesce(try_divide({numerator}, {denominator}), 0D) AS {split}_f1"

    scores = aggregate(
        with_columns(evaluation_df, flagged="within[ring] - 1 < m"),
        ["d", "m"],
        build_f1_sql("train"),
        build_f1_sql("test"),
    )
    return with_columns(
        scores, chosen=f"row_number() {over_clause([], 'train_f1 DESC, d, m')} = 1"
    )


def build_density_features(points: DataFrame, distances: Sequence[float]) -> DataFrame:
    """Return `(point_id, density_0, density_1, ...)`: the log of the point count within each distance."""
    counts = count_points_within(points, distances)
    density_exprs = (
        f"ln(within[{index}]) AS density_{index}" for index in range(len(distances))
    )
    return counts.selectExpr("point_id", *density_exprs)


def train_classifier(training_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression of `is_anomaly` on the density features, or a constant model unless both classes occur."""
    feature_cols = [name for name in training_df.columns if name.startswith("density_")]
    examples = training_df.selectExpr(*feature_cols, "double(is_anomaly) AS label")
    if not examples.selectExpr("min(label) < max(label)").first()[0]:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0.5D AS score FROM __THIS__")]
        )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=_REGULARIZATION, tol=1e-4)]
    ).fit(examples)


def apply_classifier(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add an anomaly `score` from 0 to 1, where higher means more likely to be an anomaly."""
    predictions = model.transform(features)
    if "probability" in predictions.columns:
        predictions = predictions.withColumn("score", vector_to_array("probability")[1])
    return predictions.selectExpr(*features.columns, "score")
