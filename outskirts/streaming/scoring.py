"""Score incoming points `(incoming_id, x, y)` against a stored model fitted on reference points."""

from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import validate_count, validate_distance
from outskirts.functions.geometry import cell_class, is_valid_point
from outskirts.functions.sql import with_columns, literal
from outskirts.kernels.batches import to_numpy_columns
from outskirts.operators.grid import (
    TILE_KEYS,
    cell_counts,
    replicate_to_tiles,
    with_cell,
)
from outskirts.operators.joins import lookup, store
from outskirts.operators.kcenter import Centers, choose_centers
from outskirts.operators.proximity import count_neighborhoods_at
from outskirts.operators.zones import cell_zone, build_zone_filter
from outskirts.sources.scratch import materialize
from outskirts.sources.tables import Table
from outskirts.streaming.job import StreamJob


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            np.unique(*to_numpy_columns(batch, "incoming_id"), return_index=True)[1]
        )


class _ScoringJob(StreamJob):
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Drop invalid points and deduplicate by `incoming_id`, no matter how late a duplicate arrives.

        Each Arrow batch is deduplicated first, so a heavily duplicated id sends few rows through the shuffle.
        """
        points = stream.filter(is_valid_point()).selectExpr("incoming_id", "x", "y")
        return points.mapInArrow(
            _deduplicate_within_batches, points.schema
        ).dropDuplicates(["incoming_id"])


class GridScoring(_ScoringJob):
    """Classify each incoming point as if it were the only one added to the reference points.

    The result is `(incoming_id, i, j, n3, n7, cell_class)`.
    """

    def __init__(self, spark: SparkSession, path: str, d: float, m: int):
        super().__init__(spark, path)
        validate_distance(d=d)
        validate_count(m=m)
        self.d, self.m = d, m
        self.cells = Table(spark, f"{path}/cells", zone=cell_zone())
        schema = "incoming_id long, i long, j long, n3 long, n7 long, cell_class string"
        self.scores = Table(spark, f"{path}/scores", schema)

    def fit(self, reference_points: DataFrame) -> Self:
        """Store the grid cell counts of the reference points. A resumed job reuses them without refitting."""
        self.cells.replace(cell_counts(reference_points, self.d))
        return self

    def update(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(with_cell(batch, self.d).drop("x", "y"))
        cells = self.cells.read(
            only=build_zone_filter(
                replicate_to_tiles(incoming), cell_zone(*TILE_KEYS, bits=0)
            )
        )
        neighborhood_counts = store(
            count_neighborhoods_at(incoming.selectExpr("i", "j").distinct(), cells)
        )
        scored = lookup(
            incoming, neighborhood_counts, ["i", "j"], "left", spread="incoming_id"
        )
        scored = with_columns(
            scored, n3="coalesce(n3, 0) + 1", n7="coalesce(n7, 0) + 1"
        )
        self.scores.append(
            with_columns(scored, cell_class=cell_class(self.m)), batch_id
        )

    def result(self) -> DataFrame:
        return self.scores.read()


class CenterAssignment(_ScoringJob):
    """Assign each incoming point to its nearest center, as `(incoming_id, center_id, distance, uncovered)`.

    Points beyond the fitted radius are flagged as `uncovered` and indicate drift.
    """

    def __init__(self, spark: SparkSession, path: str, k: int, buckets: int):
        super().__init__(spark, path)
        self.k, self.buckets = k, buckets
        self.centers = Table(spark, f"{path}/centers")
        schema = "incoming_id long, center_id long, distance double, uncovered boolean"
        self.assigned = Table(spark, f"{path}/assigned", schema)

    def fit(self, reference_points: DataFrame) -> Self:
        """Cluster the reference points and store the centers with their radius. A resumed job reuses them."""
        centers = choose_centers(reference_points, self.k, self.buckets)
        self.centers.replace(
            with_columns(
                centers.table(self.spark),
                radius=centers.radius(reference_points) or 0.0,
            ).coalesce(1)
        )
        return self

    def update(self, batch: DataFrame, batch_id: int) -> None:
        stored_centers = self.centers.read().toArrow()
        radius = max(stored_centers["radius"].to_pylist(), default=0.0)
        assigned = Centers.from_rows(stored_centers).assign(batch)
        assigned = assigned.selectExpr(
            "incoming_id", "center_id", "sqrt(squared) AS distance"
        )
        self.assigned.append(
            with_columns(assigned, uncovered=f"distance > {literal(radius)}"), batch_id
        )

    def result(self) -> DataFrame:
        return self.assigned.read()
