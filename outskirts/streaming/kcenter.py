"""Single-pass k-center clustering of a stream of points `(point_id, x, y)`."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import validate_count
from outskirts.functions.geometry import is_valid_point
from outskirts.operators import grid_coreset
from outskirts.sources.tables import Table
from outskirts.streaming.job import StreamJob


class RunningCenters(StreamJob):
    """Maintain `k` centers for all points seen so far, as `(center_id, x, y, points, radius_bound)`.

    The state between batches is a coreset of at most `32 * k` weighted points (see `grid_coreset`). Every
    point lies within `radius_bound` of a center, and that bound is less than four times the optimal radius.
    """

    def __init__(self, spark: SparkSession, path: str, k: int):
        super().__init__(spark, path)
        validate_count(k=k)
        self.k = k
        self.summary = Table(spark, f"{path}/summary", grid_coreset.SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_valid_point())

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.summary.replace(
            grid_coreset.build_coreset(
                batch, self.k, self.summary.read(before=batch_id)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return grid_coreset.choose_coreset_centers(self.summary.read(), self.k)
