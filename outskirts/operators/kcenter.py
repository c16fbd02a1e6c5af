"""k-center clustering: choose k centers that approximately minimize the maximum distance to the nearest center."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from outskirts.arguments import validate_count
from outskirts.functions.sql import (
    SqlArgument,
    aggregate,
    create_literal_df,
    with_columns,
    literal,
)
from outskirts.kernels.batches import to_numpy_columns, records
from outskirts.kernels.centers import NearestCenterIndex, squared_distances_to_center
from outskirts.operators.joins import broadcast_join
from outskirts.operators.traversal import explode_picks, farthest_first_traversal

_NEAREST_TYPE = "struct<pick: int, center_id: long, squared: double>"


@dataclass(frozen=True)
class Centers:
    """A bounded, ordered list of centers. It is sent to every task to avoid shuffling the points."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray

    @classmethod
    def from_rows(cls, rows: pa.Table, order: str = "pick") -> "Centers":
        """Create centers from collected rows with `point_id`, `x` and `y`. The `order` column breaks distance ties."""
        return cls(*to_numpy_columns(rows.sort_by(order), "point_id", "x", "y"))

    def __len__(self) -> int:
        return len(self.ids)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the centers as a DataFrame of `(pick, point_id, x, y)`."""
        rows = zip(range(1, len(self) + 1), self.ids, self.x, self.y)
        return create_literal_df(
            spark, "pick int, point_id long, x double, y double", rows
        )

    def nearest(self) -> Column:
        """Return a `(pick, center_id, squared)` struct for the center nearest to `x` and `y`, or null if there are none."""
        if not len(self):
            return expr(f"CAST(NULL AS {_NEAREST_TYPE})")
        center_index = NearestCenterIndex(self.x, self.y)
        ids = self.ids

        @arrow_udf(_NEAREST_TYPE)
        def nearest_center(x: pa.Array, y: pa.Array) -> pa.Array:
            indices, squared_distances = center_index(x.to_numpy(), y.to_numpy())
            return records(
                pick=indices.astype(np.int32) + 1,
                center_id=ids[indices],
                squared=squared_distances,
            )

        return nearest_center("x", "y")

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the `pick` and `center_id` of each point's nearest center and the `squared` distance to it."""
        return points.withColumn("_center", self.nearest()).selectExpr(
            "* EXCEPT (_center)", "_center.*"
        )

    def radius(self, points: DataFrame) -> float | None:
        """Return the maximum distance from a point to its nearest center, or None if there are no points."""
        return compute_covering_radii(points, [self])[0]

    def clusters(self, points: DataFrame) -> DataFrame:
        """Return `(pick, center_id, x, y, points, radius)` for each non-empty cluster."""
        cluster_stats = aggregate(
            self.assign(points),
            ["pick"],
            "count(*) AS points",
            "sqrt(max(squared)) AS radius",
        )
        # With an inner join, Spark would evaluate the nearest-center UDF a second time to filter out null keys.
        clusters = broadcast_join(
            cluster_stats, self.table(points.sparkSession), ["pick"], "left"
        )
        return clusters.selectExpr(
            "pick", "point_id AS center_id", "x", "y", "points", "radius"
        )


def compute_covering_radii(
    points: DataFrame, candidates: Sequence[Centers]
) -> list[float | None]:
    """Compute the covering radius of each candidate list of centers in one pass over the points."""
    nearest_cols = {
        f"_center_{index}": centers.nearest()
        for index, centers in enumerate(candidates)
    }
    squared_radii = (
        points.withColumns(nearest_cols)
        .selectExpr(*(f"max({name}.squared)" for name in nearest_cols))
        .first()
    )
    return [
        None if squared_radius is None else sqrt(squared_radius)
        for squared_radius in squared_radii
    ]


def with_bucket(points: DataFrame, buckets: SqlArgument) -> DataFrame:
    """Add a `bucket` column that, unlike a partition ID, does not depend on the file layout."""
    return with_columns(points, bucket=f"int(pmod(point_id, {literal(buckets)}))")


def coreset(
    points: DataFrame, k: SqlArgument, buckets: SqlArgument, by: Sequence[str] = ()
) -> DataFrame:
    """Select `k` points per bucket by farthest-first traversal and return `(bucket, pick, point_id, x, y)`."""
    return explode_picks(
        farthest_first_traversal(with_bucket(points, buckets), k, ["bucket", *by])
    ).drop("radius")


def choose_centers(points: DataFrame, k: int, buckets: int) -> Centers:
    """Choose centers by farthest-first traversal of the coreset, a 4-approximation (Malkomes et al., 2015)."""
    validate_count(k=k, buckets=buckets)
    traversal = farthest_first_traversal(
        coreset(points, k, buckets), k, max_group_rows=k * buckets
    )
    return Centers.from_rows(explode_picks(traversal).toArrow())


def compute_radius_curve(points: DataFrame, centers: Centers) -> DataFrame:
    """Return `(k, center_id, radius, mean_distance)` for every k, using only the first k centers."""
    ids = centers.ids
    coordinates = list(zip(centers.x, centers.y))

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        max_squared = np.zeros(len(ids))
        distance_sums = np.zeros(len(ids))
        counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            x, y = to_numpy_columns(batch, "x", "y")
            nearest_squared = np.full(len(x), np.inf)
            counts += len(x)
            for index, center in enumerate(coordinates):
                np.minimum(
                    nearest_squared,
                    squared_distances_to_center(x, y, *center),
                    out=nearest_squared,
                )
                max_squared[index] = nearest_squared.max(initial=max_squared[index])
                distance_sums[index] += np.sqrt(nearest_squared).sum()
        k = np.arange(1, len(ids) + 1, dtype=np.int32)
        yield pa.record_batch(
            {
                "k": k,
                "center_id": ids,
                "most": max_squared,
                "total": distance_sums,
                "count": counts,
            }
        )

    partition_stats = points.selectExpr("x", "y").mapInArrow(
        compute_partition_stats,
        "k int, center_id long, most double, total double, count long",
    )
    return aggregate(
        partition_stats,
        ["k", "center_id"],
        "sqrt(max(most)) AS radius",
        "sum(total) / sum(count) AS mean_distance",
    )
