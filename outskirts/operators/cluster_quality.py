"""Evaluate and refine a clustering. Each step is one scan with a small aggregation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from outskirts.functions.sql import aggregate, union_by_name
from outskirts.kernels.batches import to_numpy_columns, records
from outskirts.kernels.centers import NearestCenterIndex, squared_distances_to_center
from outskirts.operators.kcenter import Centers
from outskirts.operators.outliers import find_exact_outliers

# A sum of squared distances below this is floating-point error around a single location.
NEGLIGIBLE_COST = 1e-9


def profile_cluster_outliers(
    points: DataFrame, centers: Centers, d: float, m: int
) -> DataFrame:
    """Return `(center_id, points, radius, outliers, center_is_outlier)` for each cluster."""
    # Assigning the outliers a second time is cheaper than joining them to the points.
    assigned = centers.assign(
        union_by_name(
            points.selectExpr("point_id", "x", "y"), find_exact_outliers(points, d, m)
        )
    )
    return aggregate(
        assigned,
        ["center_id"],
        "count_if(neighbors IS NULL) AS points",
        "sqrt(max(squared)) AS radius",
        "count(neighbors) AS outliers",
        "any(point_id = center_id AND neighbors IS NOT NULL) AS center_is_outlier",
    )


def compute_silhouettes(points: DataFrame, centers: Centers) -> DataFrame:
    """Return `(center_id, points, silhouette)`: each cluster's mean silhouette score using squared distances.

    The mean squared distance from a point to a cluster is the squared distance to the cluster's
    mean plus the cluster's variance, so no pairwise distances are needed. Every center must be one
    of the points.
    """
    moments = aggregate(
        centers.assign(points),
        ["pick"],
        "count(*) AS size",
        "avg(x) AS x",
        "avg(y) AS y",
        "var_pop(x) + var_pop(y) AS variance",
    )
    sizes, mean_x, mean_y, variances = to_numpy_columns(
        moments.toArrow().sort_by("pick"), "size", "x", "y", "variance"
    )
    center_index = NearestCenterIndex(centers.x, centers.y)
    center_ids = centers.ids

    @arrow_udf("center_id long, silhouette double")
    def silhouette(xs: pa.Array, ys: pa.Array) -> pa.Array:
        x, y = xs.to_numpy(), ys.to_numpy()
        labels, _ = center_index(x, y)
        inter_dist = np.full(len(x), np.inf)
        for cluster, variance in enumerate(variances):
            cluster_dist = (
                squared_distances_to_center(x, y, mean_x[cluster], mean_y[cluster])
                + variance
            )
            np.minimum(
                inter_dist, cluster_dist, out=inter_dist, where=labels != cluster
            )
        intra_dist = (
            squared_distances_to_center(x, y, mean_x[labels], mean_y[labels])
            + variances[labels]
        )
        intra_dist *= sizes[labels] / np.maximum(sizes[labels] - 1, 1)
        is_defined = (sizes[labels] > 1) & np.isfinite(inter_dist)
        score = np.divide(
            inter_dist - intra_dist,
            np.maximum(intra_dist, inter_dist),
            out=np.zeros(len(x)),
            where=is_defined,
        )
        return records(center_id=center_ids[labels], silhouette=score)

    scored = points.withColumn("_scored", silhouette("x", "y")).selectExpr("_scored.*")
    return aggregate(
        scored, ["center_id"], "count(*) AS points", "avg(silhouette) AS silhouette"
    )


def refine_with_kmeans(points: DataFrame, centers: Centers, iterations: int) -> Centers:
    """Run Lloyd's k-means iterations from the given centers. The center of an empty cluster is left unchanged."""
    for _ in range(iterations):
        means = aggregate(
            centers.assign(points), ["pick"], "avg(x) AS x", "avg(y) AS y"
        ).toArrow()
        center_numbers, mean_x, mean_y = to_numpy_columns(means, "pick", "x", "y")
        x, y = centers.x.copy(), centers.y.copy()
        x[center_numbers - 1], y[center_numbers - 1] = mean_x, mean_y
        if np.array_equal(x, centers.x) and np.array_equal(y, centers.y):
            break
        centers = Centers(centers.ids, x, y)
    return centers


def compute_squared_costs(points: DataFrame, centers: Centers) -> DataFrame:
    """Return `(pick, x, y, points, cost)` for every center, with its point count and sum of squared distances."""
    costs = aggregate(
        centers.assign(points), ["pick"], "count(*) AS points", "sum(squared) AS cost"
    )
    return (
        centers.table(points.sparkSession)
        .join(costs, "pick", "left")
        .selectExpr(
            "pick",
            "x",
            "y",
            "coalesce(points, 0) AS points",
            f"if(cost >= {NEGLIGIBLE_COST}, cost, 0D) AS cost",
        )
    )
