"""Exact distance-based outlier detection: points with fewer than `m` neighbors strictly closer than `d`.

Grid counts rule out most points. The remaining candidates have at most `m` points in their 3x3 cell
neighborhood, so the number of candidates near any point is bounded and checking them all takes linear time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outskirts.arguments import validate_count
from outskirts.functions.draws import DEFAULT_SEED, draw, bottom_k_candidate_filter
from outskirts.functions.geometry import cell_class
from outskirts.functions.sql import (
    SqlArgument,
    aggregate,
    explode_literals,
    with_columns,
    literal,
    union_by_name,
)
from outskirts.operators import grid
from outskirts.operators.joins import with_size_bound, broadcast_join
from outskirts.operators.proximity import (
    CLIQUE_KEYS,
    MaterializedCells,
    as_probes,
    deduplicate_locations,
    distance_join,
    get_probes_in_cells,
    materialize_cells,
    with_clique,
)
from outskirts.operators.ranking import top_per_group
from outskirts.sources.scratch import materialize


def with_point_ids(df: DataFrame) -> DataFrame:
    """Add a surrogate key `point_id`, materializing the result so that the ids are stable across actions."""
    return materialize(with_columns(df, point_id="monotonically_increasing_id()"))


def find_sparse_cells(
    cells: DataFrame, m: SqlArgument, by: Sequence[str] = ()
) -> DataFrame:
    """Return the cells that contain outlier candidates, with their neighborhood counts `n3` and `n7`."""
    return grid.with_neighborhood_counts(cells, by).filter(f"n3 <= {literal(m)}")


def suspects(
    points: DataFrame,
    d: SqlArgument,
    m: SqlArgument,
    by: Sequence[str] = (),
    cells: DataFrame | None = None,
    sparse: MaterializedCells | None = None,
) -> DataFrame:
    """Return the sure and uncertain outlier candidates as `(point_id, x, y, n3, n7, neighbors, cell_class)`.

    `neighbors` is exact. Pass `cells` to reuse precomputed cell counts. Pass a subset of the `sparse` cells
    to evaluate only those; `points` then only needs to include all points within range of them.
    """
    points = points.selectExpr(*by, "point_id", "x", "y")
    cell_class_expr = cell_class(m)
    if sparse is None:
        cells = grid.cell_counts(points, d, by) if cells is None else cells
        sparse = materialize_cells(find_sparse_cells(cells, m, by))
    neighbor_counts = aggregate(
        distance_join(points, get_probes_in_cells(points, sparse, d, by), d, by),
        [*by, "probe_id AS point_id", "probe_x AS x", "probe_y AS y", "n3", "n7"],
        "count_if(point_id != probe_id) AS neighbors",
    )
    return with_columns(neighbor_counts, cell_class=cell_class_expr)


def find_exact_outliers(
    points: DataFrame,
    d: SqlArgument,
    m: SqlArgument,
    by: Sequence[str] = (),
    sparse: MaterializedCells | None = None,
) -> DataFrame:
    """Return the outliers as `(point_id, x, y, neighbors)`, optionally limited to `sparse` cells (see `suspects`)."""
    outliers = suspects(points, d, m, by, sparse=sparse).filter(
        f"neighbors < {literal(m)}"
    )
    return outliers.selectExpr(*by, "point_id", "x", "y", "neighbors")


def find_top_outliers(
    points: DataFrame, d: float, m: int, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` outliers with the fewest neighbors and their rank in `place`, breaking ties by smallest id."""
    return top_per_group(
        find_exact_outliers(points, d, m, by), by, "neighbors, point_id", k
    )


def summarize_outlier_counts(
    cells: DataFrame, candidates: DataFrame, m: SqlArgument, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate cell counts and the output of `suspects` into `(points, cells, outliers, sure, uncertain)`."""
    return aggregate(
        union_by_name(
            cells.selectExpr(*by, "size"),
            candidates.selectExpr(*by, "neighbors", "cell_class"),
        ),
        by,
        "coalesce(sum(size), 0) AS points",
        "count(size) AS cells",
        f"count_if(neighbors < {literal(m)}) AS outliers",
        "count_if(cell_class = 'sure') AS sure",
        "count_if(cell_class = 'uncertain') AS uncertain",
    )


def compute_outlier_totals(
    points: DataFrame, d: float, m: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact outlier count and its grid-based bounds: `sure <= outliers <= sure + uncertain`."""
    cells = materialize(grid.cell_counts(points, d, by))
    return summarize_outlier_counts(cells, suspects(points, d, m, by, cells), m, by)


def estimate_outlier_share(
    points: DataFrame,
    distances: Sequence[float],
    m: int,
    sample_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the outlier fraction per distance from one uniform sample, as `(d, points, sampled, est_share)`.

    Sampled points are checked exactly against the full dataset. Only data derived from the sample
    is broadcast, and the full dataset is only scanned.
    """
    validate_count(m=m, sample_size=sample_size)
    points = points.selectExpr("point_id", "x", "y")
    num_points = points.count()
    num_sampled = min(num_points, sample_size)
    sampled_points = with_columns(
        points, priority=draw("outlier share", seed, "point_id")
    )
    sampled_points = sampled_points.filter(
        bottom_k_candidate_filter("priority", sample_size, num_points)
    )
    sampled_points = sampled_points.orderBy("priority", "point_id").limit(sample_size)
    explode_distances_expr = (
        f"{explode_literals(sorted(set(map(float, distances))))} AS d"
    )
    sample = with_clique(
        materialize(deduplicate_locations(sampled_points)).selectExpr(
            "*", explode_distances_expr
        ),
        "d",
    )
    points = points.selectExpr("*", explode_distances_expr)

    # A clique with more than m points has no outliers. Dropping those leaves only sparse probes for the join.
    join_keys = [*CLIQUE_KEYS, "d"]
    clique_members = broadcast_join(
        with_clique(points, "d"), sample.selectExpr(*join_keys), join_keys, "left_semi"
    )
    sparse_cliques = aggregate(clique_members, join_keys, "count(*) AS size").filter(
        f"size <= {m}"
    )
    probes = as_probes(broadcast_join(sample, sparse_cliques, join_keys, "left_semi"))
    pairs = distance_join(
        points, with_size_bound(num_sampled * len(distances), probes), "d", ["d"]
    )
    outliers = aggregate(
        pairs, ["d", "probe_id", "weight"], "count(*) - 1 AS neighbors"
    ).filter(f"neighbors < {m}")
    return aggregate(
        union_by_name(
            outliers,
            points.sparkSession.sql(f"SELECT {explode_distances_expr}, 0L AS weight"),
        ),
        ["d"],
        f"{literal(num_points)} AS points",
        f"{literal(num_sampled)} AS sampled",
        f"try_divide(sum(weight), {num_sampled}) AS est_share",
    )
