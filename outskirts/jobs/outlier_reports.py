"""Two end-to-end jobs that read headerless `x,y` text files and write an outlier report.

Both write the Parquet tables `report` and `quarantine` under `output`, overwriting any previous run.
With `strict`, a malformed line fails the job instead of being quarantined.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import validate_count, validate_distance
from outskirts.functions.sql import create_literal_df, union_by_name
from outskirts.jobs.point_files import split_valid_and_rejected
from outskirts.operators.grid import cell_counts, smallest_cells
from outskirts.operators.kcenter import choose_centers
from outskirts.operators.outliers import summarize_outlier_counts, suspects
from outskirts.operators.radius_outliers import totals_at_radius
from outskirts.operators.ranking import top_per_group
from outskirts.sources.reports import write_report
from outskirts.sources.scratch import materialize
from outskirts.sources.text import read_lines

_log = logging.getLogger(__name__)


def _load_points(
    spark: SparkSession, path: str, output: str, strict: bool, min_partitions: int = 1
) -> tuple[DataFrame, DataFrame]:
    lines = read_lines(spark, path)
    if min_partitions > 1 and lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions, "line_id")
    points, rejected_df = split_valid_and_rejected(lines, strict)
    return points.selectExpr("line_id AS point_id", "x", "y"), write_report(
        rejected_df, f"{output}/quarantine"
    )


def run_outlier_report(
    spark: SparkSession,
    path: str,
    d: float,
    m: int,
    k: int,
    min_partitions: int,
    *,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Compare exact and grid outliers at distance `d`, returning `(section, place, value, x, y, i, j)`.

    The sections 'points', 'rejected', 'outliers', 'sure' and 'uncertain' each contain one count.
    'outlier' lists the `k` outliers with the fewest neighbors and 'cell' the `k` smallest non-empty
    cells. The input is split into at least `min_partitions` partitions, which does not affect the result.
    """
    validate_distance(d=d)
    validate_count(m=m, k=k, partitions=min_partitions)
    points, rejected_df = _load_points(spark, path, output, strict, min_partitions)
    cells = materialize(cell_counts(points, d))
    candidates = materialize(suspects(points, d, m, cells=cells))
    totals = summarize_outlier_counts(cells, candidates, m)
    counts = totals.unpivot(
        [], ["points", "outliers", "sure", "uncertain"], "section", "value"
    )
    top_outliers = top_per_group(
        candidates.filter(f"neighbors < {m}"), [], "neighbors, x, y", k
    )
    report = union_by_name(
        counts.selectExpr("section", "1 AS place", "value"),
        rejected_df.selectExpr(
            "'rejected' AS section", "1 AS place", "count(*) AS value"
        ),
        top_outliers.selectExpr(
            "'outlier' AS section", "place", "neighbors AS value", "x", "y"
        ),
        smallest_cells(cells, k).selectExpr(
            "'cell' AS section", "place", "size AS value", "i", "j"
        ),
    )
    return write_report(report, f"{output}/report")


def run_radius_outlier_report(
    spark: SparkSession,
    path: str,
    m: int,
    k: int,
    num_buckets: int,
    *,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Choose `k` centers using coresets and count the grid outliers at the clustering radius.

    Returns one row `(pick, x, y)` per center, each with the totals `points`, `radius`, `sure` and
    `uncertain`. Logs a warning if there are no points, or if the radius is 0 and no grid can be built.
    """
    validate_count(m=m, k=k, buckets=num_buckets)
    points, _ = _load_points(spark, path, output, strict)
    centers = choose_centers(points, k, num_buckets)
    radius = centers.radius(points)
    if radius is None:
        _log.warning("%s holds no points, so the report is empty", path)
    elif radius == 0:
        _log.warning(
            "the radius is 0, as %s has at most k=%d locations; outliers need a smaller k",
            path,
            k,
        )
    totals = totals_at_radius(points, radius, m).first()
    report = create_literal_df(
        spark,
        "pick int, x double, y double, points long, radius double, sure long, uncertain long",
        (
            (rank, x, y, totals.points, radius, totals.sure, totals.uncertain)
            for rank, (x, y) in enumerate(zip(centers.x, centers.y), start=1)
        ),
    )
    return write_report(report.coalesce(1), f"{output}/report")
