"""The command line of the whole jobs."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import FrequentItemParams, validate_count
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.functions.geometry import is_valid_point
from outskirts.functions.sql import create_literal_df
from outskirts.jobs.emerging_clusters import run_emerging_clusters
from outskirts.jobs.outlier_reports import run_outlier_report, run_radius_outlier_report
from outskirts.jobs.settling_report import run_convergence_report
from outskirts.jobs.site_plan import run_site_plan
from outskirts.jobs.vector_clusters import run_vector_clusters
from outskirts.jobs.vector_outliers import run_vector_isolation, run_vector_outliers
from outskirts.operators.site_selection import select_sites
from outskirts.operators.spanning_tree import single_linkage_clusters, spanning_tree
from outskirts.sources.reports import write_report
from outskirts.sources.scratch import new_run_path
from outskirts.sources.text import stream_item_lines
from outskirts.streaming.comparison import FrequentItemsComparison

_POINT_FILES_HELP = "a headerless x,y text file, a folder of them or a glob"
_POINT_TABLE_HELP = "a Parquet table of point_id, x and y"
_DISTANCE_HELP = "neighbors are strictly closer than this"
_PHI_HELP = "the share that makes an item frequent"
_THRESHOLD_HELP = "an outlier has fewer than this many neighbors"


def _cmd_outliers(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    report = run_outlier_report(
        spark,
        given.path,
        given.D,
        given.M,
        given.K,
        given.L,
        output=given.output,
        strict=given.strict,
    )
    return report.orderBy(
        report.i.isNotNull(), report.x.isNotNull(), "section", "place"
    )


def _cmd_radius_outliers(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    report = run_radius_outlier_report(
        spark,
        given.path,
        given.M,
        given.K,
        given.L,
        output=given.output,
        strict=given.strict,
    )
    return report.orderBy("pick")


def _cmd_vector_outliers(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    classified_df = run_vector_outliers(
        spark,
        given.path,
        given.D,
        given.M,
        output=given.output,
        key=given.key,
        column=given.column,
    )
    return (
        classified_df.groupBy("status", "neighbors")
        .count()
        .orderBy("status", "neighbors")
    )


def _cmd_vector_isolation(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    ranking = run_vector_isolation(
        spark,
        given.path,
        given.M,
        given.N,
        output=given.output,
        key=given.key,
        column=given.column,
    )
    return ranking.orderBy("place")


def _cmd_vector_clusters(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    clusters = run_vector_clusters(
        spark,
        given.path,
        given.K,
        output=given.output,
        key=given.key,
        column=given.column,
    )
    return clusters.orderBy("pick")


def _cmd_emerging_clusters(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    incoming = spark.read.parquet(given.incoming)
    stored = spark.read.parquet(given.stored)
    clusters = run_emerging_clusters(
        incoming, stored, given.D, given.M, output=given.output
    )
    return clusters.orderBy(clusters.points.desc(), "cluster_id")


def _cmd_select_sites(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    points, sites = (
        spark.read.parquet(path).filter(is_valid_point())
        for path in (given.points, given.sites)
    )
    return write_report(
        select_sites(points, sites, given.K, given.R), f"{given.output}/picks"
    ).orderBy("pick")


def _cmd_plan_sites(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    points = spark.read.parquet(given.points)
    sites = spark.read.parquet(given.sites)
    plan = run_site_plan(points, sites, given.K, given.R, output=given.output)
    return plan.orderBy(plan.covered.desc(), "site_id")


def _cmd_spanning_tree(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    points = spark.read.parquet(given.points).filter(is_valid_point())
    tree = write_report(spanning_tree(points), f"{given.output}/links")
    if given.cut is not None:
        write_report(
            single_linkage_clusters(points, tree, given.cut), f"{given.output}/clusters"
        )
    return tree.orderBy(tree.distance.desc(), "id_a", "id_b")


def _cmd_settling(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return run_convergence_report(
        spark.read.parquet(given.path), ["port"], given.phi, output=given.output
    ).orderBy("port")


def _cmd_frequent_items(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    params = FrequentItemParams(given.phi, given.epsilon, given.delta)
    validate_count(n=given.n)
    port_limits = {(port, given.n) for port in given.ports or ()}
    n = (
        create_literal_df(spark, "port long, n long", port_limits)
        if port_limits
        else given.n
    )
    job = FrequentItemsComparison(
        spark, given.output, n, params, given.strict, given.seed
    )
    lines = stream_item_lines(spark, given.source, given.format)
    if given.available_now:
        job.catch_up(lines)
    else:
        job.run_until_finished(lines, given.timeout)
    return job.write_report().orderBy("port", "method", "item")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="outskirts", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler, summary: str, reads_lines: bool = True
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=summary, description=summary)
        cmd.add_argument(
            "--output",
            help="folder for the job's tables (default: a new one under spark.checkpoint.dir)",
        )
        if reads_lines:
            cmd.add_argument(
                "--strict",
                action="store_true",
                help="fail on a malformed line, not quarantine it",
            )
        cmd.add_argument(
            "--show",
            type=int,
            default=200,
            help="rows of the report to print (default: %(default)s)",
        )
        cmd.add_argument(
            "--ui",
            action="store_true",
            help="serve Spark's web page while the job runs",
        )
        cmd.set_defaults(run=handler)
        return cmd

    def add_vector_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        cmd = add_command(name, handler, summary, reads_lines=False)
        cmd.add_argument("path", help="a Parquet table of vectors")
        cmd.add_argument(
            "--key",
            default="vec_id",
            help="the column of unique integer ids (default: %(default)s)",
        )
        cmd.add_argument(
            "--column",
            default="embedding",
            help="the column of vectors (default: %(default)s)",
        )
        return cmd

    cmd = add_command(
        "outliers", _cmd_outliers, "compare exact and grid outliers at a given distance"
    )
    cmd.add_argument("path", help=_POINT_FILES_HELP)
    cmd.add_argument("D", type=float, help=_DISTANCE_HELP)
    cmd.add_argument("M", type=int, help=_THRESHOLD_HELP)
    cmd.add_argument("K", type=int, help="how many outliers and cells to list")
    cmd.add_argument("L", type=int, help="the least number of input partitions")

    cmd = add_command(
        "radius-outliers",
        _cmd_radius_outliers,
        "count grid outliers at the radius of a k-center clustering",
    )
    cmd.add_argument("path", help=_POINT_FILES_HELP)
    cmd.add_argument("M", type=int, help=_THRESHOLD_HELP)
    cmd.add_argument("K", type=int, help="the number of centers")
    cmd.add_argument("L", type=int, help="the number of buckets in the coreset")

    cmd = add_vector_command(
        "vector-outliers", _cmd_vector_outliers, "judge feature vectors of any length"
    )
    cmd.add_argument("D", type=float, help=_DISTANCE_HELP)
    cmd.add_argument("M", type=int, help=_THRESHOLD_HELP)

    cmd = add_vector_command(
        "vector-isolation",
        _cmd_vector_isolation,
        "rank the most isolated vectors, without a distance",
    )
    cmd.add_argument(
        "M",
        type=int,
        help="a vector is scored by the distance to this nearest neighbor",
    )
    cmd.add_argument("N", type=int, help="how many vectors to list")

    cmd = add_vector_command(
        "vector-clusters",
        _cmd_vector_clusters,
        "cover feature vectors with a few well-spread centers",
    )
    cmd.add_argument("K", type=int, help="the number of centers")

    cmd = add_command(
        "emerging-clusters",
        _cmd_emerging_clusters,
        "find new clusters in a delivery",
        reads_lines=False,
    )
    cmd.add_argument(
        "incoming", help="a Parquet table of incoming_id, x, y and observed_at"
    )
    cmd.add_argument("stored", help=_POINT_TABLE_HELP)
    cmd.add_argument("D", type=float, help=_DISTANCE_HELP)
    cmd.add_argument(
        "M", type=int, help="a point that is not noise has at least this many neighbors"
    )

    for cmd in (
        add_command(
            "select-sites",
            _cmd_select_sites,
            "choose the sites that cover the most points",
            reads_lines=False,
        ),
        add_command(
            "plan-sites",
            _cmd_plan_sites,
            "improve that choice by swaps, and assign the points",
            reads_lines=False,
        ),
    ):
        cmd.add_argument("points", help=_POINT_TABLE_HELP)
        cmd.add_argument("sites", help="a Parquet table of site_id, x and y")
        cmd.add_argument("K", type=int, help="the most sites to choose")
        cmd.add_argument(
            "R", type=float, help="a site covers the points strictly closer than this"
        )

    cmd = add_command(
        "spanning-tree",
        _cmd_spanning_tree,
        "connect all locations, and list the widest gaps",
        reads_lines=False,
    )
    cmd.add_argument("points", help=_POINT_TABLE_HELP)
    cmd.add_argument(
        "--cut",
        type=float,
        help="also store every point's connected cluster at this distance",
    )

    cmd = add_command(
        "settling",
        _cmd_settling,
        "find how many items of each stream settle its result",
        reads_lines=False,
    )
    cmd.add_argument("path", help="a Parquet table of seq, port and item")
    cmd.add_argument("phi", type=float, help=_PHI_HELP)

    cmd = add_command(
        "frequent-items",
        _cmd_frequent_items,
        "compare three frequent-item methods on a stream",
    )
    cmd.add_argument("n", type=int, help="how many items to read")
    cmd.add_argument("phi", type=float, help=_PHI_HELP)
    cmd.add_argument("epsilon", type=float, help="the accuracy of sticky sampling")
    cmd.add_argument(
        "delta", type=float, help="the failure probability of sticky sampling"
    )
    cmd.add_argument(
        "source", help="tcp://host:port, or a folder that files of lines land in"
    )
    cmd.add_argument(
        "--format",
        choices=["text", "parquet"],
        default="text",
        help="of the files in a source folder",
    )
    cmd.add_argument(
        "--ports",
        type=int,
        nargs="+",
        help="follow only these ports, and stop once they have n items",
    )
    cmd.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="of the samplers' draws"
    )
    cmd.add_argument(
        "--timeout",
        type=float,
        default=3600,
        help="seconds to wait for n items (default: %(default)s)",
    )
    cmd.add_argument(
        "--available-now",
        action="store_true",
        help="report on the files that are there, without waiting",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", args.ui).getOrCreate()
    args.output = args.output or new_run_path(spark, "job")
    try:
        report = args.run(spark, args)
    except (ValueError, TimeoutError) as error:
        parser.exit(1, f"outskirts: {error}\n")
    report.show(args.show, truncate=False)
    print(f"The tables are in {args.output}")
