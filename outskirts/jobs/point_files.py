"""Parse, validate and load raw lines `(line_id, file_name, line)` as typed points."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.parsing import MalformedLineError, parse_points
from outskirts.functions.sql import aggregate, with_columns, union_by_name
from outskirts.operators.joins import lookup, pin, prefilter_by_keys, store
from outskirts.sources.scratch import materialize
from outskirts.sources.tables import Table
from outskirts.sources.text import assign_line_ids

_ACCEPTED_SCHEMA = "line_id long, file_name string, x double, y double"
_REJECTED_SCHEMA = "line_id long, file_name string, status string, line string"


def split_valid_and_rejected(
    lines: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse lines once and return valid points `(line_id, file_name, x, y)` and rejected rows with `status` and `line`.

    With `strict`, a rejected line raises `MalformedLineError` instead.
    """
    parsed_df = with_columns(parse_points(lines), line="if(status = 'ok', NULL, line)")
    parsed_df = materialize(
        parsed_df.selectExpr("line_id", "file_name", "status", "x", "y", "line")
    )
    rejected_df = parsed_df.filter("status != 'ok'").drop("x", "y")
    if strict and (bad_row := rejected_df.orderBy("line_id").first()):
        raise MalformedLineError(
            f"{bad_row.file_name}: not a point ({bad_row.status}): {bad_row.line!r}"
        )
    return parsed_df.filter("status = 'ok'").drop("status", "line"), rejected_df


class PointFileLoader:
    """Idempotent loader that writes each line exactly once, to either the points table or the quarantine table."""

    def __init__(self, spark: SparkSession, path: str):
        self.points = Table(spark, f"{path}/points", _ACCEPTED_SCHEMA)
        self.quarantine = Table(spark, f"{path}/quarantine", _REJECTED_SCHEMA)

    def load(self, lines: DataFrame, strict: bool = False) -> None:
        """Append lines not yet in either table, so it is safe to reload a growing file or retry an interrupted load.

        Lines are keyed by `file_name` and `line_id`. Lines from `read_lines` use their line number
        as the id, which does not depend on how the files are split.
        """
        if "split" in lines.columns:
            lines = assign_line_ids(lines, ["file_name"])
        if max(self.points.version, self.quarantine.version) >= 0:
            existing_df = prefilter_by_keys(
                self.outcomes(),
                store(lines.select("file_name").distinct()),
                ["file_name"],
            )
            lines = lines.join(existing_df, ["file_name", "line_id"], "left_anti")
        for table, df in zip(
            (self.points, self.quarantine), split_valid_and_rejected(lines, strict)
        ):
            table.append(df)

    def outcomes(self) -> DataFrame:
        """Return `(line_id, file_name, status, x, y)` for every line in either table."""
        lines = union_by_name(
            self.points.read().selectExpr("*", "'ok' AS status"), self.quarantine.read()
        )
        return lines.selectExpr("line_id", "file_name", "status", "x", "y")


def validate_files(lines: DataFrame) -> DataFrame:
    """Return per-file statistics: the `lines` and `bad_lines` counts, whether a strict load would succeed
    (`loads`), the first malformed line number (`first_bad`), and the bounding box of the points.
    """
    file_stats = aggregate(
        parse_points(lines),
        ["file_name"],
        "count(*) AS lines",
        "count_if(x IS NULL) AS bad_lines",
        "min(if(x IS NULL, line_id, NULL)) AS bad_id",
        *(
            f"{bound}({axis}) AS {bound}_{axis}"
            for axis in "xy"
            for bound in ("min", "max")
        ),
    )
    file_stats = pin(file_stats)
    # Get the line number by counting the lines up to and including the first bad one, which avoids a sort.
    invalid_files = file_stats.filter("bad_id IS NOT NULL").selectExpr(
        "file_name", "bad_id"
    )
    leading_lines = lookup(
        lines,
        invalid_files,
        ["file_name"],
        spread="line_id",
        condition="line_id <= bad_id",
    )
    line_numbers = aggregate(leading_lines, ["file_name"], "count(*) AS first_bad")
    return file_stats.join(line_numbers, "file_name", "left").selectExpr(
        "file_name",
        "lines",
        "bad_lines",
        "bad_lines = 0 AS loads",
        "first_bad",
        "min_x",
        "max_x",
        "min_y",
        "max_y",
    )
