"""Ingestion of raw item lines into a typed, ordered table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.parsing import MalformedLineError, parse_items
from outskirts.functions.sql import with_columns, over_clause, union_by_name
from outskirts.operators.joins import lookup_join, localize_if_small
from outskirts.operators.ranking import with_order_block, with_block_offsets
from outskirts.sources.scratch import materialize
from outskirts.sources.tables import Table
from outskirts.sources.text import assign_line_ids
from outskirts.streaming.job import StreamJob

_BLOCK_KEYS = ["port", "_block"]


class LineJob(StreamJob):
    """Base class for jobs over raw lines `(line_id, port, batch_time, line)`, each expected to hold one integer.

    Malformed lines are quarantined exactly once, or fail the job if `strict` is set. New lines must arrive
    in `line_id` order across batches. A line at or below its port's high-water mark is then a replayed
    duplicate, so deduplication needs only one row of state per port. Lines from `stream_item_lines`
    that have no `line_id` are numbered in source order.
    """

    def __init__(self, spark: SparkSession, path: str, strict: bool = False):
        super().__init__(spark, path)
        self.strict = strict
        quarantine_schema = (
            "line_id long, port long, batch_time timestamp_ntz, line string"
        )
        self.quarantine = Table(spark, f"{path}/quarantine", quarantine_schema)
        self.progress = Table(
            spark, f"{path}/progress", "port long, last_line_id long, items long"
        )
        self._progress_at_hand: dict[int, DataFrame] = {}

    def _progress_before(self, batch_id: int) -> DataFrame:
        if batch_id in self._progress_at_hand:
            return self._progress_at_hand[batch_id]
        return self.progress.read(before=batch_id)

    def _number(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the deduplicated lines with `item` and `position` (the count of earlier items), and the updated progress."""
        progress_df = self._progress_before(batch_id)
        if "line_id" not in batch_df.columns:
            batch_df = assign_line_ids(
                batch_df,
                [],
                first=progress_df.selectExpr("nvl(max(last_line_id) + 1, 0)").first()[
                    0
                ],
            )
        lines_df = lookup_join(
            batch_df, progress_df.drop("items"), ["port"], spread="line_id"
        )
        lines_df = (
            lines_df.filter("(line_id <= last_line_id) IS NOT TRUE")
            .drop("last_line_id")
            .distinct()
        )
        block_window = over_clause(_BLOCK_KEYS, "line_id")
        lines_df = with_columns(
            with_order_block(
                with_columns(
                    parse_items(lines_df), line="if(item IS NULL, line, NULL)"
                ),
                "line_id",
            ),
            _rows=f"count(item) {block_window}",
            _ends_block=f"lead(line_id) {block_window} IS NULL",
        )
        lines_df = materialize(lines_df)

        # Treat a port's items from earlier batches as one extra block that sorts before all others.
        blocks_df = union_by_name(
            lines_df.filter("_ends_block").selectExpr(
                *_BLOCK_KEYS, "_rows", "line_id AS last_line_id"
            ),
            progress_df.selectExpr(
                "port", f"{-(2**63)}L AS _block", "items AS _rows", "last_line_id"
            ),
        )
        blocks_df = with_block_offsets(localize_if_small(blocks_df), ["port"])
        new_progress_df = blocks_df.filter("_last").selectExpr(
            "port", "last_line_id", "_before + _rows AS items"
        )
        self._progress_at_hand = (
            {batch_id + 1: new_progress_df} if blocks_df.isLocal() else {}
        )
        joined_df = lookup_join(
            lines_df,
            blocks_df.selectExpr(*_BLOCK_KEYS, "_before"),
            _BLOCK_KEYS,
            spread="line_id",
        )
        position_expr = "_before + _rows - int(item IS NOT NULL) AS position"
        return (
            joined_df.selectExpr(
                "line_id", "port", "batch_time", "line", "item", position_expr
            ),
            new_progress_df,
        )

    def _commit(
        self,
        lines_df: DataFrame,
        progress_df: DataFrame,
        batch_id: int,
        *steps: Callable[[], object],
    ) -> None:
        """Quarantine malformed lines (or raise if `strict`) and save progress, concurrently with the job's own `steps`."""
        malformed_df = lines_df.filter("item IS NULL").selectExpr(
            "line_id", "port", "batch_time", "line"
        )
        if self.strict and (bad_row := malformed_df.orderBy("line_id").first()):
            raise MalformedLineError(
                f"port {bad_row.port}, line {bad_row.line_id}: not an integer: {bad_row.line!r}"
            )
        self._side_by_side(
            *steps,
            lambda: self.quarantine.append(malformed_df, batch_id),
            lambda: self.progress.replace(
                progress_df.coalesce(1) if self._progress_at_hand else progress_df,
                batch_id,
            ),
        )


class ItemLoad(LineJob):
    """Appends `(line_id, port, batch_time, item, position)` for each item. Positions are consecutive from 0 per port."""

    def __init__(self, spark: SparkSession, path: str, strict: bool = False):
        super().__init__(spark, path, strict)
        schema = "line_id long, port long, batch_time timestamp_ntz, item long, position long"
        self.items = Table(spark, f"{path}/items", schema)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df, progress_df = self._number(batch_df, batch_id)
        valid_df = lines_df.filter("item IS NOT NULL").drop("line")
        self._commit(
            lines_df,
            progress_df,
            batch_id,
            lambda: self.items.append(valid_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.items.read()
