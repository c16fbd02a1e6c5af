"""A persisted point table maintained from a change log, and tables derived from it incrementally.

Each merge creates a new store version. A derived table records the last version it processed, so
every change is applied exactly once, even if a refresh is repeated, delayed or retried after a crash.
All tables are partitioned by zone, so a merge or refresh can prune the unaffected partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import validate_count, validate_distance
from outskirts.functions.geometry import is_valid_point
from outskirts.functions.sql import aggregate, with_columns, union_by_name
from outskirts.operators.grid import cell_counts, with_cell
from outskirts.operators.joins import (
    SizedFrame,
    with_size_bound,
    lookup,
    measure_size,
    prefilter_by_keys,
)
from outskirts.operators.outliers import find_exact_outliers, find_sparse_cells
from outskirts.operators.proximity import (
    BLOCK_KEYS,
    get_neighboring_blocks,
    materialize_cells,
    replicate_to_nearby_blocks,
    with_block,
    with_cell_block,
)
from outskirts.operators.zones import (
    BLOCK_ZONE,
    NUM_KEY_ZONES,
    cell_zone,
    key_zone,
    point_zone,
    build_zone_filter,
)
from outskirts.sources.scratch import materialize, materialize_with_metrics
from outskirts.sources.tables import KeyedTable, PruningFn, Table

_ROW_SCHEMA = "point_id long, set_id long, x double, y double, changed_at timestamp_ntz, change_id long, deleted boolean"
_LOCATION_COLUMNS = ["point_id", "x", "y"]


class PointStore:
    """A versioned table of points `(point_id, set_id, x, y, changed_at)`. Coordinates are not validated.

    A delete leaves a timestamped tombstone, so an older upsert cannot restore the point.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = KeyedTable(
            spark, f"{path}/points", ["point_id"], _ROW_SCHEMA, key_zone("point_id")
        )
        self._moves = Table(
            spark,
            f"{path}/moves",
            f"{_ROW_SCHEMA}, old_x double, old_y double, version long",
        )

    @property
    def version(self) -> int:
        """The current version: 0 after the initial load, incremented by each merge."""
        return self._rows.version

    def load(self, points: DataFrame) -> "PointStore":
        """Load the initial points into a new store."""
        if self.version >= 0:
            raise ValueError(
                "the store is loaded already; merge changes into it instead"
            )
        metadata_defaults = [
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "bigint(NULL) AS change_id",
            "false AS deleted",
        ]
        self._rows.upsert(
            points.selectExpr("point_id", "set_id", "x", "y", *metadata_defaults)
        )
        return self

    def read(self) -> DataFrame:
        """Return the current points, excluding deleted ones."""
        return self._rows.read().filter("NOT deleted").drop("change_id", "deleted")

    def merge(self, changes: DataFrame) -> None:
        """Apply `(change_id, point_id, deleted, x, y, changed_at)` rows, in any order or batching.

        A change is applied only if it is the latest seen for its point, ordered by `changed_at` and
        then `change_id`. Only applied changes are written.
        """
        version = self.version + 1
        latest_changes = aggregate(
            changes,
            ["point_id"],
            "max(struct(changed_at, change_id, deleted, x, y)) AS change",
        )
        latest_changes = materialize(latest_changes)
        changed_keys = measure_size(latest_changes.select("point_id"))
        if changed_keys.count < NUM_KEY_ZONES:
            existing = self._rows.read(
                only=build_zone_filter(
                    latest_changes,
                    key_zone("point_id"),
                    prefiltered=changed_keys.is_small,
                )
            )
        else:
            # This many keys span most zones, so partition pruning would not help.
            existing = self._rows.read()
        existing = prefilter_by_keys(existing, changed_keys, ["point_id"])
        moves = latest_changes.join(existing, "point_id", "left").filter(
            "changed_at IS NULL OR (change.changed_at, change.change_id) > (changed_at, change_id)"
        )
        moves = moves.selectExpr(
            "point_id",
            "set_id",
            *(f"if(change.deleted, NULL, change.{axis}) AS {axis}" for axis in "xy"),
            "change.changed_at",
            "change.change_id",
            "change.deleted",
            "x AS old_x",
            "y AS old_y",
            f"{version}L AS version",
        )
        self._rows.upsert(
            self._moves.append(moves, version).drop("old_x", "old_y", "version"),
            version,
        )

    def moves(self, since: int) -> DataFrame:
        """Return `(version, point_id, old_x, old_y, x, y)` for the changes applied after version `since`."""
        moves = self._moves.read(before=self.version + 1).filter(f"version > {since}")
        return moves.selectExpr("version", "point_id", "old_x", "old_y", "x", "y")


def _get_location_deltas(moves: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot moves into valid old (`step` -1) and new (`step` 1) locations, keeping `passthrough_columns`."""
    return moves.selectExpr(
        *passthrough_columns, "stack(2, old_x, old_y, -1, x, y, 1) AS (x, y, step)"
    ).filter(is_valid_point())


def _left(moves: DataFrame) -> DataFrame:
    """Return the old location of each moved point, where valid."""
    return moves.selectExpr("point_id", "old_x AS x", "old_y AS y").filter(
        is_valid_point()
    )


def _get_new_locations(moves: DataFrame) -> DataFrame:
    """Return the new location of each moved point, where valid."""
    return moves.select(*_LOCATION_COLUMNS).filter(is_valid_point())


class IncrementalGrid:
    """The non-empty cells `(i, j, size)` of a point store, counted once in full and then updated incrementally."""

    def __init__(self, spark: SparkSession, path: str, store: PointStore, d: float):
        validate_distance(d=d)
        self.store, self.d = store, d
        self.cells = KeyedTable(spark, path, ["i", "j"], zone=cell_zone())
        if self.cells.version < 0:
            self.cells.upsert(
                cell_counts(store.read().filter(is_valid_point()), d), store.version
            )

    def refresh(self) -> DataFrame:
        """Apply pending store changes and return `(i, j, old_size, new_size)` for the changed cells."""
        location_deltas = with_cell(
            _get_location_deltas(self.store.moves(since=self.cells.version)), self.d
        )
        cell_deltas = materialize(
            aggregate(location_deltas, ["i", "j"], "sum(step) AS growth").filter(
                "growth != 0"
            )
        )
        existing = prefilter_by_keys(
            self.cells.read(only=build_zone_filter(cell_deltas, cell_zone())),
            measure_size(cell_deltas),
            ["i", "j"],
        )
        changed_cells = materialize(
            cell_deltas.join(existing, ["i", "j"], "left").selectExpr(
                "i",
                "j",
                "coalesce(size, 0) AS old_size",
                "coalesce(size, 0) + growth AS new_size",
            )
        )
        if self.cells.version < self.store.version:
            new_sizes = changed_cells.selectExpr("i", "j", "new_size AS size")
            self.cells.upsert(
                new_sizes.filter("size > 0"),
                self.store.version,
                clear=new_sizes.filter("size = 0"),
            )
        return changed_cells


class IncrementalOutliers:
    """The exact outliers `(point_id, x, y)` of a point store, recomputed only for changed areas.

    The store is partitioned by id, so a spatially partitioned copy of the locations is kept for lookups by area.
    """

    def __init__(
        self, spark: SparkSession, path: str, store: PointStore, d: float, m: int
    ):
        validate_distance(d=d)
        validate_count(m=m)
        self.store, self.d, self.m = store, d, m
        self._places = KeyedTable(
            spark, f"{path}/places", _LOCATION_COLUMNS, zone=point_zone(d)
        )
        self.outliers = KeyedTable(
            spark, f"{path}/outliers", _LOCATION_COLUMNS, zone=point_zone(d)
        )
        if self._places.version < 0:
            self._places.upsert(self._points(), store.version)
        if self.outliers.version < 0:
            # The copy co-locates neighbors, which makes partial aggregation effective before each shuffle.
            points = (
                self._places.read()
                if self._places.version == store.version
                else self._points()
            )
            self.outliers.upsert(
                find_exact_outliers(points, d, m).drop("neighbors"), store.version
            )

    def _points(self) -> DataFrame:
        return self.store.read().filter(is_valid_point()).select(*_LOCATION_COLUMNS)

    def _net_moves(self, since: int) -> SizedFrame:
        """Collapse each point's moves into one net change `(point_id, old_x, old_y, x, y, copies)`.

        A point that was loaded more than once has duplicates of each move, which `copies` counts.
        """
        endpoint_exprs = (
            "min_by(struct(old_x, old_y), version) AS was",
            "max_by(struct(x, y), version) AS now",
        )
        copies_expr = "count(*) div size(collect_set(version)) AS copies"
        moves = aggregate(
            self.store.moves(since), ["point_id"], *endpoint_exprs, copies_expr
        )
        moves, metrics = materialize_with_metrics(
            moves.select("point_id", "was.*", "now.*", "copies"), count="count(*)"
        )
        return with_size_bound(metrics["count"], moves)

    def _catch_up_places(self, pending_moves: SizedFrame) -> None:
        if self._places.version < self.store.version:
            self._places.upsert(
                _get_new_locations(pending_moves.rows),
                self.store.version,
                clear=_left(pending_moves.rows),
            )

    def _places_after(self, pending_moves: SizedFrame, only: PruningFn) -> DataFrame:
        """Return the selected zones' locations with `pending_moves` applied. Avoids a shuffle if moves are few."""
        old_locations = with_size_bound(pending_moves.count, _left(pending_moves.rows))
        return union_by_name(
            lookup(
                self._places.read(only=only),
                old_locations,
                _LOCATION_COLUMNS,
                "left_anti",
            ),
            _get_new_locations(pending_moves.rows),
        )

    def _cells_after(
        self, pending_moves: SizedFrame, only: PruningFn, blocks: SizedFrame
    ) -> DataFrame:
        """Return the cells `(i, j, size)` of `blocks`, applying `pending_moves` as deltas to avoid a join.

        Cells outside the blocks may be included, but sizes are never overestimated, so no sparse cell is missed.
        """
        locations = prefilter_by_keys(
            with_block(self._places.read(only=only), self.d), blocks, BLOCK_KEYS
        )
        # A move removes all duplicates of a point from its old location and adds one row at the new one.
        move_deltas = _get_location_deltas(pending_moves.rows, "copies").selectExpr(
            "x", "y", "if(step < 0, -copies, 1) AS step"
        )
        count_deltas = with_cell(
            union_by_name(locations.selectExpr("x", "y", "1L AS step"), move_deltas),
            self.d,
        )
        return aggregate(count_deltas, ["i", "j"], "greatest(sum(step), 0) AS size")

    def _inside(self, points: DataFrame, blocks: SizedFrame) -> DataFrame:
        return lookup(
            with_block(points, self.d),
            blocks,
            BLOCK_KEYS,
            "left_semi",
            spread="point_id",
        ).drop(*BLOCK_KEYS)

    def _changed_blocks(self) -> tuple[SizedFrame, SizedFrame]:
        """Return the blocks where a status may have changed, and the same set expanded by its adjacent blocks."""
        location_deltas = _get_location_deltas(
            self.store.moves(since=self.outliers.version)
        )
        blocks = (
            replicate_to_nearby_blocks(location_deltas, self.d)
            .selectExpr("block_i AS i", "block_j AS j")
            .distinct()
        )
        for block_key, index_column in zip(BLOCK_KEYS, "ij"):
            blocks = blocks.selectExpr(
                "*",
                f"explode(sequence({index_column} - 1, {index_column} + 1)) AS {block_key}",
            )
        blocks = aggregate(
            blocks, BLOCK_KEYS, "any(block_i = i AND block_j = j) AS affected"
        )
        blocks, counts = materialize_with_metrics(
            blocks, affected="count_if(affected)", around="count(*)"
        )
        affected_blocks = with_size_bound(
            counts["affected"], blocks.filter("affected").select(*BLOCK_KEYS)
        )
        return affected_blocks, with_size_bound(
            counts["around"], blocks.select(*BLOCK_KEYS)
        )

    def refresh(self, with_touched: bool = False) -> DataFrame:
        """Apply pending store changes and return `(point_id, old_status, new_status)` for the points
        that became or ceased to be outliers. A status is 'outlier', 'inlier' or 'absent'.

        `with_touched` adds a `touched` column: whether a change was applied to the point itself.
        """
        moves = self._net_moves(since=self.outliers.version)
        # An interrupted refresh may have left the location and outlier tables at different versions.
        versions_match = self._places.version == self.outliers.version
        pending_moves = (
            moves if versions_match else self._net_moves(since=self._places.version)
        )
        affected_blocks, expanded_blocks = self._changed_blocks()
        zone_filter = build_zone_filter(
            expanded_blocks.rows, BLOCK_ZONE, prefiltered=expanded_blocks.is_small
        )
        # Only sparse cells can contain outliers, so distances are computed only for points in range of them.
        sparse_cells = find_sparse_cells(
            self._cells_after(pending_moves, zone_filter, expanded_blocks), self.m
        )
        sparse_cells = materialize_cells(
            lookup(
                with_cell_block(sparse_cells), affected_blocks, BLOCK_KEYS, "left_semi"
            ).drop(*BLOCK_KEYS)
        )
        search_blocks = with_size_bound(
            expanded_blocks.count, get_neighboring_blocks(sparse_cells.rows)
        )
        nearby_points = self._places_after(pending_moves, zone_filter)
        # With more sparse cells than blocks, few points are out of range. Filtering them is then not worth an
        # extra shuffle, since the distance join for the candidates shuffles by block and drops them anyway.
        if search_blocks.is_small or sparse_cells.count < expanded_blocks.count:
            nearby_points = materialize(self._inside(nearby_points, search_blocks))
        self._catch_up_places(pending_moves)

        current_outliers = find_exact_outliers(
            nearby_points, self.d, self.m, sparse=sparse_cells
        ).drop("neighbors")
        previous_outliers = self._inside(
            self.outliers.read(only=zone_filter), affected_blocks
        ).selectExpr("point_id", "(x, y) AS listed")
        absence_flags = moves.rows.selectExpr(
            "point_id",
            f"{is_valid_point('old_x', 'old_y')} IS NOT TRUE AS was_absent",
            f"{is_valid_point()} IS NOT TRUE AS is_absent",
        )
        statuses = with_columns(
            current_outliers.join(previous_outliers, "point_id", "full").join(
                absence_flags, "point_id", "left"
            ),
            old_status="CASE WHEN listed IS NOT NULL THEN 'outlier' WHEN was_absent THEN 'absent' ELSE 'inlier' END",
            new_status="CASE WHEN x IS NOT NULL THEN 'outlier' WHEN is_absent THEN 'absent' ELSE 'inlier' END",
        )
        changed_points = materialize(
            statuses.filter("old_status != new_status OR is_absent IS NOT NULL")
        )
        if self.outliers.version < self.store.version:
            stale_outliers = changed_points.filter("old_status = 'outlier'").select(
                "point_id", "listed.*"
            )
            self.outliers.upsert(
                changed_points.filter("new_status = 'outlier'").select(
                    *_LOCATION_COLUMNS
                ),
                self.store.version,
                stale_outliers,
            )
        touched_exprs = ["is_absent IS NOT NULL AS touched"] if with_touched else []
        return changed_points.filter("old_status != new_status").selectExpr(
            "point_id", "old_status", "new_status", *touched_exprs
        )
