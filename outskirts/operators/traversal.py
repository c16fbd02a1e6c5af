"""Exact farthest-first traversal (Gonzalez, 1985) of any number of groups of any size.

A traversal picks the smallest `point_id`, then repeatedly picks the point farthest from its nearest
pick (by squared distance; ties: smallest id), until it has k picks or no other location remains.

A small group is traversed in one task. A large group is split into chunks and solved by fixed-point
iteration. For each step of the current guess, every chunk proposes as candidates its points farthest
from the earlier picks. Traversing the candidates plus a uniform sample gives the next guess. The true
next pick after a correct prefix is always a candidate, so each pass extends that prefix, and a guess
that no longer changes is exact. This takes a few passes, whereas the standard algorithm takes k.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outskirts.arguments import validate_count
from outskirts.functions.sql import (
    SqlArgument,
    aggregate,
    schema_ddl,
    with_columns,
    literal,
    union_by_name,
)
from outskirts.kernels.batches import to_numpy_columns, build_list_array, records
from outskirts.kernels.centers import farthest_first, propose_center_candidates
from outskirts.operators.joins import broadcast_join, lookup, measure_size
from outskirts.operators.ranking import top_per_group
from outskirts.sources.scratch import materialize

# Target row count for a chunk and for the candidate set.
CHUNK_ROWS = 50_000
# A group larger than a chunk is split if it exceeds TASK_ROWS rows or 1 / MIN_CHUNKS of all rows.
TASK_ROWS = 2_000_000
MIN_CHUNKS = 8
# Guesses are broadcast if the total number of picks across all groups is at most this.
BROADCAST_PICKS = 200_000

_SAMPLED = -1
_POINT_COLUMNS = ("point_id", "x", "y", "gap")
_PICKS_FIELD = (
    "picks array<struct<point_id: long, x: double, y: double, radius: double>>"
)


def farthest_first_traversal(
    points: DataFrame,
    k: SqlArgument,
    group_cols: Sequence[str] = (),
    gap: str = "double('inf')",
    max_group_rows: int | None = None,
) -> DataFrame:
    """Return one row per group with `picks`, an array of `(point_id, x, y, radius)` in pick order.

    `radius` is the group's covering radius after that pick. `k` may name a column in `group_cols`.
    To extend an existing set of centers, set `gap` to the column holding each point's squared distance to them.
    `points` is evaluated more than once, unless `max_group_rows` gives a known bound on the group size.
    """
    if not isinstance(k, str):
        validate_count(k=k)
    keys = [*group_cols, "_k"]
    df = points.selectExpr(
        *group_cols,
        f"bigint({literal(k)}) AS _k",
        "point_id",
        "x",
        "y",
        f"{gap} AS gap",
    )
    if max_group_rows is not None:
        if max_group_rows <= CHUNK_ROWS:
            return _traverse_in_memory(df, keys).drop("_k")
        df = materialize(df)

    group_sizes = aggregate(df, keys, "count(*) AS size")
    total_rows, max_group_size, max_k = group_sizes.selectExpr(
        "sum(size)", "max(size)", "max(_k)"
    ).first()
    split_threshold = min(TASK_ROWS, max(CHUNK_ROWS, (total_rows or 0) // MIN_CHUNKS))
    if not total_rows or max_group_size <= split_threshold:
        return _traverse_in_memory(df, keys).drop("_k")

    if max_group_size == total_rows:
        small_results = []
        large_groups = with_columns(df, size=total_rows)
    else:
        df = lookup(
            df,
            group_sizes.filter(f"size > {split_threshold}").drop("_k"),
            group_cols,
            "left",
            spread="point_id",
            null_safe=True,
        )
        small_results = [_traverse_in_memory(df.filter("size IS NULL"), keys)]
        large_groups = df.filter("size IS NOT NULL")
    return union_by_name(
        *small_results,
        _traverse_in_chunks(
            large_groups, keys, total_rows // split_threshold, max_group_size, max_k
        ),
    ).drop("_k")


def explode_picks(traversals: DataFrame) -> DataFrame:
    """Explode `picks` into `(pick, point_id, x, y, radius)` rows, with `pick` starting at 1."""
    other_columns = [name for name in traversals.columns if name != "picks"]
    exploded = traversals.selectExpr(
        *other_columns, "posexplode(picks) AS (_index, _pick)"
    )
    return exploded.selectExpr(*other_columns, "_index + 1 AS pick", "_pick.*")


def _traverse_in_memory(
    df: DataFrame, keys: list[str], extra_picks: int = 0
) -> DataFrame:
    def traverse_group(group: pa.Table) -> pa.Table:
        ids, x, y, gap = to_numpy_columns(
            group.select(_POINT_COLUMNS).sort_by("point_id"), *_POINT_COLUMNS
        )
        picks, radii = farthest_first(x, y, gap, group["_k"][0].as_py() + extra_picks)
        pick_records = records(
            point_id=ids[picks], x=x[picks], y=y[picks], radius=radii
        )
        return (
            group.select(keys)
            .take([0])
            .append_column("picks", build_list_array([len(picks)], pick_records))
        )

    return df.groupBy(*keys).applyInArrow(
        traverse_group, f"{schema_ddl(df, keys)}, {_PICKS_FIELD}"
    )


def _pack_chunks(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per chunk, with its deduplicated locations packed into arrays ordered by id."""

    def pack_chunk(chunk: pa.Table) -> pa.Table:
        locations = chunk.group_by(["x", "y", "gap"], use_threads=False).aggregate(
            [("point_id", "min")]
        )
        locations = locations.rename_columns({"point_id_min": "point_id"}).sort_by(
            "point_id"
        )
        packed = chunk.select([*keys, "chunks"]).take([0])
        for name, values in zip(
            _POINT_COLUMNS, to_numpy_columns(locations, *_POINT_COLUMNS)
        ):
            packed = packed.append_column(name, build_list_array([len(values)], values))
        return packed

    df = with_columns(
        df, chunks=f"greatest(ceil(size / {CHUNK_ROWS}), {MIN_CHUNKS})"
    ).drop("size")
    df = with_columns(df, chunk="pmod(xxhash64(point_id), chunks)")
    points_schema = (
        "point_id array<long>, x array<double>, y array<double>, gap array<double>"
    )
    return df.groupBy(*keys, "chunk").applyInArrow(
        pack_chunk, f"{schema_ddl(df, keys)}, chunks long, {points_schema}"
    )


def _select_chunk_candidates(
    chunks: DataFrame, keys: list[str], max_per_step: int | None
) -> DataFrame:
    """Return each chunk's candidates. With many chunks, `max_per_step` bounds the output by keeping only the best."""

    def propose_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(offset, 1)
            for batch in batches
            for offset in range(batch.num_rows)
        ):
            ids, x, y, gap = (
                chunk[name][0].values.to_numpy() for name in _POINT_COLUMNS
            )
            num_steps = chunk["_k"][0].as_py() + 1
            chunk_budget = CHUNK_ROWS / chunk["chunks"][0].as_py()
            guess = [(pick["x"], pick["y"]) for pick in chunk["picks"][0].as_py() or []]
            proposals = list(
                propose_center_candidates(
                    x,
                    y,
                    gap,
                    num_steps,
                    guess,
                    quota=max(1, int(chunk_budget / num_steps)),
                )
            )
            # The sample keeps the next guess accurate past the step where it diverges from the current one.
            random_values = np.random.default_rng(abs(int(ids[0]))).random(len(ids))
            sample_idx = np.flatnonzero(random_values * len(ids) < chunk_budget / 2)
            row_idx, score = map(
                np.concatenate, zip(*proposals, (sample_idx, random_values[sample_idx]))
            )
            step = np.repeat(
                [*range(len(proposals)), _SAMPLED],
                [*(len(indices) for indices, _ in proposals), len(sample_idx)],
            )
            if max_per_step is None:
                row_idx, first_idx = np.unique(row_idx, return_index=True)
                score, step = score[first_idx], step[first_idx]
            key_columns = {
                name: chunk[name].take(np.zeros(len(row_idx), int)) for name in keys
            }
            point_columns = {
                name: values[row_idx]
                for name, values in zip(_POINT_COLUMNS, (ids, x, y, gap))
            }
            yield pa.record_batch(
                {**key_columns, **point_columns, "step": step, "score": score}
            )

    candidate_schema = (
        "point_id long, x double, y double, gap double, step long, score double"
    )
    candidates = chunks.mapInArrow(
        propose_candidates, f"{schema_ddl(chunks, keys)}, {candidate_schema}"
    )
    if max_per_step is not None:
        deduplicated = aggregate(
            candidates,
            [*keys, "step", "score", "x", "y", "gap"],
            "min(point_id) AS point_id",
        )
        # Give each sampled point its own ranking group so that the limit never drops it.
        with_rank_key = with_columns(
            deduplicated, alone=f"if(step = {_SAMPLED}, point_id, NULL)"
        )
        candidates = top_per_group(
            with_rank_key,
            [*keys, "step", "alone"],
            "score DESC, point_id",
            max_per_step,
        )
    return candidates.selectExpr(*keys, *_POINT_COLUMNS)


def _traverse_in_chunks(
    df: DataFrame, keys: list[str], max_groups: int, max_group_size: int, max_k: int
) -> DataFrame:
    # Verify pick k + 1 too, since its distance is the covering radius after the k-th pick.
    num_steps = max_k + 1
    max_per_step = (
        max(1, CHUNK_ROWS // num_steps)
        if max_group_size // CHUNK_ROWS * num_steps > CHUNK_ROWS
        else None
    )
    can_broadcast = max_groups * num_steps <= BROADCAST_PICKS
    chunks = materialize(_pack_chunks(df, keys))
    pending_chunks = chunks.selectExpr("*", "NULL AS picks", "0L AS guess")
    converged = []
    while True:
        candidates = _select_chunk_candidates(
            pending_chunks, [*keys, "guess"], max_per_step
        )
        guesses = _traverse_in_memory(candidates, [*keys, "guess"], extra_picks=1)
        guesses = with_columns(
            guesses,
            guess="xxhash64(picks.point_id)",
            exact="xxhash64(picks.point_id) = guess",
        )
        if can_broadcast:
            guesses = df.sparkSession.createDataFrame(guesses.toArrow(), guesses.schema)
        else:
            guesses = materialize(guesses)
        converged.append(
            guesses.filter("exact").selectExpr(
                *keys, "slice(picks, 1, int(_k)) AS picks"
            )
        )
        guesses = guesses.filter("NOT exact").drop("exact")
        if guesses.isEmpty():
            return union_by_name(*converged)
        if can_broadcast:
            pending_chunks = broadcast_join(chunks, guesses, keys, null_safe=True)
        else:
            pending_chunks = lookup(
                chunks,
                measure_size(guesses),
                keys,
                spread="point_id[0]",
                null_safe=True,
            )
