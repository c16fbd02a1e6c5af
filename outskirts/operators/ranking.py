"""Top-k, row positions and order statistics, computed without sorting a whole group in one task."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from outskirts.functions.sql import (
    aggregate,
    create_literal_df,
    schema_ddl,
    with_columns,
    literal,
    over_clause,
)
from outskirts.operators.joins import lookup, pin

_SMALL_K_THRESHOLD = 50
_MAX_MERGED_LISTS = 1024

# At most 2^b distinct integers differ only in their low b bits. Ranking rows within blocks, blocks within
# spans, and spans within a group therefore bounds every window partition, regardless of key distribution.
_BLOCK_BITS = 18
_SPAN_BITS = 23

_BUCKETS_PER_DOUBLING = 256
_NUM_BUCKETS = 8192


def top_per_group(df: DataFrame, by: Sequence[str], order_by: str, k: int) -> DataFrame:
    """Return the first `k` rows of each group by a SQL sort order, with their 1-based rank in `place`.

    Spark limits each input partition to its own top `k` before the shuffle. For large `k` that still
    leaves too many rows for one task, so the per-partition results are merged in two stages.
    """

    def take_top_k(candidates: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        return with_columns(
            candidates, place=f"row_number() {over_clause(partition_keys, order_by)}"
        ).filter(f"place <= {k}")

    if not by:
        # The window below is unpartitioned in this case, but only processes these k rows.
        df = df.sparkSession.sql(
            f"SELECT * FROM {{rows}} ORDER BY {order_by} LIMIT {k}", rows=df
        )
    elif k > _SMALL_K_THRESHOLD:
        salted_df = with_columns(
            df, _part=f"spark_partition_id() % {_MAX_MERGED_LISTS}"
        )
        df = take_top_k(salted_df, [*by, "_part"]).drop("_part")
    return take_top_k(df, by)


def with_order_block(df: DataFrame, order_by: str) -> DataFrame:
    """Add `_block`, a range bucket of bounded size that increases with the unique bigint `order_by`."""
    return with_columns(df, _block=f"shiftright({order_by}, {_BLOCK_BITS})")


def with_block_offsets(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each block's row offset in its group (`_before`) and a final-block flag (`_last`) to pinned `(_block, _rows)`."""
    if blocks.isLocal():
        keyed_rows = [
            (tuple(row[name] for name in by), row) for row in blocks.collect()
        ]
        keyed_rows.sort(key=lambda entry: entry[1]["_block"])
        last_row_by_group = dict(keyed_rows)
        offsets = Counter()
        output_rows = []
        for group_key, row in keyed_rows:
            output_rows.append(
                (*row, offsets[group_key], row is last_row_by_group[group_key])
            )
            offsets[group_key] += row["_rows"]
        schema = f"{schema_ddl(blocks, blocks.columns)}, _before long, _last boolean"
        return create_literal_df(blocks.sparkSession, schema, output_rows)
    blocks_with_span = with_columns(blocks, _span=f"shiftright(_block, {_SPAN_BITS})")
    span_offsets = aggregate(
        blocks_with_span, [*by, "_span"], "sum(_rows) AS _rows", "max(_block) AS _top"
    ).selectExpr(
        *by,
        "_span",
        f"sum(_rows) {over_clause(by, '_span')} - _rows AS _before_span",
        f"max(_top) {over_clause(by)} AS _top",
    )
    offset_expr = f"_before_span + sum(_rows) {over_clause([*by, '_span'], '_block')} - _rows AS _before"
    return blocks_with_span.join(span_offsets, [*by, "_span"]).selectExpr(
        *blocks.columns, offset_expr, "_block = _top AS _last"
    )


def _compute_block_offsets(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_block_offsets(
        pin(aggregate(df, [*by, "_block"], "count(*) AS _rows")), by
    ).drop("_last")


def with_position(df: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Add `position`, the 0-based row number within each group, ordered by the unique bigint `order_by`."""
    df = with_order_block(df, order_by)
    df_with_offsets = df.join(_compute_block_offsets(df, by), [*by, "_block"], "left")
    position_expr = (
        f"_before + row_number() {over_clause([*by, '_block'], order_by)} - 1"
    )
    return with_columns(df_with_offsets, position=position_expr).drop(
        "_block", "_rows", "_before"
    )


def lookup_rows_by_position(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    positions: DataFrame,
    from_end: bool = False,
) -> DataFrame:
    """Inner join each row of `positions` to the row of `df` at that `position` in its group.

    Positions are defined as in `with_position`, but only the blocks that contain a requested row are sorted.
    With `from_end`, they count backward from the group's last row, which has position 0.
    """
    # Bitwise NOT reverses the block order and, unlike negation, cannot overflow.
    df = with_order_block(df, f"~{order_by}" if from_end else order_by)
    in_block_condition = "position >= _before AND position < _before + _rows"
    target_blocks = lookup(
        _compute_block_offsets(df, by),
        positions,
        by,
        spread="_block",
        condition=in_block_condition,
    )
    candidates = lookup(df, target_blocks, [*by, "_block"], spread=order_by)
    ranked = with_columns(
        candidates,
        _rank=f"dense_rank() {over_clause([*by, '_block', 'position'], order_by)}",
    )
    offset_in_block = "_rows - _rank" if from_end else "_rank - 1"
    return ranked.filter(f"position = _before + {offset_in_block}").drop(
        "_block", "_rows", "_before", "_rank"
    )


def find_kth_largest_values(
    df: DataFrame, value_expr: str, ranks: Sequence[int]
) -> list[float]:
    """Return the exact values at the given 1-based descending `ranks`. Values must be non-negative doubles.

    Each pass collects a histogram of bounded size and narrows every search to one bucket, until
    that bucket contains a single distinct value. `df` is scanned once per pass.
    """
    values = df.selectExpr(f"{value_expr} AS value")
    # Search state per rank: the range that contains its value, and its rank within that range.
    searches = [(0.0, 1e300, rank) for rank in ranks]
    bucket_expr = f"floor(log2(value) * {_BUCKETS_PER_DOUBLING})"
    while ranges := {(low, high) for low, high, _ in searches if low < high}:
        bounds_sql = ", ".join(
            f"({literal(low)}, {literal(high)})" for low, high in ranges
        )
        values_with_bounds = values.selectExpr(
            "*", f"inline(array({bounds_sql})) AS (low, high)"
        )
        histogram = aggregate(
            values_with_bounds.filter("value BETWEEN low AND high"),
            ["low", bucket_expr],
            "max(value) AS most",
            "min(value) AS least",
            "count(*) AS rows",
        ).toArrow()
        buckets = histogram.sort_by([("most", "descending")]).to_pylist()
        searches = [_narrow_search_range(buckets, *search) for search in searches]
        bucket_expr = f"floor((value - low) / (high - low) * {_NUM_BUCKETS})"
    return [low for low, _, _ in searches]


def _narrow_search_range(
    buckets: list[dict], low: float, high: float, rank: int
) -> tuple[float, float, int]:
    if low == high:
        return low, high, rank
    for bucket in buckets:
        if bucket["low"] == low:
            if rank <= bucket["rows"]:
                return bucket["least"], bucket["most"], rank
            rank -= bucket["rows"]
    raise ValueError("a place lies beyond the last row")
