"""Equi-joins for a large left side whose join keys may be arbitrarily skewed.

The joins take `(rows, table, keys)`, keep the key columns of `rows`, and support the join types
that preserve only `rows`: inner, left, left_semi and left_anti.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from outskirts.functions.draws import draw
from outskirts.functions.sql import aggregate, with_columns, literal, over_clause
from outskirts.sources.scratch import materialize

# Limits on rows collected to the driver, bytes broadcast, and rows inlined as SQL literals.
COLLECT_ROWS = 50_000
BROADCAST_BYTES = 48 << 20
INLINE_ROWS = 1_024
# Lookups in a map literal are linear scans, so cap the distinct values per key column.
_MAX_INLINE_VALUES = 64
_ROW_OVERHEAD_BYTES = 32

# Target input rows per shard of a hot key, and target output rows when both sides are skewed.
SHARD_ROWS = 5_000
PAIRS_PER_SHARD = 5_000_000
MAX_SHARDS = 100_000
# Keys are hashed into buckets (lanes), and only the largest keys per bucket are salted. This keeps the hot key list near
# `BROADCAST_BYTES` without a global sort. A key that misses the cutoff has at most about a millionth of the
# rows, which is no more than an average task's share of a shuffle into 800,000 partitions.
_LANES = 1_000
_HOT_KEYS_PER_LANE = 800
_SAMPLES_PER_SHARD = 25


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame that is cheap to reread, with its row count and in-memory size in bytes, or upper bounds on them."""

    rows: DataFrame
    count: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.size <= BROADCAST_BYTES


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16 + nvl(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        # An element takes at least three characters when cast to a string, and eight bytes in memory.
        return f"16 + 3 * nvl(octet_length(string(`{field.name}`)), 0)"
    return "8"


def measure_size(materialized_df: DataFrame) -> SizedFrame:
    """Count the rows and estimate the in-memory size of a DataFrame read directly from storage."""
    row_size_sql = " + ".join(
        [literal(_ROW_OVERHEAD_BYTES), *map(_field_size_sql, materialized_df.schema)]
    )
    ((row_count, size_bytes),) = materialized_df.selectExpr(
        "count(*)", f"nvl(sum({row_size_sql}), 0)"
    ).collect()
    return SizedFrame(materialized_df, row_count, size_bytes)


def with_size_bound(max_rows: int, numeric_df: DataFrame) -> SizedFrame:
    """Bound the size of an all-numeric DataFrame using a caller-supplied upper bound on its row count."""
    return SizedFrame(
        numeric_df,
        max_rows,
        max_rows * (_ROW_OVERHEAD_BYTES + 8 * len(numeric_df.columns)),
    )


def store(rows: DataFrame) -> SizedFrame:
    """Materialize `rows` to the shared scratch directory and measure the result."""
    return measure_size(materialize(rows))


def collect_if_small(table: DataFrame, max_rows: int | None = None) -> pa.Table | None:
    """Collect `table` to the driver if it has at most `max_rows` rows; otherwise return None."""
    max_rows = COLLECT_ROWS if max_rows is None else max_rows
    head = table.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def localize_if_small(table: DataFrame) -> DataFrame:
    """Convert `table` to a local relation if it is small (see `isLocal`). It should be cheap to reread."""
    collected = None if table.isLocal() else collect_if_small(table)
    return (
        table
        if collected is None
        else table.sparkSession.createDataFrame(collected, table.schema)
    )


def pin(table: DataFrame) -> DataFrame:
    """Materialize `table` once: as a local relation if it is small, otherwise in the shared scratch directory."""
    if table.isLocal():
        return table
    # Spark shares cache entries between identical plans. A unique tag keeps this entry separate from the caller's.
    cached_df = table.withColumn("_tag", lit(uuid.uuid4().hex)).persist()
    try:
        pinned_df = localize_if_small(cached_df.drop("_tag"))
        return pinned_df if pinned_df.isLocal() else materialize(pinned_df)
    finally:
        cached_df.unpersist()


def pages(settings: DataFrame, page_size: int) -> Iterator[tuple[Row, ...]]:
    """Iterate over a table of job settings in batches of `page_size` rows, for inlining into a plan as literals."""
    return batched(settings.toLocalIterator(), page_size)


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: str,
    null_safe: bool,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [
        f"{key} {'<=>' if null_safe else '='} {alias}"
        for key, alias in key_aliases.items()
    ]
    join_condition = expr(" AND ".join([*key_conditions, f"({condition})"]))
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: str = "true",
    null_safe: bool = False,
) -> DataFrame:
    """Broadcast `table` to join without shuffling `rows`. The caller must ensure that `table` is small enough."""
    return _join(rows, broadcast(table), keys, how, condition, null_safe)


def merge_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: str = "true",
    null_safe: bool = False,
) -> DataFrame:
    """Sort-merge join two large sides without hot keys. The hint is needed because size estimates ignore exploded rows."""
    return _join(rows, table.hint("merge"), keys, how, condition, null_safe)


def add_salt(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    shard_counts: DataFrame,
    *,
    spread: str,
    null_safe: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` column to both sides that splits each key into the number of `_shards` given in `shard_counts`.

    Rows with a hot key are distributed by a hash of `spread`, a column that distinguishes them, and the
    matching rows of `table` are replicated to every shard.
    """
    keys_sql = ", ".join(keys)
    bucket_window = over_clause(
        [f"pmod(hash({keys_sql}), {_LANES})"], f"_shards DESC, {keys_sql}"
    )
    ranked_keys = shard_counts.filter("_shards > 1").selectExpr(
        "*", f"row_number() {bucket_window} AS _place"
    )
    hot_keys = ranked_keys.filter(f"_place <= {_HOT_KEYS_PER_LANE}").drop("_place")
    rows, table = (
        broadcast_join(side, hot_keys, keys, "left", null_safe=null_safe)
        for side in (rows, table)
    )
    num_shards_sql = f"least(coalesce(_shards, 1), {MAX_SHARDS})"
    return (
        rows.selectExpr(
            "* EXCEPT (_shards)", f"pmod(xxhash64({spread}), {num_shards_sql}) AS _salt"
        ),
        table.selectExpr(
            "* EXCEPT (_shards)",
            f"explode(sequence(0L, {num_shards_sql} - 1)) AS _salt",
        ),
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: str,
    condition: str = "true",
    null_safe: bool = False,
    crowded: bool = False,
) -> DataFrame:
    """Join two large sides, salting the hot keys of `rows` to split them across tasks (see `add_salt`).

    Hot keys are detected from a deterministic hash-based sample, so both sides and any retried task agree on them.
    Set `crowded` if `table` may also be skewed: its keys are then counted and shards are sized by output row count.
    """
    samples_per_shard = min(SHARD_ROWS, _SAMPLES_PER_SHARD)
    sample_df = rows.filter(
        f"{draw('hot keys', 0, spread)} * {SHARD_ROWS} < {samples_per_shard}"
    )
    key_counts = aggregate(sample_df, keys, "count(*) AS _sampled")
    num_shards_sql = f"_sampled / {samples_per_shard}"
    if crowded:
        table_key_counts = aggregate(table, keys, "count(*) AS _partners")
        key_counts = merge_join(
            key_counts, table_key_counts, keys, "left", null_safe=null_safe
        )
        # Cap at one shard per sampled row, so that replicating `table` costs far less than the join output.
        num_shards_sql = f"least({num_shards_sql} * greatest(_partners * {literal(SHARD_ROWS / PAIRS_PER_SHARD)}, 1), _sampled)"
    shard_counts = key_counts.selectExpr(*keys, f"ceil({num_shards_sql}) AS _shards")
    rows, table = add_salt(
        rows, table, keys, shard_counts, spread=spread, null_safe=null_safe
    )
    return merge_join(
        rows, table, [*keys, "_salt"], how, condition=condition, null_safe=null_safe
    ).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame | SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: str | None = None,
    condition: str = "true",
    null_safe: bool = False,
    crowded: bool = False,
) -> DataFrame:
    """Join to a table that is computed once, using a broadcast join if it is small and a shuffle join otherwise.

    Pass `table` directly if it is usually tiny; otherwise wrap it with `store` or `measure_size`. If `rows`
    may be skewed, set `spread` to the columns to salt by (see `salted_join`).
    """
    join_options = {"condition": condition, "null_safe": null_safe}
    if isinstance(table, DataFrame):
        if (table := pin(table)).isLocal():
            return broadcast_join(rows, table, keys, how, **join_options)
        table = measure_size(table)
    if table.is_small:
        return broadcast_join(rows, table.rows, keys, how, **join_options)
    if spread is None:
        return merge_join(rows, table.rows, keys, how, **join_options)
    return salted_join(
        rows, table.rows, keys, how, spread=spread, crowded=crowded, **join_options
    )


def _nested_map_sql(rows: list[Row], keys: Sequence[str], value_col: str) -> str:
    """Build the SQL for a nested map literal with one level per key and `value_col` at the leaves."""
    if not keys:
        return literal(rows[0][value_col])
    groups = groupby(sorted(rows, key=itemgetter(keys[0])), itemgetter(keys[0]))
    entries = (
        f"{literal(key)}, {_nested_map_sql(list(group), keys[1:], value_col)}"
        for key, group in groups
    )
    return f"map({', '.join(entries)})"


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *, spread: str
) -> DataFrame:
    """Left join to a materialized table of non-null integers that has one row per key.

    A small table is inlined as map literals, which saves a Spark job for each plan that uses it.
    """
    head_rows = table.take(INLINE_ROWS + 1)
    if len(head_rows) > INLINE_ROWS or any(
        len({row[key] for row in head_rows}) > _MAX_INLINE_VALUES for key in keys
    ):
        return lookup(rows, measure_size(table), keys, "left", spread=spread)

    def build_lookup_sql(name: str) -> str:
        lookup_sql = _nested_map_sql(head_rows, keys, name)
        for key in keys:
            lookup_sql = f"try_element_at({lookup_sql}, {key})"
        return lookup_sql if head_rows else "bigint(NULL)"

    return with_columns(
        rows,
        **{name: build_lookup_sql(name) for name in table.columns if name not in keys},
    )


def prefilter_by_keys(
    rows: DataFrame, key_table: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `rows` to `key_table` to reduce a later shuffle. Skipped if `key_table` is too large to broadcast."""
    return (
        broadcast_join(rows, key_table.rows.select(*keys), keys, "left_semi")
        if key_table.is_small
        else rows
    )
