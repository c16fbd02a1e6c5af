"""Rank the highest-scoring fraction of a table, which may be far too large for a top-k query.

A binary search over exact counts finds the cutoff score, and then the cutoff id among the rows tied
at that score. Only the rows that pass the cutoff are sorted, using range partitioning.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from outskirts.functions.sql import (
    aggregate,
    with_columns,
    literal,
    over_clause,
    union_by_name,
)
from outskirts.operators.joins import lookup
from outskirts.sources.scratch import materialize

# Number of low bits in which `monotonically_increasing_id` stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def rank_top_fraction(scored_df: DataFrame, fraction: Fraction) -> DataFrame:
    """Add a 1-based `rank` to the top `fraction` of rows (rounded down), and a null `rank` to the rest.

    The input must be materialized, with non-null integer `score` and `doc_id`. Ties go to the smaller id.
    """
    k = math.floor(fraction * scored_df.count())
    if not k:
        return with_columns(scored_df, rank="bigint(NULL)")
    negated_cutoff, num_above = find_kth_smallest(scored_df, "-score", k)
    cutoff_id, _ = find_kth_smallest(
        scored_df.filter(f"score = {literal(-negated_cutoff)}"), "doc_id", k - num_above
    )
    passes_cutoff = f"score > {literal(-negated_cutoff)} OR score = {literal(-negated_cutoff)} AND doc_id <= {literal(cutoff_id)}"
    # Duplicates of the cutoff row all pass the filter, so more than k rows may be selected.
    ranked_df = with_columns(
        _add_global_rank(scored_df.filter(passes_cutoff)),
        rank=f"if(rank <= {k}, rank, NULL)",
    )
    return union_by_name(ranked_df, scored_df.filter(f"NOT ({passes_cutoff})"))


def find_kth_smallest(df: DataFrame, value_expr: str, k: int) -> tuple[int, int]:
    """Return the `k`-th smallest value of an integer expression and the number of rows with a smaller value.

    Each binary search step runs one job that counts the rows up to the midpoint and tightens the bounds to
    values present in the data. The range at least halves each step, so 64 jobs suffice for any integers.
    """
    values_df = df.selectExpr(f"{value_expr} AS value")
    num_smaller = 0
    low, high = values_df.selectExpr("min(value)", "max(value)").first()
    while low < high:
        in_range = f"value BETWEEN {literal(low)} AND {literal(high)}"
        in_lower_half = f"value <= {literal((low + high) // 2)}"
        agg_exprs = [
            f"count_if({in_lower_half})",
            f"max(value) FILTER (WHERE {in_lower_half})",
            f"min(value) FILTER (WHERE NOT {in_lower_half})",
        ]
        lower_count, lower_max, upper_min = (
            values_df.filter(in_range).selectExpr(*agg_exprs).first()
        )
        if num_smaller + lower_count >= k:
            high = lower_max
        else:
            low = upper_min
            num_smaller = num_smaller + lower_count
    return low, num_smaller


def _add_global_rank(df: DataFrame) -> DataFrame:
    """Number rows across sorted range partitions. Materialize them first, as Spark's range bounds can vary between runs."""
    sort_keys = [desc("score"), "doc_id"]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    local_ranks_df = with_columns(
        sorted_df,
        part="spark_partition_id()",
        rank=f"monotonically_increasing_id() % {1 << _ROW_OFFSET_BITS} + 1",
    )
    local_ranks_df = materialize(local_ranks_df)
    partition_sizes_df = aggregate(local_ranks_df, ["part"], "count(*) AS size")
    offsets_df = partition_sizes_df.selectExpr(
        "part", f"sum(size) {over_clause([], 'part')} - size AS before"
    )
    return with_columns(
        lookup(local_ranks_df, offsets_df, ["part"]), rank="before + rank"
    ).drop("part", "before")
