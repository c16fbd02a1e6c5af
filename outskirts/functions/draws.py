"""Deterministic, hash-based random numbers for sampling."""

from outskirts.functions.sql import SqlArgument, literal

DEFAULT_SEED = 42


def draw(salt: str, seed: int, *key_cols: str) -> str:
    """Return SQL for a uniform random number in [0, 1), derived from a hash of the row's key columns.

    Unlike `rand`, the value is stable across partitioning, batching and task retries. Different
    salts and seeds give independent values.
    """
    hash_expr = f"xxhash64(xxhash64('{salt}', {seed}L), {', '.join(key_cols)})"
    return f"(shiftrightunsigned({hash_expr}, 11) / {2.0**53!r}D)"


def bottom_k_candidate_filter(
    rand_expr: str, sample_size: SqlArgument, n: SqlArgument
) -> str:
    """Return a predicate for random values that may be among the `sample_size` smallest of `n`.

    Only these candidates need sorting. The probability that fewer than `sample_size` pass is below 1e-30.
    """
    return f"{rand_expr} * {literal(n)} < {literal(sample_size)} + 12 * sqrt({literal(sample_size)}) + 140"


def bottom_k_accept_filter(
    rand_expr: str, sample_size: SqlArgument, n: SqlArgument
) -> str:
    """Return a predicate for random values small enough to accept without sorting.

    The probability that more than `sample_size` of `n` pass is below 1e-30.
    """
    return f"{rand_expr} * {literal(n)} < {literal(sample_size)} - 12 * sqrt({literal(sample_size)})"
