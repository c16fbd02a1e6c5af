"""Column expression helpers for operators implemented with built-in Spark functions."""

import operator
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` or a nested lambda reuses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array of non-negative integers.

    Appending to an array copies it, so a simple fold is O(n^2). Doubling the stride on each pass is O(n log n).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan_array(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(array))) - 1), array, scan_step
        )

    return let(values, scan_array)


def cumulative_sum(values: Column) -> Column:
    """Return the running sum of an array of non-negative integers."""
    return _scan(values, operator.add)


def cumulative_max(values: Column) -> Column:
    """Return the running maximum of an array of non-negative integers."""
    return _scan(values, greatest)


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one of the end-exclusive `(start, end)` spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        added_length = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["length"] + added_length).alias("length"), max_end.alias("reach")
        )

    initial = struct(lit(0).alias("length"), lit(0).alias("reach"))
    return aggregate(sort_array(spans), initial, add_span)["length"].cast("long")
