"""Batch operators that take and return DataFrames.

Points are rows with a unique `point_id` and valid `x` and `y` (see `geometry.is_valid_point`).
Arrivals are rows with a unique `seq` and a non-null `item`. Operators that accept `by` process each
group of those columns independently; filter out rows with a null grouping key first.
"""
