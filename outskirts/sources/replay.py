"""Replay a recorded table as a stream, for backfills and reproducible runs."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame

from outskirts.arguments import validate_count
from outskirts.sources.scratch import new_intermediate_path


def replay(
    source_df: DataFrame, order_column: str, deliveries: int = 3
) -> Iterator[DataFrame]:
    """Replay `source_df` in batches of roughly equal size, ordered by an integer column.

    Each iteration appends the next batch to a landing folder and yields a file stream over that folder.
    Process the available data before advancing the iterator: the job resumes from its checkpoint, like a
    scheduled job picking up new files. Batches are read lazily, only when requested.
    """
    validate_count(deliveries=deliveries)
    spark = source_df.sparkSession
    quantiles = ", ".join(
        str(batch_number / deliveries) for batch_number in range(1, deliveries + 1)
    )
    boundaries = (
        source_df.selectExpr(
            f"percentile_approx({order_column}, array({quantiles}), 100)"
        ).first()[0]
        or []
    )
    landing_path = new_intermediate_path(spark)
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(boundaries[:-1])), None]
    ):
        batch_df = (
            source_df
            if lower_bound is None
            else source_df.filter(f"{order_column} > {lower_bound}")
        )
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(f"{order_column} <= {upper_bound}")
        )
        batch_df.write.mode("append").parquet(landing_path)
        yield spark.readStream.schema(source_df.schema).parquet(landing_path)
