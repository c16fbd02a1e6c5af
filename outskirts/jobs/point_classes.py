"""Write points partitioned by grid cell class, so that downstream jobs can read a single class."""

from pyspark.sql import DataFrame

from outskirts.operators.grid import label_points
from outskirts.sources.reports import write_report


def run_point_classification(
    points: DataFrame, d: float, m: int, *, output: str
) -> DataFrame:
    """Write and return all rows with `i`, `j` and `cell_class`, partitioned by class. Overwrites existing output."""
    return write_report(label_points(points, d, m), output, partition_by=["cell_class"])
