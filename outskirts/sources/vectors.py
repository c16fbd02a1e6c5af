"""Parquet tables of feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegralType, NumericType

from outskirts.functions.geometry import is_valid_vector


def read_vectors(
    spark: SparkSession, path: str, id_col: str, vector_col: str
) -> DataFrame:
    """Read `(vec_id, embedding)` from the unique integer column `id_col` and the numeric array column `vector_col`."""
    df = spark.read.parquet(path)
    column_types = {field.name: field.dataType for field in df.schema}
    if not isinstance(column_types.get(id_col), IntegralType):
        raise ValueError(f"{path} has no integer column {id_col!r}")
    if not isinstance(column_types.get(vector_col), ArrayType) or not isinstance(
        column_types[vector_col].elementType, NumericType
    ):
        raise ValueError(f"{path} has no column {vector_col!r} of arrays of numbers")
    return df.select(f"`{id_col}`", f"`{vector_col}`").toDF("vec_id", "embedding")


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `(vec_id, vector)` with double elements, dropping null or empty vectors and any with null, NaN or out-of-range values."""
    vectors_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    return vectors_df.filter(is_valid_vector("vector"))
