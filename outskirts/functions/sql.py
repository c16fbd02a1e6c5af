"""Helpers for building DataFrames from SQL expressions.

A SQL string is sent to the JVM in one call, whereas the equivalent `Column` expression takes several
calls per operator. This overhead matters in jobs that rebuild their plan for every iteration or batch.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from numbers import Integral

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A constant, or the name of a column that holds one value per group.
SqlArgument = int | float | str


def literal(value: SqlArgument) -> str:
    """Render a value as SQL. Floats become double literals, since Spark would otherwise parse them as decimals."""
    if isinstance(value, str):
        return value
    return f"{value}L" if isinstance(value, Integral) else f"{float(value)!r}D"


def explode_literals(values: Iterable[SqlArgument]) -> str:
    """Return SQL that explodes a short list of constants into one row per value."""
    return f"explode(array({', '.join(map(literal, values))}))"


def over_clause(partition_by: Sequence[str], order_by: str = "") -> str:
    """Build a window `OVER` clause. `order_by` may end with a frame specification."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} {'ORDER BY ' + order_by if order_by else ''})"


def with_columns(rows: DataFrame, **columns: SqlArgument) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns(
        {name: expr(literal(value)) for name, value in columns.items()}
    )


def aggregate(rows: DataFrame, group_by: Sequence[str], *expressions: str) -> DataFrame:
    """Group by the given keys and aggregate. With no grouping keys, the result is exactly one row."""
    return rows.groupBy(*map(expr, group_by)).agg(*map(expr, expressions))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def schema_ddl(rows: DataFrame, columns: Sequence[str]) -> str:
    """Return the DDL schema string for the given columns."""
    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    return ", ".join(f"{name} {types[name]}" for name in columns)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it launches no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
