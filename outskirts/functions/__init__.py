"""Scalar expressions, built as Spark SQL strings for `selectExpr`, `where` and `expr`."""
