"""Shared Spark SQL expression strings for use with `selectExpr`, `where` and `expr`."""
