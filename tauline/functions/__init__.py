"""Scalar and aggregate expressions, built as composable Spark SQL strings."""
