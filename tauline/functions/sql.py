"""Helpers for using SQL expression strings with the DataFrame API.

Most plans here are dozens of columns wide. Parsing one expression per column takes a single JVM
call, whereas building the same tree from ``Column`` operators takes one call per node.
Only column names and numbers are interpolated into SQL; strings that come from data go
through :func:`string_array`.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per SQL expression."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def double(value: float | None) -> str:
    """Return SQL for a double literal that preserves the full precision of ``value``."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array(values: Iterable[float]) -> str:
    """Return SQL for a constant ``array<double>``."""
    return f"from_json('{json.dumps([float(value) for value in values])}', 'array<double>')"


def string_array(values: Iterable[str]) -> Column:
    """Return a constant ``array<string>`` column that is safe for arbitrary strings."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def array_of(expressions: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(expressions)})"


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame from local rows (empty by default) that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
