"""Readers for input tables, each stored as one Parquet file or folder in a common data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tauline.sources.schemas import TableSchema


def table_path(data_dir: str, schema: TableSchema) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{schema.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Read a table, failing fast if its columns or types are incompatible with the declared schema."""
    return schema.conform(spark.read.parquet(table_path(data_dir, schema)))
