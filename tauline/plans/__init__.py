"""End-to-end jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take an ``output_dir``. Reuse the same directory to overwrite earlier
results or resume an interrupted run; omit it to use a new directory under ``spark.checkpoint.dir``.

Each ``<name>_sql`` module implements the results of the sibling ``<name>`` module in plain DuckDB SQL,
as an independent reference implementation for the tests.
"""
