"""Materialization of intermediate results in the cluster's shared checkpoint directory.

A result used by several actions is written once. Because the directory is on shared storage, the
result survives executor loss and does not need to be unpersisted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tauline.storage.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory. If unset, create one in the warehouse that is deleted on exit."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        temp_dir = (
            Location(spark, spark.conf.get("spark.sql.warehouse.dir"))
            / f"tauline-{uuid.uuid4().hex}"
        )
        sc.setCheckpointDir(temp_dir.path)
        temp_dir.discard_at_exit()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Location(spark, path or sc.getCheckpointDir())


def new_scratch_path(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path under the scratch root, namespaced by application ID."""
    return (
        get_scratch_root(spark)
        / f"tauline-{spark.sparkContext.applicationId}"
        / f"{purpose}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, path: str | None) -> Location:
    """Return a job's output folder: ``path`` if given, otherwise a new scratch path."""
    return (
        new_scratch_path(spark, "output")
        if path is None
        else Location(spark, str(path))
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to temporary Parquet files and read it back, so later scans benefit from column pruning.

    The files are deleted on application exit.
    """
    spark = frame.sparkSession
    folder = new_scratch_path(spark, "table")
    frame.write.mode("errorifexists").parquet(folder.path)
    folder.discard_at_exit()
    return spark.read.schema(frame.schema).parquet(folder.path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame``, preserving its partitioning and ordering.

    This has less setup overhead than :func:`materialize` but uses row-oriented storage, so it suits
    narrow or already aggregated results.
    """
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` on the executors for the duration of the block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
