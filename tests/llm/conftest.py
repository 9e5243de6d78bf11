"""Shared Spark configuration for the corpus operator tests."""

from __future__ import annotations

import pytest

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions: these jobs have many small stages, and three is enough to split each one."""
    original_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, "3")
    yield
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)
