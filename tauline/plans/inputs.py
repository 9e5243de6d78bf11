"""Input loaders shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tauline.operators.panel.validation import build_valid_units
from tauline.operators.transactions.cleaning import clean
from tauline.sources.parquet import read_table
from tauline.sources.schemas import CARD_TRANSACTIONS, PANEL_CELLS
from tauline.storage.scratch import materialize


def scan_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's valid units without materializing them, for single-pass jobs."""
    return build_valid_units(read_table(spark, data_dir, PANEL_CELLS))


def materialize_units(
    spark: SparkSession, data_dir: str, without: Sequence[str] = ()
) -> DataFrame:
    """Materialize the valid units for multi-pass jobs, dropping the columns listed in ``without``."""
    return materialize(scan_units(spark, data_dir).drop(*without))


def load_clean_transactions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load and clean the transactions, returning the transaction ID and the given columns."""
    return clean(read_table(spark, data_dir, CARD_TRANSACTIONS), columns)
