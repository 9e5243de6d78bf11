"""Entry points that run the streaming jobs over all currently available files.

Each call resumes from the checkpoint of the previous call with the same ``output_dir`` and returns the
stored result. To run a job continuously, start it from ``tauline.streaming`` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tauline.functions.sql import create_local_df
from tauline.models.transactions.linear import LogisticClassifier
from tauline.sources.parquet import read_table, table_path
from tauline.sources.schemas import (
    CARD_TRANSACTIONS,
    FRAUD_REPORTS,
    PANEL_CELLS,
    TableSchema,
)
from tauline.storage.persistence import load_model
from tauline.storage.scratch import resolve_output_folder
from tauline.storage.tables import is_published
from tauline.streaming import matching, panel, transactions
from tauline.streaming.runner import read_stream
from tauline.studies.fraud import FraudStudy


def _read_table_stream(
    spark: SparkSession, data_dir: str, schema: TableSchema = CARD_TRANSACTIONS
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, schema), schema)


def stream_transaction_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest deduplicated transactions into the clean transaction table."""
    return transactions.ingest(
        _read_table_stream(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).finish()


def stream_fraud_rate_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate volume, fraud rate and loss by hour and channel, updating past hours when late data arrives."""
    return transactions.track_hourly_fraud(
        _read_table_stream(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).finish()


def stream_customer_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's running totals and latest transaction."""
    return transactions.track_customers(
        _read_table_stream(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).finish()


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming transactions with the saved logistic model and emit one alert per flagged transaction.

    The first run fits the model on the available rows; later runs reuse it, so scores stay comparable.
    """
    output = resolve_output_folder(spark, output_dir)
    model_location = output / "models" / "logistic"
    if not is_published(model_location):
        study = FraudStudy(read_table(spark, data_dir, CARD_TRANSACTIONS), output)
        if not study.classes.has_both:
            return create_local_df(
                spark,
                "transaction_id bigint, customer_id bigint, probability double, flagged boolean",
            )
        study.fit("logistic")
    return transactions.score(
        _read_table_stream(spark, data_dir),
        load_model(LogisticClassifier, model_location),
        output,
    ).finish()


def stream_report_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the fraud report stream to the transaction stream and compute the label delay."""
    transactions_df = _read_table_stream(spark, data_dir)
    reports_df = _read_table_stream(spark, data_dir, FRAUD_REPORTS)
    return matching.match_streams(
        transactions_df, reports_df, resolve_output_folder(spark, output_dir)
    ).finish()


def stream_panel_completeness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track whether each unit has data for every period, and its first missing period."""
    cells_df = _read_table_stream(spark, data_dir, PANEL_CELLS)
    return panel.track_completeness(
        cells_df, resolve_output_folder(spark, output_dir)
    ).finish()


def stream_period_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update provisional per-period moments and baseline effects as panel data arrives."""
    cells_df = _read_table_stream(spark, data_dir, PANEL_CELLS)
    return panel.track_period_effects(
        cells_df, resolve_output_folder(spark, output_dir)
    ).finish()
