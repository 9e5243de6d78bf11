"""Jobs that profile the transactions with exact or sketch-based approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tauline.operators.transactions import profiling, sketches
from tauline.plans.inputs import load_clean_transactions
from tauline.sources.parquet import read_table
from tauline.sources.schemas import CARD_TRANSACTIONS


def transaction_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column before cleaning, to inform how they are handled."""
    return profiling.count_missing_values(
        read_table(spark, data_dir, CARD_TRANSACTIONS)
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per numeric column for all, fraudulent and legitimate transactions."""
    return profiling.compute_summary_statistics(
        load_clean_transactions(spark, data_dir, "fraud", *profiling.SUMMARY_COLUMNS)
    )


def transaction_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of transaction and fraud counts for each main numeric column."""
    return profiling.compute_histograms(
        load_clean_transactions(spark, data_dir, "fraud", *profiling.HISTOGRAM_COLUMNS)
    )


def fraud_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and total loss by category, timing and risk flag."""
    transactions = load_clean_transactions(
        spark, data_dir, "fraud", "loss_amount", *profiling.BREAKDOWN_COLUMNS
    )
    return profiling.compute_fraud_rates(transactions)


def fraud_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each channel's fraud rate with a customer-level cluster bootstrap."""
    return profiling.bootstrap_fraud_rate_intervals(
        load_clean_transactions(spark, data_dir, "customer_id", "channel", "fraud"),
        "channel",
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the two targets."""
    return profiling.compute_correlations(
        load_clean_transactions(spark, data_dir, *profiling.CORRELATION_COLUMNS)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per merchant type, with a rank error of at most 0.1%."""
    return sketches.estimate_amount_quantiles(
        load_clean_transactions(spark, data_dir, "merchant_type", "amount"),
        "merchant_type",
    )


def approx_customers_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of active and defrauded customers."""
    return sketches.estimate_weekly_customers(
        load_clean_transactions(spark, data_dir, "customer_id", "ts", "fraud")
    )
