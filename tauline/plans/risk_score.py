"""Jobs that evaluate the issuer's existing risk score, the baseline for any new fraud model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tauline.operators import metrics
from tauline.operators.transactions.sketches import estimate_weekly_auc
from tauline.plans.inputs import load_clean_transactions

ALERT_THRESHOLDS = range(0, 101, 10)


def _load_scored_transactions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return load_clean_transactions(
        spark, data_dir, "risk_score", "fraud", *columns
    ).filter("risk_score IS NOT NULL")


def risk_score_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 at each alert threshold."""
    return metrics.confusion_by_threshold(
        _load_scored_transactions(spark, data_dir),
        "risk_score",
        "fraud",
        ALERT_THRESHOLDS,
    )


def risk_score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curves, using each distinct score as a threshold."""
    return metrics.roc_curve(
        _load_scored_transactions(spark, data_dir), "risk_score", "fraud"
    )


def risk_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the risk score."""
    return metrics.roc_auc(
        _load_scored_transactions(spark, data_dir), "risk_score", "fraud"
    ).toDF("n_fraud", "n_legitimate", "auc")


def approx_weekly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC per week and channel from sketches, to monitor the score's performance."""
    return estimate_weekly_auc(
        _load_scored_transactions(spark, data_dir, "ts", "channel"),
        "channel",
        "risk_score",
    )
