"""Batch jobs that load, clean and preprocess transactions and update their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tauline.functions.sql import create_local_df
from tauline.operators.transactions.cleaning import (
    CATEGORIES,
    NUMERIC_FEATURES,
    clean,
    unusable,
    with_split,
)
from tauline.operators.transactions.history import compute_history_features
from tauline.operators.transactions.preparation import Imputer
from tauline.operators.transactions.verdicts import LabelTable
from tauline.plans.inputs import load_clean_transactions
from tauline.sources.csv_lines import load_lines
from tauline.sources.deliveries import read_delivery
from tauline.sources.parquet import read_table
from tauline.sources.schemas import (
    CARD_TRANSACTIONS,
    FRAUD_REPORTS,
    TRANSACTION_CSV_LINES,
)
from tauline.storage.scratch import materialize, resolve_output_folder
from tauline.storage.tables import publish, publish_all
from tauline.studies.fraud import FraudStudy


def transaction_csv_load(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load transaction CSV files into a typed table, quarantining malformed lines with a rejection reason.

    ``source`` is a CSV file, a folder of CSV files, or a data folder containing a table of raw CSV lines.
    """
    lines_df = read_delivery(spark, source, TRANSACTION_CSV_LINES)
    return load_lines(
        lines_df, CARD_TRANSACTIONS, resolve_output_folder(spark, output_dir)
    )


def transaction_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated transactions with normalized categories, and quarantine rows missing an amount or label."""
    transactions_df = read_table(spark, data_dir, CARD_TRANSACTIONS)
    output = resolve_output_folder(spark, output_dir)
    return publish_all(
        output, clean=clean(transactions_df), quarantine=unusable(transactions_df)
    )["clean"]


def transaction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split clean transactions 80/20 into train and test sets, deterministically by transaction ID."""
    return with_split(load_clean_transactions(spark, data_dir, "fraud"))


def transaction_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features with the training set medians."""
    transactions_df = materialize(
        with_split(
            load_clean_transactions(spark, data_dir, *CATEGORIES, *NUMERIC_FEATURES)
        )
    )
    imputed_df = Imputer.fit(transactions_df.filter("split = 'train'")).transform(
        transactions_df
    )
    return imputed_df.selectExpr(
        "transaction_id", "split", *CATEGORIES, *NUMERIC_FEATURES, "n_imputed"
    )


def transaction_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write model-ready train and test sets, with imputation, encoding and scaling fitted on the training set."""
    study = FraudStudy(
        read_table(spark, data_dir, CARD_TRANSACTIONS),
        resolve_output_folder(spark, output_dir),
    )
    preprocessor = study.preparation
    input_df = (
        study.rows
        if preprocessor.n_train
        else create_local_df(spark, study.rows.schema.toDDL())
    )
    prepared_df = preprocessor.transform(input_df).selectExpr(
        "transaction_id",
        "split",
        "fraud",
        *(f"{name}_z" for name in NUMERIC_FEATURES),
        *(f"{name}_index" for name in CATEGORIES),
        f"{preprocessor.features} AS features",
    )
    splits = publish_all(
        study.output,
        train=prepared_df.filter("split = 'train'"),
        test=prepared_df.filter("split = 'test'"),
    )
    return splits["train"].unionByName(splits["test"]).drop("features")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time customer history features for each transaction, using only earlier transactions."""
    return compute_history_features(read_table(spark, data_dir, CARD_TRANSACTIONS))


def fraud_report_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving fraud reports into the stored labels and losses, and quarantine unmatched reports.

    The table retains previously merged reports, so later runs only need the new ones.
    """
    output = resolve_output_folder(spark, output_dir)
    label_table = LabelTable(output / "labels")
    label_table.load(read_table(spark, data_dir, CARD_TRANSACTIONS))
    publish(
        label_table.apply(read_table(spark, data_dir, FRAUD_REPORTS)),
        output / "quarantine",
    )
    return label_table.read()
