"""Fraud reports: late-arriving label updates for transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tauline.functions.sql import with_sql_columns, to_aliased_columns
from tauline.functions.timestamps import MICROS_PER_DAY, MICROS_PER_SECOND, epoch_micros
from tauline.functions.values import finite_or_null
from tauline.operators.keyed_table import KeyedTable
from tauline.operators.reshape import latest_per_key
from tauline.operators.skew import can_broadcast, lookup
from tauline.storage.location import Location
from tauline.storage.scratch import materialize

REPORTING_WINDOW_DAYS = 60

_SCHEMA = (
    "transaction_id bigint, delivered_fraud int, fraud int, loss_amount double,"
    " report_id bigint, reported_at timestamp_ntz"
)
_TRANSACTION_KEY = ["transaction_id"]
_RECENCY_COLUMNS = ["reported_at", "report_id"]


class LabelTable:
    """Stores each transaction's current label and loss, from its latest report or else the source record."""

    def __init__(self, location: Location):
        self._table = KeyedTable(location, _SCHEMA, _TRANSACTION_KEY, _RECENCY_COLUMNS)

    def load(self, transactions: DataFrame) -> None:
        """Deduplicate and load all transactions, including invalid ones. Previously merged reports take precedence."""
        source_labels = transactions.select(
            "transaction_id", "fraud", "loss_amount"
        ).distinct()
        self._table.load(
            with_sql_columns(
                source_labels,
                delivered_fraud="fraud",
                loss_amount=finite_or_null("loss_amount"),
                report_id="bigint(NULL)",
                reported_at="CAST(NULL AS TIMESTAMP_NTZ)",
            )
        )

    def apply(self, reports: DataFrame) -> DataFrame:
        """Merge a batch of reports and return those with no matching transaction.

        The merge is idempotent, and batches may arrive out of order.
        """
        existing_labels = self._table.read().select("transaction_id", "delivered_fraud")
        updates = reports.select(
            *_TRANSACTION_KEY,
            "fraud",
            *to_aliased_columns(loss_amount=finite_or_null("loss_amount")),
            *_RECENCY_COLUMNS,
        )
        latest_updates = materialize(
            latest_per_key(updates, _TRANSACTION_KEY, _RECENCY_COLUMNS)
        )
        merged_df = self._table.merge(
            existing_labels.join(latest_updates, _TRANSACTION_KEY)
        )
        return lookup(
            reports, merged_df.select(*_TRANSACTION_KEY), _TRANSACTION_KEY, "left_anti"
        )

    def read(self) -> DataFrame:
        """Return the current labels as ``transaction_id, fraud, loss_amount, report_id, label_changed``."""
        return self._table.read().selectExpr(
            "transaction_id",
            "fraud",
            "loss_amount",
            "report_id",
            "NOT fraud <=> delivered_fraud AS label_changed",
        )


def match_reports(
    reports: DataFrame,
    transactions: DataFrame,
    window_days: int = REPORTING_WINDOW_DAYS,
) -> DataFrame:
    """Join reports to their transactions, keeping those reported within ``window_days`` after the transaction.

    Both inputs must already be deduplicated.
    """
    source_labels = transactions.selectExpr(
        "transaction_id", "customer_id", "ts", "fraud AS delivered_fraud"
    )
    reported_labels = reports.selectExpr(
        "transaction_id", "report_id", "reported_at", "fraud AS reported_fraud"
    )
    if can_broadcast(reported_labels):
        # Typical in streaming: broadcast the few new reports to avoid shuffling months of transactions.
        joined_df = source_labels.join(broadcast(reported_labels), _TRANSACTION_KEY)
    else:
        joined_df = lookup(reported_labels, source_labels, _TRANSACTION_KEY, "inner")
    delay_micros = f"({epoch_micros('reported_at')} - {epoch_micros('ts')})"
    return joined_df.filter(
        f"{delay_micros} BETWEEN 0 AND {window_days * MICROS_PER_DAY}"
    ).selectExpr(
        "report_id",
        "transaction_id",
        "customer_id",
        "delivered_fraud",
        "reported_fraud",
        f"{delay_micros} / {MICROS_PER_SECOND} AS delay_seconds",
    )
