"""Streaming jobs that ingest, monitor and score transactions, deduplicated by transaction ID."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tauline.functions.sql import to_aliased_columns
from tauline.functions.timestamps import truncate_to_hour
from tauline.models.transactions.scoring import TransactionModel
from tauline.operators.transactions.cleaning import (
    HAS_AMOUNT,
    IS_USABLE,
    tidy,
    unusable,
)
from tauline.operators.transactions.profiling import FRAUD_AGGREGATES
from tauline.storage.location import Location
from tauline.storage.tables import BatchTable
from tauline.streaming.runner import (
    StreamJob,
    deduplicate_stream,
    start_upsert_stream,
    start_stream,
)

_TRANSACTION_KEY = ["transaction_id"]


def ingest(
    transactions: DataFrame, output: Location, interval: str | None = None
) -> StreamJob:
    """Deduplicate transactions, then append cleaned valid rows to ``clean`` and invalid rows to ``quarantine``."""
    schema = transactions.schema.toDDL()
    clean_table = BatchTable(output / "clean", schema)
    quarantine_table = BatchTable(output / "quarantine", f"{schema}, reason string")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            clean_table.write(tidy(batch_df.filter(IS_USABLE)), batch_id)
            quarantine_table.write(unusable(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    deduplicated_df = deduplicate_stream(transactions, _TRANSACTION_KEY)
    return StreamJob(
        start_stream(deduplicated_df, output, write_batch, "append", interval),
        clean_table.read,
    )


def track_hourly_fraud(
    transactions: DataFrame, output: Location, interval: str | None = None
) -> StreamJob:
    """Upsert volume, fraud rate and loss per hour and channel. Late-arriving rows update their event hour."""
    valid_df = tidy(
        transactions.filter(IS_USABLE).select(
            "transaction_id", "ts", "channel", "fraud", "loss_amount"
        )
    )
    hourly_groups = deduplicate_stream(valid_df, _TRANSACTION_KEY).groupBy(
        *to_aliased_columns(hour_start=truncate_to_hour("ts")), "channel"
    )
    return start_upsert_stream(
        hourly_groups.agg(*to_aliased_columns(**FRAUD_AGGREGATES)),
        ["hour_start", "channel"],
        output,
        interval,
    )


def track_customers(
    transactions: DataFrame, output: Location, interval: str | None = None
) -> StreamJob:
    """Upsert a profile per customer. The last transaction is chosen by timestamp and ID, not arrival order."""
    valid_df = transactions.filter(HAS_AMOUNT).select(
        "transaction_id", "customer_id", "ts", "amount", "fraud"
    )
    profile_aggregates = to_aliased_columns(
        n_transactions="count(*)",
        n_fraud="count_if(fraud = 1)",
        mean_amount="avg(amount)",
        max_amount="max(amount)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        last_amount="max_by(amount, struct(ts, transaction_id))",
    )
    profiles_df = (
        deduplicate_stream(valid_df, _TRANSACTION_KEY)
        .groupBy("customer_id")
        .agg(*profile_aggregates)
    )
    return start_upsert_stream(profiles_df, ["customer_id"], output, interval)


def score(
    transactions: DataFrame,
    model: TransactionModel,
    output: Location,
    interval: str | None = None,
) -> StreamJob:
    """Append each transaction's fraud probability to ``scores``, and flagged transactions to ``alerts``."""
    scored_df = model.transform(tidy(transactions)).selectExpr(
        "transaction_id", "customer_id", "score AS probability", "flagged"
    )
    scores_table, alerts_table = (
        BatchTable(output / name, scored_df.schema.toDDL())
        for name in ("scores", "alerts")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.write(
            scores_table.write(batch_df, batch_id).filter("flagged"), batch_id
        )

    # Duplicates get identical scores, so deduplicate after scoring to shuffle only four columns.
    deduplicated_df = deduplicate_stream(scored_df, _TRANSACTION_KEY)
    return StreamJob(
        start_stream(deduplicated_df, output, write_batch, "append", interval),
        scores_table.read,
    )
