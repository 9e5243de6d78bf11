"""Incremental join of the fraud report and transaction streams.

Spark's stream-stream join would send all reports for a transaction to one state partition and,
without a watermark, keep every row in state indefinitely. Instead, each micro-batch is written to
Parquet and joined to earlier batches with batch joins, which handle hot keys. Only transactions and
unmatched reports are buffered. They are compacted into a few runs sorted by event time, so each
micro-batch reads few folders and skips data that is too old to match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tauline.operators.transactions.verdicts import REPORTING_WINDOW_DAYS, match_reports
from tauline.storage.location import Location
from tauline.storage.runs import RunTable
from tauline.storage.scratch import cached, checkpoint
from tauline.storage.tables import BatchTable
from tauline.streaming.runner import StreamJob, deduplicate_stream, start_stream

_EVENT_TIME_SQL = "coalesce(ts, reported_at)"
_MATCHES_SCHEMA = (
    "report_id bigint, transaction_id bigint, customer_id bigint, delivered_fraud int, reported_fraud int,"
    " delay_seconds double"
)


def _filter_reports(events_df: DataFrame) -> DataFrame:
    return events_df.filter("report_id IS NOT NULL")


def _filter_transactions(events_df: DataFrame) -> DataFrame:
    return events_df.filter("report_id IS NULL")


def _filter_to_match_window(
    buffered_df: DataFrame, batch_df: DataFrame, window_days: int
) -> DataFrame:
    """Keep buffered rows within ``window_days`` of the batch's time range, using literals for predicate pushdown."""
    min_ts, max_ts = batch_df.selectExpr(
        f"string(min({_EVENT_TIME_SQL}))", f"string(max({_EVENT_TIME_SQL}))"
    ).first()
    if min_ts is None:
        return buffered_df.filter("false")
    range_sql = f"BETWEEN TIMESTAMP_NTZ'{min_ts}' - INTERVAL {window_days} DAYS AND TIMESTAMP_NTZ'{max_ts}' + INTERVAL {window_days} DAYS"
    return buffered_df.filter(f"ts {range_sql} OR reported_at {range_sql}")


def match_streams(
    transactions_df: DataFrame,
    reports_df: DataFrame,
    output: Location,
    interval: str | None = None,
    window_days: int = REPORTING_WINDOW_DAYS,
) -> StreamJob:
    """Append each report made within ``window_days`` after its transaction to the ``matches`` table.

    Each match is written exactly once, in the first micro-batch by which both sides of the join have arrived.
    """
    events_df = transactions_df.select(
        "transaction_id", "customer_id", "ts", "fraud"
    ).unionByName(
        reports_df.select("transaction_id", "report_id", "reported_at", "fraud"),
        allowMissingColumns=True,
    )
    buffer_table = RunTable(
        output / "waiting", events_df.schema.toDDL(), order=_EVENT_TIME_SQL
    )
    matches_table = BatchTable(output / "matches", _MATCHES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            # If a plan references a micro-batch twice, Spark misses the cache and reruns the deduplication.
            # Checkpoint the reports with fresh column IDs so that no plan below references ``cached_df`` twice.
            new_reports_df = checkpoint(
                _filter_reports(cached_df).toDF(*cached_df.columns)
            )
            new_transactions_df = _filter_transactions(cached_df)
            if batch_id:
                buffered_df = _filter_to_match_window(
                    buffer_table.read_before(batch_id), cached_df, window_days
                )
                matched_df = match_reports(
                    new_reports_df.unionByName(_filter_reports(buffered_df)),
                    new_transactions_df,
                    window_days,
                )
                matched_df = matched_df.unionByName(
                    match_reports(
                        new_reports_df, _filter_transactions(buffered_df), window_days
                    )
                )
            else:
                matched_df = match_reports(
                    new_reports_df, new_transactions_df, window_days
                )
            unmatched_df = new_reports_df.join(
                matches_table.write(matched_df, batch_id), "report_id", "left_anti"
            )
            buffer_table.append(new_transactions_df.unionByName(unmatched_df), batch_id)

    deduplicated_df = deduplicate_stream(events_df, ["transaction_id", "report_id"])
    return StreamJob(
        start_stream(deduplicated_df, output, process_batch, "append", interval),
        matches_table.read,
    )
