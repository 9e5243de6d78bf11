"""Point-in-time customer history features, computed from the transactions before each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tauline.functions.sql import with_sql_columns, to_aliased_columns
from tauline.functions.timestamps import MICROS_PER_DAY, MICROS_PER_SECOND, epoch_micros
from tauline.operators.ordering import PrecedingAggregate, scan_in_ranges
from tauline.operators.skew import HotKeys
from tauline.operators.transactions.cleaning import HAS_AMOUNT

_CUSTOMER_KEY = ["customer_id"]


def _compute_windowed_totals(df: DataFrame) -> DataFrame:
    """Compute running totals with window functions, for customers whose rows fit in one task.

    Deduplication and the windows share the same partitioning, so only one shuffle is needed.
    """

    def build_window_clause(offset_micros: int) -> str:
        window_frame = (
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {offset_micros}L PRECEDING"
        )
        return f"OVER (PARTITION BY customer_id ORDER BY micros {window_frame})"

    return with_sql_columns(
        df.repartition(*_CUSTOMER_KEY).distinct(),
        n_before=f"count(*) {build_window_clause(1)}",
        amount_before=f"sum(amount) {build_window_clause(1)}",
        last_micros=f"max(micros) {build_window_clause(1)}",
        n_expired=f"count(*) {build_window_clause(MICROS_PER_DAY + 1)}",
    )


def _compute_range_partitioned_totals(df: DataFrame) -> DataFrame:
    """Compute the same running totals for customers of any size, with any number of rows per timestamp.

    Each transaction expands into three events: a query that reads the totals at its timestamp, an
    update that adds it to the totals a microsecond later, and an expiry that removes it from the
    last-day count a day after that. Every total is then a plain running aggregate, which can be
    range-partitioned at any boundary.
    """
    events = df.distinct().selectExpr(
        "transaction_id",
        "customer_id",
        f"""stack(3,
            micros, true, NULL, 0,
            micros + 1, false, amount, 0,
            micros + {MICROS_PER_DAY + 1}, false, NULL, 1
        ) AS (micros, asks, entering, leaving)""",
    )
    running_aggs = {
        "n_before": PrecedingAggregate("sum", "int(entering IS NOT NULL)"),
        "amount_before": PrecedingAggregate("sum", "entering"),
        "last_micros": PrecedingAggregate(
            "max", "if(entering IS NULL, NULL, micros - 1)"
        ),
        "n_expired": PrecedingAggregate("sum", "leaving"),
    }
    return scan_in_ranges(
        events, _CUSTOMER_KEY, ["micros", "asks", "transaction_id"], running_aggs
    ).filter("asks")


def _derive_features(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "transaction_id",
        "customer_id",
        "n_before",
        "try_divide(amount_before, n_before) AS mean_amount_before",
        "n_before - n_expired AS n_last_day",
        f"(micros - last_micros) / {MICROS_PER_SECOND} AS seconds_since_last",
    )


def compute_history_features(transactions: DataFrame) -> DataFrame:
    """Compute ``n_before, mean_amount_before, n_last_day, seconds_since_last`` for each transaction with an amount.

    Only strictly earlier transactions count, so rows with the same timestamp are excluded from each other's history.
    """
    df = transactions.filter(HAS_AMOUNT).select(
        "transaction_id",
        "customer_id",
        "amount",
        *to_aliased_columns(micros=epoch_micros("ts")),
    )
    hot_keys = HotKeys.find(transactions, _CUSTOMER_KEY)
    if hot_keys is None:
        return _derive_features(_compute_windowed_totals(df))
    non_hot_rows, hot_rows = hot_keys.split(df)
    return _derive_features(_compute_windowed_totals(non_hot_rows)).unionByName(
        _derive_features(_compute_range_partitioned_totals(hot_rows))
    )
