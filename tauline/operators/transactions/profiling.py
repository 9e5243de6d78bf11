"""Exact descriptive statistics of transactions."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tauline.functions.sql import (
    array_of,
    with_sql_columns,
    create_local_df,
    to_aliased_columns,
)
from tauline.functions.values import UNKNOWN, finite_values, is_blank, is_finite
from tauline.operators.quantiles import exact_quantiles
from tauline.operators.resampling import (
    DEFAULT_BOOTSTRAP,
    BootstrapConfig,
    ClusterResampler,
    add_percentile_intervals,
)
from tauline.operators.reshape import by_dimension, distinct_rows, stack_numbers
from tauline.operators.transactions.cleaning import (
    CATEGORIES,
    FLAGS,
    IDENTIFIERS,
    NUMERIC_FEATURES,
    TIMING,
)
from tauline.storage.scratch import checkpoint

SUMMARY_COLUMNS = (*NUMERIC_FEATURES, "loss_amount")
HISTOGRAM_COLUMNS = (
    "amount",
    "age",
    "tenure",
    "prior_txn_count",
    "risk_score",
    "loss_amount",
)
HISTOGRAM_BINS = 20
BREAKDOWN_COLUMNS = (*CATEGORIES, *TIMING, *FLAGS)
CORRELATION_COLUMNS = (*NUMERIC_FEATURES, "fraud", "loss_amount")

# Aggregates over clean rows.
FRAUD_AGGREGATES = {
    "n_rows": "count(*)",
    "n_fraud": "count_if(fraud = 1)",
    "fraud_rate": "count_if(fraud = 1) / count(*)",
    "total_loss": "coalesce(sum(if(fraud = 1, loss_amount, NULL)), 0D)",
}

_SCOPE_COUNTS = {"all": "n_rows", "fraud": "n_fraud", "legitimate": "n_rows - n_fraud"}
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def count_missing_values(transactions: DataFrame) -> DataFrame:
    """Count null, blank or non-finite values in each non-identifier column of the deduplicated transactions."""

    def build_counts_expr(name: str, dtype: str) -> str:
        is_missing = is_blank(name) if dtype == "string" else f"NOT {is_finite(name)}"
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS n_rows,
            count_if({is_missing}) AS n_missing,
            count_if({is_missing} AND fraud = 1) AS n_missing_fraud
        )"""

    column_stats_expr = array_of(
        build_counts_expr(name, dtype)
        for name, dtype in transactions.dtypes
        if name not in IDENTIFIERS
    )
    report = (
        distinct_rows(transactions, "transaction_id")
        .agg(*to_aliased_columns(columns=column_stats_expr))
        .selectExpr("inline(columns)")
    )
    return with_sql_columns(report, missing_share="try_divide(n_missing, n_rows)")


def _count_values(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Count each finite ``value`` per column index (``place``), checkpointing so the input is scanned only once."""
    values = stack_numbers(df, finite_values(df, columns), "place", "value").filter(
        "value IS NOT NULL"
    )
    return checkpoint(
        values.groupBy("place", "value").agg(
            *to_aliased_columns(n_rows="count(*)", n_fraud="count_if(fraud = 1)")
        )
    )


def compute_summary_statistics(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per ``scope`` and ``column_name``."""
    series_keys = list(product(_SCOPE_COUNTS, SUMMARY_COLUMNS))
    counts = stack_numbers(
        _count_values(df, SUMMARY_COLUMNS), list(_SCOPE_COUNTS.values()), "scope", "n"
    )
    counts = counts.filter("n > 0").selectExpr(
        f"scope * {len(SUMMARY_COLUMNS)} + place AS series", "value", "n"
    )
    quartiles = exact_quantiles(
        lambda _: counts, len(series_keys), list(_QUARTILES.values())
    )
    quartiles_df = create_local_df(
        df.sparkSession,
        "series int, scope string, column_name string, p25 double, p50 double, p75 double",
        (
            (series_id, *key, *quartiles.get(series_id, [None] * len(_QUARTILES)))
            for series_id, key in enumerate(series_keys)
        ),
    )
    # Centre on the median for numerical stability: it is always within one standard deviation of the mean.
    centred_df = with_sql_columns(
        counts.join(broadcast(quartiles_df), "series"), offset="value - p50"
    )
    sum_of_squares = (
        "greatest(sum(n * offset * offset) - pow(sum(n * offset), 2) / sum(n), 0)"
    )
    moments = centred_df.groupBy("series").agg(
        *to_aliased_columns(
            size="sum(n)",
            mean="sum(n * value) / sum(n)",
            stddev=f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))",
            min_value="min(value)",
            max_value="max(value)",
        )
    )
    return quartiles_df.join(moments, "series", "left").selectExpr(
        "scope",
        "column_name",
        "coalesce(size, 0) AS n",
        "mean",
        "stddev",
        "min_value",
        *_QUARTILES,
        "max_value",
    )


def compute_histograms(df: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Return ``column_name, bin, lower_edge, n_rows, n_fraud`` for equal-width bins, including empty ones."""
    counts = _count_values(df, HISTOGRAM_COLUMNS)
    column_bounds = counts.groupBy("place").agg(
        *to_aliased_columns(low="min(value)", high="max(value)")
    )
    binned_counts = with_sql_columns(
        counts.join(broadcast(column_bounds), "place"),
        bin=f"int(if(low = high, 0, least(floor(({n_bins} * (value - low)) / (high - low)), {n_bins - 1})))",
    )
    empty_bins = with_sql_columns(
        column_bounds,
        bin=f"explode(sequence(0, {n_bins - 1}))",
        n_rows="0L",
        n_fraud="0L",
    )
    keys = to_aliased_columns(
        column_name=f"{array_of(map(repr, HISTOGRAM_COLUMNS))}[place]",
        bin="bin",
        lower_edge=f"low + bin * (high - low) / {n_bins}",
    )
    count_aggs = to_aliased_columns(n_rows="sum(n_rows)", n_fraud="sum(n_fraud)")
    return (
        binned_counts.unionByName(empty_bins, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*count_aggs)
    )


def compute_fraud_rates(df: DataFrame) -> DataFrame:
    """Compute volume, fraud rate and loss, overall and for each level of each category, time slot and flag."""
    level_exprs = {
        name: f"coalesce(string({name}), '{UNKNOWN}')" for name in BREAKDOWN_COLUMNS
    }
    return (
        by_dimension(df, {"overall": "'all'", **level_exprs})
        .groupBy("dimension", "level")
        .agg(*to_aliased_columns(**FRAUD_AGGREGATES))
    )


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute Pearson's ``r`` for each pair of columns, over the ``n`` rows where both are finite."""
    columns = sorted(CORRELATION_COLUMNS)
    # Pack both column indexes into one pair ID: the first in the high byte, the second in the low byte.
    column_pairs = [
        (i << 8 | j, a, b) for (i, a), (j, b) in combinations(enumerate(columns), 2)
    ]
    # The built-in corr raises on a constant column in ANSI mode.
    pearson_expr = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    pair_stats = (
        df.select(*to_aliased_columns(numbers=array_of(finite_values(df, columns))))
        .selectExpr(
            "numbers",
            f"explode({array_of(str(pair_id) for pair_id, _, _ in column_pairs)}) AS pair",
        )
        .selectExpr(
            "pair", "numbers[shiftright(pair, 8)] AS a", "numbers[pair & 255] AS b"
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(
            *to_aliased_columns(
                n="count(*)",
                r=f"if(min(a) < max(a) AND min(b) < max(b), {pearson_expr}, NULL)",
            )
        )
    )
    return (
        create_local_df(
            df.sparkSession, "pair int, column_a string, column_b string", column_pairs
        )
        .join(pair_stats, "pair", "left")
        .selectExpr(
            "column_a",
            "column_b",
            "coalesce(n, 0) AS n",
            "if(abs(r) > 1, sign(r), r) AS r",
        )
    )


def bootstrap_fraud_rate_intervals(
    df: DataFrame, segment_col: str, config: BootstrapConfig = DEFAULT_BOOTSTRAP
) -> DataFrame:
    """Compute the fraud rate for each level of ``segment_col``, with a cluster bootstrap confidence interval.

    A customer's transactions are not independent, so whole customers are resampled. Each customer is
    pre-aggregated to two counts per level, so high-volume accounts cost no more than any other.
    """
    count_aggs = to_aliased_columns(n_rows="count(*)", n_fraud="count_if(fraud = 1)")
    counts = checkpoint(df.groupBy("customer_id", segment_col).agg(*count_aggs))
    resampled_counts = ClusterResampler(
        counts.select("customer_id").distinct(), "customer_id", config, members=counts
    ).resample()

    def aggregate_rates(counts_df: DataFrame, *keys: str) -> DataFrame:
        return counts_df.groupBy(*keys).agg(
            *to_aliased_columns(
                n_rows="sum(n_rows)", fraud_rate="sum(n_fraud) / sum(n_rows)"
            )
        )

    point_estimates = aggregate_rates(counts, segment_col)
    replicates = aggregate_rates(resampled_counts, "replicate", segment_col)
    return add_percentile_intervals(
        point_estimates, replicates, [segment_col], "fraud_rate", config.confidence
    )
