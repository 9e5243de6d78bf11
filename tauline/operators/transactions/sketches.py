"""Approximate monitoring metrics from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tauline.functions.sql import (
    array_of,
    with_sql_columns,
    double_array,
    to_aliased_columns,
)
from tauline.functions.timestamps import week_start
from tauline.operators.metrics import ROC_AUC, roc_points
from tauline.operators.ordering import scan_in_windows
from tauline.operators.reshape import melt

AMOUNT_PERCENTILES = (1, 25, 50, 75, 95, 99)
# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# Quantiles used to approximate each class's score distribution. The AUC error is at most 1/200 + 2/2000 = 0.006.
_N_SCORE_QUANTILES = 200
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_amount_quantiles(
    df: DataFrame, segment_col: str, percentiles: Sequence[int] = AMOUNT_PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles for each level of ``segment_col``.

    Returns the segment column and ``pct, n_rows, amount``. Each amount is an observed value, not an interpolated one.
    """
    probabilities = double_array(percentile / 100 for percentile in percentiles)
    segment_quantiles = df.groupBy(segment_col).agg(
        *to_aliased_columns(
            n_rows="count(*)",
            amounts=f"percentile_approx(amount, {probabilities}, {_PERCENTILE_ACCURACY})",
        )
    )
    exploded_df = segment_quantiles.selectExpr(
        segment_col, "n_rows", "posexplode(amounts) AS (place, amount)"
    )
    return exploded_df.selectExpr(
        segment_col,
        f"{array_of(map(str, percentiles))}[place] AS pct",
        "n_rows",
        "amount",
    )


def estimate_weekly_customers(df: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of customers and fraud victims with HyperLogLog."""
    customer_id_exprs = {
        "customers": "customer_id",
        "fraud_customers": "if(fraud = 1, customer_id, NULL)",
    }
    sketch_aggs = {
        name: f"hll_sketch_agg({expr}, {_HLL_LG_CONFIG_K})"
        for name, expr in customer_id_exprs.items()
    }
    weekly_sketches = df.groupBy(*to_aliased_columns(week_start=week_start("ts"))).agg(
        *to_aliased_columns(n_rows="count(*)", **sketch_aggs)
    )

    # The window input is small: only two rows per calendar week.
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY audience ORDER BY week_start)"
    )
    estimates = with_sql_columns(
        melt(
            weekly_sketches,
            {name: name for name in customer_id_exprs},
            "audience",
            "sketch",
        ),
        in_week="hll_sketch_estimate(sketch)",
        to_date=f"hll_sketch_estimate({cumulative_sketch})",
    )
    return estimates.groupBy("week_start", "n_rows").agg(
        *to_aliased_columns(
            **{
                name: f"max(in_week) FILTER (WHERE audience = '{name}')"
                for name in customer_id_exprs
            }
        ),
        *to_aliased_columns(
            **{
                f"{name}_to_date": f"max(to_date) FILTER (WHERE audience = '{name}')"
                for name in customer_id_exprs
            }
        ),
    )


def estimate_weekly_auc(df: DataFrame, segment_col: str, score_col: str) -> DataFrame:
    """Estimate ROC AUC per week and segment, to within 0.01 for any score scale.

    Each class is approximated by evenly spaced quantiles of its scores, and the AUC is computed from
    those two small samples. Returns ``week_start``, the segment column and ``n_fraud, n_legitimate, auc``.
    """
    keys = ["week_start", segment_col]
    probabilities = double_array(
        (i + 0.5) / _N_SCORE_QUANTILES for i in range(_N_SCORE_QUANTILES)
    )

    def build_quantiles_expr(label: int) -> str:
        return f"percentile_approx(if(fraud = {label}, {score_col}, NULL), {probabilities}, {_PERCENTILE_ACCURACY})"

    weekly_quantiles = (
        with_sql_columns(
            df.filter(f"{score_col} IS NOT NULL"), week_start=week_start("ts")
        )
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                n_fraud="count_if(fraud = 1)",
                n_legitimate="count_if(fraud = 0)",
                by_label=array_of(map(build_quantiles_expr, (0, 1))),
            )
        )
    )
    keys += ["n_fraud", "n_legitimate"]
    quantile_scores = with_sql_columns(
        weekly_quantiles.selectExpr(*keys, "posexplode(by_label) AS (fraud, scores)"),
        score="explode(scores)",
    )
    return (
        roc_points(quantile_scores, keys, "score", "fraud", scan_in_windows)
        .groupBy(*keys)
        .agg(*to_aliased_columns(auc=ROC_AUC))
    )
