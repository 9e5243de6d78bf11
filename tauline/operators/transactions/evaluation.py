"""Model evaluation on held-out scores, given as rows of ``model, score, flagged`` and the target columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tauline.functions.sql import (
    with_sql_columns,
    double,
    create_local_df,
    to_aliased_columns,
)
from tauline.operators import metrics
from tauline.operators.ordering import PrecedingAggregate, scan_in_ranges
from tauline.operators.quantiles import top_candidates

# Alerts per thousand transactions that a fraud team might have the capacity to review.
ALERT_BUDGETS = (5, 10, 20, 50, 100, 200)

COMPARISON_SCHEMA = (
    "model string, n_train bigint, n_test bigint, n_test_fraud bigint, tp bigint, fp bigint, tn bigint, fn bigint,"
    " accuracy double, precision double, recall double, f1 double, auc double, rmse double, r2 double"
)
BUDGET_SCHEMA = (
    "model string, alerts_per_thousand int, threshold double, n_alerts bigint, n_caught bigint, precision double,"
    " recall double, loss_caught double, loss_share double"
)


def compare_models(
    scores: DataFrame, train_sizes: Mapping[str, int], amount_model: str
) -> DataFrame:
    """Return one row per model, with regression metrics for ``amount_model`` and classification metrics for the rest."""
    is_regression = f"model = '{amount_model}'"
    count_aggs = {"n_test": "count(*)", "n_test_fraud": "count_if(fraud = 1)"}
    confusion_aggs = metrics.confusion_counts("flagged", "fraud")
    regression_aggs = {
        "rmse": metrics.root_mean_square("amount - score"),
        "r2": metrics.r_squared("amount", "score"),
    }
    totals = scores.groupBy("model").agg(
        *to_aliased_columns(**count_aggs, **confusion_aggs, **regression_aggs)
    )
    roc_curves = metrics.roc_points(
        scores.filter(f"NOT {is_regression}"), ["model"], "score", "fraud"
    )
    auc_by_model = roc_curves.groupBy("model").agg(
        *to_aliased_columns(auc=metrics.ROC_AUC)
    )

    models = create_local_df(
        scores.sparkSession, "model string, n_train bigint", train_sizes.items()
    )
    comparison = with_sql_columns(
        models.join(totals, "model", "left")
        .join(auc_by_model, "model", "left")
        .fillna(0, [*count_aggs, *confusion_aggs]),
        **{name: f"if({is_regression}, NULL, {name})" for name in confusion_aggs},
        **{name: f"if({is_regression}, {name}, NULL)" for name in regression_aggs},
    )
    return comparison.select(
        "model",
        "n_train",
        *count_aggs,
        *confusion_aggs,
        *to_aliased_columns(**metrics.CONFUSION_RATES),
        "auc",
        *regression_aggs,
    )


def evaluate_alert_budgets(
    scores: DataFrame, rows: DataFrame, budgets: Sequence[int] = ALERT_BUDGETS
) -> DataFrame:
    """Compute each model's precision, recall and detected loss on ``rows`` at each alert budget.

    A model alerts only on its highest ``scores``, which should be materialized. ``threshold`` is the
    lowest score that stays within the budget. Ties are never split, so a model may use less than its
    budget, and the threshold is null if the rows tied for the top score already exceed it.
    """
    loss_expr = "coalesce(sum(if(fraud = 1, loss_amount, NULL)), 0D)"
    n_rows, n_fraud, total_loss = rows.selectExpr(
        "count(*)", "count_if(fraud = 1)", loss_expr
    ).first()
    # Take one row more than the largest budget so that a model with no allowed alerts still appears in the result.
    top_scores = top_candidates(
        scores, "model", "score", n_rows * max(budgets) // 1000 + 1
    )
    score_totals = top_scores.groupBy("model", "score").agg(
        *to_aliased_columns(
            alerts="count(*)", caught="count_if(fraud = 1)", loss=loss_expr
        )
    )
    score_totals = scan_in_ranges(
        score_totals,
        ["model"],
        ["score DESC"],
        {"higher": PrecedingAggregate("sum", "alerts")},
    )

    budget_limits = ", ".join(
        f"{budget}, {n_rows * budget // 1000}L" for budget in budgets
    )
    within_budget = "FILTER (WHERE higher + alerts <= allowed)"
    return (
        score_totals.selectExpr(
            "*",
            f"stack({len(budgets)}, {budget_limits}) AS (alerts_per_thousand, allowed)",
        )
        .filter("higher <= allowed")
        .groupBy("model", "alerts_per_thousand")
        .agg(
            *to_aliased_columns(
                threshold=f"min(score) {within_budget}",
                n_alerts=f"coalesce(sum(alerts) {within_budget}, 0)",
                n_caught=f"coalesce(sum(caught) {within_budget}, 0)",
                loss_caught=f"coalesce(sum(loss) {within_budget}, 0D)",
            )
        )
        .selectExpr(
            "* EXCEPT (loss_caught)",
            "try_divide(n_caught, n_alerts) AS precision",
            f"try_divide(n_caught, {n_fraud}) AS recall",
            "loss_caught",
            f"try_divide(loss_caught, {double(total_loss)}) AS loss_share",
        )
    )
