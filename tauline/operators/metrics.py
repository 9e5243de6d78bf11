"""Exact evaluation metrics for classification and regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tauline.functions.sql import array_of, with_sql_columns, to_aliased_columns
from tauline.operators.ordering import PrecedingAggregate, Scan, scan_in_ranges

# Rates derived from a confusion matrix; each is null when its denominator is 0.
CONFUSION_RATES = {
    "accuracy": "try_divide(tp + tn, tp + fp + tn + fn)",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
}

# SQL aggregate over roc_points: the fraction of correctly ranked positive-negative pairs, with ties counted as half.
ROC_AUC = "try_divide(sum(n_negative * (tp - n_positive / 2D)), double(sum(n_positive)) * sum(n_negative))"


def confusion_counts(prediction: str, label: str) -> dict[str, str]:
    """Return SQL aggregates ``tp, fp, tn, fn`` for a boolean prediction and a 0/1 label (1 is positive)."""
    return {
        "tp": f"count_if(({prediction}) AND {label} = 1)",
        "fp": f"count_if(({prediction}) AND {label} = 0)",
        "tn": f"count_if(NOT ({prediction}) AND {label} = 0)",
        "fn": f"count_if(NOT ({prediction}) AND {label} = 1)",
    }


def confusion_by_threshold(
    df: DataFrame, score: str, label: str, thresholds: Sequence[int]
) -> DataFrame:
    """Return the confusion matrix and its rates per threshold, predicting positive when ``score >= threshold``."""

    def build_matrix_expr(threshold: int) -> str:
        counts = confusion_counts(f"{score} >= {threshold}", label)
        return f"struct({threshold} AS threshold, {', '.join(f'{sql} AS {name}' for name, sql in counts.items())})"

    matrices = df.agg(
        *to_aliased_columns(matrices=array_of(map(build_matrix_expr, thresholds)))
    )
    return with_sql_columns(matrices.selectExpr("inline(matrices)"), **CONFUSION_RATES)


def roc_points(
    scores: DataFrame,
    keys: Sequence[str],
    score: str,
    label: str,
    scan: Scan = scan_in_ranges,
) -> DataFrame:
    """Return one row per key and distinct score (as ``threshold``), without binning.

    ``n_positive`` and ``n_negative`` count the rows with exactly that score; ``tp`` and ``fp``
    count those at or above it. The default ``scan`` suits a few keys with any number of scores.
    """
    counts = scores.groupBy(*keys, *to_aliased_columns(threshold=score)).agg(
        *to_aliased_columns(
            n_positive=f"count_if({label} = 1)", n_negative=f"count_if({label} = 0)"
        )
    )
    running_sums = {
        "tp": PrecedingAggregate("sum", "n_positive"),
        "fp": PrecedingAggregate("sum", "n_negative"),
    }
    return with_sql_columns(
        scan(counts, keys, ["threshold DESC"], running_sums),
        tp="tp + n_positive",
        fp="fp + n_negative",
    )


def _single_curve_points(df: DataFrame, score: str, label: str) -> DataFrame:
    return roc_points(with_sql_columns(df, _curve="0"), ["_curve"], score, label)


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """Return the full ROC and precision-recall curves as ``threshold, tp, fp, tpr, fpr, precision``."""
    points = _single_curve_points(df, score, label)
    positives, negatives = points.selectExpr(
        "coalesce(sum(n_positive), 0)", "coalesce(sum(n_negative), 0)"
    ).first()
    rates = to_aliased_columns(
        tpr=f"try_divide(tp, {positives})",
        fpr=f"try_divide(fp, {negatives})",
        precision="tp / (tp + fp)",
    )
    return points.select("threshold", "tp", "fp", *rates)


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Return exactly one row of ``n_positive, n_negative, auc``; ``auc`` is null if either class is empty."""
    return _single_curve_points(df, score, label).agg(
        *to_aliased_columns(
            n_positive="coalesce(sum(n_positive), 0)",
            n_negative="coalesce(sum(n_negative), 0)",
            auc=ROC_AUC,
        )
    )


def root_mean_square(error: str) -> str:
    """Return a SQL aggregate for the root mean square of ``error``."""
    return f"sqrt(avg(({error}) * ({error})))"


def r_squared(actual: str, predicted: str) -> str:
    """Return a SQL aggregate for R-squared, which is null if ``actual`` is constant."""
    error = f"({actual} - {predicted})"
    return f"if(min({actual}) < max({actual}), 1 - try_divide(avg({error} * {error}), var_pop({actual})), NULL)"
