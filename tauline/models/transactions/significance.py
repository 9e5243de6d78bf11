"""Test whether the neural classifier's gain over the logistic baseline is statistically significant.

The test accounts for two sources of variance. *Sampling variance* comes from which customers are in
the test set; it is estimated from paired per-row differences (DeLong et al., 1988) clustered by
customer (Obuchowski, 1997). *Training variance* is measured across networks that differ only in their seed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist, fmean, stdev
from typing import NamedTuple

from pyspark.sql import DataFrame

from tauline.functions.sql import double, create_local_df, to_aliased_columns
from tauline.learning.placements import with_placements
from tauline.models.transactions.labelled import ClassCounts
from tauline.models.transactions.scoring import TransactionModel, score_models_long
from tauline.storage.scratch import materialize

N_NETWORK_SEEDS = 5
CONFIDENCE = 0.95
_BASELINE_MODEL = "logistic"

SIGNIFICANCE_SCHEMA = (
    "metric string, n_test bigint, n_test_fraud bigint, n_networks int, logistic double, neural double, gain double,"
    " sampling_error double, training_deviation double, lo double, hi double, p_value double, verdict string"
)


class _Metric(NamedTuple):
    """A metric defined by the class means of the column named by ``credit``, weighted by ``shares`` (legitimate, fraud).

    ``influence`` holds the weight of each class in the metric's influence function. For ROC AUC,
    each class mean equals the AUC, and each class contributes its full variance.
    """

    credit: str
    shares: tuple[float, float]
    influence: tuple[float, float]


_METRICS = {
    "auc": _Metric("placement", (0.5, 0.5), (1.0, 1.0)),
    "balanced_accuracy": _Metric("correct", (0.5, 0.5), (0.5, 0.5)),
    "recall": _Metric("correct", (0.0, 1.0), (0.0, 1.0)),
    "specificity": _Metric("correct", (1.0, 0.0), (1.0, 0.0)),
}


def _compute_row_contributions(
    scores_df: DataFrame, class_counts: ClassCounts
) -> DataFrame:
    """Return, per model and row, whether the flag is ``correct`` and the DeLong ``placement`` value.

    A row's placement value is the fraction of the opposite class that it is ranked correctly against.
    """
    placements_df = with_placements(
        scores_df, class_counts.legitimate, class_counts.fraud
    )
    return placements_df.select(
        "model",
        "customer_id",
        "fraud",
        "placement",
        *to_aliased_columns(correct="double(flagged = (fraud = 1))"),
    )


def _compute_clustered_errors(
    contributions_df: DataFrame,
    class_means: dict,
    network_names: Sequence[str],
    class_counts: ClassCounts,
) -> dict:
    """Return the standard error of each metric's gain, clustered by customer."""
    contrast = f"if(model = '{_BASELINE_MODEL}', -1D, {double(1 / len(network_names))})"

    def influence_expr(metric: _Metric) -> str:
        class_terms = []
        for label, class_size in enumerate(
            (class_counts.legitimate, class_counts.fraud)
        ):
            baseline, *neural = (
                class_means[model, label][metric.credit]
                for model in (_BASELINE_MODEL, *network_names)
            )
            centred = f"{metric.credit} - if(model = '{_BASELINE_MODEL}', {double(baseline)}, {double(fmean(neural))})"
            class_terms.append(
                f"({centred}) * {double(metric.influence[label] / class_size)}"
            )
        return f"sum({contrast} * if(fraud = 0, {', '.join(class_terms)}))"

    influence_df = contributions_df.groupBy("customer_id").agg(
        *to_aliased_columns(
            **{name: influence_expr(metric) for name, metric in _METRICS.items()}
        )
    )
    error_exprs = {
        name: f"sqrt(sum({name} * {name}) * try_divide(count(*), count(*) - 1))"
        for name in _METRICS
    }
    return influence_df.agg(*to_aliased_columns(**error_exprs)).first().asDict()


def _assess_significance(
    gain: float, sampling_error: float | None, training_deviation: float
) -> tuple:
    """Return ``lo, hi, p_value, verdict`` for the expected gain of a single newly trained network."""
    if sampling_error is None:
        return None, None, None, "too few customers"
    total_error = math.hypot(sampling_error, training_deviation)
    margin = NormalDist().inv_cdf((1 + CONFIDENCE) / 2) * total_error
    p_value = (
        2 * NormalDist().cdf(-abs(gain) / total_error)
        if total_error
        else float(gain == 0)
    )
    verdict = (
        "neural better"
        if gain > margin
        else "logistic better" if gain < -margin else "no clear difference"
    )
    return gain - margin, gain + margin, p_value, verdict


def compute_gain_significance(
    test_df: DataFrame, logistic: TransactionModel, networks: Sequence[TransactionModel]
) -> DataFrame:
    """Compare two or more ``networks`` with the baseline on a materialized test set, returning one row per metric."""
    class_counts = ClassCounts.of(test_df)
    if not class_counts.has_both:
        return create_local_df(test_df.sparkSession, SIGNIFICANCE_SCHEMA)
    networks_by_name = {
        f"net{index}": network for index, network in enumerate(networks)
    }
    scores_df = materialize(
        score_models_long(
            test_df,
            {_BASELINE_MODEL: logistic, **networks_by_name},
            "customer_id",
            "fraud",
        )
    )
    contributions_df = _compute_row_contributions(scores_df, class_counts)
    class_means_df = contributions_df.groupBy("model", "fraud").agg(
        *to_aliased_columns(placement="avg(placement)", correct="avg(correct)")
    )
    class_means = {(row.model, row.fraud): row for row in class_means_df.collect()}
    sampling_errors = _compute_clustered_errors(
        contributions_df, class_means, list(networks_by_name), class_counts
    )

    rows = []
    for name, metric in _METRICS.items():
        baseline, *neural = (
            sum(
                weight * class_means[model, label][metric.credit]
                for label, weight in enumerate(metric.shares)
            )
            for model in (_BASELINE_MODEL, *networks_by_name)
        )
        gain_stats = (fmean(neural) - baseline, sampling_errors[name], stdev(neural))
        rows.append(
            (
                name,
                class_counts.total,
                class_counts.fraud,
                len(neural),
                baseline,
                fmean(neural),
                *gain_stats,
                *_assess_significance(*gain_stats),
            )
        )
    return create_local_df(test_df.sparkSession, SIGNIFICANCE_SCHEMA, rows)
