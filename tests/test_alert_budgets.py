"""Test that alert budget evaluation prunes scores beyond the largest budget before ranking."""

from __future__ import annotations

import math

import pytest

from tauline.functions.sql import create_local_df
from tauline.operators.transactions import evaluation
from tests.interrupting import spy_on_calls

N_ROWS = 500


def collect_budget_results(spark, **scores_by_model: list) -> list[str]:
    rows = [
        (model, score, i % 2, 1.0)
        for model, scores in scores_by_model.items()
        for i, score in enumerate(scores)
    ]
    scores_df = create_local_df(
        spark, "model string, score double, fraud int, loss_amount double", rows
    )
    transactions_df = spark.range(N_ROWS).selectExpr(
        "id % 2 AS fraud", "1D AS loss_amount"
    )
    return sorted(
        map(
            repr,
            evaluation.evaluate_alert_budgets(
                scores_df, transactions_df, (1, 10, 200)
            ).collect(),
        )
    )


@pytest.mark.parametrize("sign", [1.0, -1.0])
def test_scores_far_beyond_the_largest_budget_are_not_ranked(spark, monkeypatch, sign):
    scan_calls = spy_on_calls(monkeypatch, evaluation, "scan_in_ranges")
    collect_budget_results(spark, even=[sign * i for i in range(N_ROWS)])
    assert 100 < scan_calls[0][0].count() < 110


def test_pruned_results_match_full_ranking(spark, monkeypatch):
    uniform_scores = [i - 450.0 for i in range(N_ROWS)]
    scores_by_model = {
        "even": uniform_scores,
        "constant": [0.5] * N_ROWS,
        "tied": [score // 70 for score in uniform_scores],
        "few": [*uniform_scores[:30], -math.inf, None],
        "extreme": [math.nan, math.inf, -math.inf, None, *uniform_scores[4:]],
    }
    pruned_results = collect_budget_results(spark, **scores_by_model)
    monkeypatch.setattr(evaluation, "top_candidates", lambda scores, *_: scores)
    assert len(pruned_results) == 5 * 3 and pruned_results == collect_budget_results(
        spark, **scores_by_model
    )
