"""Tests for per-row ROC AUC placement values, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest

from tauline.functions.sql import create_local_df
from tauline.learning import placements
from tauline.operators import skew
from tests.comparing import to_pandas
from tests.interrupting import spy_on_calls


@pytest.mark.parametrize(("hot_key_rows", "n_joins"), [(skew.HOT_KEY_ROWS, 0), (20, 1)])
def test_placements_use_lookup_join_only_when_ties_exceed_hot_key_threshold(
    spark, monkeypatch, hot_key_rows, n_joins
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    lookup_calls = spy_on_calls(monkeypatch, placements, "lookup")
    rng = np.random.default_rng(0)
    rows = [
        (model, float(max(rng.integers(-20, 40), 0)), int(n < 30))
        for model in "abc"
        for n in range(150)
    ]
    scores = create_local_df(spark, "model string, score double, fraud int", rows)

    result = to_pandas(placements.with_placements(scores, n_legitimate=120, n_fraud=30))
    assert len(result) == len(rows) and len(lookup_calls) == n_joins
    for row in result.itertuples():
        other_class_scores = result.score[
            (result.model == row.model) & (result.fraud != row.fraud)
        ]
        fraction_below = (np.sign(row.score - other_class_scores).mean() + 1) / 2
        assert row.placement == pytest.approx(
            fraction_below if row.fraud else 1 - fraction_below
        )
