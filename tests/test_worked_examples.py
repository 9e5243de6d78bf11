"""Tests against hand-computed results on a small synthetic dataset, independent of the reference SQL."""

from __future__ import annotations

import hashlib
import math
from datetime import datetime, timedelta

import pytest
from pytest import approx

from tauline.plans import (
    bootstrap,
    counterfactuals,
    effects,
    profiling,
    risk_score,
    transactions,
)
from tests import builders
from tests.builders import NAN

_TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "hours",
    "amount",
    "risk_score",
    "channel",
    "fraud",
    "loss_amount",
)
# Five valid transactions, a duplicate of the first, one with a missing label and one with a missing amount.
_TRANSACTION_ROWS = [
    (1, 7, 0, 0.0, 10.0, " POS", 0, 0.0),
    (2, 7, 24, 10.0, 50.0, "pos", 0, 0.0),
    (3, 7, 24, 20.0, 50.0, "Pos", 1, 20.0),
    (4, 7, 49, 30.0, 90.0, "pos", 1, NAN),
    (5, 8, 0, 100.0, None, "  ", 0, 5.0),
    (1, 7, 0, 0.0, 10.0, " POS", 0, 0.0),
    (6, 8, 1, 50.0, 70.0, None, None, 0.0),
    (7, 8, 2, NAN, NAN, "online", 1, 9.0),
]


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    """Return a function that runs a job and collects ``{key: other values}``, keyed by the first ``n_keys`` columns.

    Units 1 and 2 are controls with outcomes 10 and 14. Unit 3 has outcome 13, then 15 and 17 once
    treated in period 23. Units 4 and 5 have outcomes 11 and 12, then 16 and 20 when treated in period
    24. The untreated mean is therefore 12 in every period except period 23, where it is 11.75.
    """
    (base_row,) = builders.make_transactions(1)
    txn_rows = [
        {**base_row, **dict(zip(_TRANSACTION_COLUMNS, values, strict=True))}
        for values in _TRANSACTION_ROWS
    ]
    data_dir = builders.write_tables(
        tmp_path_factory.mktemp("worked"),
        card_transactions=[
            {**row, "ts": datetime(2025, 3, 8, 12) + timedelta(hours=row["hours"])}
            for row in txn_rows
        ],
        panel_cells=[
            *builders.make_unit_cells(1, [10.0] * 24),
            *builders.make_unit_cells(2, [14.0] * 24),
            *builders.make_unit_cells(3, [13.0] * 22 + [15.0, 17.0], 23, sector=None),
            *builders.make_unit_cells(4, [11.0] * 23 + [16.0], 24),
            *builders.make_unit_cells(5, [12.0] * 23 + [20.0], 24, region="north"),
            *builders.make_unit_cells(6, [99.0] * 23, 2),
        ],
        network_weights=[
            {"layer": 4, "node": time, "input_name": "bias", "weight": 2.0}
            for time in (1, 24)
        ],
    )

    def run_job(job, n_keys: int = 1) -> dict:
        return {
            row[0] if n_keys == 1 else row[:n_keys]: row[n_keys:]
            for row in job(spark, data_dir).collect()
        }

    return run_job


def count_replicates_containing(indexes: set[int], n_units: int) -> int:
    def sample_indexes(replicate: int) -> set[int]:
        return {
            int(hashlib.md5(f"42:{replicate}:{b}".encode()).hexdigest()[:15], 16)
            % n_units
            for b in range(n_units)
        }

    return sum(bool(indexes & sample_indexes(replicate)) for replicate in range(50))


def test_summary(worked):
    rows = worked(profiling.transaction_summary, 2)
    assert len(rows) == 42
    assert rows["all", "amount"] == approx((5, 32, math.sqrt(1570), 0, 10, 20, 30, 100))
    assert rows["all", "risk_score"] == approx(
        (4, 50, math.sqrt(3200 / 3), 10, 40, 50, 60, 90)
    )
    assert rows["fraud", "loss_amount"] == (1, 20, None, 20, 20, 20, 20, 20)


def test_histograms(worked):
    rows = worked(profiling.transaction_histograms, 2)
    non_empty_bins = {
        key[1]: values
        for key, values in rows.items()
        if key[0] == "amount" and values[1]
    }
    assert non_empty_bins == {
        0: (0, 1, 0),
        2: (10, 1, 0),
        4: (20, 1, 1),
        6: (30, 1, 1),
        19: (95, 1, 0),
    }
    assert (len(rows), rows["risk_score", 10], rows["age", 0][1:]) == (
        120,
        (50, 2, 1),
        (5, 2),
    )


def test_missing_value_report(worked):
    rows = worked(profiling.transaction_missing_report)
    missing = {name: values[1:3] for name, values in rows.items() if values[1]}
    assert missing == dict(
        amount=(1, 1),
        risk_score=(2, 1),
        channel=(2, 0),
        fraud=(1, 0),
        loss_amount=(1, 1),
    )
    assert (len(rows), rows["channel"]) == (19, (7, 2, 0, 2 / 7))


def test_fraud_rates(worked):
    rows = worked(profiling.fraud_rate_breakdown, 2)
    assert rows["overall", "all"] == (5, 2, 0.4, 20)
    channels = {key[1]: values for key, values in rows.items() if key[0] == "channel"}
    assert channels == {"pos": (4, 2, 0.5, 20), "unknown": (1, 0, 0, 0)}


def test_fraud_rate_intervals(worked):
    """Each channel has one customer, so its rate is the same in every replicate that samples that customer."""
    assert worked(profiling.fraud_rate_intervals) == {
        "pos": (4, 0.5, count_replicates_containing({0}, 2), 0.5, 0.5),
        "unknown": (1, 0, count_replicates_containing({1}, 2), 0, 0),
    }


def test_correlations(worked):
    rows = worked(profiling.feature_correlations, 2)
    assert rows["amount", "risk_score"] == approx((4, 1200 / math.sqrt(500 * 3200)))
    assert rows["amount", "fraud"] == approx((5, -14 / math.sqrt(6280 * 1.2)))
    assert (len(rows), rows["age", "amount"]) == (105, (5, None))


def test_customer_history(worked):
    assert worked(transactions.customer_history) == {
        1: (7, 0, None, 0, None),
        2: (7, 1, 0, 1, 86_400),
        3: (7, 1, 0, 1, 86_400),
        4: (7, 3, 10, 0, 90_000),
        5: (8, 0, None, 0, None),
        6: (8, 1, 100, 1, 3_600),
    }


def test_confusion_matrix(worked):
    rows = worked(risk_score.risk_score_confusion)
    assert rows[50] == approx((2, 1, 1, 0, 0.75, 2 / 3, 1, 0.8))
    assert rows[60] == approx((1, 0, 2, 1, 0.75, 1, 0.5, 2 / 3))
    assert (len(rows), rows[100]) == (11, (0, 0, 2, 2, 0.5, None, 0, 0))


def test_roc_curve(worked):
    assert worked(risk_score.risk_score_roc_curve) == {
        90: (1, 0, 0.5, 0, 1),
        50: (2, 1, 1, 0.5, 2 / 3),
        10: (2, 2, 1, 1, 0.5),
    }


def test_att_by_cohort(worked):
    assert worked(effects.att_by_cohort, 2) == {
        (23, 23): (1, 3.25, 3.25),
        (23, 24): (1, 5, 8.25),
        (24, 24): (2, 6, 6),
    }


def test_pre_treatment_gaps(worked):
    rows = worked(effects.pre_treatment_gaps)
    assert rows.keys() == set(range(1, 24))
    assert rows[1] == approx((3, 0, 1)) and rows[23] == approx(
        (2, -0.5, math.sqrt(0.5))
    )


def test_label_profile(worked):
    """The mean effects are 4.125, 4 and 8. The first equals the median, so it is not labeled high."""
    assert worked(effects.effect_label_profile, 2) == {
        ("region", "North"): (2, 0, 0, 4.0625),
        ("region", "north"): (1, 1, 1, 8),
        ("sector", "Tech"): (2, 1, 0.5, 6),
    }


def test_event_time_bands(worked):
    """At event time 1, unit 3 has outcome 17 against a baseline of at most 14, or 0 if no control is sampled."""
    rows = worked(bootstrap.bootstrap_event_time_bands)
    assert rows[0][:2] == approx((15.25 / 3, count_replicates_containing({2, 3, 4}, 5)))
    assert (len(rows), rows[1]) == (2, (5, count_replicates_containing({2}, 5), 3, 17))


def test_masked_loss(worked):
    """Squared z-scores average 1 per period. Predicting 2 adds 4 for five cells in period 1 and two in period 24."""
    assert worked(counterfactuals.stored_network_masked_loss) == {
        116: approx((1 + 28 / 116, 1))
    }
