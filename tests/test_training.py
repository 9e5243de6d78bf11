"""Tests for distributed training: parameter averaging, early stopping, reproducibility and resuming."""

from __future__ import annotations

from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest

from tauline.functions.sql import create_local_df
from tauline.learning.training import TrainingState, TrainingSettings, average_shards
from tauline.operators.early_stopping import early_stopping_history
from tauline.sources.schemas import BATCH_LOSSES

N_ROWS = 2100
SETTINGS = TrainingSettings(
    hidden=(8,), learning_rate=0.01, epochs=30, shard_rows=270, max_epochs_per_sync=10
)


def assert_same_fit(left: TrainingState, right: TrainingState) -> None:
    np.testing.assert_allclose(left.losses, right.losses, rtol=1e-12)
    np.testing.assert_array_equal(left.best_parameters, right.best_parameters)


def advance_fit_with_losses(losses: list[float]) -> TrainingState:
    fit = TrainingState.start((1, 1), seed=0)
    parameters = np.outer(np.arange(1, len(losses) + 1), np.ones(2))
    sums = {
        "rows": 1,
        "weight": 1,
        "batches": 1,
        "steps": 1,
        "state": fit.state,
        "parameters": parameters,
    }
    return fit.advance(
        average_shards({**sums, "losses": np.array(losses)}, fit.losses, patience=10)
    )


@pytest.mark.parametrize(
    ("losses", "epochs", "best_epoch"),
    [
        ([0.5] * 20, 11, 1),
        ([0.5, 0.4, *[0.45] * 9, 0.3, 0.6], 13, 12),
        ([0.5, 0.4, *[0.45] * 10, 0.1], 12, 2),
    ],
)
def test_early_stopping_keeps_first_best_epoch(losses, epochs, best_epoch):
    fit = advance_fit_with_losses(losses)
    assert (fit.epochs, fit.best_epoch, fit.best_parameters[0]) == (
        epochs,
        best_epoch,
        best_epoch,
    )


def test_equal_logged_losses_do_not_count_as_improvement(spark):
    """In double precision, the mean of three 0.1s exceeds the mean of four, and sums are order-dependent."""
    constant = [
        (1, epoch, batch, 32, 0.1)
        for epoch in range(1, 15)
        for batch in range(3 if epoch == 1 else 4)
    ]
    epoch_losses = enumerate(list(permutations([0.1, 0.2, 0.3])) * 2, start=1)
    reordered = [
        (2, epoch, batch, 32, loss)
        for epoch, losses in epoch_losses
        for batch, loss in enumerate(losses)
    ]
    history = early_stopping_history(
        create_local_df(spark, BATCH_LOSSES.ddl, constant + reordered), patience=10
    ).collect()
    assert sorted((row.fit_id, row.epoch) for row in history if row.is_best) == [
        (1, 1),
        (2, 1),
    ]
    assert sorted((row.fit_id, row.epoch) for row in history if row.stopped) == [
        (1, 11),
        (2, 11),
    ]


def test_divergence_raises_error():
    with pytest.raises(FloatingPointError):
        advance_fit_with_losses([0.5, np.nan])


def test_larger_shards_are_averaged_after_fewer_epochs():
    assert TrainingSettings().next_epochs(0) == range(1, 21)
    assert TrainingSettings(shard_rows=160_000).next_epochs(7) == range(8, 9)
