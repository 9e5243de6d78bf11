"""Masked autoencoder that imputes counterfactual outcomes for treated units.

The inputs are a unit's untreated outcomes, mask and attributes. The loss is computed on untreated
cells only, and the outputs for the treated cells are the counterfactuals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tauline.functions.sql import create_local_df, to_aliased_columns
from tauline.learning.inference import predict_network_outputs
from tauline.learning.layout import CompactLayout
from tauline.learning.local_training import Task
from tauline.learning.network import EMPTY_MASK_GUARD, Examples, Network, squared_error
from tauline.learning.shards import Packing, pack_shards
from tauline.learning.training import TrainingState, TrainingSettings, train_network
from tauline.operators.panel.effects import with_effects
from tauline.operators.panel.features import PanelFeatures, destandardize
from tauline.storage.location import Location


def input_layout(features: PanelFeatures) -> CompactLayout:
    """Return the input layout: masked outcomes and mask, then one-hot indicators, then covariates."""
    return CompactLayout(
        2 * features.spec.n_periods,
        features.encoder.levels.counts,
        len(features.encoder.scales),
    )


def input_vector(features: PanelFeatures) -> str:
    """Return the SQL expression for the compact feature vector of a transformed unit."""
    return input_layout(features).vector(
        f"concat(inputs, mask, {features.encoder.scaled_numbers})"
    )


def input_packing(features: PanelFeatures, shard_rows: int) -> Packing:
    """Return the sharding configuration for the units that ``features`` was fitted on, or a resample of them."""
    layout = input_layout(features)
    return Packing(features.encoder.n_rows, layout.width, shard_rows, layout.dtype)


def build_reconstruction_task(features: PanelFeatures) -> Task:
    """Build the task of reconstructing untreated outcomes. The feature vector starts with the outcomes and mask."""
    n_periods = features.spec.n_periods
    layout = input_layout(features)

    def build_examples(rows: np.ndarray) -> Examples:
        inputs, active = layout.for_epochs.inputs(rows)
        return Examples(
            inputs,
            rows[..., :n_periods].copy(),
            rows[..., n_periods : 2 * n_periods].copy(),
            active,
        )

    return Task(
        "completion",
        layout.n_features,
        n_periods,
        squared_error,
        build_examples,
        layout.keep_for_epochs,
    )


@dataclass(frozen=True)
class PanelAutoencoder:
    """A trained network with the category levels, scaling and per-period moments that it was fitted with."""

    features: PanelFeatures
    network: Network

    def predict(self, units: DataFrame) -> DataFrame:
        """Return every cell of ``units`` with ``z``, ``pred_z``, ``pred0`` and ``tau``. Requires no shuffle."""
        predictions = predict_network_outputs(
            {0: self.network},
            "0",
            input_layout(self.features),
            input_vector(self.features),
        )
        predicted_df = (
            self.features.transform(units)
            .withColumn("predictions", predictions)
            .drop("features")
        )
        return with_effects(destandardize(predicted_df, self.features.spec))


def train_autoencoder(
    units: DataFrame,
    features: PanelFeatures,
    settings: TrainingSettings,
    checkpoint: Location | None = None,
) -> tuple[PanelAutoencoder, TrainingState]:
    """Train on the materialized ``units`` that ``features`` was fitted on. Runs no epochs if there are no units."""
    task = build_reconstruction_task(features)
    packing = input_packing(features, settings.shard_rows)
    if packing.n_rows:
        with pack_shards(
            features.stabilized().transform(units),
            "unit_id",
            input_vector(features),
            packing,
        ) as shards:
            state = train_network(shards, task, settings, checkpoint)
    else:
        state = TrainingState.start(settings.sizes(task), settings.seed)
    return PanelAutoencoder(features, state.network), state


def epoch_history(spark: SparkSession, state: TrainingState) -> DataFrame:
    """Return ``epoch, n_units, n_cells, loss, best_loss, is_best`` for each completed epoch."""
    losses = zip(
        state.losses.tolist(), np.minimum.accumulate(state.losses).tolist(), strict=True
    )
    return create_local_df(
        spark,
        "epoch int, n_units bigint, n_cells bigint, loss double, best_loss double, is_best boolean",
        (
            (
                epoch,
                state.n_rows,
                int(state.total_weight),
                loss,
                best_loss,
                epoch == state.best_epoch,
            )
            for epoch, (loss, best_loss) in enumerate(losses, start=1)
        ),
    )


def masked_loss(cells: DataFrame) -> DataFrame:
    """Return one row with the untreated cell count, their MSE in ``z``, and the MSE of predicting the mean."""

    def mse_expr(error: str) -> str:
        return f"coalesce(sum(({error}) * ({error})), 0D) / (count(*) + {EMPTY_MASK_GUARD})"

    aggregations = to_aliased_columns(
        n_cells="count(*)", loss=mse_expr("z - pred_z"), baseline_loss=mse_expr("z")
    )
    return cells.filter("NOT treated_post").agg(*aggregations)
