"""Jobs that predict counterfactuals with a saved network or linear models, and report training history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tauline.functions.values import finite_or_null
from tauline.learning.training import TrainingSettings
from tauline.models.panel.autoencoder import masked_loss
from tauline.models.panel.fixed_effects import FixedEffects
from tauline.models.panel.low_rank import LowRankModel
from tauline.models.panel.weight_table import from_weight_table
from tauline.operators.early_stopping import early_stopping_history
from tauline.operators.panel.baseline import baseline_cells
from tauline.operators.panel.effects import join_predictions, effects_by_event_time
from tauline.operators.panel.features import PanelFeatures
from tauline.operators.panel.spec import DEFAULT_PANEL
from tauline.plans.inputs import materialize_units
from tauline.sources.parquet import read_table
from tauline.sources.schemas import BATCH_LOSSES, NETWORK_WEIGHTS, PANEL_CELLS
from tauline.storage.scratch import materialize, resolve_output_folder
from tauline.storage.tables import publish


def _predict_with_stored_network(
    spark: SparkSession, data_dir: str, units: DataFrame
) -> DataFrame:
    return from_weight_table(
        read_table(spark, data_dir, NETWORK_WEIGHTS), PanelFeatures.fit(units)
    ).predict(units)


def stored_network_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cell's untreated outcome with a saved network, matching weights to features by name."""
    cells = _predict_with_stored_network(
        spark, data_dir, materialize_units(spark, data_dir, without=["event_times"])
    )
    return cells.select("unit_id", "time", "treated_post", "pred_z", "pred0")


def stored_network_masked_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss on untreated cells for a saved network and for the period-mean baseline."""
    return masked_loss(
        _predict_with_stored_network(
            spark, data_dir, materialize_units(spark, data_dir, without=["event_times"])
        )
    )


def scored_panel_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel with baseline predictions, then overwrite them with the saved network's predictions."""
    table_path = resolve_output_folder(spark, output_dir) / "scored_panel"
    units = materialize_units(spark, data_dir, without=["event_times"])
    panel = read_table(spark, data_dir, PANEL_CELLS)
    for cells in (
        baseline_cells(units),
        _predict_with_stored_network(spark, data_dir, units),
    ):
        predictions = materialize(
            cells.select("unit_id", "time", "pred0", "treated_post")
        )
        panel = publish(join_predictions(panel, predictions), table_path)
    outcome_expr = f"{finite_or_null('outcome')} AS outcome"
    return panel.selectExpr(
        "unit_id", "time", outcome_expr, "pred0", "treated_post", "tau"
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batch losses into an epoch history per fit, truncated where early stopping would trigger."""
    return early_stopping_history(
        read_table(spark, data_dir, BATCH_LOSSES), TrainingSettings().patience
    )


def fixed_effects_att(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ATT by event time with unit and period fixed effects, to cross-check the event study."""
    units = materialize_units(spark, data_dir, without=DEFAULT_PANEL.static_columns)
    return effects_by_event_time(FixedEffects.fit(units).predict(units)).drop(
        "mean_outcome"
    )


def low_rank_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the masked outcome matrix at rank 3, as a linear benchmark for the autoencoder."""
    units = materialize_units(
        spark, data_dir, without=["event_times", *DEFAULT_PANEL.static_columns]
    )
    cells = LowRankModel.fit(units).predict(units)
    return cells.selectExpr(
        "unit_id", "time", "int(NOT treated_post) AS mask", "pred_z", "pred0", "tau"
    )
