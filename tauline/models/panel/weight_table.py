"""Convert an autoencoder to and from a table of ``layer, node, input_name, weight``.

An input is ``bias``, a feature (in layer 1) or ``h_<node>`` of the previous layer, and the nodes of
the output layer are the periods. Because features are matched by name, a network can be applied to
a panel whose category levels differ from those it was trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tauline.functions.sql import array_of, with_sql_columns, to_aliased_columns
from tauline.functions.values import is_finite
from tauline.learning.network import Network, layer_views, parameter_count
from tauline.models.panel.autoencoder import PanelAutoencoder
from tauline.operators import skew
from tauline.operators.panel.effects import with_effects
from tauline.operators.panel.features import PanelFeatures, destandardize
from tauline.sources.schemas import NETWORK_WEIGHTS
from tauline.storage.scratch import materialize

STORED_LAYERS = 4


@dataclass(frozen=True)
class JoinBasedNetwork:
    """A network too large to broadcast. Each layer is evaluated by joining activations to weights and summing."""

    features: PanelFeatures
    weights: DataFrame
    n_layers: int

    def _input_values(self, encoded_df: DataFrame) -> DataFrame:
        spec = self.features.spec
        period_entries = (
            f"'{prefix}_{period}', {array_col}[{index}]"
            for prefix, array_col in (("x", "inputs"), ("mask", "mask"))
            for index, period in enumerate(spec.periods)
        )
        segment_entries = (
            f"concat('{name}_', {name}), double({name}_index IS NOT NULL)"
            for name in spec.segments
        )
        entries = [
            *period_entries,
            *segment_entries,
            *(f"'{name}', {name}_z" for name in spec.covariates),
        ]
        return encoded_df.selectExpr(
            "unit_id",
            f"stack({len(entries)}, {', '.join(entries)}) AS (input_name, value)",
        )

    def predict(self, units: DataFrame) -> DataFrame:
        """Return the same cells as :meth:`PanelAutoencoder.predict`."""
        encoded_df = self.features.transform(units)
        spec = self.features.spec
        activations_df = self._input_values(encoded_df)
        bias_df = units.selectExpr("unit_id", "'bias'", "1D")
        for layer in range(1, self.n_layers + 1):
            weights_df = self.weights.filter(f"layer = {layer}")
            joined_df = skew.lookup(
                activations_df.filter("value != 0").union(bias_df),
                weights_df,
                ["input_name"],
                "inner",
            )
            sums_df = materialize(
                joined_df.groupBy("unit_id", "node").agg(
                    *to_aliased_columns(value="sum(value * weight)")
                )
            )
            activations_df = sums_df.selectExpr(
                "unit_id",
                "concat('h_', node) AS input_name",
                "greatest(value, 0) AS value",
            )
        outputs_expr = array_of(
            f"sum(if(node = {period}, value, 0))" for period in spec.periods
        )
        predicted_df = encoded_df.join(
            sums_df.groupBy("unit_id").agg(
                *to_aliased_columns(predictions=outputs_expr)
            ),
            "unit_id",
            "left",
        )
        predicted_df = with_sql_columns(
            predicted_df,
            predictions=f"coalesce(predictions, array_repeat(0D, {spec.n_periods}))",
        )
        return with_effects(destandardize(predicted_df.drop("features"), spec))


def from_weight_table(
    weights: DataFrame, features: PanelFeatures, n_layers: int = STORED_LAYERS
) -> PanelAutoencoder | JoinBasedNetwork:
    """Load a network of any size for a panel's features. Missing, unmatched and non-finite weights are treated as 0."""
    valid_df = weights.filter(
        f"layer BETWEEN 1 AND {n_layers} AND {is_finite('weight')}"
    ).select(*NETWORK_WEIGHTS.columns)
    if not skew.can_broadcast(valid_df):
        return JoinBasedNetwork(features, valid_df, n_layers)
    feature_names_df = features.names(weights.sparkSession).withColumnRenamed(
        "feature", "input_name"
    )
    rows = (
        valid_df.join(feature_names_df, "input_name", "left")
        .select(*valid_df.columns, "position")
        .collect()
    )

    hidden_nodes = (
        sorted({row.node for row in rows if row.layer == layer})
        for layer in range(1, n_layers)
    )
    node_indices = [
        {f"h_{node}": index for index, node in enumerate(nodes)}
        for nodes in (*hidden_nodes, features.spec.periods)
    ]
    layer_sizes = (features.size, *map(len, node_indices))
    if 8 * parameter_count(layer_sizes) > skew.BROADCAST_BYTES:
        return JoinBasedNetwork(features, valid_df, n_layers)

    parameters = np.zeros(parameter_count(layer_sizes))
    layers = layer_views(layer_sizes, parameters)
    for layer, node, input_name, weight, position in rows:
        matrix, biases = layers[layer - 1]
        source = node_indices[layer - 2].get(input_name) if layer > 1 else position
        target = node_indices[layer - 1].get(f"h_{node}")
        if target is not None and input_name == "bias":
            biases[0, target] = weight
        elif target is not None and source is not None:
            matrix[source, target] = weight
    return PanelAutoencoder(features, Network(layer_sizes, parameters))


def to_weight_table(spark: SparkSession, model: PanelAutoencoder) -> DataFrame:
    """Export every weight and bias of a network in the format that :func:`from_weight_table` reads."""
    layers = layer_views(model.network.sizes, model.network.parameters)
    tables = []
    for layer, (matrix, biases) in enumerate(layers, start=1):
        weights = np.vstack([biases, matrix]).astype(np.float64)
        source, target = np.indices(weights.shape, np.int32).reshape(2, -1)
        node = target + (
            model.features.spec.first_period if layer == len(layers) else 1
        )
        columns = {
            "layer": np.full_like(node, layer),
            "node": node,
            "position": source - 1,
            "weight": weights.ravel(),
        }
        tables.append(pa.table(columns))
    weights_df = spark.createDataFrame(pa.concat_tables(tables)).join(
        model.features.names(spark), "position", "left"
    )
    input_name_expr = "CASE WHEN position < 0 THEN 'bias' WHEN layer = 1 THEN feature ELSE concat('h_', position + 1) END"
    return with_sql_columns(weights_df, input_name=input_name_expr).select(
        *NETWORK_WEIGHTS.columns
    )
