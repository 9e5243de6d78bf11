"""Inference with trained networks on a column of feature vectors, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from tauline.learning.arrays import row_chunks, to_matrix, to_vectors
from tauline.learning.layout import CompactLayout
from tauline.learning.network import Network


def predict_network_outputs(
    networks: Mapping[int, Network],
    key_expr: str,
    layout: CompactLayout,
    vector_expr: str,
) -> Column:
    """Return an array of outputs for each compact feature vector, using the network selected by ``key_expr``."""
    n_outputs = next(iter(networks.values())).sizes[-1]

    @arrow_udf("array<double>")
    def forward(keys: pa.Array, vectors: pa.Array) -> pa.Array:
        inputs, keys = to_matrix(vectors), keys.to_numpy()
        outputs = np.empty((len(inputs), n_outputs))
        for key in np.unique(keys):
            for row_indices in row_chunks(
                np.flatnonzero(keys == key), max(networks[key].sizes)
            ):
                outputs[row_indices] = networks[key].forward(
                    *layout.inputs(inputs[row_indices])
                )
        return to_vectors(outputs)

    return forward(expr(key_expr), expr(vector_expr))


def score_vectors(
    score_fn: Callable[[np.ndarray], np.ndarray], vector_expr: str
) -> Column:
    """Return one score per row by applying ``score_fn`` to each batch's feature matrix."""

    @arrow_udf("double")
    def score_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(score_fn(to_matrix(vectors)).astype(np.float64))

    return score_batch(expr(vector_expr))
