"""Classifier that predicts high responders to treatment, trained on the effect labels of treated units."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tauline.functions.sql import with_sql_columns
from tauline.functions.values import finite_or_null
from tauline.learning.layout import CompactLayout
from tauline.learning.regression import fit_logistic, linear_prediction
from tauline.learning.shards import Packing, pack_shards
from tauline.operators.encoding import Encoder
from tauline.operators.ordering import number_rows

_SHARD_ROWS = 1 << 15


def _build_layout(encoder: Encoder) -> CompactLayout:
    return CompactLayout(len(encoder.scales), encoder.levels.counts)


@dataclass(frozen=True)
class ResponderModel:
    """Regularized logistic regression of the high-responder label on scaled covariates and one-hot indicators."""

    encoder: Encoder
    parameters: np.ndarray

    @classmethod
    def fit(
        cls, units: DataFrame, labels: DataFrame, encoder: Encoder
    ) -> ResponderModel | None:
        """Fit on the ``units`` that have an ``h_i`` in ``labels``. Return ``None`` unless both classes are present."""
        n_rows, n_classes = labels.selectExpr("count(*)", "count(DISTINCT h_i)").first()
        if n_classes < 2:
            return None
        encoder, layout = encoder.stabilized(), _build_layout(encoder)
        train_df = encoder.transform(units).join(labels, "unit_id")
        vector_expr = layout.vector(encoder.scaled_numbers, "h_i")
        packing = Packing(n_rows, layout.width + 1, _SHARD_ROWS, layout.dtype)
        with pack_shards(train_df, "unit_id", vector_expr, packing) as shards:
            return cls(encoder, fit_logistic(layout, shards.total))

    def rank(self, candidates: DataFrame, keys: list[str]) -> DataFrame:
        """Rank candidates by descending probability, breaking ties by ``keys``.

        Returns ``keys``, ``probability`` and a 1-based ``priority``. Missing scaled covariates are imputed as 0.
        """
        covariate_exprs = [
            f"coalesce({finite_or_null(f'{name}_z')}, 0D)"
            for name in self.encoder.scales
        ]
        margin = linear_prediction(
            _build_layout(self.encoder), covariate_exprs, self.parameters
        )
        scored_df = self.encoder.transform(candidates).selectExpr(
            *keys, f"1 / (1 + exp(-({margin}))) AS probability"
        )
        ranked_df = number_rows(
            with_sql_columns(scored_df, lead="-probability"), ["lead", *keys], "place"
        ).rows
        return ranked_df.selectExpr(*keys, "probability", "place + 1 AS priority")
