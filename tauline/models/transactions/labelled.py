"""Pack preprocessed, labelled transactions into shards, so that all fraud models can reuse one packed training set."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tauline.learning.layout import CompactLayout
from tauline.learning.shards import Packing, Shards, pack_shards
from tauline.operators.transactions.preparation import Preprocessor

SHARD_ROWS = 1 << 15


def build_layout(preparation: Preprocessor) -> CompactLayout:
    """Build the feature layout: scaled numeric features, then one-hot indicators."""
    return CompactLayout(
        len(preparation.encoder.scales), preparation.encoder.levels.counts
    )


@dataclass(frozen=True)
class ClassCounts:
    """Row counts per class label."""

    legitimate: int
    fraud: int

    @classmethod
    def of(cls, rows: DataFrame) -> ClassCounts:
        return cls(
            *rows.selectExpr("count_if(fraud = 0)", "count_if(fraud = 1)").first()
        )

    @property
    def total(self) -> int:
        return self.legitimate + self.fraud

    @property
    def has_both(self) -> bool:
        return self.legitimate > 0 and self.fraud > 0

    def balanced_weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights that average 1 and give both classes the same total weight."""
        return np.where(
            labels == 1, self.total / 2 / self.fraud, self.total / 2 / self.legitimate
        ).astype(labels.dtype)


@dataclass(frozen=True)
class LabelledShards:
    """Shards in which each row holds the compact features from ``preparation``, followed by the label."""

    shards: Shards
    preparation: Preprocessor
    layout: CompactLayout
    classes: ClassCounts


@contextmanager
def pack_labelled(
    rows: DataFrame,
    preparation: Preprocessor,
    classes: ClassCounts,
    shard_rows: int = SHARD_ROWS,
    exact: bool = False,
) -> Iterator[LabelledShards]:
    """Preprocess materialized, cleaned ``rows`` and pack them into shards. ``classes`` holds their label counts.

    Features are rounded for training. Set ``exact`` to keep the full-precision values used for scoring.
    """
    layout = build_layout(preparation)
    preprocessed_df = (preparation if exact else preparation.stabilized()).transform(
        rows
    )
    packing = Packing(
        classes.total,
        layout.width + 1,
        shard_rows,
        np.float64 if exact else layout.dtype,
    )
    vector_expr = layout.vector(preparation.encoder.scaled_numbers, "fraud")
    with pack_shards(preprocessed_df, "transaction_id", vector_expr, packing) as shards:
        yield LabelledShards(shards, preparation, layout, classes)
