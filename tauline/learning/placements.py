"""Placement values: each row's contribution to its model's ROC AUC."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tauline.functions.sql import with_sql_columns, to_aliased_columns
from tauline.operators.metrics import roc_points
from tauline.operators.ordering import PrecedingAggregate, scan_in_windows
from tauline.operators.skew import HotKeys, lookup
from tauline.storage.scratch import checkpoint, materialize

RANGE_ROWS = 1 << 20


def _count_lower_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``_lower``, the count of lower-scoring opposite-class rows per model and partition. Ties count as half."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    model_ids = table["model"].combine_chunks().dictionary_encode().indices.to_numpy()
    scores = table["score"].to_numpy()
    labels = table["fraud"].to_numpy()
    lower_counts = np.zeros(len(table))
    order = np.argsort(scores)
    for model_id in np.unique(model_ids):
        sorted_indices = order[model_ids[order] == model_id]
        class_indices = [
            sorted_indices[labels[sorted_indices] == label] for label in (0, 1)
        ]
        for current, opposite in (class_indices, class_indices[::-1]):
            lower_counts[current] = (
                sum(
                    np.searchsorted(scores[opposite], scores[current], side)
                    for side in ("left", "right")
                )
                / 2
            )
    yield from table.append_column("_lower", pa.array(lower_counts)).to_batches()


def _rank_by_range_partition(scores: DataFrame) -> DataFrame:
    """Range-partition the scores in one shuffle, rank within each partition, then add the counts of preceding ones."""
    n_partitions = max(
        scores.sparkSession.sparkContext.defaultParallelism,
        math.ceil(scores.count() / RANGE_ROWS),
    )
    partitioned = scores.repartitionByRange(n_partitions, "model", "score")
    partitioned = partitioned.mapInArrow(
        _count_lower_scores, f"{scores.schema.toDDL()}, _lower double"
    )
    partitioned = materialize(
        with_sql_columns(partitioned, _range="spark_partition_id()")
    )
    class_counts = partitioned.groupBy("model", "_range").agg(
        *to_aliased_columns(_n0="count_if(fraud = 0)", _n1="count_if(fraud = 1)")
    )
    offset_aggs = {
        "_below0": PrecedingAggregate("sum", "_n0"),
        "_below1": PrecedingAggregate("sum", "_n1"),
    }
    partition_offsets = checkpoint(
        scan_in_windows(class_counts, ["model"], ["_range"], offset_aggs)
    )
    joined = partitioned.join(broadcast(partition_offsets), ["model", "_range"])
    return with_sql_columns(joined, _lower="_lower + if(fraud = 1, _below0, _below1)")


def _rank_by_distinct_score(
    scores: DataFrame, n_legitimate: int, n_fraud: int
) -> DataFrame:
    """Rank by joining on distinct scores. Takes several shuffles, but tied rows need not share a partition."""
    lower_count_cols = to_aliased_columns(
        _below0=f"{n_legitimate} - fp + n_negative / 2D",
        _below1=f"{n_fraud} - tp + n_positive / 2D",
    )
    points = roc_points(scores, ["model"], "score", "fraud").select(
        "model", *to_aliased_columns(score="threshold"), *lower_count_cols
    )
    return with_sql_columns(
        lookup(scores, checkpoint(points), ["model", "score"]),
        _lower="if(fraud = 1, _below0, _below1)",
    )


def with_placements(scores: DataFrame, n_legitimate: int, n_fraud: int) -> DataFrame:
    """Add ``placement``, the fraction of the opposite class that a row is correctly ranked against. Ties count as half.

    ``scores`` must be materialized, with columns ``model, score, fraud`` and the given class counts for every model.
    """
    if HotKeys.find(scores, ["model", "score"]) is None:
        ranked = _rank_by_range_partition(scores)
    else:
        ranked = _rank_by_distinct_score(scores, n_legitimate, n_fraud)
    placement = f"if(fraud = 1, _lower / {n_legitimate}, 1 - _lower / {n_fraud})"
    return ranked.select(*scores.columns, *to_aliased_columns(placement=placement))
