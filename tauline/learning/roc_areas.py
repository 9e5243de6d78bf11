"""Exact ROC AUC for many curves over the same rows, with the scores shuffled as sorted arrays.

Each curve is split into score ranges. Positive-negative pairs within a range are counted by the
task that processes it; pairs across ranges are derived from the per-range class counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tauline.functions.sql import with_sql_columns, to_aliased_columns

SCORES_PER_RANGE = 1 << 20
HISTOGRAM_SCHEMA = "curve int, part int, positives binary, positive_counts binary, negatives binary, negative_counts binary"

_SCORES_PER_TASK = 1 << 23


def compute_range_boundaries(sample: np.ndarray, n_rows: int) -> np.ndarray:
    """Estimate range boundaries for ``n_rows`` scores from a ``sample``. They affect load balance, never the AUC."""
    n_ranges = math.ceil(n_rows / SCORES_PER_RANGE)
    return np.sort(sample)[np.arange(1, n_ranges) * len(sample) // n_ranges]


def build_score_histograms(
    curve_id: int, scores: np.ndarray, is_positive: np.ndarray, boundaries: np.ndarray
) -> dict[str, pa.Array]:
    """Count a curve's distinct float32 scores by class. Returns ``HISTOGRAM_SCHEMA`` columns, one row per range."""
    range_ids = np.arange(len(boundaries) + 1, dtype=np.int32)
    columns = {
        "curve": pa.array(np.full_like(range_ids, curve_id)),
        "part": pa.array(range_ids),
    }
    for class_name, mask in (("positive", is_positive), ("negative", ~is_positive)):
        values, counts = np.unique(scores[mask], return_counts=True)
        split_indices = np.searchsorted(values, boundaries)
        for column, array in (
            (f"{class_name}s", values),
            (f"{class_name}_counts", counts.astype(np.int32)),
        ):
            columns[column] = pa.array(
                [chunk.tobytes() for chunk in np.split(array, split_indices)],
                pa.binary(),
            )
    return columns


def _merge_histograms(
    histograms: pa.Table, class_name: str
) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(
        b"".join(histograms[f"{class_name}s"].to_pylist()), np.float32
    )
    counts = np.frombuffer(
        b"".join(histograms[f"{class_name}_counts"].to_pylist()), np.int32
    )
    order = np.argsort(values)
    return values[order], counts[order].astype(np.float64)


def compute_roc_aucs(histograms: DataFrame, n_scores: int, *sum_cols: str) -> DataFrame:
    """Return ``curve, area`` and the totals of ``sum_cols`` from histograms of ``n_scores`` scores. Ties count as half."""

    def count_pairs(group: pa.Table) -> pa.Table:
        (positives, positive_counts), (negatives, negative_counts) = _merge_histograms(
            group, "positive"
        ), _merge_histograms(group, "negative")
        cumulative_negatives = np.append(0, negative_counts.cumsum())
        negatives_below = (
            sum(
                cumulative_negatives[np.searchsorted(negatives, positives, side)]
                for side in ("left", "right")
            )
            / 2
        )
        counts = {
            "n_positive": [positive_counts.sum()],
            "n_negative": [cumulative_negatives[-1]],
            "wins": [positive_counts @ negatives_below],
        }
        sums = {name: [math.fsum(group[name].to_numpy())] for name in sum_cols}
        return pa.table(
            {"curve": group["curve"][:1], "part": group["part"][:1], **counts, **sums}
        )

    n_partitions = max(
        histograms.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_scores / _SCORES_PER_TASK),
    )
    stats_ddl = ", ".join(
        f"{name} double" for name in ("n_positive", "n_negative", "wins", *sum_cols)
    )
    ranges = histograms.repartition(n_partitions, "curve", "part").groupBy(
        "curve", "part"
    )
    ranges = ranges.applyInArrow(count_pairs, f"curve int, part int, {stats_ddl}")
    ranges = with_sql_columns(
        ranges,
        n_lower="sum(n_negative) OVER (PARTITION BY curve ORDER BY part) - n_negative",
    )
    auc_expr = "try_divide(sum(wins + n_positive * n_lower), sum(n_positive) * sum(n_negative))"
    return ranges.groupBy("curve").agg(
        *to_aliased_columns(
            area=auc_expr, **{name: f"sum({name})" for name in sum_cols}
        )
    )
