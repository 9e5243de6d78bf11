"""Toxicity scoring with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderators confirm toxic texts, but rarely label harmless ones. The classifier is therefore trained
on confirmed positives and on unlabelled text, of which a known fraction, the class prior, is also
toxic. The risk on harmless text is estimated as the risk on unlabelled text minus the
prior-weighted risk on the positives. A true risk cannot be negative, so whenever the estimate is,
the usual descent step, which would overfit, is replaced by a gradient ascent step on that term.

The prior is a fraction of rows, so both risks are summed over all rows, including duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, make_valid_utf8

from tauline.learning.arrays import Sums, sum_by_group
from tauline.llm.corpus import select_id_and_text, repartition_if_underutilized, store
from tauline.llm.hashed_features import N_FEATURES, SparseRows, linear_score, sigmoid
from tauline.llm.words import WordSpans, is_space_or_punctuation, split_batch_by_bytes
from tauline.operators.skew import lookup
from tauline.storage.scratch import cached

# Up to this many rows plus entries, a training step is faster on the driver than as a Spark job. The result is the same.
COLLECTED_VALUES = 1 << 22

_VALUES_PER_TASK = 1 << 23
_BLOCKS = "is_example boolean, n_rows bigint, n_values bigint, bounds binary, columns binary, values binary"
_BLOCK_TYPES = {"bounds": np.int64, "columns": np.int32, "values": np.float32}
_STEM_BYTES = range(4, 9)
# Adam's default decay rates (beta1, beta2) and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_GUARD = 1e-8


def toxicity_features(texts: pa.Array) -> SparseRows:
    """Extract lowercased words without punctuation, plus their 4- to 8-byte prefixes to match inflected forms."""
    words = WordSpans.split(pc.utf8_lower(texts), is_space_or_punctuation)
    doc_idx = words.owners
    lengths = words.ends - words.starts
    prefixes = words.bytes_at(words.starts, 8)
    stems = (
        (doc_idx[lengths >= size], prefixes[lengths >= size] << (64 - 8 * size))
        for size in _STEM_BYTES
    )
    return SparseRows.count(words, [(doc_idx, words.hashes()), *stems])


@dataclass(frozen=True)
class PuSettings:
    """Training hyperparameters.

    A feature is selected only if it is overrepresented in the positives with a likelihood-ratio
    statistic of at least ``min_evidence``; with all features, the model would memorize a small positive set.
    """

    steps: int = 400
    learning_rate: float = 0.3
    penalty: float = 1e-6
    min_evidence: float = 6.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier on hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= 0.5``), without a shuffle.

        The text is the only model input and is not truncated. Null and empty texts are scored by
        the bias alone. Duplicate rows and null ids are processed like any other row, extra columns
        are ignored, and empty input produces empty output.
        """
        margin = (
            linear_score(
                docs.sparkSession, toxicity_features, self.features, self.weights
            )
            + self.bias
        )
        scores_df = docs.select("doc_id", (1 / (1 + exp(-margin))).alias("score"))
        return scores_df.selectExpr("*", "int(score >= 0.5) AS predicted")


def _compute_risk_terms(
    positive_margins: np.ndarray,
    unlabelled_margins: np.ndarray,
    share: float,
    each: float,
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Return these margins' harmless risk, its gradients w.r.t. both margin arrays, and the toxic risk gradient."""
    harmless_risk = (
        each * np.logaddexp(0, unlabelled_margins).sum()
        - share * np.logaddexp(0, positive_margins).sum()
    )
    return (
        harmless_risk,
        -share * sigmoid(positive_margins),
        each * sigmoid(unlabelled_margins),
        -share * sigmoid(-positive_margins),
    )


def compute_risk_gradients(
    positive_margins: np.ndarray, unlabelled_margins: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient to descend for each margin, under the non-negative estimator of the logistic risk."""
    positive_weight = prior / len(positive_margins)
    unlabelled_weight = 1 / len(unlabelled_margins)
    harmless_risk, positive_grad, unlabelled_grad, toxic_grad = _compute_risk_terms(
        positive_margins, unlabelled_margins, positive_weight, unlabelled_weight
    )
    if harmless_risk < 0:
        return -positive_grad, -unlabelled_grad
    return positive_grad + toxic_grad, unlabelled_grad


def _count_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the distinct texts containing each feature. Duplicates add no evidence that a word indicates toxicity."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES, dtype=np.int64)
        for batch in batches:
            for chunk in split_batch_by_bytes(batch):
                np.add.at(counts, toxicity_features(chunk["text"]).columns, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n_texts": counts[counts > 0]}
        )

    partial_counts_df = (
        docs.select("text")
        .distinct()
        .mapInArrow(count_features, "feature bigint, n_texts bigint")
    )
    totals = store(
        partial_counts_df.groupBy("feature").agg(F.sum("n_texts").alias("n_texts"))
    ).toArrow()
    return np.bincount(
        totals["feature"].to_numpy(), totals["n_texts"].to_numpy(), N_FEATURES
    )


def _select_features(
    positive_counts: np.ndarray, unlabelled_counts: np.ndarray, min_evidence: float
) -> np.ndarray:
    base_rate = positive_counts.sum() / max(
        positive_counts.sum() + unlabelled_counts.sum(), 1
    )
    features = np.flatnonzero(
        positive_counts > base_rate * (positive_counts + unlabelled_counts)
    )
    positive_counts = positive_counts[features]
    unlabelled_counts = unlabelled_counts[features]
    rate = positive_counts / (positive_counts + unlabelled_counts)
    log_likelihood_ratio = positive_counts * np.log(
        rate / base_rate
    ) + unlabelled_counts * np.log(np.maximum(1 - rate, _GUARD) / (1 - base_rate))
    return features[2 * log_likelihood_ratio >= min_evidence]


def _pack_feature_blocks(
    docs: DataFrame, features: np.ndarray, is_example: bool
) -> DataFrame:
    """Serialize the selected ``features`` of every row into one sparse matrix block per batch."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = (
                toxicity_features(chunk["text"])
                for chunk in split_batch_by_bytes(batch)
            )
            rows = SparseRows.stack(matrix.restricted(features) for matrix in matrices)
            block = {
                "is_example": is_example,
                "n_rows": rows.n_rows,
                "n_values": rows.n_rows + len(rows.values),
            }
            yield pa.RecordBatch.from_pylist(
                [block | {name: getattr(rows, name).tobytes() for name in _BLOCK_TYPES}]
            )

    return repartition_if_underutilized(docs.select("text")).mapInArrow(
        pack_batches, _BLOCKS
    )


def _unpack_feature_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[SparseRows, SparseRows]]:
    """Yield the ``(positive, unlabelled)`` rows of each block. A block holds only one kind, so the other is empty."""
    empty = SparseRows.stack([])
    for batch in batches:
        for row_idx, is_example in enumerate(batch["is_example"].to_pylist()):
            arrays = (
                np.frombuffer(batch[name][row_idx].as_buffer(), dtype)
                for name, dtype in _BLOCK_TYPES.items()
            )
            yield (
                (SparseRows(*arrays), empty)
                if is_example
                else (empty, SparseRows(*arrays))
            )


def _compute_local_gradient(
    sides: list[SparseRows], prior: float, weights: np.ndarray, bias: float
) -> np.ndarray:
    margin_grads = compute_risk_gradients(
        *(rows.dot(weights) + bias for rows in sides), prior
    )
    return sum(
        _to_parameter_gradient(rows, grad, len(weights))
        for rows, grad in zip(sides, margin_grads, strict=True)
    )


def _compute_distributed_gradient(
    blocks: DataFrame, share: float, each: float, weights: np.ndarray, bias: float
) -> np.ndarray:
    """Compute the gradient in one pass over the blocks. The sign of the harmless risk is only known after aggregation."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, Sums]]:
        for positive, unlabelled in _unpack_feature_blocks(batches):
            margins = (positive.dot(weights) + bias, unlabelled.dot(weights) + bias)
            n_weights = len(weights)
            risk, positive_grad, unlabelled_grad, toxic_grad = _compute_risk_terms(
                *margins, share, each
            )
            harmless_grad = _to_parameter_gradient(
                positive, positive_grad, n_weights
            ) + _to_parameter_gradient(unlabelled, unlabelled_grad, n_weights)
            yield 0, {
                "harmless_risk": risk,
                "harmless": harmless_grad,
                "toxic": _to_parameter_gradient(positive, toxic_grad, n_weights),
            }

    total = sum_by_group(blocks, compute_partial_sums)[0]
    return (
        -total["harmless"]
        if total["harmless_risk"] < 0
        else total["harmless"] + total["toxic"]
    )


def _to_parameter_gradient(
    rows: SparseRows, margin_grad: np.ndarray, n_weights: int
) -> np.ndarray:
    """Convert a gradient w.r.t. the margins into one w.r.t. the weights, followed by the bias."""
    return np.append(rows.transposed_dot(margin_grad, n_weights), margin_grad.sum())


def _optimize_with_adam(
    gradient_fn: Callable[[np.ndarray, float], np.ndarray],
    start: ToxicityModel,
    settings: PuSettings,
) -> ToxicityModel:
    """Minimize the L2-regularized risk with Adam."""
    parameters = np.append(start.weights, start.bias)
    first_moment = second_moment = np.zeros_like(parameters)
    for step in range(1, settings.steps + 1):
        weights, bias = parameters[:-1], parameters[-1]
        gradient = np.append(settings.penalty * weights, 0.0) + gradient_fn(
            weights, bias
        )
        first_moment = _MEAN_DECAY * first_moment + (1 - _MEAN_DECAY) * gradient
        second_moment = (
            _SQUARE_DECAY * second_moment + (1 - _SQUARE_DECAY) * gradient**2
        )
        scale = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + _GUARD
        parameters = (
            parameters
            - settings.learning_rate * first_moment / (1 - _MEAN_DECAY**step) / scale
        )
    return ToxicityModel(start.features, parameters[:-1], float(parameters[-1]))


def fit_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    settings: PuSettings = PuSettings(),
) -> ToxicityModel:
    """Fit a classifier with the ``docs`` listed in ``toxic_ids`` as positives and all ``docs`` as unlabelled data.

    ``prior`` is the fraction of ``docs`` that is toxic. The initial model predicts the prior for
    every text, and is returned unchanged if there are no positives.
    """
    if not 0 < prior < 1:
        raise ValueError(f"The class prior must lie between 0 and 1, not {prior}")
    docs = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    positives_df = store(
        lookup(
            docs, store(toxic_ids.select("doc_id").distinct()), ["doc_id"], "left_semi"
        )
    )
    features = _select_features(
        _count_document_frequencies(positives_df),
        _count_document_frequencies(docs),
        settings.min_evidence,
    )
    initial_model = ToxicityModel(
        features, np.zeros(len(features)), float(np.log(prior / (1 - prior)))
    )
    if not len(features):
        return initial_model

    blocks = store(
        _pack_feature_blocks(positives_df, features, True).union(
            _pack_feature_blocks(docs, features, False)
        )
    )
    size_exprs = (
        "sum(if(is_example, n_rows, 0))",
        "sum(if(is_example, 0, n_rows))",
        "sum(n_values)",
    )
    n_positives, n_docs, n_values = blocks.selectExpr(*size_exprs).first()
    if n_values <= COLLECTED_VALUES:
        matrices = [
            SparseRows.stack(parts)
            for parts in zip(
                *_unpack_feature_blocks(blocks.toArrow().to_batches()), strict=True
            )
        ]
        return _optimize_with_adam(
            partial(_compute_local_gradient, matrices, prior), initial_model, settings
        )
    n_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism, n_values // _VALUES_PER_TASK
    )
    with cached(blocks.coalesce(n_partitions)) as cached_blocks:
        return _optimize_with_adam(
            partial(
                _compute_distributed_gradient,
                cached_blocks,
                prior / n_positives,
                1 / n_docs,
            ),
            initial_model,
            settings,
        )
