"""Document scoring by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The target model is trained on selected documents and the background model on all documents. Both use
the same order, smoothing and vocabulary, so only their counts differ. Neither is pruned or collected
on one node: counts are aggregated in the buckets of :mod:`tauline.llm.shards`, and each shard
receives the totals for its own n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tauline.llm.corpus import select_id_and_text, deduplicate_by_id
from tauline.llm.shards import (
    SHARD_BYTES,
    Columns,
    DistinctRows,
    ShardExchange,
    ShardedDataset,
)
from tauline.llm.words import WordSpans, sizes_to_offsets, extend_hashes, mix

_SCORES_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double, score double"
# Reserved keys: the unknown and boundary tokens, the empty n-gram, and the vocabulary size counter.
_UNKNOWN, _BOUNDARY, _EMPTY_GRAM, _VOCABULARY = mix(np.arange(4))


@dataclass(frozen=True)
class NgramSettings:
    """Hyperparameters shared by both models.

    The vocabulary contains the words seen at least ``min_count`` times in the target; all others map
    to one unknown token. For each context, ``pseudo_count`` times the vocabulary size is added to the
    counts, distributed according to the next lower-order model (a Dirichlet prior). As a result, rare
    contexts carry little weight, and a single duplicate of a document is not enough to predict it.
    """

    order: int = 2
    min_count: int = 2
    pseudo_count: float = 1.0

    def __post_init__(self) -> None:
        if min(self.order, self.min_count, self.pseudo_count) <= 0:
            raise ValueError(f"All settings must be positive: {self}")


class _TokenizedShard(NamedTuple):
    """The documents of a shard and their distinct words."""

    ids: np.ndarray
    in_target: np.ndarray
    n_words: np.ndarray
    words: DistinctRows

    @classmethod
    def read(cls, rows: pa.Table) -> _TokenizedShard:
        is_marker = pc.is_null(rows["text"])
        docs = rows.filter(pc.invert(is_marker))
        ids = docs["doc_id"].to_numpy()
        words = WordSpans.split(pc.ascii_lower(docs["text"]))
        in_target = np.isin(ids, rows["doc_id"].filter(is_marker).to_numpy())
        return cls(ids, in_target, words.counts, DistinctRows.of_hashes(words.hashes()))

    def grams(self, in_vocabulary: np.ndarray, order: int) -> list[DistinctRows]:
        """Return the n-gram ending at each token, for each order. Texts are padded with boundary tokens on both sides."""
        tokens = np.where(in_vocabulary, self.words.hashes, _UNKNOWN)[
            self.words.inverse
        ]
        tokens = np.insert(tokens, sizes_to_offsets(self.n_words)[1:], _BOUNDARY)
        doc_starts = sizes_to_offsets(self.n_words + 1)[:-1]
        ngrams = []
        hashes = np.full(len(tokens), _EMPTY_GRAM)
        start_context = np.array([_EMPTY_GRAM])
        for _ in range(order):
            context = np.roll(hashes, 1)
            context[doc_starts] = start_context
            hashes = mix(extend_hashes(context, tokens))
            start_context = mix(extend_hashes(start_context, _BOUNDARY))
            ngrams.append(DistinctRows.of_hashes(hashes))
        return ngrams


def _emit_word_counts(rows: pa.Table) -> tuple[np.ndarray, Columns]:
    shard = _TokenizedShard.read(rows)
    return shard.words.hashes, (
        shard.words.hashes,
        shard.words.sums(np.repeat(shard.in_target, shard.n_words)),
    )


def _select_vocabulary(
    min_count: int, _bucket: int, hashes: np.ndarray, counts: np.ndarray
) -> Columns:
    """Flag in-vocabulary words, and the first request for each so it counts once toward the vocabulary size."""
    words = DistinctRows.of_hashes(hashes)
    in_vocabulary = words.sums(counts) >= min_count
    is_first_request = np.zeros(len(hashes), dtype=bool)
    is_first_request[words.minima(np.arange(len(hashes)))] = in_vocabulary
    return in_vocabulary[words.inverse], is_first_request


def _build_ngram_keys(ngrams: list[DistinctRows]) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the three totals and all n-grams, and the indices that sort them into request order."""
    keys = np.concatenate(
        [[_VOCABULARY, _EMPTY_GRAM, _BOUNDARY], *(ngram.hashes for ngram in ngrams)]
    )
    return keys, np.argsort(keys, kind="stable")


def _emit_ngram_counts(
    order: int, rows: pa.Table, vocabulary: Columns
) -> tuple[np.ndarray, Columns]:
    shard, (in_vocabulary, is_first_request) = _TokenizedShard.read(rows), vocabulary
    ngrams = shard.grams(in_vocabulary, order)
    keys, sort_order = _build_ngram_keys(ngrams)

    def count_ngrams(doc_mask: np.ndarray) -> np.ndarray:
        token_mask = np.repeat(doc_mask, shard.n_words + 1)
        totals = [
            np.count_nonzero(mask) for mask in (is_first_request, token_mask, doc_mask)
        ]
        return np.concatenate([totals, *(ngram.sums(token_mask) for ngram in ngrams)])[
            sort_order
        ]

    return keys[sort_order], (
        keys[sort_order],
        count_ngrams(shard.in_target),
        count_ngrams(np.ones_like(shard.in_target)),
    )


def _sum_ngram_counts(_bucket: int, keys: np.ndarray, *counts: np.ndarray) -> Columns:
    ngrams = DistinctRows.of_hashes(keys)
    return [ngrams.sums(model_counts)[ngrams.inverse] for model_counts in counts]


def _score_shard(
    settings: NgramSettings, rows: pa.Table, vocabulary: Columns, totals: Columns
) -> pa.Table:
    shard = _TokenizedShard.read(rows)
    ngrams = shard.grams(vocabulary[0], settings.order)
    sort_order = _build_ngram_keys(ngrams)[1]
    n_tokens = shard.n_words + 1
    doc_index = np.repeat(np.arange(len(n_tokens)), n_tokens)
    doc_starts = sizes_to_offsets(n_tokens)[:-1]
    per_doc_ngrams = (
        DistinctRows.of_hashes(doc_index * len(ngram.hashes) + ngram.inverse)
        for ngram in ngrams
    )
    per_doc_counts = [
        groups.sums().astype(np.int32)[groups.inverse] for groups in per_doc_ngrams
    ]

    def compute_loss(sorted_counts: np.ndarray, doc_mask: np.ndarray) -> np.ndarray:
        counts = np.empty(len(sort_order))
        counts[sort_order] = sorted_counts
        (vocabulary_size, total_tokens, total_docs), *by_order = np.split(
            counts, 3 + sizes_to_offsets([len(g.hashes) for g in ngrams])
        )
        probability = 1 / (vocabulary_size + 2)
        context_counts = (total_tokens - doc_mask * n_tokens)[doc_index]
        prior = settings.pseudo_count / probability
        for ngram, ngram_counts, doc_counts in zip(
            ngrams, by_order, per_doc_counts, strict=False
        ):
            leave_one_out_counts = (
                ngram_counts[ngram.inverse] - doc_mask[doc_index] * doc_counts
            )
            probability = (leave_one_out_counts + prior * probability) / (
                context_counts + prior
            )
            context_counts = np.roll(leave_one_out_counts, 1)
            context_counts[doc_starts] = total_docs - doc_mask
        return -np.bincount(doc_index, np.log2(probability), len(n_tokens)) / n_tokens

    target_loss = compute_loss(totals[0], shard.in_target)
    background_loss = compute_loss(totals[1], np.ones_like(shard.in_target))
    names = [column.split()[0] for column in _SCORES_SCHEMA.split(", ")]
    return pa.table(
        [
            shard.ids,
            shard.in_target,
            n_tokens,
            target_loss,
            background_loss,
            target_loss - background_loss,
        ],
        names,
    )


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    settings: NgramSettings = NgramSettings(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Score each document by its similarity to the documents whose ``doc_id`` is in ``target_ids``.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits
    per token, and their difference ``score``; lower means closer to the target. Tokens are
    ASCII-lowercased words plus an end token. Scoring is leave-one-out: a document's own n-grams are
    subtracted from the counts, so being in the target gives it no advantage.

    A null or empty text has only the end token, and long texts are not truncated. Identical texts with
    the same ``in_target`` get the same score. With no target documents, every word is unknown. Rows are
    deduplicated by id, rows with a null id are dropped, extra columns are ignored, and empty input
    produces empty output.
    """
    # Each marker row is partitioned to the same shard as its document, which avoids joining texts to target ids.
    markers = (
        target_ids.selectExpr("bigint(doc_id) AS doc_id", "string(NULL) AS text")
        .dropna(subset="doc_id")
        .distinct()
    )
    return (
        ShardedDataset.of(
            select_id_and_text(deduplicate_by_id(docs)).union(markers), shard_bytes
        )
        .consult(
            ShardExchange(
                _emit_word_counts,
                (8, 4),
                partial(_select_vocabulary, settings.min_count),
                (1, 1),
            )
        )
        .consult(
            ShardExchange(
                partial(_emit_ngram_counts, settings.order),
                (8, 4, 4),
                _sum_ngram_counts,
                (6, 6),
            )
        )
        .apply(partial(_score_shard, settings), _SCORES_SCHEMA)
    )
