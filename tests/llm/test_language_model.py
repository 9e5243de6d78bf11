"""Test cross-entropy differences against leave-one-out n-gram models refitted for each document."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tauline.llm.language_model import NgramSettings, cross_entropy_difference
from tests.llm.corpora import (
    ascii_lower,
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    make_random_text,
    with_conflicting_columns,
    words_of,
)


def compute_reference_losses(rows, target_ids, settings):
    words_by_doc = {doc_id: words_of(ascii_lower(text)) for doc_id, text in rows}
    target_word_counts = Counter(
        word for doc_id in target_ids for word in words_by_doc[doc_id]
    )
    vocab = {
        word
        for word, count in target_word_counts.items()
        if count >= settings.min_count
    }
    ngrams_by_doc, vocab_size = {}, len(vocab) + 2
    for doc_id, words in words_by_doc.items():
        tokens = (
            ["<edge>"] * settings.order
            + [word if word in vocab else "<unknown>" for word in words]
            + ["<edge>"]
        )
        ngrams_by_doc[doc_id] = [
            tuple(tokens[start : start + settings.order])
            for start in range(1, len(words) + 2)
        ]

    def compute_loss(doc_id, corpus_ids):
        train_ngrams = [
            ngram
            for other_id in corpus_ids
            if other_id != doc_id
            for ngram in ngrams_by_doc[other_id]
        ]
        ngram_counts = Counter(
            ngram[-length:]
            for ngram in train_ngrams
            for length in range(1, settings.order + 1)
        )
        context_counts = Counter(
            ngram[-length:-1]
            for ngram in train_ngrams
            for length in range(2, settings.order + 1)
        )
        bits = 0
        for ngram in ngrams_by_doc[doc_id]:
            prob = (ngram_counts[ngram[-1:]] + 1) / (len(train_ngrams) + vocab_size)
            for length in range(2, settings.order + 1):
                prob = (ngram_counts[ngram[-length:]] + vocab_size * prob) / (
                    context_counts[ngram[-length:-1]] + vocab_size
                )
            bits -= math.log2(prob)
        return bits / len(ngrams_by_doc[doc_id])

    return {
        doc_id: (
            len(ngrams_by_doc[doc_id]),
            compute_loss(doc_id, target_ids),
            compute_loss(doc_id, words_by_doc),
        )
        for doc_id in words_by_doc
    }


def assert_losses_match_reference(spark, docs, rows, target_ids, settings):
    target_ids_df = make_documents(
        spark,
        [(doc_id,) for doc_id in [*target_ids, *target_ids, None, 10**9]],
        "doc_id bigint",
    )
    actual = collect_by_doc_id(cross_entropy_difference(docs, target_ids_df, settings))
    expected = compute_reference_losses(rows, target_ids, settings)
    assert actual.keys() == expected.keys()
    for doc_id, row in actual.items():
        assert (row.n_tokens, row.target_loss, row.background_loss) == pytest.approx(
            expected[doc_id]
        )
        assert (row.in_target, row.score) == (
            doc_id in target_ids,
            row.target_loss - row.background_loss,
        )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_matches_leave_one_out_reference(spark, order):
    rows = [
        (seed, make_random_text(seed, seed % 23, 6 + seed * 3).replace("w1", "W1", 1))
        for seed in range(60)
    ]
    assert_losses_match_reference(
        spark,
        make_documents(spark, rows),
        rows,
        range(0, 30, 2),
        NgramSettings(order=order),
    )


@pytest.mark.parametrize("target", [[], [0, 3, 5, 8]], ids=["no target", "odd target"])
def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, target):
    rows = list(enumerate([*make_edge_case_texts(), "one one", "one"]))
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, rows[5], (None, "one")])
    )
    assert_losses_match_reference(spark, docs, rows, target, NgramSettings())


def test_empty_input_returns_no_rows(spark):
    assert_losses_match_reference(
        spark, make_documents(spark, []), [], [], NgramSettings()
    )
