"""Test recompression-based passage deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tauline.llm.recompression import ShardParseState, remove_duplicate_passages
from tauline.llm.shards import DistinctRows
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    make_random_text,
    with_conflicting_columns,
    words_of,
)


def compute_reference_removals(rows, window):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = words_of(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result[doc_id] = (len(words), len(removed), sorted(removed), deduplicated_text)
    return result


def run_passage_removal(docs, **options):
    return {
        doc_id: (
            row.n_words,
            row.n_removed,
            [pos for span in row.removed for pos in range(*span)],
            row.text,
        )
        for doc_id, row in collect_by_doc_id(
            remove_duplicate_passages(docs, **options)
        ).items()
    }


def make_overlapping_texts(window: int) -> list[tuple[int, str]]:
    """Generate texts that mix random words, runs, short cycles, and copied passages about one window long."""
    rng = random.Random(window)
    texts = [make_random_text(0, 200).split()]
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(6)):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            new_words = make_random_text(
                rng.random(), rng.randrange(30), rng.choice([2, 5, 100_000])
            ).split()
            copied_words = source[start : start + window + rng.randrange(-1, 3)]
            words += rng.choice(
                [
                    new_words,
                    new_words[: rng.randint(1, 3)] * rng.randrange(25),
                    copied_words,
                    copied_words,
                ]
            )
        texts.append(words)
    return list(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(("window", "levels"), [(20, 3), (50, 5), (6, 2), (1, 1)])
def test_matches_sliding_window_reference(spark, window, levels):
    rows = make_overlapping_texts(window)
    assert run_passage_removal(
        make_documents(spark, rows), window=window, levels=levels, shard_bytes=4_000
    ) == compute_reference_removals(rows, window)


def test_pruning_unique_symbols_narrows_candidates_to_duplicate_passage():
    passage = make_random_text(1, 100)
    texts = [
        f"{make_random_text(2, 3_000, 500)} {passage}",
        f"{passage} {make_random_text(3, 3_000, 500)}",
    ]
    state = ShardParseState.of_texts(20, pa.table({"doc_id": [1, 2], "text": texts}))
    for level in (1, 2, 3):
        symbols, is_new, rule_columns = state.compressed(level)
        distinct_rules = DistinctRows.of(*rule_columns)
        is_unique = np.zeros_like(is_new)
        symbols.name[is_new], is_unique[is_new] = (
            level << 40
        ) + distinct_rules.inverse, distinct_rules.sums()[distinct_rules.inverse] == 1
        state = state.without_windows_around(symbols, is_unique)
    assert (
        state.open_windows[3_000:3_081].all() and state.open_windows[3_100:3_181].all()
    )
    assert state.open_windows.sum() < 200


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = list(enumerate(make_edge_case_texts() * 2))
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, rows[7], (None, make_random_text(99, 50))])
    )
    assert run_passage_removal(docs) == compute_reference_removals(rows, 20)


def test_empty_input_returns_no_rows(spark):
    assert run_passage_removal(make_documents(spark, [])) == {}
