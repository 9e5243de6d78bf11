"""Test source mixing: exact word targets, capped repetition, and block contents consistent with reported usage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tauline.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    permute_index,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    has_no_python_udfs,
    with_conflicting_columns,
    words_of,
)

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
SMALL_MIX_SETTINGS = MixSettings(block_words=8, shard_blocks=50)


def compute_reference_allocation(source_sizes: dict) -> dict:
    """Allocate words by weight, capping each source at twice its size and redistributing the excess."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * source_sizes[source]
        ]
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= {
            source: 2 * source_sizes[source] for source in capped if weights.pop(source)
        }


def assert_usage_matches_targets(usage: dict, rows) -> None:
    source_sizes = Counter()
    sampled_counts = Counter()
    for doc_id, text, source in rows:
        source_sizes[source] += len(words_of(text))
        sampled_counts[source] += usage[doc_id].taken
    targets = compute_reference_allocation(source_sizes)
    assert len(usage) == len(rows) and dict(sampled_counts) == pytest.approx(
        targets, abs=0.5
    )
    for doc_id, text, source in rows:
        n_words = len(words_of(text))
        epochs = sampled_counts[source] // max(source_sizes[source], 1)
        assert usage[doc_id][1:4] == pytest.approx(
            (n_words, source_sizes[source], targets[source])
        )
        assert epochs * n_words <= usage[doc_id].taken <= min(epochs + 1, 2) * n_words


@pytest.fixture(scope="module")
def rows():
    """Return documents with globally unique words, heavily skewed toward one source."""
    rng = random.Random(0)
    sources = rng.choices(
        ["B", "a", "b", "é", "😀", "￮", None], [1, 30, 6, 12, 3, 2, 4], k=400
    )
    texts = (
        " \n".join(f"{doc_id}.{word}" for word in range(rng.randrange(60)))
        for doc_id in range(400)
    )
    return list(zip(range(400), texts, sources, strict=True))


def run_mix(docs, settings=SMALL_MIX_SETTINGS):
    return mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)), settings)


@pytest.fixture(scope="module")
def mix(spark, rows):
    return run_mix(make_documents(spark, rows, SOURCE_DOCS_SCHEMA))


def test_sources_meet_targets_regardless_of_row_order(spark, mix, rows):
    usage = collect_by_doc_id(mix.usage())
    assert_usage_matches_targets(usage, rows)
    assert (
        collect_by_doc_id(
            run_mix(
                make_documents(spark, rows[::-1], SOURCE_DOCS_SCHEMA).repartition(5)
            ).usage()
        )
        == usage
    )
    assert has_no_python_udfs(mix.usage()) and has_no_python_udfs(mix.excerpts())


def test_blocks_and_excerpts_contain_exactly_the_sampled_words(mix, rows):
    blocks = mix.blocks().collect()
    excerpts = mix.excerpts().collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert (
        word_counts
        == Counter(word for excerpt in excerpts for word in excerpt.text.split())
        and max(word_counts.values()) == 2
    )
    sampled_counts = Counter(
        {doc_id: row.taken for doc_id, row in collect_by_doc_id(mix.usage()).items()}
    )
    assert (
        Counter(int(float(word)) for word in word_counts.elements()) == sampled_counts
    )
    assert all(excerpt.text in rows[excerpt.doc_id][1] for excerpt in excerpts)
    assert (
        max(
            Counter(
                block.source for block in blocks if len(block.text.split()) != 8
            ).values()
        )
        <= 2
    )

    shards = defaultdict(list)
    for block in sorted(blocks):
        assert block.slot == len(shards[block.shard])
        shards[block.shard].append(block.source == "é")
    counts = np.array([sum(shard) for shard in shards.values()][:-3])
    assert 0.5 < counts.var() / (counts.mean() * (1 - counts.mean() / 50)) < 2


def test_permute_index_is_a_permutation_for_every_size(spark):
    indices_df = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    shuffled = sorted(
        indices_df.selectExpr(
            "size", permute_index("index", "size", "7"), "index"
        ).collect()
    )
    assert [row[:2] for row in shuffled] == sorted(indices_df.collect())
    assert sum(row[1] == row[2] for row in shuffled) < 80


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (doc_id, text, ("empty", "a", None)[doc_id // 3])
        for doc_id, text in enumerate(make_edge_case_texts())
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, rows[5], (None, "lost", "a")], SOURCE_DOCS_SCHEMA)
    )
    mix = run_mix(docs, MixSettings())
    assert_usage_matches_targets(collect_by_doc_id(mix.usage()), rows)
    assert mix.excerpts().columns == docs.columns
    assert [row.text for row in mix.excerpts().filter("doc_id = 5").collect()] == [
        rows[5][1]
    ] * 2


def test_source_with_zero_or_missing_weight_is_not_sampled(spark):
    docs = make_documents(
        spark, [(1, "a b", "x"), (2, "c d e f", "y"), (3, "g", "z")], SOURCE_DOCS_SCHEMA
    )
    weights = make_documents(
        spark, [("x", 1.0), ("y", 0.0), ("absent", 5.0)], "source string, weight double"
    )
    assert dict(
        mix_sources(docs, weights).usage().select("doc_id", "taken").collect()
    ) == {1: 4, 2: 0, 3: 0}


@pytest.mark.parametrize(
    "nothing", [[], [(1, None, None)]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, nothing):
    assert run_mix(
        make_documents(spark, nothing, SOURCE_DOCS_SCHEMA)
    ).usage().collect() == [(1, 0, 0, 0.0, 0)] * len(nothing)
