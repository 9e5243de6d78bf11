"""Test the tokenization automaton against sequential BPE merges and the Hugging Face tokenizers library."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers

from tauline.llm.jobs import TOKENIZER_FILE, load_tokenizer
from tauline.llm.token_automaton import TokenAutomaton
from tauline.llm.tokenizer import Tokenizer, decode_documents, encode_documents
from tauline.llm.words import to_bytes_and_offsets
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return load_tokenizer()


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )


def apply_merges_in_order(tokens: list[int], merges) -> list[int]:
    for left, right, merged in merges:
        result = []
        for token in tokens:
            if token == right and result[-1:] == [left]:
                result[-1] = merged
            else:
                result.append(token)
        tokens = result
    return tokens


def test_automaton_matches_reference_with_unreachable_and_overlapping_merges():
    for rng in map(random.Random, range(150)):
        vocab, merges = [b"a", b"b", b"c"], []
        for _ in range(rng.randrange(30)):
            left, right = (int(len(vocab) * rng.random() ** 2) for _ in range(2))
            if vocab[left] + vocab[right] not in vocab:
                merges.append((left, right, len(vocab)))
                vocab.append(vocab[left] + vocab[right])
        words = [
            rng.choices(range(3), [5, 2, 1], k=rng.randrange(25)) for _ in range(60)
        ]
        word_bytes = pa.array(
            [b"".join(vocab[token] for token in word) for word in words]
        )
        tokens, offsets = TokenAutomaton.compile(vocab, range(3), merges).encode(
            *to_bytes_and_offsets(word_bytes)
        )
        assert pa.ListArray.from_arrays(offsets, tokens).to_pylist() == [
            apply_merges_in_order(word, merges) for word in words
        ]


def test_encoding_matches_reference_tokenizer_and_round_trips(
    spark, tokenizer, library
):
    rng = random.Random(1)
    fragments = [
        *"'stdm \n\t\x1c\x85\xa0\0aA1²é中😀!.-",
        "re",
        "ll",
        "ve",
        "  ",
        "aaaa",
    ]
    fragments += ["<|endoftext|>", "<|endof", "text|>"]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)
    ]
    unicode_texts = [
        "a".join(chr(rng.randrange(0xE000, 0x20000)) + "'s" for _ in range(50))
        for _ in range(100)
    ]
    texts = [*make_edge_case_texts(), *fuzzed_texts, *unicode_texts, "-" * 3_001]
    docs = with_conflicting_columns(make_documents(spark, enumerate(texts)))
    actual = collect_by_doc_id(encode_documents(docs, tokenizer, with_decoded=True))
    for doc_id, text in enumerate(text or "" for text in texts):
        assert actual[doc_id][1:] == (
            library.encode(text, add_special_tokens=False).ids,
            text,
        )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, tokenizer, library):
    rng = random.Random(2)
    id_lists = [
        [
            rng.choice([rng.randrange(300), rng.randrange(60_000), 50_256])
            for _ in range(9)
        ]
        for _ in range(300)
    ]
    encoded_df = make_documents(
        spark,
        enumerate([*id_lists, [], None, [None, -1]]),
        "doc_id bigint, ids array<int>",
    )
    texts = [
        row.text for row in sorted(decode_documents(encoded_df, tokenizer).collect())
    ]
    assert texts == library.decode_batch(id_lists, skip_special_tokens=False) + [""] * 3


def test_handles_duplicate_rows_invalid_utf8_and_empty_input(spark, tokenizer):
    invalid_utf8_df = spark.range(2).selectExpr(
        "bigint(NULL) AS doc_id", "string(x'61ff') AS text"
    )
    assert [
        row[::2] for row in encode_documents(invalid_utf8_df, tokenizer, True).collect()
    ] == [(None, "a�")] * 2
    assert encode_documents(make_documents(spark, []), tokenizer).collect() == []


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="plain byte-level"):
        Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="comes later"):
        TokenAutomaton.compile([b"a", b"aa", b"aaa"], [0], [(1, 0, 2), (0, 0, 1)])
