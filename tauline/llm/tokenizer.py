"""Byte-level BPE encoding and decoding of documents, using the vocabulary of a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tauline.llm.corpus import select_id_and_text
from tauline.llm.memory import release_memory
from tauline.llm.presplit import build_char_class_table, pretokenize
from tauline.llm.token_automaton import TokenAutomaton
from tauline.llm.words import (
    to_binary_array,
    to_bytes_and_offsets,
    split_batch_by_bytes,
)

# Bytes that byte-level vocabularies map to themselves. The rest map to consecutive code points from 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
# Words are deduplicated within chunks of this size, so each distinct word is encoded once per chunk.
_SHARED_WORDS_BYTES = 4 << 20


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


@dataclass(frozen=True)
class Tokenizer:
    """A compiled tokenizer. Its size depends only on the vocabulary."""

    automaton: TokenAutomaton
    specials: dict[bytes, int]
    kinds: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Compile a tokenizer file. Its truncation, padding and post-processing settings are ignored."""
        config = json.loads(Path(path).read_bytes())
        _validate_byte_level_bpe(config)
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(zip(count(256), non_printable))
        vocab = config["model"]["vocab"]

        id_to_bytes = {
            token: text.translate(byte_decoder).encode("latin-1", "replace")
            for text, token in vocab.items()
        }
        alphabet = [token for token, label in id_to_bytes.items() if len(label) == 1]
        if len(alphabet) != 256:
            raise ValueError(
                f"The vocabulary must have a token for each of the 256 bytes, not {len(alphabet)}"
            )
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes |= {token: label for label, token in special_tokens.items()}
        labels = [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            TokenAutomaton.compile(labels, alphabet, merges),
            special_tokens,
            build_char_class_table(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = [
            pa.array(
                [[token] for token in self.specials.values()], pa.list_(pa.int32())
            )
        ]
        for chunk in split_batch_by_bytes(pa.record_batch({"text": words})):
            tokens, offsets = self.automaton.encode(
                *to_bytes_and_offsets(chunk["text"])
            )
            encoded.append(pa.ListArray.from_arrays(offsets, tokens))
        special_idx = pc.index_in(words, pa.array(list(self.specials), pa.binary()))
        regular_idx = pa.array(
            np.arange(len(words), dtype=np.int32) + len(self.specials)
        )
        return pa.concat_arrays(encoded).take(pc.coalesce(special_idx, regular_idx))

    def encode(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the batch in chunks, with ``text`` replaced by its token ``ids``."""
        for group in split_batch_by_bytes(batch, _SHARED_WORDS_BYTES):
            chunks = list(split_batch_by_bytes(group))
            pretokenized = [
                pretokenize(chunk["text"], self.kinds, list(self.specials))
                for chunk in chunks
            ]
            words = pa.concat_arrays(
                [words for words, _ in pretokenized]
            ).dictionary_encode()
            encoded_words = self._encode_words(words.dictionary)
            start = 0
            for chunk, (_, offsets) in zip(chunks, pretokenized, strict=True):
                ids_by_word = encoded_words.take(
                    words.indices[start : start + offsets[-1]]
                )
                start = start + offsets[-1]
                ids = pa.ListArray.from_arrays(
                    ids_by_word.offsets.take(offsets), ids_by_word.values
                )
                yield chunk.drop_columns("text").append_column("ids", ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        label_offsets = self.automaton.label_bounds
        labels = to_binary_array(
            self.automaton.label_bytes, np.append(label_offsets, label_offsets[-1])
        )
        empty_id = len(label_offsets) - 1
        tokens = np.minimum(
            ids.flatten().fill_null(empty_id).to_numpy().astype(np.uint64), empty_id
        )
        offsets = ids.offsets.to_numpy()
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], labels.take(tokens)), b""
        )
        return pa.array(
            [content.decode(errors="replace") for content in text_bytes.to_pylist()],
            pa.string(),
        )


def _map_batches(
    df: DataFrame,
    tokenizer: Tokenizer,
    batch_fn: Callable[[Tokenizer, pa.RecordBatch], Iterator],
    schema: str,
) -> DataFrame:
    # Pickle the tokenizer with its classes, like all task code, but keep its arrays out-of-band for zero-copy use in tasks.
    buffers: list[pickle.PickleBuffer] = []
    pickled_tokenizer = cloudpickle.dumps(
        tokenizer, protocol=5, buffer_callback=buffers.append
    )
    broadcast_buffers = df.sparkSession.sparkContext.broadcast(
        [buffer.raw().tobytes() for buffer in buffers]
    )
    release_memory()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_tokenizer = pickle.loads(
            pickled_tokenizer, buffers=broadcast_buffers.value
        )
        for batch in batches:
            yield from batch_fn(task_tokenizer, batch)
            release_memory()

    return df.mapInArrow(process_partition, schema)


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and optionally the ``decoded`` text for every row, without a shuffle.

    No special tokens are added, but those that appear literally in a text get their ids. Null and
    empty texts have no tokens, and long texts and words are not truncated. Invalid UTF-8 is read as
    U+FFFD. Duplicate rows and null ids are processed like any other row, extra columns are ignored,
    and empty input produces empty output.
    """

    def encode_batch(
        task_tokenizer: Tokenizer, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for chunk in task_tokenizer.encode(batch):
            yield (
                chunk.append_column("decoded", task_tokenizer.decode(chunk["ids"]))
                if with_decoded
                else chunk
            )

    texts_df = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    return _map_batches(
        texts_df,
        tokenizer,
        encode_batch,
        "doc_id bigint, ids array<int>" + ", decoded string" * with_decoded,
    )


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids`` by :meth:`Tokenizer.decode`. Null ``ids`` give empty text."""

    def decode_batch(
        task_tokenizer: Tokenizer, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": task_tokenizer.decode(batch["ids"])}
        )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, array()) AS ids"
    )
    return _map_batches(ids_df, tokenizer, decode_batch, "doc_id bigint, text string")
