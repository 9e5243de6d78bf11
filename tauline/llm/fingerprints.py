"""Document fingerprints by one-permutation MinHash, with built-in functions only.

Each shingle is hashed once. The top bits of the hash choose a bin, and a bin keeps its least hash
(Li, Owen and Zhang, 2012). An empty bin borrows from the first filled bin in a random order of its
own (optimal densification: Shrivastava, 2017). Only a few low bits of each bin are stored, and the
estimate discounts the matches that they make by chance (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tauline.llm.corpus import WORD_PATTERN
from tauline.llm.expressions import let

# An empty bin tries this many bins one by one. If all are empty, so few are filled that it ranks those instead.
_PROBES = 12


@dataclass(frozen=True)
class MinHasher:
    """Fingerprints of ``bins * bits`` bits over lower-cased shingles of ``shingle_words`` words."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits (up to 16) must be powers of two that make at least 64 bits together"
            )

    def fingerprint(self, text: Column) -> Column:
        """The packed fingerprint of a text, as an ``array<bigint>``.

        A text with fewer words than a shingle, or with none, is one shingle. Null counts as empty.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        minima = let(
            sort_array(let(words, self._shingle_hashes)), self._least_of_each_bin
        )
        return let(
            minima,
            lambda filled: let(
                self._by_bin(filled), lambda slots: self._packed(filled, slots)
            ),
        )

    def likeness(self, first: Column, second: Column) -> Column:
        """The Jaccard similarity that two fingerprints imply, from 0 to 1."""
        lowest_bits = (
            sum(1 << place for place in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def differing_bins(one: Column, other: Column) -> Column:
            shifted = (
                shiftrightunsigned(one.bitwiseXOR(other), shift)
                for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda some, more: some.bitwiseOR(more), shifted).bitwiseAND(
                    lowest_bits
                )
            )

        differing = aggregate(
            zip_with(first, second, differing_bins),
            lit(0),
            lambda total, each: total + each,
        )
        return greatest(1 - differing / (self.bins * (1 - 0.5**self.bits)), lit(0.0))

    def _hash(self, *values: Column) -> Column:
        return xxhash64(lit(self.seed), *values)

    def _bin(self, value: Column) -> Column:
        return (
            shiftright(value, 65 - self.bins.bit_length()).cast("int") + self.bins // 2
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0)))
        offsets = range(self.shingle_words)
        return transform(
            starts,
            lambda start: self._hash(
                *(get(words, start + offset) for offset in offsets)
            ),
        )

    def _bins_passed(self, ordered: Column, value: Column, place: Column) -> Column:
        return self._bin(value) - coalesce(self._bin(get(ordered, place - 1)), lit(-1))

    def _least_of_each_bin(self, ordered: Column) -> Column:
        return F.filter(
            ordered, lambda value, place: self._bins_passed(ordered, value, place) > 0
        )

    def _by_bin(self, filled: Column) -> Column:
        """The minima at the places of their bins, with nulls between."""

        def up_to(value: Column, place: Column) -> Column:
            empty = array_repeat(
                lit(None).cast("bigint"), self._bins_passed(filled, value, place) - 1
            )
            return concat(empty, array(value))

        return flatten(transform(filled, up_to))

    def _low_bits(self, filled: Column, slots: Column, own: Column) -> Column:
        probes = (
            self._hash(own, lit(-step)).bitwiseAND(self.bins - 1).cast("int")
            for step in range(1, _PROBES + 1)
        )
        ranked = transform(
            filled,
            lambda value: struct(
                self._hash(own, self._bin(value)), value.alias("value")
            ),
        )
        value = coalesce(
            *(get(slots, each) for each in (own, *probes)), array_min(ranked)["value"]
        )
        # Salted by the bin, so that bins which borrow the same value match by chance independently.
        return self._hash(own, value).bitwiseAND((1 << self.bits) - 1)

    def _packed(self, filled: Column, slots: Column) -> Column:
        per_word = 64 // self.bits

        def append(word: Column, own: Column) -> Column:
            return shiftleft(word, self.bits).bitwiseOR(
                self._low_bits(filled, slots, own)
            )

        def word_from(first: Column) -> Column:
            return aggregate(
                sequence(first, first + per_word - 1), lit(0).cast("bigint"), append
            )

        return transform(sequence(lit(0), lit(self.bins - 1), lit(per_word)), word_from)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """A packed fingerprint as lower-case hexadecimal text."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def fingerprint_documents(
    docs: DataFrame, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """``doc_id`` and the packed ``fingerprint`` of every row, in one projection without a shuffle.

    Texts with the same words have the same fingerprint; null, empty and blank texts share one.
    Its size does not depend on the text's. Repeated rows and null ids are answered like any
    other, other columns are ignored, and no rows give no rows.
    """
    return docs.select("doc_id", hasher.fingerprint(col("text")).alias("fingerprint"))
