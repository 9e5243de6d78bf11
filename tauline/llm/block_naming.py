"""Exact deduplication by deterministic block naming (based on Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and a global sort assigns equal blocks the same integer id
(the ``name`` column). Adjacent pairs of ids are then assigned ids in the same way, level by level,
until each document has a single id. Ids are assigned by comparing contents, so two documents share
a final id only if they are equal: hash collisions cannot cause false matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tauline.functions.sql import with_sql_columns, to_aliased_columns
from tauline.llm.corpus import (
    WHITESPACE_PATTERN,
    select_id_and_text,
    deduplicate_by_id,
    store,
    exclude_documents,
)
from tauline.llm.expressions import let
from tauline.operators.skew import lookup

BLOCK_BYTES = 4096
# A key id stores a counter in this many low bits, and the partition id in the bits above.
_COUNTER_BITS = 36


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces, which are the common case."""
    return regexp_replace(
        text, rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}++|(?<!\x20))", " "
    )


def _number_sorted_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign ids to the distinct keys of a sorted partition. ``key`` is kept only where it may span partitions."""
    last_id = TaskContext.get().partitionId() << _COUNTER_BITS
    last_key = None
    for batch in filter(len, batches):
        keys = batch["key"]
        key_hashes = batch["route"].to_numpy()
        is_new = np.append(
            keys[0].as_py() != last_key, pc.not_equal(keys[1:], keys[:-1])
        ).astype(bool)
        key_ids = last_id + np.cumsum(is_new)
        is_boundary = is_new & (
            (key_hashes == key_hashes[0]) | (key_hashes == key_hashes[-1])
        )
        boundary_keys = keys.take(pa.array(np.arange(len(keys)), mask=~is_boundary))
        last_id, last_key = key_ids[-1], keys[-1].as_py()
        numbered = batch.drop_columns(["key", "route"]).append_column(
            "name", pa.array(key_ids)
        )
        yield numbered.append_column("key", boundary_keys)


def _assign_key_ids(keyed_df: DataFrame) -> DataFrame:
    """Replace the binary ``key`` of each ``(doc_id, place, n_places)`` with an integer id in ``name``.

    Rows are sorted by a hash of the key first, which keeps the range boundaries small; the hash never
    determines equality. ``doc_id`` breaks ties, so a hot key is spread across partitions and its ids
    are merged afterwards. This produces about one alias per partition boundary.
    """
    hashed = keyed_df.select(
        "doc_id", "place", "n_places", "key", xxhash64("key").alias("route")
    )
    sorted_df = hashed.repartitionByRange(
        "route", "doc_id", "place"
    ).sortWithinPartitions("route", "key")
    numbered = store(
        sorted_df.mapInArrow(
            _number_sorted_keys,
            "doc_id bigint, place int, n_places int, name bigint, key binary",
        )
    )
    aliases = numbered.filter("key IS NOT NULL").selectExpr(
        "name", "min(name) OVER (PARTITION BY key) AS alias"
    )
    merged = numbered.join(broadcast(aliases.filter("alias < name")), "name", "left")
    return merged.selectExpr(
        "doc_id", "place", "n_places", "coalesce(alias, name) AS name"
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def split_content(content: Column) -> Column:
        n_blocks = greatest(ceil(length(content) / block_bytes).cast("int"), lit(1))

        def build_block(index: Column) -> Column:
            key = content.substr(index * block_bytes + 1, lit(block_bytes))
            return struct(
                index.alias("place"), n_blocks.alias("n_places"), key.alias("key")
            )

        return transform(sequence(lit(0), n_blocks - 1), build_block)

    return docs.select(
        "doc_id",
        inline(let(normalize_whitespace(col("text")).cast("binary"), split_content)),
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Concatenate adjacent ids into the next level's keys. With an odd count, the last id is left unpaired."""
    key = "binary(concat_ws(',', max(if(place % 2 = 0, name, NULL)), max(if(place % 2 = 1, name, NULL))))"
    pairs = with_sql_columns(
        block_ids.filter("n_places > 1"), pair="int(place DIV 2)"
    ).groupBy("doc_id", "pair")
    return pairs.agg(
        *to_aliased_columns(n_places="int((max(n_places) + 1) DIV 2)", key=key)
    ).withColumnRenamed("pair", "place")


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id, level, name``. Within one result, ``(level, name)`` match iff the normalized texts do."""
    levels = [
        _assign_key_ids(
            _split_into_blocks(select_id_and_text(deduplicate_by_id(docs)), block_bytes)
        )
    ]
    max_blocks = levels[0].agg(F.max("n_places")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(_assign_key_ids(_pair_adjacent_ids(levels[-1])))
    final_ids = (
        block_ids.filter("n_places = 1").selectExpr(
            "doc_id", f"{level} AS level", "name"
        )
        for level, block_ids in enumerate(levels)
    )
    return store(reduce(DataFrame.union, final_ids))


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal after collapsing each run of whitespace to one space.

    Returns ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size`` and ``kept``.
    Null and empty texts form one group, and whitespace-only texts another. Each doubling of text
    length adds one level. Rows with the same id count once, rows with a null id are excluded, other
    columns are ignored, and empty input produces empty output.
    """
    content_ids = assign_content_ids(docs, block_bytes)
    groups = content_ids.groupBy("level", "name").agg(
        *to_aliased_columns(first_id="min(doc_id)", size="count(*)")
    )
    joined = lookup(content_ids, store(groups.filter("size > 1")), ["level", "name"])
    keep_id = "coalesce(first_id, doc_id)"
    return joined.select(
        "doc_id",
        *to_aliased_columns(
            keep_id=keep_id, group_size="coalesce(size, 1)", kept=f"doc_id = {keep_id}"
        ),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep one document per :func:`find_exact_duplicates` group, plus all rows with a null id."""
    return exclude_documents(
        docs, find_exact_duplicates(docs, block_bytes).filter("NOT kept")
    )
