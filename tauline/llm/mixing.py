"""Mix data sources to target weights using only built-in Spark functions.

Each source's words are packed into fixed-length blocks. Every output shard samples a multinomial
count of blocks from each source. A source's draws are numbered across the shards, mapped through
a keyed permutation of its block indexes, and joined to the blocks by index.

Planning uses only document sizes. The text is shuffled once, when the result is read.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    btrim,
    col,
    collect_list,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tauline.functions.sql import with_sql_columns, double, to_aliased_columns
from tauline.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    get_columns,
    deduplicate_by_id,
    store,
    text_or_empty,
)
from tauline.llm.expressions import let

_SHUFFLE_ROUNDS = 24
_DRAWS_PER_TASK = 50_000


@dataclass(frozen=True)
class MixSettings:
    """Size and layout settings for a data mix.

    The mix contains ``budget`` times the corpus word count and reads each source at most
    ``max_epochs`` times.
    """

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 512
    shard_blocks: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"The budget must not be negative, and epochs and lengths must be positive: {self}"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``sizes`` has ``doc_id``, ``size``, ``source_size`` and ``target`` for every document.
    ``pieces`` lists the document slices in each block: ``shard``, ``slot``, ``offset`` within the
    block, ``epoch``, ``doc_id``, ``first_word`` (zero-based) and ``n_words``.
    """

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` plus ``taken``, the number of words sampled from each document, including repeats."""
        word_counts = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.sizes.join(word_counts, "doc_id", "left").fillna({"taken": 0})

    def blocks(self) -> DataFrame:
        """Return the training sequences as ``shard``, ``slot``, ``source`` and ``text``."""
        pieces = self._with_text(self.pieces).select(
            "piece.*", "document.source", "text"
        )
        text = array_join(
            sort_array(collect_list(struct("offset", "text")))["text"], "\n"
        )
        return pieces.groupBy("shard", "slot", "source").agg(text.alias("text"))

    def excerpts(self) -> DataFrame:
        """Return the mix in the input schema, with one row per contiguous span sampled from a document in an epoch.

        A document that is sampled in full keeps its text byte for byte.
        """
        preceding_words = "sum(n_words) OVER (PARTITION BY doc_id, epoch ORDER BY first_word) - n_words"
        spans = (
            with_sql_columns(
                self.pieces.repartition("doc_id"),
                skipped=f"first_word - ({preceding_words})",
            )
            .groupBy("doc_id", "epoch", "skipped")
            .agg(
                *to_aliased_columns(
                    first_word="min(first_word)", n_words="sum(n_words)"
                )
            )
        )
        excerpt = col("document").withField("text", col("text"))
        return (
            self._with_text(spans).select(excerpt.alias("excerpt")).select("excerpt.*")
        )

    def _with_text(self, pieces: DataFrame) -> DataFrame:
        """Return ``document``, ``piece`` and ``text`` for each piece, splitting each document only once."""

        def extract(words: Column, piece: Column) -> Column:
            part = array_join(
                F.slice(
                    words,
                    piece["first_word"].cast("int") + 1,
                    piece["n_words"].cast("int"),
                ),
                "",
            )
            trimmed = btrim(part, lit(" \t\n\v\f\r"))
            text = when(
                piece["n_words"] == F.size(words), col("document.text")
            ).otherwise(trimmed)
            return struct(piece.alias("piece"), text.alias("text"))

        pieces_by_doc = pieces.groupBy("doc_id").agg(
            collect_list(struct(*pieces.columns)).alias("pieces")
        )
        documents = self.docs.select(
            "doc_id", struct(*get_columns(self.docs)).alias("document")
        )
        spaced_words = regexp_extract_all(
            "document.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        texts = let(
            spaced_words,
            lambda words: transform("pieces", lambda piece: extract(words, piece)),
        )
        return documents.join(pieces_by_doc, "doc_id").select("document", inline(texts))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = array(*(lit(float(weight)) for weight in cycle))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", weights[source_index % len(cycle)])
    )


def permute_index(index: str, size: str, key: str) -> str:
    """Build SQL for a keyed permutation of ``0 .. size - 1`` using swap-or-not (Hoang, Morris and Rogaway, 2012)."""
    partner = f"pmod(pmod(xxhash64({key}, step), {size}) - card, {size})"
    swap = f"if(xxhash64({key}, step, greatest(card, {partner})) < 0, {partner}, card)"
    return f"aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), (card, step) -> {swap})"


def _join_on_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on ``keys`` and ``source``, with null-safe equality on ``source``."""
    join_key = {"source_key": struct("source")}
    joined = left.withColumns(join_key).join(
        right.withColumns(join_key).drop("source"), [*keys, "source_key"], "left"
    )
    return joined.drop("source_key")


def _allocate_source_budgets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per source with its target word count and its ticket range (one ticket per block to draw).

    This is a water-filling allocation: repeatedly redistributing the excess of saturated sources
    converges to a single level of words per unit of weight. That level is the maximum of those
    obtained by saturating each prefix of the sources, ordered by capacity per unit of weight.
    """
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sizes.groupBy("source").agg(
        *to_aliased_columns(source_size="sum(size)", n_docs="count(*)")
    )
    sources = with_sql_columns(
        _join_on_source(sources, weights), weight="greatest(nanvl(weight, 0), 0)"
    )
    sources = with_sql_columns(
        sources, room=f"if(weight > 0, {settings.max_epochs} * source_size, 0)"
    )

    fill_order = "ORDER BY try_divide(room, weight), source"
    remaining_budget = f"{double(settings.budget)} * sum(source_size) OVER () - (sum(room) OVER ({fill_order}) - room)"
    remaining_weight = f"sum(weight) OVER ({fill_order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    sources = with_sql_columns(
        sources, level=f"try_divide({remaining_budget}, {remaining_weight})"
    )
    sources = with_sql_columns(
        sources, target="least(double(room), weight * max(level) OVER ())"
    )

    def count_blocks(n_words: str) -> str:
        return f"(({n_words} + {settings.block_words - 1}) DIV {settings.block_words})"

    sources = with_sql_columns(
        sources, quota="bigint(round(target))", n_blocks=count_blocks("source_size")
    )
    n_draws = f"if(quota > 0, (quota DIV source_size) * n_blocks + {count_blocks('quota % source_size')}, 0)"
    return with_sql_columns(
        with_sql_columns(sources, n_draws=n_draws),
        source_no="row_number() OVER (ORDER BY source)",
        first_ticket="sum(n_draws) OVER (ORDER BY source) - n_draws",
    )


def _pack_documents(
    sizes: DataFrame, sources: DataFrame, n_docs: int, settings: MixSettings
) -> DataFrame:
    """Concatenate each source's documents in a seeded random order and add each one's ``start`` word offset.

    The order is range-partitioned into about ``sqrt(n_docs)`` buckets (``lane``), so no single task
    computes the running sum for a whole source. The result does not depend on the bucket count.
    """
    bucket_bits = max(1, math.isqrt(n_docs).bit_length())
    docs = with_sql_columns(sizes, turn=f"xxhash64({settings.seed}, doc_id)")
    docs = with_sql_columns(docs, lane=f"shiftright(turn, {64 - bucket_bits})")
    buckets = docs.groupBy("source", "lane").agg(F.sum("size").alias("words"))
    buckets = with_sql_columns(
        buckets,
        lane_start="sum(words) OVER (PARTITION BY source ORDER BY lane) - words",
    )
    buckets = _join_on_source(
        buckets, sources.select("source", "source_no", "source_size", "target")
    )
    docs = with_sql_columns(
        docs,
        in_lane="sum(size) OVER (PARTITION BY source, lane ORDER BY turn, doc_id) - size",
    )
    return _join_on_source(docs, buckets, "lane").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "source_no",
        "lane_start + in_lane AS start",
    )


def _sample_shard_counts(
    sources: DataFrame, n_slots: int, settings: MixSettings
) -> DataFrame:
    """Sample a multinomial ``count`` per ``shard`` and ``source_no``. Each slot draws one ticket with replacement."""
    width = settings.shard_blocks
    slots = sources.sparkSession.range(n_slots).selectExpr(
        f"id DIV {width} AS shard",
        f"pmod(xxhash64({settings.seed}, 'slot', id), {max(n_slots, 1)}) AS ticket",
    )
    bins = f"explode(sequence(first_ticket DIV {width}, (first_ticket + n_draws - 1) DIV {width})) AS page"
    ticket_ranges = sources.filter("n_draws > 0").selectExpr(
        "source_no", "first_ticket", "n_draws", bins
    )
    joined = with_sql_columns(slots, page=f"ticket DIV {width}").join(
        ticket_ranges.hint("merge"), "page"
    )
    return (
        joined.filter("ticket - first_ticket BETWEEN 0 AND n_draws - 1")
        .groupBy("shard", "source_no")
        .count()
    )


def _sample_blocks(
    sources: DataFrame, n_slots: int, settings: MixSettings
) -> DataFrame:
    """Return the block assigned to each slot and the number of its ``words`` that are used.

    Sampling noise must not change a source's total, so draws beyond its quota are dropped and any
    shortfall is assigned to random shards. The last draw is truncated to meet the quota exactly.
    """
    seed = settings.seed
    block_size = settings.block_words
    top_up = sources.selectExpr(
        "bigint(NULL) AS shard", "source_no", "n_draws AS count"
    )
    counts = _sample_shard_counts(sources, n_slots, settings).unionByName(top_up)
    counts = with_sql_columns(
        counts,
        begin="sum(count) OVER (PARTITION BY source_no ORDER BY shard NULLS LAST) - count",
    )
    # Repartition explicitly: the counts explode into far more rows, so Spark must not size tasks from them.
    n_tasks = math.ceil((n_slots + 1) / _DRAWS_PER_TASK)
    counts = (
        counts.join(sources, "source_no")
        .filter("begin < n_draws")
        .repartition(n_tasks, "shard", "source_no")
    )

    draws = with_sql_columns(
        counts, draw="explode(sequence(begin, least(begin + count, n_draws) - 1))"
    )
    draws = with_sql_columns(
        draws,
        shard=f"coalesce(shard, pmod(xxhash64({seed}, source, draw), {max(n_slots, 1)}) DIV {settings.shard_blocks})",
        epoch="int(draw DIV n_blocks)",
        turn="draw % n_blocks",
        n_full=f"source_size DIV {block_size}",
    )
    # A source's partial block comes last in every epoch, so the words drawn so far can be derived from `turn`.
    return with_sql_columns(
        with_sql_columns(draws, shuffle_key=f"xxhash64({seed}, source, epoch)"),
        block=f"if(turn < n_full, {permute_index('turn', 'n_full', 'shuffle_key')}, turn)",
        words=f"least({block_size}, quota - epoch * source_size - turn * {block_size})",
        slot=f"row_number() OVER (PARTITION BY shard ORDER BY xxhash64({seed}, draw, source), source_no, draw) - 1",
    ).select("shard", "slot", "source_no", "epoch", "block", "words")


def _join_blocks_to_documents(
    draws: DataFrame, packed: DataFrame, block_size: int
) -> DataFrame:
    """Join the sampled blocks to the documents they overlap, on source and block index."""
    blocks = f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size}))"
    joined = with_sql_columns(packed.filter("size > 0"), block=blocks).join(
        draws.hint("merge"), ["source_no", "block"]
    )
    begin = f"greatest(start, block * {block_size})"
    end = f"least(start + size, block * {block_size} + words)"
    span = to_aliased_columns(
        offset=f"{begin} % {block_size}",
        first_word=f"{begin} - start",
        n_words=f"{end} - {begin}",
    )
    return joined.select("shard", "slot", "epoch", "doc_id", *span).filter(
        "n_words > 0"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of ``docs``, which must have a ``source`` column, using the per-source ``weight`` in ``weights``.

    The budget is allocated in proportion to weight. Whatever a source cannot supply within its
    epoch limit is redistributed among the others in the same way. Each source contributes its
    target, rounded to a whole word, and no word repeats until its entire source has been read. The
    result is deterministic regardless of row order or partitioning; ties are broken by id.

    A null source is treated as a regular source. Sources without a positive weight contribute
    nothing, nor do null or empty texts. Long texts span multiple blocks. Rows are deduplicated by
    id, and null ids are dropped. Other columns pass through, and empty input yields an empty mix.
    """
    docs = deduplicate_by_id(docs)
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    sizes = store(docs.select("doc_id", "source", word_count.alias("size")))
    sources = store(_allocate_source_budgets(sizes, weights, settings))
    n_docs, n_slots = sources.selectExpr(
        "coalesce(sum(n_docs), 0)", "coalesce(sum(n_draws), 0)"
    ).first()
    packed = store(_pack_documents(sizes, sources, n_docs, settings))
    pieces = _join_blocks_to_documents(
        _sample_blocks(sources, n_slots, settings), packed, settings.block_words
    )
    return MixPlan(
        docs, packed.select("doc_id", "size", "source_size", "target"), pieces
    )
