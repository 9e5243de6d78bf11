"""Exact Jaccard self-join on word shingles, using the size-aware algorithm (Deng, Tao and Li, 2018).

Two similar sets share at least two elements in their prefixes, which hold each set's rarest elements.
Light sets, those below a size boundary, enumerate the two-element subsets of their prefix and join
on them. Heavy sets scan the posting lists of the shingles in their prefix. The boundary is chosen
to minimize the estimated total cost. Every candidate pair is then verified against the full
sets.

Two optimizations keep the cost linear for large clusters. Interchangeable documents are collapsed
into one equivalence class before the join. When computing connected components, each posting list is
first compared with a single central member, and sets connected by that pass are not compared again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.functions.sql import with_sql_columns, to_aliased_columns
from tauline.llm.components import connected_components
from tauline.llm.corpus import store, exclude_documents
from tauline.llm.shingles import SHARD_BYTES, build_shingle_sets
from tauline.operators.skew import lookup

_SUBSET_SIZE = 2
# Storing and shuffling one posting costs about as much as this many comparisons within a posting list.
_ENTRY_COST = 16
_ENTRY_COLUMNS = ("part", "id", "size", "reach", "lead")


def _is_similar(overlap: str, size: str, other_size: str, percent: int) -> str:
    return f"100L * ({overlap}) >= {percent}L * (bigint({size}) + {other_size} - ({overlap}))"


def _sum_over_prefix(term: str) -> str:
    """Build SQL that sums ``term`` over the prefix. It can use ``place`` (position) and ``bits`` (log2 list length)."""
    return f"aggregate(transform(slice(spread, 1, n_prefix), (bits, place) -> {term}), 0D, (a, b) -> a + b)"


def _estimate_band_costs(classes: DataFrame) -> DataFrame:
    """Estimate the light and heavy cost of each power-of-two size band from its postings and comparisons.

    A subset's posting list holds only a fraction of the sets containing its rarer shingle. That fraction
    is measured on each set's first subset. For near-duplicates it is close to 1, so subsets save nothing.
    """
    totals = to_aliased_columns(
        **{
            name: f"sum({name})"
            for name in ("n_prefix", "n_subsets", "list_meetings", "subset_meetings")
        }
    )
    group_keys = to_aliased_columns(
        band="shiftleft(1L, int(log2(size)))",
        first="shared[0]",
        second="get(shared, 1)",
    )
    by_subset = classes.groupBy(*group_keys).agg(
        *to_aliased_columns(n_sets="double(count(*))"), *totals
    )
    pair_counts = to_aliased_columns(
        on_shingle="pow(sum(n_sets), 2)", on_subset="sum(n_sets * n_sets)"
    )
    by_shingle = by_subset.groupBy("band", "first").agg(*pair_counts, *totals)
    bands = by_shingle.groupBy("band").agg(
        *to_aliased_columns(share="sum(on_subset) / sum(on_shingle)"), *totals
    )
    light_cost = f"{_ENTRY_COST} * n_subsets + share * subset_meetings"
    heavy_cost = f"{_ENTRY_COST} * n_prefix + list_meetings"
    return bands.selectExpr("band", light_cost, heavy_cost)


def choose_size_boundary(costs: list[tuple[int, float, float]]) -> int:
    """Return the light/heavy boundary with the lowest cost, given ``(min size, light cost, heavy cost)`` per band."""
    boundaries = [0, *(2 * size for size, _, _ in sorted(costs))]
    return min(
        boundaries,
        key=lambda boundary: sum(
            light if size < boundary else heavy for size, light, heavy in costs
        ),
    )


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for the Jaccard self-join.

    ``members`` has ``doc_id``, ``n_shingles`` and ``class_id`` for every document. Documents in an
    equivalence class have the same shingle count and differ only in shingles that occur nowhere else.
    They match each other and the same other documents, so the smallest id represents them in
    ``classes``, with its ``size`` and ``shared`` shingles. Sets of size ``boundary`` or more are heavy.
    """

    members: DataFrame
    classes: DataFrame
    percent: int
    boundary: int

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        percent: int = 75,
        shingle_words: int = 5,
        shard_bytes: int = SHARD_BYTES,
    ) -> JaccardJoin:
        """Prepare a join that matches documents with a Jaccard similarity of at least ``percent`` percent."""
        if not 50 < percent <= 100 or shingle_words < 1:
            raise ValueError(
                f"percent must be 51 to 100 and shingle_words positive, not {percent}, {shingle_words}"
            )
        prefix_length = f"array_size(shared) - int(({percent}L * size + 99) DIV 100) + {_SUBSET_SIZE}"
        sets = with_sql_columns(
            build_shingle_sets(docs, shingle_words, percent, shard_bytes),
            n_shared="array_size(shared)",
        )
        sets = with_sql_columns(
            sets, n_prefix=f"greatest(least({prefix_length}, n_shared), 0)"
        )
        matches_within_class = _is_similar("n_shared", "size", "size", percent)
        derived_columns = to_aliased_columns(
            kind=f"if(n_shared > 0 AND {matches_within_class}, struct(size, xxhash64(shared), xxhash64(size, shared)), NULL)",
            centrality="try_divide(aggregate(spread, xxhash64(doc_id) / pow(2, 64), (a, b) -> a + b), size)",
            n_subsets="n_prefix * (n_prefix - 1D) / 2",
            list_meetings=_sum_over_prefix("pow(2, bits)"),
            subset_meetings=_sum_over_prefix("pow(2, bits) * (n_prefix - place - 1)"),
        )
        sets = store(
            sets.select("doc_id", "size", "shared", "n_prefix", *derived_columns)
        )

        groupable = sets.filter("kind IS NOT NULL").select("doc_id", "size", "kind")
        representatives = store(
            groupable.groupBy("kind").agg(F.min("doc_id").alias("class_id"))
        )
        singletons = sets.filter("kind IS NULL").selectExpr(
            "doc_id", "size", "doc_id AS class_id"
        )
        members = (
            lookup(groupable, representatives, ["kind"])
            .drop("kind")
            .unionByName(singletons)
        )
        members = store(
            members.selectExpr("doc_id", "bigint(size) AS n_shingles", "class_id")
        )
        duplicate_ids = members.filter("class_id < doc_id").select("doc_id")
        classes = store(
            lookup(
                sets.filter("n_prefix > 0").drop("kind"),
                duplicate_ids,
                ["doc_id"],
                "left_anti",
            )
        )
        boundary = choose_size_boundary(_estimate_band_costs(classes).collect())
        return cls(
            members, classes.withColumnRenamed("doc_id", "id"), percent, boundary
        )

    def links(self) -> DataFrame:
        """Return every matching pair of classes as ``id`` < ``other_id``, with their ``jaccard`` similarity.

        A cluster of distinct near-duplicates has quadratically many pairs; :meth:`components` avoids listing them.
        """
        matches = self._verified(
            self._candidates(with_sql_columns(self._postings(), part="id"))
        )
        return matches.selectExpr(
            "least(id, other_id) AS id", "greatest(id, other_id) AS other_id", "jaccard"
        )

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest id in each connected component."""
        postings = store(self._postings())
        partial_components = connected_components(
            self._verified(self._central_pairs(postings)).drop("jaccard")
        )
        postings = with_sql_columns(
            lookup(postings, partial_components.toDF("id", "root"), ["id"]),
            part="coalesce(root, id)",
        )
        cross_edges = self._verified(self._candidates(postings.drop("root"))).drop(
            "jaccard"
        )
        roots = connected_components(cross_edges.union(partial_components)).toDF(
            "class_id", "root"
        )
        labelled = lookup(self.members, roots, ["class_id"])
        return labelled.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, class_id) AS component_id",
            "class_id",
        )

    def _postings(self) -> DataFrame:
        """Build the inverted index: one row per set ``id`` and ``key``, which is a subset or a single shingle.

        ``hits`` is the number of common elements implied by a match on that key. ``reach`` is an upper bound
        on the overlap, assuming these are the pair's first common elements. They are not the first if both
        postings have the same ``lead``, the element immediately before the key.
        """
        sets = with_sql_columns(
            self.classes,
            prefix="slice(shared, 1, n_prefix)",
            n_shared="array_size(shared)",
        ).drop("shared")
        remaining_prefix = "slice(prefix, place + 2, n_prefix)"
        subsets = (
            f"flatten(transform(prefix, (first, place) -> transform({remaining_prefix}, (second, gap) ->"
            " named_struct('place', place + gap + 1, 'key', xxhash64(first, second), 'lead', get(prefix, place - 1)))))"
        )
        subset_postings = sets.filter(f"size < {self.boundary}").selectExpr(
            "*", f"inline({subsets})", f"{_SUBSET_SIZE} AS hits"
        )
        # Also index light sets that are large enough to match a heavy set, so that heavy sets can find them.
        shingle_postings = sets.filter(f"100L * size >= {self.percent * self.boundary}")
        shingle_postings = shingle_postings.selectExpr(
            "*", "posexplode(prefix) AS (place, key)", "1 AS hits"
        )
        shingle_postings = with_sql_columns(
            shingle_postings, lead="get(prefix, place - 1)"
        )
        max_overlap = "n_shared - place - 1 + hits AS reach"
        return subset_postings.unionByName(shingle_postings).selectExpr(
            "key", "lead", "hits", "id", "size", "centrality", max_overlap
        )

    def _may_link(self) -> str:
        return _is_similar(
            "least(reach, other_reach)", "size", "other_size", self.percent
        )

    def _central_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each set with the center of each of its posting lists: the member with the most frequent shingles."""
        center_aggs = {
            f"other_{name}": f"max_by({name}, centrality)"
            for name in ("id", "size", "reach")
        }
        centers = (
            postings.groupBy("key")
            .agg(*to_aliased_columns(length="count(*)", **center_aggs))
            .filter("length > 1")
        )
        pairs = lookup(postings, store(centers), ["key"], "inner")
        return (
            pairs.filter(f"id != other_id AND {self._may_link()}")
            .select("id", "other_id")
            .distinct()
        )

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs from different ``part``s that share a key and pass the positional filter.

        The larger set of a pair is the probe side. The smaller is indexed only under keys early enough
        in its prefix to match a set of its own size. Each posting list is joined part by part, so
        postings in the same part are never compared, however many there are.
        """
        cross_part_keys = (
            postings.groupBy("key")
            .agg(*to_aliased_columns(mixed="min(part) < max(part)"))
            .filter("mixed")
            .select("key")
        )
        postings = store(
            lookup(
                postings.drop("centrality"),
                store(cross_part_keys),
                ["key"],
                "left_semi",
            )
        )
        indexed = postings.filter(_is_similar("reach", "size", "size", self.percent))
        indexed = indexed.select(
            "key",
            *to_aliased_columns(**{f"other_{name}": name for name in _ENTRY_COLUMNS}),
        )
        common_lead = "if(count(other_lead) = count(*) AND min(other_lead) = max(other_lead), min(other_lead), NULL)"
        best_case_aggs = to_aliased_columns(
            other_size="min(other_size)",
            other_reach="max(other_reach)",
            other_lead=common_lead,
        )
        part_bounds = store(indexed.groupBy("key", "other_part").agg(*best_case_aggs))

        candidate_filter = f"{self._may_link()} AND coalesce(lead != other_lead, true)"
        probes = postings.filter(f"hits = {_SUBSET_SIZE} OR size >= {self.boundary}")
        probes = probes.join(part_bounds.hint("merge"), "key").filter(
            "part != other_part AND size >= other_size"
        )
        probes = probes.filter(candidate_filter).drop(
            "other_size", "other_reach", "other_lead"
        )
        pairs = probes.join(indexed.hint("merge"), ["key", "other_part"])
        pairs = pairs.filter(
            f"(size > other_size OR size = other_size AND id > other_id) AND {candidate_filter}"
        )
        return pairs.select("id", "other_id").distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``id`` and ``other_id`` pairs that meet the threshold, with their ``jaccard`` similarity."""
        sets = self.classes.select("id", "size", "shared")
        with_other_set = lookup(
            store(pairs),
            sets.toDF("other_id", "other_size", "other_shared"),
            ["other_id"],
            "inner",
        )
        # Explode a one-element array so Spark does not compute the overlap twice, in the filter and the projection.
        overlap = "explode(array(array_size(array_intersect(shared, other_shared))))"
        with_overlap = with_sql_columns(
            with_other_set.join(sets.hint("merge"), "id"), common=overlap
        )
        matches = with_overlap.filter(
            _is_similar("common", "size", "other_size", self.percent)
        )
        return matches.selectExpr(
            "id", "other_id", "common / (bigint(size) + other_size - common) AS jaccard"
        )


def find_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for every document.

    Two documents match when the intersection of their shingle sets is at least ``percent`` percent of
    the union (inclusive). ``component_id`` is the smallest id in the connected component of matches.

    A text shorter than one shingle yields a single shingle. Null, empty and blank texts have no shingles
    and never match. Long texts are not truncated. Rows are deduplicated by id, rows with a null id
    are dropped, extra columns are ignored, and empty input produces empty output.
    """
    return JaccardJoin.prepare(docs, percent, shingle_words).components()


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Keep the smallest id in each component from :func:`find_near_duplicates`, plus any rows with a null id."""
    return exclude_documents(
        docs,
        find_near_duplicates(docs, percent, shingle_words).filter(
            "component_id < doc_id"
        ),
    )
