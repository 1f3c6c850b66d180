"""Exact Jaccard similarity self-join on word shingles, using prefix filtering on token combinations.

Two similar sets must overlap in their rarest shingles. `shingle_order` sorts each set rarest first,
and `prefix_signatures` generates signatures from its prefix. Sets that share a signature are
candidate pairs, and every match is verified against the full sets. Identical sets are indexed only once.

When computing connected components, sets already known to be in the same component are never
compared. This keeps the cost close to linear for large clusters of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from rollbook.functions.sql import with_optimizer_barrier, exprs
from rollbook.llm.columns import unwrap, wrap
from rollbook.llm.prefix_signatures import signatures
from rollbook.llm.shingle_order import ordered_shingles
from rollbook.llm.tasks import flat_map
from rollbook.plans.components import connected_components
from rollbook.plans.frames import union_all
from rollbook.plans.joins import broadcast_if_small, lookup
from rollbook.plans.lineage import checkpoint, releasing_shuffles, scratch_tables
from rollbook.plans.ordering import top_n_rows_per_group

Materializer = Callable[[DataFrame], DataFrame]

_POSTING = ("signature", "node", "size", "remaining")
_TILE_POSTINGS = 512
_SKETCH_WORDS = 4
# Another pivot pass is worthwhile only if many pairs are unresolved and the last pass at least halved them.
_FEW_PAIRS_PER_POSTING = 16
_WORTHWHILE_PROGRESS = 0.5


@dataclass(frozen=True)
class Similarity:
    """Documents match if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Shingles with a document frequency above the first of `class_bounds` are indexed in pairs, those above
    the second in triples, and so on. The bounds affect only the number of candidates, not the result.
    """

    width: int = 5
    threshold: Fraction = Fraction(3, 4)
    class_bounds: tuple[int, ...] = (64, 65536)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator()
        )
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    def reached(self, overlap: str, size: str, other_size: str) -> str:
        """Return an integer-only SQL predicate for whether the given overlap and set sizes meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"{numerator + denominator}L * {overlap} >= {numerator}L * ({size} + {other_size})"


def similar_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for every row.

    `component_id` is the smallest id in the row's connected component. Texts are compared without
    truncation, with A-Z lowercased. A text shorter than the shingle width forms one shingle; a null or
    blank text has none and matches nothing. Matching uses only the text, so duplicate rows share a
    component, and `component_id` is null only if all ids in the component are null. Other columns are
    ignored. Empty input returns an empty result.
    """
    return _assign_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row with the smallest id per `similar_groups` component, with all columns unchanged."""
    members = (
        _assign_groups(docs, similarity)
        .where("component_size > 1")
        .groupBy("doc_id", "text_hash")
    )
    keep_flags = members.agg(
        *exprs("bool_or(is_first) AS one_stays", "bool_and(is_first) AS all_stay")
    )
    duplicates = checkpoint(
        keep_flags.where("NOT all_stay").selectExpr(
            "doc_id AS loser", "text_hash AS loser_hash", "one_stays"
        )
    )
    rows = wrap(docs, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    joined = rows.join(
        broadcast_if_small(duplicates),
        expr("doc_id <=> loser AND text_hash = loser_hash"),
        "left",
    )
    deduplicated = joined.where("one_stays IS NULL").select("carried")
    if not duplicates.where("one_stays").isEmpty():
        representatives = top_n_rows_per_group(
            joined.where("one_stays"), "doc_id, text_hash", ["doc_id"], 1
        )
        deduplicated = deduplicated.union(representatives.select("carried"))
    return unwrap(deduplicated)


def similar_pairs(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return matching pairs as `doc_id`, `other_id` and their Jaccard `similarity`.

    Among rows with identical sets, the smallest id is the representative and the others pair only with it.
    Each matching pair of representatives is listed once. Edge cases are handled as in `similar_groups`.
    Prefer that function for large near-duplicate clusters, where the number of pairs grows quadratically.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        rows, nodes, postings = _build_index(docs, similarity, materialize)
        signature_counts = (
            postings.groupBy("signature")
            .agg(expr("count(*) AS sets"))
            .where("sets > 1")
        )
        candidates = lookup(postings, signature_counts, "signature").selectExpr(
            "*", "node AS root", "true AS outside"
        )
        edges = _verify(
            materialize(_candidate_pairs(candidates, rows, similarity)),
            rows,
            similarity,
        )
        duplicates = lookup(rows.where("digest IS NOT NULL"), nodes, "digest").where(
            "row <> node"
        )
        representative_pairs = edges.selectExpr("inline(array(ids))", "similarity")
        return checkpoint(
            representative_pairs.union(
                duplicates.selectExpr("doc_id", "first.doc_id", "1D")
            )
        )


def _build_index(
    docs: DataFrame, similarity: Similarity, materialize: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the ordered shingle set of each `row`, one `node` per distinct set that may match, and their postings."""
    ordered = ordered_shingles(
        docs, similarity.width, similarity.threshold, similarity.class_bounds
    )
    with releasing_shuffles(docs.sparkSession):
        rows = materialize(ordered.withColumn("row", monotonically_increasing_id()))
    first_expr = (
        "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash, row)) AS first"
    )
    distinct_sets = (
        rows.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*exprs(first_expr, "count(*) AS copies"))
    )
    nodes = materialize(distinct_sets.selectExpr("*", "first.row AS node"))
    return (
        rows,
        nodes,
        materialize(_postings(_sets_for_nodes(nodes.select("node"), rows), similarity)),
    )


def _assign_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return checkpointed component assignments with `text_hash`. `is_first` marks each component's representative."""
    with scratch_tables(docs.sparkSession) as materialize:
        rows, nodes, postings = _build_index(docs, similarity, materialize)
        nodes_with_roots = _with_roots(
            nodes, _find_components(postings, rows, similarity, materialize)
        )
        components = nodes_with_roots.groupBy("root").agg(
            *exprs("min(first) AS first", "sum(copies) AS members")
        )
        component_by_digest = lookup(
            nodes_with_roots.select("digest", "root"), components, "root"
        )
        assigned = lookup(
            rows.where("digest IS NOT NULL"), component_by_digest, "digest"
        )
        return checkpoint(
            union_all([assigned, rows.where("digest IS NULL")]).selectExpr(
                "doc_id",
                "text_hash",
                "size AS n_shingles",
                "coalesce(first.doc_id, doc_id) AS component_id",
                "coalesce(members, 1) AS component_size",
                "coalesce(first.row = row, true) AS is_first",
            )
        )


def _postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the inverted index, with one row per signature of each set."""

    def index_batch(
        nodes: pa.Array, sizes: pa.Array, shingles: pa.Array, class_ends: pa.Array
    ) -> tuple:
        records = zip(shingles, class_ends.to_pylist(), sizes.to_pylist())
        signature_lists = [
            list(
                signatures(
                    shared_shingles.values.to_numpy().tolist(),
                    ends,
                    size,
                    similarity.threshold,
                ).items()
            )
            for shared_shingles, ends, size in records
        ]
        return nodes, sizes, signature_lists

    output_schema = "node bigint, size bigint, found array<struct<signature: bigint, remaining: bigint>>"
    indexed = flat_map(
        sets.select("node", "size", "shingles", "class_ends"),
        index_batch,
        output_schema,
    )
    return indexed.selectExpr("node", "size", "inline(found)")


def _find_components(
    postings: DataFrame,
    rows: DataFrame,
    similarity: Similarity,
    materialize: Materializer,
) -> DataFrame:
    """Return the component `root` of every `node` connected to a lower-numbered node.

    Each pass picks the set most likely to match as each signature's pivot, compares it with the others
    and removes it. A signature is resolved once all its sets are in one component. When few pairs remain
    or progress slows, all remaining pairs are checked, so no edge between components is missed.
    """

    def merge_components(roots: DataFrame, pairs: DataFrame) -> DataFrame:
        return connected_components(
            _verify(materialize(pairs), rows, similarity).select("a", "b").union(roots)
        )

    unresolved = postings.selectExpr("*", "node AS root", "true AS outside")
    roots = unresolved.select("node", "root").limit(0)
    pair_limit = _FEW_PAIRS_PER_POSTING * postings.count()
    prev_count = math.inf
    pair_count = math.inf
    while pair_limit < pair_count <= _WORTHWHILE_PROGRESS * prev_count:
        pivot_pairs = materialize(_match_pivots(unresolved, similarity))
        roots = merge_components(roots, _prune_pairs(pivot_pairs, similarity))
        unresolved = materialize(
            _unresolved_postings(_with_roots(pivot_pairs.select(*_POSTING), roots))
        )
        prev_count = pair_count
        pair_count = (
            unresolved.where("outside").selectExpr("coalesce(sum(sets), 0)").first()[0]
        )
    return (
        merge_components(roots, _candidate_pairs(unresolved, rows, similarity))
        if pair_count
        else roots
    )


def _match_pivots(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Join each posting to its signature's pivot as `other`. Drop the pivots and any postings that cannot match."""
    signature_stats = postings.groupBy("signature").agg(
        *exprs(
            "min(struct(NOT outside AS inside, size / remaining AS handicap, node, root, size, remaining)) AS other",
            "min(size) AS smallest",
            "max(remaining) AS most",
            # The smaller set of a matching pair must have enough remaining shingles to match a set of its own size.
            f"count(*) > 1 AND bool_or({similarity.reached('remaining', 'size', 'size')}) AS hopeful",
        )
    )
    can_match = f"node <> other.node AND {similarity.reached('least(remaining, most)', 'size', 'smallest')}"
    return (
        lookup(postings, signature_stats.where("hopeful"), "signature")
        .where(can_match)
        .select(*_POSTING, "root", "other")
    )


def _unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep signatures spanning multiple components, count their `sets`, and flag postings `outside` the largest."""
    by_signature = postings.groupBy("signature", "root").count().groupBy("signature")
    signature_stats = by_signature.agg(
        *exprs(
            "max(struct(count, root)).root AS largest",
            "sum(count) AS sets",
            "count(*) AS groups",
        )
    )
    unresolved = lookup(postings, signature_stats.where("groups > 1"), "signature")
    return unresolved.selectExpr(
        *_POSTING, "root", "sets", "root <> largest AS outside"
    )


def _candidate_pairs(
    postings: DataFrame, rows: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each signature's `outside` postings with all its other postings, salting long posting lists into tiles.

    This join produces many pairs that are similar but below the threshold, so they are filtered by sketch right away.
    """
    num_tiles = f"ceil(sets / {_TILE_POSTINGS})"
    with_sketches = checkpoint(
        lookup(
            postings, _sketches(_sets_for_nodes(postings.select("node"), rows)), "node"
        )
    )
    salted = with_sketches.selectExpr("*", f"pmod(xxhash64(node), {num_tiles}) AS tile")
    other_expr = "struct(node, root, size, remaining, shared, sketch) AS other"
    replicated = with_sketches.where("outside").selectExpr(
        "signature", f"explode(sequence(0L, {num_tiles} - 1)) AS tile", other_expr
    )

    hamming_distance = " + ".join(
        f"bit_count(sketch[{word}] ^ other.sketch[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    can_match = similarity.reached(
        f"((shared + other.shared - ({hamming_distance})) DIV 2)", "size", "other.size"
    )
    candidates = lookup(salted, replicated, ["signature", "tile"]).where(
        "NOT outside OR node < other.node"
    )
    return _prune_pairs(candidates.where(can_match), similarity)


def _sketches(sets: DataFrame) -> DataFrame:
    """Sketch each set by flipping one bit per `shared` shingle. Hamming distance lower-bounds symmetric difference."""
    word_exprs = (
        f"aggregate(filter(shingles, one -> pmod(shiftright(one, 6), {_SKETCH_WORDS}) = {word}),"
        " 0L, (bits, one) -> bits ^ shiftleft(1L, int(one & 63)))"
        for word in range(_SKETCH_WORDS)
    )
    return sets.selectExpr(
        "node", "size(shingles) AS shared", f"array({', '.join(word_exprs)}) AS sketch"
    )


def _prune_pairs(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return distinct (`node`, `other`) pairs in different components with enough remaining shingles to match."""
    can_match = similarity.reached(
        "least(remaining, other.remaining)", "size", "other.size"
    )
    return (
        candidates.where(f"root <> other.root AND {can_match}")
        .selectExpr("node", "other.node AS other")
        .distinct()
    )


def _verify(pairs: DataFrame, rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs whose full sets meet the threshold, as nodes `a` and `b` with `ids` and `similarity`."""
    endpoints = pairs.selectExpr("explode(array(node, other)) AS node")
    sets = _sets_for_nodes(endpoints, rows).select("node", "doc_id", "size", "shingles")
    joined = lookup(
        lookup(pairs, sets, "node"),
        sets.toDF("other", "other_id", "other_size", "other_shingles"),
        "other",
    )
    with_overlap = joined.selectExpr(
        "*",
        f"{with_optimizer_barrier('size(array_intersect(shingles, other_shingles))')} AS overlap",
    )
    return with_overlap.where(
        similarity.reached("overlap", "size", "other_size")
    ).selectExpr(
        "node AS a",
        "other AS b",
        "(doc_id, other_id) AS ids",
        "overlap / (size + other_size - overlap) AS similarity",
    )


def _sets_for_nodes(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("row", "node").join(
        broadcast_if_small(nodes), "node", "semi"
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup(rows, roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
