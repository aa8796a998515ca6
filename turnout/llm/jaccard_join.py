"""An exact Jaccard self-join of documents on their word shingles, with signature trees.

In one tree over a whole corpus the OR-combined bitmaps near the root would be full and prune
nothing. So the sets are planted in a forest, in which any two similar sets share a tree; see
:func:`turnout.llm.signature_trees.describe_members`.

Each tree is sorted by size and cut into pages of bounded load. The levels from the pages upwards
are tables, and their dual traversal is a join per level; the levels within a page are built and
traversed by the task that gets a surviving pair of pages. A huge group of near copies is thereby
spread over many tasks, and its pairs are counted in matrices and never become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.common.ranking import with_exclusive_prefix_sum
from turnout.common.skew import skew_join
from turnout.common.storage import materialize
from turnout.llm.columns import let
from turnout.llm.shingles import ShingleSets
from turnout.llm.signature_trees import (
    BITMAP_WORDS,
    LINKS_SCHEMA,
    MEMBER_SCHEMA,
    build_member_signatures,
    join_pages,
)
from turnout.llm.tables import deduplicate_keys, store, exclude_keys
from turnout.operators.network import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.75
MEMBERS_PER_PAGE = 1024

# A member weighs on a page like this many tokens, besides its own.
_MEMBER_LOAD = 512
_FANOUT = 16


def _build_tree_members(
    sets: ShingleSets, copies: DataFrame, threshold: Fraction
) -> DataFrame:
    """One row for each set and each tree that it belongs to.

    Members with the same ``settled`` mark need not be compared; here, as they met in another tree.
    """
    schema = to_arrow_schema(StructType.fromDDL(MEMBER_SCHEMA))

    def describe(shared: Iterable[tuple[np.void, np.ndarray]]) -> pa.Table:
        return pa.Table.from_pylist(
            list(build_member_signatures(shared, threshold)), schema
        )

    described = store(sets.map_shared(describe, MEMBER_SCHEMA).join(copies, "set_id"))
    return (
        described.withColumn("tree", F.explode("trees"))
        .withColumn(
            "earlier_trees", F.filter("trees", lambda other: other < F.col("tree"))
        )
        .withColumn("settled", F.hex(F.array_min("earlier_trees")))
        .drop("trees")
    )


def _signature_aggregates(min_size: str, max_shared: str) -> list[Column]:
    """Aggregates that give a node its signature from those of its boundedly many children."""
    bitmap = F.aggregate(
        F.collect_list("bitmap"),
        F.array_repeat(F.lit(0).cast("bigint"), BITMAP_WORDS),
        lambda combined, one: F.zip_with(combined, one, lambda a, b: a.bitwiseOR(b)),
    )
    one_mark = (F.count("settled") == F.count("*")) & (
        F.min("settled") == F.max("settled")
    )
    return [
        F.when(one_mark, F.min("settled")).alias("settled"),
        bitmap.alias("bitmap"),
        F.max("n_hidden").alias("n_hidden"),
        F.min(min_size).alias("min_size"),
        F.max(max_shared).alias("max_shared"),
    ]


def _build_pages(members: DataFrame, members_per_page: int) -> DataFrame:
    """``(tree, node, members)`` with a signature. A tree's pages have consecutive numbers."""
    loaded = members.withColumn("load", F.size("tokens") + _MEMBER_LOAD)
    placed = with_exclusive_prefix_sum(
        loaded, ["tree", "settled", "size", "set_id"], "load", "before"
    )
    page = F.floor(F.col("before") / (members_per_page * _MEMBER_LOAD))
    member = F.struct("size", *members.drop("size", "tree", "settled").columns)
    return store(
        placed.groupBy("tree", page.alias("node")).agg(
            F.sort_array(F.collect_list(member)).alias("members"),
            *_signature_aggregates("size", "n_shared"),
        )
    )


def _may_link(left: Column, right: Column, threshold: Fraction) -> Column:
    """:func:`turnout.llm.signature_trees.may_link` for nodes that are rows."""
    common = F.zip_with(
        left["bitmap"], right["bitmap"], lambda a, b: F.bit_count(a.bitwiseAND(b))
    )
    by_bits = F.aggregate(
        common, F.least(left["n_hidden"], right["n_hidden"]), lambda a, b: a + b
    )

    def reaches_threshold(overlap: Column) -> Column:
        sizes = F.greatest(left["min_size"], overlap) + F.greatest(
            right["min_size"], overlap
        )
        return (
            overlap * threshold.denominator >= (sizes - overlap) * threshold.numerator
        )

    return let(
        F.least(by_bits, left["max_shared"], right["max_shared"]), reaches_threshold
    )


def _tree_widths(pages: DataFrame) -> DataFrame:
    return pages.groupBy("tree").agg((F.max("node") - F.min("node") + 1).alias("width"))


def _candidate_page_pairs(pages: DataFrame, threshold: Fraction) -> DataFrame:
    """``(tree, left, right)``: the pairs of pages that the traversal of the upper levels leaves."""
    levels = [pages.drop("members")]
    widest = _tree_widths(pages).agg(F.max("width")).first()[0] or 0
    parent = F.floor(F.col("node") / _FANOUT)
    while widest > _FANOUT:
        parents = levels[-1].groupBy("tree", parent.alias("node"))
        levels.append(
            store(parents.agg(*_signature_aggregates("min_size", "max_shared")))
        )
        widest = widest // _FANOUT + 2

    def side(nodes: DataFrame, name: str) -> DataFrame:
        return nodes.select(
            "tree", parent.alias(name), F.struct("*").alias(f"{name}_node")
        )

    def survivors(pairs: DataFrame) -> DataFrame:
        left = F.col("left_node")
        right = F.col("right_node")
        is_open = F.coalesce(left["settled"] != right["settled"], F.lit(True))
        kept = pairs.where(is_open & (left["node"] <= right["node"]))
        kept = kept.where(_may_link(left, right, threshold))
        return kept.select(
            "tree", left["node"].alias("left"), right["node"].alias("right")
        )

    top = levels.pop()
    pairs = survivors(side(top, "left").join(side(top, "right"), "tree"))
    for nodes in reversed(levels):
        pairs = skew_join(pairs, side(nodes, "left"), ["tree", "left"])
        pairs = survivors(skew_join(pairs, side(nodes, "right"), ["tree", "right"]))
    return pairs


def _compare_page_pairs(
    pages: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                join_pages(
                    left.values, None if alone.as_py() else right.values, threshold
                )
                for alone, left, right in zip(*batch.columns)
            ]
            yield pa.concat_batches(found)

    for side in ("left", "right"):
        members = pages.select("tree", "node", "members").toDF(
            "tree", side, f"{side}_members"
        )
        pairs = skew_join(pairs, members, ["tree", side])
    alone = F.col("left") == F.col("right")
    pairs = pairs.select(alone.alias("alone"), "left_members", "right_members")
    return store(pairs.mapInArrow(traverse, LINKS_SCHEMA))


def _find_all_links(
    members: DataFrame, threshold: Fraction, members_per_page: int
) -> DataFrame:
    pages = _build_pages(members, members_per_page)
    return _compare_page_pairs(
        pages, _candidate_page_pairs(pages, threshold), threshold
    )


def _find_spanning_links(
    members: DataFrame, threshold: Fraction, members_per_page: int
) -> DataFrame:
    """Enough of the links to give the same components, without counting through a huge group.

    In wide trees, neighbouring pages are joined first. Whatever that connects is settled, so the
    traversal that follows has only the stragglers left to compare with the group.
    """
    pages = _build_pages(members, members_per_page)
    wide = _tree_widths(pages).where(F.col("width") > _FANOUT)
    if wide.isEmpty():
        return _compare_page_pairs(
            pages, _candidate_page_pairs(pages, threshold), threshold
        )
    neighbours = pages.join(wide, "tree", "left_semi").select(
        "tree", "node", F.explode(F.array("node", F.col("node") + 1))
    )
    first_links = _compare_page_pairs(
        pages, neighbours.toDF("tree", "left", "right"), threshold
    )
    labelled = members.join(_label_components(first_links), "set_id", "left")
    labelled = labelled.withColumn(
        "settled", F.coalesce(F.hex("label"), "settled")
    ).drop("label")
    return first_links.union(_find_all_links(labelled, threshold, members_per_page))


def _label_components(links: DataFrame) -> DataFrame:
    edges = links.select("set_id", "linked_to").toDF("a", "b")
    return connected_components(edges).toDF("set_id", "label")


def _assign_components(
    docs: DataFrame,
    threshold: float,
    words: int,
    find_links: Callable[[DataFrame, Fraction], DataFrame],
) -> DataFrame:
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError(
            "give a threshold above 0 and at most 1, and at least one word"
        )
    share = Fraction(threshold).limit_denominator(1_000_000)
    sets = ShingleSets(docs, words)
    distinct = materialize(
        sets.documents()
        .where(F.col("n_shingles") > 0)
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
    )
    links = find_links(
        _build_tree_members(sets, distinct.drop("first_id"), share), share
    )
    partners = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    classes = materialize(
        distinct.join(partners, "set_id", "left")
        .join(_label_components(links), "set_id", "left")
        .select(
            "set_id",
            "first_id",
            F.coalesce("label", "set_id").alias("label"),
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        )
    )
    names = classes.groupBy("label").agg(F.min("first_id").alias("component_id"))
    joined = skew_join(
        sets.documents(), skew_join(classes, names, "label"), "set_id", "left"
    )
    return joined.withColumns(
        {
            "component_id": F.coalesce("component_id", "doc_id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    words: int = SHINGLE_WORDS,
    members_per_page: int = MEMBERS_PER_PAGE,
) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id, n_links)`` for each ``(doc_id, text)`` row.

    Words are split at ASCII white space, with ASCII letters lower-cased. A document's set is its
    distinct runs of ``words`` words; a shorter text is one run. Two documents link if the Jaccard
    similarity of their sets is at least ``threshold``. ``n_links`` counts a document's partners,
    and ``component_id`` is the smallest id that links lead to, its own included.

    Texts of any length are read whole. A null or wordless text links with nothing. Repeated rows
    are copies that link with each other. A null id keeps its row and names a component only if all
    its ids are null. Other columns are ignored, and an empty table gives an empty result.
    """
    joined = _assign_components(
        docs,
        threshold,
        words,
        partial(_find_all_links, members_per_page=members_per_page),
    )
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    words: int = SHINGLE_WORDS,
    members_per_page: int = MEMBERS_PER_PAGE,
) -> DataFrame:
    """Exactly one row, with all its columns, of each component of :func:`jaccard_join`.

    The row with the smallest id stays, null last; rows that tie are told apart by their content.
    Documents without words belong to no component and all stay.
    """
    find_links = partial(_find_spanning_links, members_per_page=members_per_page)
    joined = _assign_components(docs, threshold, words, find_links).where(
        F.col("n_links") > 0
    )
    linked = materialize(
        joined.groupBy("label", F.struct("doc_id", "text_hash").alias("key")).count()
    )
    first = F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))
    linked = skew_join(
        linked, linked.groupBy("label").agg(first.alias("first")), "label"
    )
    stays = F.col("key") == F.col("first")
    key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    kept = exclude_keys(docs, key, linked.where(~stays).select("key"))
    return deduplicate_keys(
        kept, key, linked.where(stays & (F.col("count") > 1)).select("key")
    )
