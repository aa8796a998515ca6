"""The lower levels of a signature tree, built and traversed within a single task.

A set's signature is a bitmap of its shared shingles. Each node stores the bitwise OR of its
members' bitmaps and their size range, giving an upper bound on the overlap between the members of
two nodes. A dual-tree traversal prunes node pairs whose bound is too low. For each remaining leaf
pair, one matrix product gives the exact overlaps.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa

from turnout.llm.shingles import mix_hash64

BITMAP_WORDS = 64

MEMBER_SCHEMA = (
    "set_id binary, size bigint, n_shared bigint, bitmap array<bigint>, n_hidden bigint, "
    "tokens array<bigint>, weights array<int>, trees array<bigint>"
)
LINKS_SCHEMA = "set_id binary, linked_to binary, n_links bigint"

_BITS = 64 * BITMAP_WORDS
_LEAF_SIZE = 64
_FANOUT = 4


def build_member_signatures(
    sets: Iterable[tuple[np.void, np.ndarray]], threshold: Fraction
) -> Iterator[dict]:
    """Yield the signature and tree IDs of each set with enough shared shingles to match another.

    Trees are assigned by prefix filtering. The entire overlap of two similar sets lies in the
    suffix starting at their rarest common token. A set is therefore assigned to the anchor's tree
    for every token with enough suffix weight, so every similar pair shares at least one tree.
    ``n_hidden`` counts the shingles lost to bit collisions within the set's bitmap.
    """
    for set_id, tokens in sets:
        size = int(set_id["size"])
        weights = tokens["weight"]
        suffix_sums = weights[::-1].cumsum(dtype=np.int64)[::-1]
        in_prefix = suffix_sums * threshold.denominator >= size * threshold.numerator
        if not in_prefix[0]:
            continue
        shingle_ids = np.repeat(tokens["token"] + suffix_sums, weights) - np.arange(
            suffix_sums[0], 0, -1
        )
        bits = np.zeros(_BITS, bool)
        bits[
            (mix_hash64(mix_hash64(shingle_ids.view(np.uint64))) >> np.uint64(32))
            % _BITS
        ] = True
        yield {
            "set_id": set_id.tobytes(),
            "size": size,
            "n_shared": suffix_sums[0],
            "bitmap": np.packbits(bits).view(np.int64),
            "n_hidden": suffix_sums[0] - bits.sum(),
            "tokens": tokens["token"].copy(),
            "weights": weights.copy(),
            "trees": np.unique(tokens["anchor"][in_prefix]),
        }


class _IncidenceMatrix:
    """A boolean matrix with one row per list and one column per distinct value."""

    def __init__(self, lists: pa.ListArray, weights: np.ndarray):
        self._values, columns = np.unique(
            lists.flatten().to_numpy(), return_inverse=True
        )
        self._matrix = np.zeros((len(lists), len(self._values)), bool)
        self._matrix[np.arange(len(lists)).repeat(lists.value_lengths()), columns] = (
            True
        )
        self._weights = np.zeros(len(self._values))
        self._weights[columns] = weights

    def overlaps(self, other: _IncidenceMatrix) -> np.ndarray:
        """Return the pairwise weighted overlaps between the rows of this matrix and ``other``."""
        _, self_columns, other_columns = np.intersect1d(
            self._values, other._values, assume_unique=True, return_indices=True
        )
        weighted = self._matrix[:, self_columns] * self._weights[self_columns]
        return weighted @ other._matrix[:, other_columns].astype(float).T


@dataclass(eq=False)
class Node:
    """The combined signature of the members in ``rows``. ``max_shared`` caps their shared size."""

    members: pa.StructArray
    rows: slice
    bitmap: int
    n_hidden: int
    min_size: int
    max_shared: int
    children: Sequence[Node] = ()

    @cached_property
    def tokens(self) -> _IncidenceMatrix:
        members = self.members[self.rows]
        return _IncidenceMatrix(
            members.field("tokens"), members.field("weights").flatten().to_numpy()
        )

    @cached_property
    def earlier_trees(self) -> _IncidenceMatrix:
        return _IncidenceMatrix(
            self.members[self.rows].field("earlier_trees"), np.ones(1)
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return self.members[self.rows].field("size").to_numpy()


def build_tree(members: pa.StructArray, rows: slice) -> Node:
    """Build a signature tree over ``members[rows]``, which must be sorted by size."""
    n_members = rows.stop - rows.start
    if n_members <= _LEAF_SIZE:
        leaf_members = members[rows]
        bitmaps = (
            leaf_members.field("bitmap")
            .flatten()
            .to_numpy()
            .reshape(n_members, BITMAP_WORDS)
        )
        return Node(
            members,
            rows,
            bitmap=int.from_bytes(np.bitwise_or.reduce(bitmaps).tobytes(), "little"),
            n_hidden=int(leaf_members.field("n_hidden").to_numpy().max()),
            min_size=int(leaf_members.field("size").to_numpy().min()),
            max_shared=int(leaf_members.field("n_shared").to_numpy().max()),
        )
    step = max(-(-n_members // _FANOUT), _LEAF_SIZE)
    children = [
        build_tree(members, slice(start, min(start + step, rows.stop)))
        for start in range(rows.start, rows.stop, step)
    ]
    return Node(
        members,
        rows,
        bitmap=reduce(operator.or_, (child.bitmap for child in children)),
        n_hidden=max(child.n_hidden for child in children),
        min_size=min(child.min_size for child in children),
        max_shared=max(child.max_shared for child in children),
        children=children,
    )


def may_be_similar(left: Node, right: Node, threshold: Fraction) -> bool:
    """Return whether the upper bound on the nodes' Jaccard similarity reaches the threshold."""
    bitmap_bound = (left.bitmap & right.bitmap).bit_count() + min(
        left.n_hidden, right.n_hidden
    )
    overlap = min(bitmap_bound, left.max_shared, right.max_shared)
    union = max(left.min_size, overlap) + max(right.min_size, overlap) - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


def leaf_pairs(
    left: Node, right: Node, threshold: Fraction
) -> Iterator[tuple[Node, Node]]:
    """Yield candidate leaf pairs from a dual-tree traversal, pruning by signature."""
    if not may_be_similar(left, right, threshold):
        return
    if not left.children and not right.children:
        yield left, right
        return
    if left is right:
        pairs = combinations_with_replacement(left.children, 2)
    else:
        pairs = product(left.children or [left], right.children or [right])
    for pair in pairs:
        yield from leaf_pairs(*pair, threshold)


def _exact_similarity_matrix(
    left: Node, right: Node, threshold: Fraction
) -> np.ndarray:
    """Return a mask of two leaves' similar pairs, counting each only in its first common tree."""
    is_first_common_tree = left.earlier_trees.overlaps(right.earlier_trees) == 0
    if not is_first_common_tree.any():
        return is_first_common_tree
    overlap = left.tokens.overlaps(right.tokens).astype(np.int64)
    union = left.sizes[:, None] + right.sizes - overlap
    return is_first_common_tree & (
        overlap * threshold.denominator >= union * threshold.numerator
    )


def _component_representatives(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each row's connected component, or -1 for isolated rows.

    ``adjacency`` must be symmetric.
    """
    labels = np.full(len(adjacency), -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def join_pages(
    left: pa.StructArray, right: pa.StructArray | None, threshold: Fraction
) -> pa.RecordBatch:
    """Run a similarity join of two pages, or a self-join of ``left`` if ``right`` is None.

    Return one row per matched member rather than per pair. ``linked_to`` is the representative of
    its connected component within this join, and ``n_links`` counts the documents in the sets that
    it matches directly.
    """
    members = left if right is None else pa.concat_arrays([left, right])
    left_tree = build_tree(members, slice(0, len(left)))
    right_tree = (
        left_tree
        if right is None
        else build_tree(members, slice(len(left), len(members)))
    )
    adjacency = np.zeros((len(members), len(members)), bool)
    for leaf_a, leaf_b in leaf_pairs(left_tree, right_tree, threshold):
        similar = _exact_similarity_matrix(leaf_a, leaf_b, threshold)
        adjacency[leaf_a.rows, leaf_b.rows], adjacency[leaf_b.rows, leaf_a.rows] = (
            similar,
            similar.T,
        )
    np.fill_diagonal(adjacency, False)

    representatives = _component_representatives(adjacency)
    set_ids = members.field("set_id")
    matched = np.flatnonzero(representatives >= 0)
    return pa.record_batch(
        {
            "set_id": set_ids.take(matched),
            "linked_to": set_ids.take(representatives[matched]),
            "n_links": adjacency[matched] @ members.field("n_copies").to_numpy(),
        }
    )
