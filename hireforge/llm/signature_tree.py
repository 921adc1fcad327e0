"""Find similar pairs among a bounded number of sets by dual traversal of signature trees.

A leaf stores one set's token bitmap and size. An internal node stores the bitwise OR of its descendants' bitmaps and
the range of their sizes. The intersection of two nodes' bitmaps is an upper bound on the overlap of any two sets below
them, so a node pair whose bound is too small is pruned along with its subtrees.

Every token that occurs in two or more sets has a dedicated bit, so at the leaves the bound is the exact overlap.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from hireforge.llm.arrays import distinct, find, is_run_start, segment_ids

_WORDS_PER_STEP = 1 << 19
_SIZE_SENTINEL = 1 << 40
_ROOT = 1


class SimilarPairs(NamedTuple):
    """Pairs of set indices and the number of tokens each pair shares."""

    left: np.ndarray
    right: np.ndarray
    shared: np.ndarray


class SignatureTree:
    """A complete binary tree over the sets indexed by `members`. The children of node `n` are `2n` and `2n + 1`."""

    def __init__(
        self, bitmaps: np.ndarray, sizes: np.ndarray, members: np.ndarray, depth: int
    ) -> None:
        self._members = members
        self._first_leaf = 1 << depth
        self.bitmaps = np.zeros((2 << depth, bitmaps.shape[1]), np.uint64)
        self.smallest = np.full(2 << depth, _SIZE_SENTINEL)
        self.largest = np.zeros(2 << depth, np.int64)
        leaves = slice(self._first_leaf, self._first_leaf + len(members))
        self.bitmaps[leaves] = bitmaps[members]
        self.smallest[leaves] = self.largest[leaves] = sizes[members]
        for nodes, combine in (
            (self.bitmaps, np.bitwise_or),
            (self.smallest, np.minimum),
            (self.largest, np.maximum),
        ):
            for level in reversed(range(depth)):
                children = nodes[2 << level : 4 << level]
                combine(
                    children[::2], children[1::2], out=nodes[1 << level : 2 << level]
                )

    def member(self, leaves: np.ndarray) -> np.ndarray:
        return self._members[leaves - self._first_leaf]


def find_similar_pairs(
    tokens: np.ndarray,
    bounds: np.ndarray,
    percent: int,
    right_mask: np.ndarray | None = None,
) -> SimilarPairs:
    """Return the pairs of non-empty sets in a ragged array whose Jaccard similarity is at least `percent`.

    If `right_mask` is given, compare the sets it selects against the rest. Otherwise, self-join all sets.
    """
    sizes = np.diff(bounds)
    bitmaps, first_bits = _build_bitmaps(tokens, bounds)
    # Sets with the same smallest token are likely to be similar, so sorting them together keeps node bitmaps sparse.
    order = np.lexsort((sizes, first_bits))
    sides = (
        [order]
        if right_mask is None
        else [order[~right_mask[order]], order[right_mask[order]]]
    )
    depth = max(max(map(len, sides)) - 1, 1).bit_length()
    trees = [SignatureTree(bitmaps, sizes, members, depth) for members in sides]
    tree_a, tree_b = trees[0], trees[-1]

    left = right = overlap = np.array([_ROOT])
    for level in range(1, depth + 1):
        left = (2 * left[:, None] + (0, 0, 1, 1)).ravel()
        right = (2 * right[:, None] + (0, 1, 0, 1)).ravel()
        if tree_a is tree_b:
            is_canonical = left < right if level == depth else left <= right
            left = left[is_canonical]
            right = right[is_canonical]
        overlap = np.minimum(
            _shared_bits(tree_a, left, tree_b, right),
            np.minimum(tree_a.largest[left], tree_b.largest[right]),
        )
        union = (
            np.maximum(tree_a.smallest[left], overlap)
            + np.maximum(tree_b.smallest[right], overlap)
            - overlap
        )
        is_candidate = 100 * overlap >= percent * union
        left = left[is_candidate]
        right = right[is_candidate]
        overlap = overlap[is_candidate]
    return SimilarPairs(tree_a.member(left), tree_b.member(right), overlap)


def label_components(n_sets: int, edges: SimilarPairs) -> np.ndarray:
    """Label each set with the smallest index in its connected component."""
    roots = np.arange(n_sets)
    while (roots[edges.left] != roots[edges.right]).any():
        endpoint_roots = roots[edges.left], roots[edges.right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_bitmaps(
    tokens: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitmap and the index of its lowest set bit."""
    sorted_tokens = np.sort(tokens)
    shared_tokens = distinct(sorted_tokens[~is_run_start(sorted_tokens)])
    bits = find(shared_tokens, tokens)
    set_idx = segment_ids(bounds)[bits >= 0]
    bits = bits[bits >= 0]
    bitmaps = np.zeros((len(bounds) - 1, len(shared_tokens) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        set_idx * bitmaps.shape[1] + (bits >> 6),
        np.uint64(1) << (bits & 63).view(np.uint64),
    )
    first_bits = np.full(len(bitmaps), len(shared_tokens))
    np.minimum.at(first_bits, set_idx, bits)
    return bitmaps, first_bits


def _shared_bits(
    one: SignatureTree, left: np.ndarray, other: SignatureTree, right: np.ndarray
) -> np.ndarray:
    overlap = np.empty(len(left), np.int64)
    batch_size = _WORDS_PER_STEP // one.bitmaps.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        overlap[batch] = np.bitwise_count(
            one.bitmaps[left[batch]] & other.bitmaps[right[batch]]
        ).sum(axis=1)
    return overlap
