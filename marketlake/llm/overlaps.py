"""Exact Jaccard similarity matching within or between bounded-size tiles of sets."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketlake.llm.arrays import flatten, run_ids, run_starts

_LIST_BATCH_SIZE = 4_096


class _Tile(NamedTuple):
    """Sets and their inverted index, as (``tokens``, ``holders``) postings sorted by token."""

    ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "_Tile":
        tokens, counts = flatten(members.field("tokens"))
        order = np.argsort(tokens)
        ids = members.field("id").to_numpy()
        sizes = members.field("size").to_numpy()
        return cls(ids, sizes, tokens[order], run_ids(counts)[order])

    def lists(self, tokens: np.ndarray) -> np.ndarray:
        """Return the binary token-by-set incidence matrix for ``tokens``, which must be sorted."""
        searchsorted = self.tokens.searchsorted
        span = slice(searchsorted(tokens[0]), searchsorted(tokens[-1], "right"))
        rows = tokens.searchsorted(self.tokens[span])
        is_match = tokens[rows] == self.tokens[span]
        incidence = np.zeros((len(tokens), len(self.ids)), np.float32)
        incidence[rows[is_match], self.holders[span][is_match]] = 1
        return incidence


def link_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare each row's ``left`` sets with its ``right`` sets, or with each other if it is null.

    Pairs match when their Jaccard similarity reaches ``threshold``. The output edges (``id``,
    ``partner``) preserve the connected components of all matches, using fewer edges than sets.
    """
    for batch in batches:
        edges = []
        for left_sets, right_sets in zip(batch["left"], batch["right"]):
            left = _Tile.of(left_sets.values)
            right = _Tile.of(right_sets.values) if right_sets.is_valid else left
            overlaps = _count_overlaps(left, right)
            union_sizes = np.add.outer(left.sizes, right.sizes) - overlaps
            is_similar = (
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            )
            left_idx, right_idx = np.nonzero(is_similar)
            ids, nodes = np.unique(
                np.concatenate((left.ids, right.ids)), return_inverse=True
            )
            roots = _find_component_roots(
                len(ids), nodes[left_idx], nodes[len(left.ids) + right_idx]
            )
            edges.append(np.array((ids, ids[roots]))[:, ids != ids[roots]])
        yield pa.record_batch(list(np.hstack(edges)), ["id", "partner"])


def _count_overlaps(left: _Tile, right: _Tile) -> np.ndarray:
    """Compute pairwise intersection sizes from the posting lists of the shared tokens."""
    vocabularies = (tile.tokens[run_starts(tile.tokens)] for tile in (left, right))
    shared_tokens = np.intersect1d(*vocabularies, assume_unique=True)
    overlaps = np.zeros((len(left.ids), len(right.ids)), np.int64)
    for start in range(0, len(shared_tokens), _LIST_BATCH_SIZE):
        tokens = shared_tokens[start : start + _LIST_BATCH_SIZE]
        overlaps += (left.lists(tokens).T @ right.lists(tokens)).astype(np.int64)
    return overlaps


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
