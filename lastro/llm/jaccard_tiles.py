"""Filter-and-verify Jaccard comparison of two bounded tiles of shingle sets within a task."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lastro.llm import ragged, words

_SHINGLES_PER_PRODUCT = 2048


class Tile(NamedTuple):
    """A block of shingle sets. ``sizes`` are full sizes; only shared shingles are stored, rarest first."""

    sizes: np.ndarray
    n_listed: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Tile":
        shingles, bounds = ragged.from_list_array(table["shared"])
        return cls(table["n_shingles"].to_numpy(), np.diff(bounds), shingles)

    def where(self, mask: np.ndarray) -> "Tile":
        shingles = self.shingles[np.repeat(mask, self.n_listed)]
        return Tile(self.sizes[mask], self.n_listed[mask], shingles)

    def prefixes(self, order: int, threshold: Fraction) -> "Tile":
        """Return the shared shingles in each set's prefix under the given global ordering.

        Every ordering starts with the shingles that are unique to one set. Ordering 0 sorts the
        rest by frequency; every other ordering uses its own hash permutation.
        """
        shingles = self.shingles
        if order:
            sort_keys = words.mix64(shingles, order), ragged.parent_indices(
                self.n_listed
            )
            shingles = shingles[np.lexsort(sort_keys)]
        min_overlap = -(-self.sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = self.n_listed - min_overlap + 1
        starts = ragged.lengths_to_bounds(self.n_listed)[:-1]
        return Tile(
            self.sizes,
            prefix_lengths,
            shingles[ragged.concat_ranges(starts, prefix_lengths)],
        )

    def overlaps(self, other: "Tile") -> np.ndarray:
        """Return the pairwise intersection sizes of the stored shingles in this tile and ``other``."""
        common = np.intersect1d(self.shingles, other.shingles)
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for left_matrix, right_matrix in zip(
            self._incidence(common), other._incidence(common)
        ):
            counts += (left_matrix @ right_matrix.T).astype(np.int64)
        return counts

    def _incidence(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the set-by-shingle incidence matrix for the sorted ``columns`` in bounded chunks."""
        sort_indices = np.argsort(self.shingles)
        shingles = self.shingles[sort_indices]
        set_indices = ragged.parent_indices(self.n_listed)[sort_indices]
        for start in range(0, len(columns), _SHINGLES_PER_PRODUCT):
            chunk = columns[start : start + _SHINGLES_PER_PRODUCT]
            match_starts = np.searchsorted(shingles, chunk)
            n_matches = np.searchsorted(shingles, chunk, side="right") - match_starts
            matrix = np.zeros((len(self.sizes), len(chunk)), np.float32)
            matrix[
                set_indices[ragged.concat_ranges(match_starts, n_matches)],
                ragged.parent_indices(n_matches),
            ] = 1
            yield matrix


def find_candidate_pairs(
    left: Tile, right: Tile, threshold: Fraction, n_orders: int
) -> np.ndarray:
    """Return a mask of the pairs that pass the size filter and every ordering's prefix filter."""
    min_sizes = np.minimum.outer(left.sizes, right.sizes)
    max_sizes = np.maximum.outer(left.sizes, right.sizes)
    candidates = min_sizes * threshold.denominator >= max_sizes * threshold.numerator
    for order in range(n_orders):
        row_mask = candidates.any(axis=1)
        column_mask = candidates.any(axis=0)
        left_prefixes = left.where(row_mask).prefixes(order, threshold)
        right_prefixes = right.where(column_mask).prefixes(order, threshold)
        candidates[np.ix_(row_mask, column_mask)] &= (
            left_prefixes.overlaps(right_prefixes) > 0
        )
    return candidates


def verify_pairs(
    left: Tile, right: Tile, candidates: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of the ``candidates`` that meet the Jaccard threshold."""
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    left = left.where(row_mask)
    right = right.where(column_mask)
    intersection = left.overlaps(right)
    union = np.add.outer(left.sizes, right.sizes) - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    left_indices, right_indices = np.nonzero(
        is_similar & candidates[np.ix_(row_mask, column_mask)]
    )
    return (
        np.flatnonzero(row_mask)[left_indices],
        np.flatnonzero(column_mask)[right_indices],
    )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given undirected edges."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
