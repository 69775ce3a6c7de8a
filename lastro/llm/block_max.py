"""Exact nearest-neighbour search over sparse vectors, using a block-max inverted index.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011). All
posting lists share the same block boundaries, and each block stores its maximum weight. This gives
an upper bound on a query's similarity to any example in a block, so blocks that cannot improve on
the current top k are pruned without being read.
"""

from typing import NamedTuple

import numpy as np

from lastro.llm import ragged

# Prevents floating-point error from pruning a block that contains a tie.
_PRUNING_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 2048


class Vectors(NamedTuple):
    """Sparse vectors with positive weights in CSR layout; ``bounds`` holds the row offsets."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, rows: np.ndarray) -> "Vectors":
        lengths = self.lengths[rows]
        entries = ragged.concat_ranges(self.bounds[rows], lengths)
        return Vectors(
            self.terms[entries],
            self.weights[entries],
            ragged.lengths_to_bounds(lengths),
        )


class Neighbours(NamedTuple):
    """One row of ``examples`` per query, nearest first, padded with -1 at similarity 0."""

    examples: np.ndarray
    similarities: np.ndarray
    n_blocks_read: int


class BlockMaxIndex:
    """An inverted index of example vectors. Pruning works best if similar examples are adjacent."""

    def __init__(self, examples: Vectors, n_terms: int, block_size: int = 64):
        self._block_size = block_size
        self._n_blocks = max(1, -(-len(examples.lengths) // block_size))
        example_ids = ragged.parent_indices(examples.lengths)
        term_block_keys = examples.terms * self._n_blocks + example_ids // block_size
        order = np.argsort(term_block_keys, kind="stable")
        self._slots = example_ids[order] % block_size
        self._weights = examples.weights[order]
        self._cells, lengths = np.unique(term_block_keys, return_counts=True)
        self._postings = ragged.lengths_to_bounds(lengths)
        self._maxima = np.maximum.reduceat(self._weights, self._postings[:-1])
        self._cells_of_term = np.searchsorted(
            self._cells, np.arange(n_terms + 1) * self._n_blocks
        )

    def search(self, queries: Vectors, k: int) -> Neighbours:
        """Return each query's top ``k`` examples by positive dot product, lowest index on ties."""
        shape = len(queries.lengths), k
        examples = np.full(shape, -1)
        similarities = np.zeros(shape)
        n_blocks_read = 0
        nonempty_rows = np.flatnonzero(queries.lengths)
        for start in range(0, len(nonempty_rows), _QUERY_BATCH_SIZE):
            batch_rows = nonempty_rows[start : start + _QUERY_BATCH_SIZE]
            upper_bounds = self._limits(queries.take(batch_rows))
            block_order = np.argsort(-upper_bounds, axis=1)
            for blocks, upper_bound in zip(
                block_order.T, np.take_along_axis(upper_bounds, block_order, 1).T
            ):
                can_improve = (upper_bound > 0) & (
                    upper_bound + _PRUNING_TOLERANCE >= similarities[batch_rows, -1]
                )
                if not can_improve.any():
                    break
                active_rows = batch_rows[can_improve]
                blocks = blocks[can_improve]
                block_examples = blocks[:, None] * self._block_size + np.arange(
                    self._block_size
                )
                candidates = np.hstack([examples[active_rows], block_examples])
                scores = np.hstack(
                    [
                        similarities[active_rows],
                        self._read(queries.take(active_rows), blocks),
                    ]
                )
                top_k = np.lexsort((candidates, -scores))[:, :k]
                examples[active_rows] = np.take_along_axis(candidates, top_k, 1)
                similarities[active_rows] = np.take_along_axis(scores, top_k, 1)
                n_blocks_read += len(active_rows)
        return Neighbours(examples, similarities, n_blocks_read)

    def _limits(self, queries: Vectors) -> np.ndarray:
        """Return an upper bound on the dot product for each query and block."""
        blocks_per_term = np.diff(self._cells_of_term)[queries.terms]
        key_indices = ragged.concat_ranges(
            self._cells_of_term[queries.terms], blocks_per_term
        )
        blocks = self._cells[key_indices] % self._n_blocks
        return _accumulate_scores(
            queries, blocks_per_term, blocks, self._maxima[key_indices], self._n_blocks
        )

    def _read(self, queries: Vectors, blocks: np.ndarray) -> np.ndarray:
        """Return each query's exact dot products with the examples in its block."""
        term_block_keys = queries.terms * self._n_blocks + np.repeat(
            blocks, queries.lengths
        )
        starts, ends = self._postings[
            np.searchsorted(self._cells, [term_block_keys, term_block_keys + 1])
        ]
        postings = ragged.concat_ranges(starts, ends - starts)
        offsets_in_block = self._slots[postings]
        weights = self._weights[postings]
        return _accumulate_scores(
            queries, ends - starts, offsets_in_block, weights, self._block_size
        )


def _accumulate_scores(
    queries: Vectors,
    n_entries: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    n_columns: int,
) -> np.ndarray:
    """Multiply each query term's weight by its ``n_entries`` weights; sum by query and column."""
    n_queries = len(queries.lengths)
    flat_indices = (
        np.repeat(ragged.parent_indices(queries.lengths), n_entries) * n_columns
        + columns
    )
    products = np.repeat(queries.weights, n_entries) * weights
    return np.bincount(flat_indices, products, n_queries * n_columns).reshape(
        n_queries, n_columns
    )
