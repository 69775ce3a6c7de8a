"""Executor-side steps of substring deduplication: anchor selection and subtree search."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lastro.llm import ragged, words


class Anchors(NamedTuple):
    """The suffixes selected for the tree, each representing a run of consecutive windows.

    The first of an anchor's ``n_windows`` windows begins at word ``start`` of the text in ``row``,
    and the suffix begins ``lead`` words later. ``head`` is a hash of the suffix's first words,
    which lie within all of those windows.
    """

    row: np.ndarray
    head: np.ndarray
    start: np.ndarray
    lead: np.ndarray
    n_windows: np.ndarray


def anchors(texts: pa.Array, window_words: int, head_words: int) -> Anchors:
    """Anchor each window at its minimizer: the ``head_words``-word n-gram with the smallest hash.

    The choice depends only on the window's words, so identical windows select the same offset and
    their suffixes share a node at depth ``head_words`` or greater.
    """
    tokens = words.split(texts)
    n_windows = np.maximum(tokens.counts - window_words + 1, 0)
    window_starts = ragged.concat_ranges(tokens.bounds[:-1], n_windows)
    positions = np.arange(max(len(tokens.starts) - head_words + 1, 0))
    head_hashes = words.KarpRabin(tokens.hashes()).of(positions, head_words)
    packed_keys = (head_hashes >> 32 << 32) | positions
    minimizers = (
        _sliding_minimum(packed_keys, window_words - head_words + 1)[window_starts]
        & 0xFFFFFFFF
    )
    run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
    rows = ragged.parent_indices(n_windows)[run_starts]
    starts = window_starts[run_starts]
    minimizers = minimizers[run_starts]
    run_lengths = np.diff(run_starts, append=len(window_starts))
    return Anchors(
        rows,
        head_hashes[minimizers],
        starts - tokens.bounds[rows],
        minimizers - starts,
        run_lengths,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class Subtree:
    """A compacted trie of word sequences, stored as its leaf order and branching depths.

    Adjacent leaves diverge at an internal node whose depth is the length of their longest common
    prefix (LCP). The leaves below a node are therefore a contiguous run with no shallower branching
    between them.
    """

    def __init__(self, sequences: pa.ChunkedArray, backwards: bool = False):
        symbols = _to_symbol_matrix(sequences.combine_chunks(), backwards)
        self._leaves = np.argsort(symbols.view(f"S{symbols.strides[0]}").ravel())
        sorted_symbols = symbols[self._leaves]
        diverges = (sorted_symbols[1:] != sorted_symbols[:-1]) | (
            sorted_symbols[1:] == 0
        )
        self._branching_depths = diverges.argmax(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each sequence's highest ancestor that is at least ``depth`` deep."""
        node_ids = np.zeros(len(self._leaves), np.int64)
        node_ids[self._leaves[1:]] = np.cumsum(self._branching_depths < depth)
        return node_ids


def _to_symbol_matrix(sequences: pa.Array, backwards: bool) -> np.ndarray:
    """Encode each sequence as a row of token ids, padded with at least one trailing 0."""
    tokens = pc.split_pattern(sequences, " ")
    lengths = tokens.value_lengths().to_numpy()
    rows = ragged.parent_indices(lengths)
    columns = ragged.concat_ranges(0, lengths)
    symbols = np.zeros((len(lengths), lengths.max() + 1), np.uint32)
    token_ids = tokens.flatten().dictionary_encode().indices.to_numpy()
    symbols[rows, lengths[rows] - 1 - columns if backwards else columns] = token_ids + 1
    return symbols


def find_repeated_windows(
    leaves: pa.Table, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first and last window that also occurs under a smaller ``doc_id``.

    The last window is -1 for a leaf with no repeats.

    The leaves below a deep internal node share a right-maximal repeat. A second trie, built from
    the words ``before`` each suffix, determines how far it extends to the left. A window starting
    ``lead`` words before the anchor is repeated among the leaves that share a node in both tries.
    """
    suffix_trie = Subtree(leaves["suffix"])
    context_trie = Subtree(leaves["before"], backwards=True)
    doc_ids, leads, n_windows = (
        leaves[name].to_numpy() for name in ("doc_id", "lead", "n_windows")
    )
    first = n_windows.copy()
    last = np.full_like(n_windows, -1)
    for lead in range(leads.max(), -1, -1):
        candidates = np.flatnonzero((leads >= lead) & (leads - lead < n_windows))
        node_keys = suffix_trie.nodes_at(window_words - lead) * len(
            doc_ids
        ) + context_trie.nodes_at(lead)
        unique_keys, group_ids = np.unique(node_keys[candidates], return_inverse=True)
        min_doc_ids = np.full(len(unique_keys), doc_ids.max())
        np.minimum.at(min_doc_ids, group_ids, doc_ids[candidates])
        duplicates = candidates[doc_ids[candidates] > min_doc_ids[group_ids]]
        last[duplicates] = leads[duplicates] - lead
        first[duplicates] = np.minimum(first[duplicates], last[duplicates])
    return first, last
