"""Executor-side greedy string tiling of one benchmark item against one document.

Based on Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lastro.llm import ragged
from lastro.llm.words import KarpRabin


class Match(NamedTuple):
    """A run of tokens that is identical in both sequences."""

    item_start: int
    start: int
    length: int


class _TokenSequence:
    """Token hashes, with a mask of the unmarked tokens (those not yet covered by a tile)."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)
        self._running = KarpRabin(tokens)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of every window of ``length`` unmarked tokens."""
        cumulative_free = ragged.lengths_to_bounds(self.free)
        starts = np.flatnonzero(
            cumulative_free[length:] - cumulative_free[:-length] == length
        )
        return starts, self._running.of(starts, length)


def greedy_string_tiling(
    item_tokens: np.ndarray, text_tokens: np.ndarray, min_match: int
) -> list[Match]:
    """Repeatedly mark the longest match of at least ``min_match`` unmarked tokens as a tile.

    Ties are broken by position in the item, then in the text. The search length halves on each
    pass, so long matches are marked before their shorter submatches are enumerated.
    """
    item = _TokenSequence(item_tokens)
    text = _TokenSequence(text_tokens)
    tiles = []
    search_length = min(len(item_tokens), len(text_tokens))
    while search_length >= min_match and item.free.sum() >= min_match:
        tiles += _mark(
            item,
            text,
            list(_find_maximal_matches(item, text, search_length)),
            search_length,
        )
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return tiles


def _find_maximal_matches(
    item: _TokenSequence, text: _TokenSequence, length: int
) -> Iterator[Match]:
    """Hash-join the unmarked windows of both sequences and extend each hit to a maximal match."""
    item_starts_by_hash = defaultdict(list)
    for item_start, window_hash in zip(*item.windows(length)):
        item_starts_by_hash[window_hash].append(int(item_start))
    starts, window_hashes = text.windows(length)
    is_hit = np.isin(window_hashes, np.array(list(item_starts_by_hash), np.int64))
    for start, window_hash in zip(starts[is_hit].tolist(), window_hashes[is_hit]):
        for item_start in item_starts_by_hash[window_hash]:
            previous_token = Match(item_start - 1, start - 1, 1)
            if (
                item_start
                and start
                and _diagonal_match_mask(item, text, previous_token).all()
            ):
                continue
            max_length = min(len(item.tokens) - item_start, len(text.tokens) - start)
            match_mask = _diagonal_match_mask(
                item, text, Match(item_start, start, max_length)
            )
            yield Match(
                item_start,
                start,
                max_length if match_mask.all() else int(match_mask.argmin()),
            )


def _mark(
    item: _TokenSequence, text: _TokenSequence, matches: list[Match], min_length: int
) -> list[Match]:
    """Mark matches as tiles, longest first, requeuing the unmarked parts of overlapped matches."""
    heap = sorted((-match.length, match) for match in matches)
    tiles = []
    while heap and (match := heapq.heappop(heap)[1]).length >= min_length:
        match_mask = _diagonal_match_mask(item, text, match)
        if match_mask.all():
            item.free[match.item_start : match.item_start + match.length] = False
            text.free[match.start : match.start + match.length] = False
            tiles.append(match)
            continue
        run_bounds = np.flatnonzero(np.diff(match_mask, prepend=False, append=False))
        for run_start, run_end in run_bounds.reshape(-1, 2).tolist():
            submatch = Match(
                match.item_start + run_start,
                match.start + run_start,
                run_end - run_start,
            )
            heapq.heappush(heap, (-submatch.length, submatch))
    return tiles


def _diagonal_match_mask(
    item: _TokenSequence, text: _TokenSequence, diagonal: Match
) -> np.ndarray:
    """Return a mask of the positions along ``diagonal`` where both tokens are unmarked and equal."""
    item_slice = slice(diagonal.item_start, diagonal.item_start + diagonal.length)
    text_slice = slice(diagonal.start, diagonal.start + diagonal.length)
    return (
        item.free[item_slice]
        & text.free[text_slice]
        & (item.tokens[item_slice] == text.tokens[text_slice])
    )
