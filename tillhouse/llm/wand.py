"""Block-max WAND (Ding and Suel, 2011) with a fixed threshold, vectorized over a batch of queries within a task."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tillhouse.llm.words import ranges

BLOCK_POSTINGS = 8

# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_SCORE_TOLERANCE = 1e-9


class InvertedIndex:
    """Posting lists with the maximum weight of each list suffix and each block of postings.

    Term IDs and entry (document) IDs are zero-based. The lists are stored contiguously, each sorted by
    entry ID and terminated by a zero-weight sentinel with ID `self.end`, which no cursor moves past.
    Upper bounds tighten fastest when the highest-weighted entries have the lowest IDs.
    """

    def __init__(
        self, term_ids: np.ndarray, entry_ids: np.ndarray, weights: np.ndarray
    ) -> None:
        term_count = int(term_ids.max(initial=0)) + 1
        self.end = int(entry_ids.max(initial=0)) + 1
        term_ids = np.append(term_ids, np.arange(term_count))
        entry_ids = np.append(entry_ids, np.full(term_count, self.end))
        order = np.lexsort((entry_ids, term_ids))
        term_ids = term_ids[order]
        self.entries = entry_ids[order]
        self.weights = np.append(weights, np.zeros(term_count))[order]
        self.list_keys = term_ids * (self.end + 1)
        self.keys = self.list_keys + self.entries
        self.list_starts = np.searchsorted(term_ids, np.arange(term_count))
        self.list_maxima = (
            pd.Series(self.weights[::-1])
            .groupby(term_ids[::-1])
            .cummax()
            .to_numpy()[::-1]
            .copy()
        )

        block_starts = np.flatnonzero(
            (np.arange(len(term_ids)) - self.list_starts[term_ids]) % BLOCK_POSTINGS
            == 0
        )
        block_last_indices = np.append(block_starts[1:], len(term_ids)) - 1
        self.blocks = np.repeat(
            np.arange(len(block_starts)), block_last_indices - block_starts + 1
        )
        self.block_maxima = np.maximum.reduceat(self.weights, block_starts)
        self.block_keys, self.block_entries = (
            self.keys[block_last_indices],
            self.entries[block_last_indices],
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query ID, entry ID, score) whose summed query term weights are at least `threshold`.

        `query_ids` must be sorted and aligned with `term_ids`, which must be distinct within each query.
        """
        if threshold <= _SCORE_TOLERANCE:
            raise ValueError("the threshold must be positive")
        if not len(query_ids):
            return []
        query_ids, query_lengths = np.unique(query_ids, return_counts=True)
        # One row of cursors per query, padded with exhausted cursors.
        cursors = np.full((len(query_ids), query_lengths.max() + 1), len(self.keys) - 1)
        cursors.ravel()[
            ranges(np.arange(len(query_ids)) * cursors.shape[1], query_lengths)
        ] = self.list_starts[term_ids]

        matches = []
        while len(query_ids):
            packed_cursors = np.sort(self.entries[cursors] << 32 | cursors, axis=1)
            can_match = (
                np.cumsum(self.list_maxima[packed_cursors & 0xFFFFFFFF], axis=1)
                >= threshold - _SCORE_TOLERANCE
            )
            is_active = can_match[:, -1]
            query_ids = query_ids[is_active]
            packed_cursors = packed_cursors[is_active]
            cursors = packed_cursors & 0xFFFFFFFF
            current_ids = packed_cursors >> 32
            pivots = current_ids[
                np.arange(len(query_ids)), can_match[is_active].argmax(axis=1)
            ]
            scores = self._advance(cursors, current_ids, pivots, threshold)
            hits = scores >= threshold
            matches += zip(
                query_ids[hits].tolist(), pivots[hits].tolist(), scores[hits].tolist()
            )
        return matches

    def _advance(
        self,
        cursors: np.ndarray,
        current_ids: np.ndarray,
        pivots: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Advance each query's cursors past its pivot in place and return the pivot scores.

        The pivot is the first entry that could meet the threshold. It is scored only if its block-max
        upper bound also meets the threshold. Otherwise its score stays 0, and the cursors skip to the
        nearest block boundary or the next list's current entry, whichever comes first.
        """
        query_count = len(pivots)
        prefix_lengths = (current_ids <= pivots[:, None]).sum(axis=1)
        query_indices = np.repeat(np.arange(query_count), prefix_lengths)
        offsets = np.cumsum(prefix_lengths) - prefix_lengths
        cursor_indices = ranges(
            np.arange(query_count) * cursors.shape[1], prefix_lengths
        )
        postings = cursors.ravel()[cursor_indices]
        list_keys = self.list_keys[postings]

        blocks = _seek(
            self.block_keys, self.blocks[postings], list_keys + pivots[query_indices]
        )
        is_candidate = (
            np.add.reduceat(self.block_maxima[blocks], offsets)
            >= threshold - _SCORE_TOLERANCE
        )
        block_ends = np.minimum.reduceat(self.block_entries[blocks], offsets) + 1
        targets = np.where(
            is_candidate,
            pivots,
            np.minimum(block_ends, current_ids[np.arange(query_count), prefix_lengths]),
        )

        next_postings = _seek(self.keys, postings, list_keys + targets[query_indices])
        on_pivot = self.entries[next_postings] == pivots[query_indices]
        cursors.ravel()[cursor_indices] = next_postings + on_pivot
        return np.add.reduceat(self.weights[next_postings] * on_pivot, offsets)


def _seek(keys: np.ndarray, indices: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Advance each index to the first key at or above its target. Most seeks take at most one step."""
    indices = indices + (keys[indices] < targets)
    below_target = np.flatnonzero(keys[indices] < targets)
    indices[below_target] = np.searchsorted(keys, targets[below_target])
    return indices
