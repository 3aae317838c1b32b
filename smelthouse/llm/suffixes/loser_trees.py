"""K-way merge of sorted string runs using LCP-aware loser trees (Bingmann, Eberle and Sanders, 2017).

Each entry stores the length of its longest common prefix (LCP) with the last string emitted. When two entries
have different LCPs, the one with the longer LCP is smaller and no bytes are read. When the LCPs are equal, the
comparison starts after that prefix. The merge also produces the LCP array of its output at no extra cost.

The key space is partitioned into many small ranges with one tree each. All trees advance in lockstep, so each
NumPy call performs one comparison in every tree.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from smelthouse.llm.arrays import lengths_to_offsets, parent_indices

STRINGS_PER_TREE = 192
_SAMPLE_STEP = 12
_EXHAUSTED = -1


class _TournamentEntries(NamedTuple):
    """Row indices, and each row's LCP with the string it lost to or the string emitted before it."""

    rows: np.ndarray
    shared: np.ndarray


def as_strings(keys: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy sorts in byte order."""
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()


def common_prefixes(keys: np.ndarray) -> np.ndarray:
    """Return the LCP array of a byte matrix: the number of leading bytes each row shares with the previous row."""
    mismatches = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def merge_order(
    keys: np.ndarray, lcp: np.ndarray, run_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted runs concatenated in ``keys``, given the LCPs within each run.

    Returns the row indices in merged order and their LCP array. The merge is stable: equal keys stay in run order.
    """
    split_points = _partition_runs(keys, lengths_to_offsets(run_lengths))
    sizes = np.diff(split_points, axis=0).sum(axis=1)
    offsets = lengths_to_offsets(sizes)[:-1]
    # Order the trees by descending size so that the active ones always form a leading slice.
    by_size = np.argsort(-sizes)
    forest = _LoserTreeForest(
        keys,
        lcp,
        parent_indices(run_lengths),
        split_points[:-1][by_size],
        split_points[1:][by_size],
    )

    order = np.empty(len(keys), np.intp)
    merged_lcp = np.empty(len(keys), np.int16)
    tree_offsets = offsets[by_size]
    for step in range(sizes.max()):
        n_active = np.count_nonzero(sizes > step)
        output_indices = tree_offsets[:n_active] + step
        order[output_indices], merged_lcp[output_indices] = forest.pop(n_active)

    boundaries = offsets[(sizes > 0) & (offsets > 0)]
    merged_lcp[boundaries] = common_prefixes(
        keys[order[np.column_stack([boundaries - 1, boundaries]).ravel()]]
    )[1::2]
    return order, merged_lcp


def _partition_runs(keys: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    """Range-partition all runs on sampled keys. Returns the run starts, a row of splits per key, and the run ends."""
    strings = as_strings(keys)
    step = max(STRINGS_PER_TREE // _SAMPLE_STEP, 1)
    splitters = np.sort(strings[::_SAMPLE_STEP])[step::step]
    split_points = [
        start + np.searchsorted(strings[start:end], splitters)
        for start, end in pairwise(run_offsets)
    ]
    return np.vstack([run_offsets[:-1], np.column_stack(split_points), run_offsets[1:]])


class _LoserTreeForest:
    """A batch of identically shaped loser trees. Node n has children 2n and 2n + 1, and the leaves are the runs."""

    def __init__(
        self,
        keys: np.ndarray,
        lcp: np.ndarray,
        run_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        self._shared = np.append(lcp, 0).astype(np.int16)
        self._runs = run_ids
        self._ends = ends
        # Append the row index to each key as a tie-breaker: every comparison terminates and the merge is stable.
        self._width = keys.shape[1] + 4
        indexed_keys = np.zeros((len(keys) + 1, self._width), np.uint8)
        indexed_keys[:-1, :-4] = keys
        indexed_keys[:-1, -4:] = (
            np.arange(len(keys), dtype=">u4").view(np.uint8).reshape(-1, 4)
        )
        self._bytes = indexed_keys.ravel()
        self._tails = np.ndarray(
            len(keys) * self._width, f"V{self._width}", self._bytes, strides=(1,)
        )

        self._n_trees, n_runs = starts.shape
        self._depth = (n_runs - 1).bit_length()
        shape = (2**self._depth, self._n_trees)
        rows, entry_lcp = np.zeros(shape, np.intp), np.full(shape, _EXHAUSTED, np.int16)
        rows[:n_runs], entry_lcp[:n_runs] = (
            starts.T,
            np.where(starts < ends, 0, _EXHAUSTED).T,
        )
        self._losers = _TournamentEntries(
            np.empty(rows.size, np.intp), np.empty(rows.size, np.int16)
        )
        while len(rows) > 1:
            left, right = (
                _TournamentEntries(rows[side::2].ravel(), entry_lcp[side::2].ravel())
                for side in (0, 1)
            )
            nodes = slice(rows.size // 2, rows.size)
            winners, (self._losers.rows[nodes], self._losers.shared[nodes]) = (
                self._play(left, right)
            )
            rows, entry_lcp = (column.reshape(-1, self._n_trees) for column in winners)
        self._winners = _TournamentEntries(rows[0], entry_lcp[0])

    def pop(self, n_trees: int) -> _TournamentEntries:
        """Pop the winners of the first ``n_trees`` trees and replay each successor from leaf to root."""
        popped = _TournamentEntries(*(column[:n_trees] for column in self._winners))
        trees = np.arange(n_trees)
        run_ids = self._runs[popped.rows]
        successors = popped.rows + 1
        successor_lcp = np.where(
            successors < self._ends[trees, run_ids],
            self._shared[successors],
            _EXHAUSTED,
        )
        candidates = _TournamentEntries(successors, successor_lcp)
        leaves = run_ids + 2**self._depth
        for height in range(1, self._depth + 1):
            nodes = (leaves >> height) * self._n_trees + trees
            stored_losers = _TournamentEntries(
                self._losers.rows[nodes], self._losers.shared[nodes]
            )
            candidates, (self._losers.rows[nodes], self._losers.shared[nodes]) = (
                self._play(candidates, stored_losers)
            )
        self._winners = candidates
        return popped

    def _play(
        self, left: _TournamentEntries, right: _TournamentEntries
    ) -> tuple[_TournamentEntries, _TournamentEntries]:
        """Compare entries pairwise and return the winners and losers. Each loser's LCP is relative to its winner."""
        left_wins = left.shared > right.shared
        loser_lcp = np.minimum(left.shared, right.shared)
        tied = ((left.shared == right.shared) & (loser_lcp != _EXHAUSTED)).nonzero()[0]
        tied_lcp = loser_lcp[tied]
        left_offsets = left.rows[tied] * self._width + tied_lcp
        right_offsets = right.rows[tied] * self._width + tied_lcp
        mismatches = self._tails[left_offsets].view(np.uint8) != self._tails[
            right_offsets
        ].view(np.uint8)
        first_mismatch = mismatches.reshape(-1, self._width).argmax(axis=1)
        left_wins[tied] = (
            self._bytes[left_offsets + first_mismatch]
            < self._bytes[right_offsets + first_mismatch]
        )
        loser_lcp[tied] = np.minimum(tied_lcp + first_mismatch, self._width - 4)
        swap_delta = (left.rows - right.rows) * left_wins
        winners = _TournamentEntries(
            right.rows + swap_delta, np.maximum(left.shared, right.shared)
        )
        return winners, _TournamentEntries(left.rows - swap_delta, loser_lcp)
