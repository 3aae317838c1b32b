"""Minimizer-based sampling of the suffixes to sort, so that a small subset covers every window of a text.

A window is a substring of the minimum repeat length. Its anchor is the start of its smallest seed (a minimizer).
This depends only on the window's content, so identical windows have their anchors at the same offset. Adjacent
windows usually share an anchor, and the suffix starting there, together with the few preceding bytes, covers
them all. No repeat is missed, and only about one suffix in sixteen has to be shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from smelthouse.llm.arrays import changes, concat_ranges, mix64

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Anchoring:
    """A scheme for selecting suffixes, encoding them as sort keys and partitioning them.

    A key holds ``window`` bytes of the suffix, then the ``reach`` preceding bytes in reverse, then the minimum and
    maximum lead: the distances before the anchor at which its windows start. Bytes outside those windows are zero.

    Attributes:
        window: Minimum repeat length, in bytes.
        seed: Length in bytes of the suffix prefix used as the partition key.
        hot_seeds: Hashes of seeds too frequent for one task. Each window anchored at such a seed becomes a
            separate suffix, partitioned by all of its bytes.
    """

    window: int
    seed: int
    hot_seeds: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    def __post_init__(self) -> None:
        if not 0 < self.seed <= self.window or self.width > 255:
            raise ValueError(
                "the seed must fit in the window, and twice the window less the seed in 253 bytes"
            )

    @property
    def reach(self) -> int:
        return self.window - self.seed

    @property
    def width(self) -> int:
        return self.window + self.reach + 2

    def suffixes(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sort keys and anchors for all windows of ``data`` that do not cross a text boundary in ``bounds``."""
        bounds = np.clip(bounds, 0, len(data))
        windows = concat_ranges(
            bounds[:-1], np.maximum(np.diff(bounds) - self.window + 1, 0)
        )
        padded = np.pad(data, (self.reach, self.window + 8))
        anchors = self._smallest_seeds(padded[self.reach :])[windows]
        run_starts = np.flatnonzero(changes(anchors))
        run_lengths = np.diff(run_starts, append=len(windows))
        anchors = anchors[run_starts]
        window_starts = windows[run_starts]
        keys = self._keys(
            padded,
            anchors,
            anchors - window_starts - run_lengths + 1,
            anchors - window_starts,
        )
        if not len(self.hot_seeds):
            return keys, anchors
        is_hot = np.isin(self.seed_hashes(keys), self.hot_seeds)
        hot_windows = concat_ranges(window_starts[is_hot], run_lengths[is_hot])
        hot_keys = self._keys(
            padded, hot_windows, np.zeros_like(hot_windows), np.zeros_like(hot_windows)
        )
        return np.concatenate([keys[~is_hot], hot_keys]), np.concatenate(
            [anchors[~is_hot], hot_windows]
        )

    def seed_hashes(self, keys: np.ndarray) -> np.ndarray:
        return _row_hashes(keys[:, : self.seed])

    def routes(self, keys: np.ndarray) -> np.ndarray:
        """Return a partition hash per key. Suffixes that cover an identical window get the same hash."""
        hashes = self.seed_hashes(keys)
        is_hot = np.isin(hashes, self.hot_seeds)
        hashes[is_hot] = _row_hashes(keys[is_hot, : self.window])
        return hashes

    def text_bytes(self, leads: np.ndarray) -> np.ndarray:
        """Return a mask of the key bytes that hold text, for each pair of minimum and maximum lead."""
        return self._text_bytes_by_leads.take(
            leads[:, 0].astype(np.intp) * (self.reach + 1) + leads[:, 1], axis=0
        )

    @cached_property
    def _text_bytes_by_leads(self) -> np.ndarray:
        min_lead, max_lead, byte_index = np.ogrid[
            : self.reach + 1, : self.reach + 1, : self.width
        ]
        is_left_context = (byte_index >= self.window) & (
            byte_index < self.window + max_lead
        )
        return ((byte_index < self.window - min_lead) | is_left_context).reshape(
            -1, self.width
        )

    def _smallest_seeds(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimizer position. Seeds rank by a hash of their leading bytes, then by position."""
        prefixes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) << np.uint64(
            8 * max(8 - self.seed, 0)
        )
        ranks = (prefixes ^ (prefixes >> 29)) * np.uint64(
            0x9E3779B97F4A7C15
        ) & ~_POSITION_MASK
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        n_covered = 1
        while step := min(n_covered, self.reach + 1 - n_covered):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            n_covered += step
        return (ranks & _POSITION_MASK).view(np.int64)

    def _keys(
        self,
        padded: np.ndarray,
        anchors: np.ndarray,
        min_lead: np.ndarray,
        max_lead: np.ndarray,
    ) -> np.ndarray:
        context = sliding_window_view(padded, self.reach + self.window)[anchors]
        leads = np.column_stack([min_lead, max_lead]).astype(np.uint8)
        keys = np.hstack(
            [context[:, self.reach :], context[:, : self.reach][:, ::-1], leads]
        )
        keys *= self.text_bytes(leads).view(np.uint8)
        keys[:, -2:] = leads
        return keys


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for word in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(np.uint64).T:
        hashes = mix64(hashes + word)
    return hashes
