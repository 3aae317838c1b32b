"""Sorted suffix runs and the front-coded format used to shuffle them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
import zstandard

from smelthouse.llm.arrays import lengths_to_offsets, changes, concat_ranges
from smelthouse.llm.suffixes.anchoring import Anchoring
from smelthouse.llm.suffixes.loser_trees import common_prefixes, merge_order

_HEADER = np.dtype("<u4")


@dataclass(frozen=True)
class Run:
    """A run of suffixes, each with its source document and all of its positions in that document.

    Attributes:
        keys: One row of bytes per suffix, in the layout defined by :class:`Anchoring`.
        doc_ids: The source document id of each suffix.
        variants: Distinguishes texts that share a document id.
        bounds: Each suffix's start offset into ``positions``, followed by the final end offset.
        positions: The anchors, as byte offsets in the document.
    """

    keys: np.ndarray
    doc_ids: np.ndarray
    variants: np.ndarray
    bounds: np.ndarray
    positions: np.ndarray

    def take(self, rows: np.ndarray) -> Run:
        counts = self.bounds[rows + 1] - self.bounds[rows]
        positions = self.positions[concat_ranges(self.bounds[rows], counts)]
        return Run(
            self.keys.take(rows, axis=0),
            self.doc_ids[rows],
            self.variants[rows],
            lengths_to_offsets(counts),
            positions,
        )

    def spans(self, bytes_before: np.ndarray, bytes_after: np.ndarray) -> np.ndarray:
        """Return an (id, variant, start, end) row per anchor, covering the given bytes before and after it."""
        relative_spans = np.column_stack(
            [self.doc_ids, self.variants, -bytes_before.astype(np.int64), bytes_after]
        )
        spans = np.repeat(relative_spans, np.diff(self.bounds), axis=0)
        spans[:, 2:] += self.positions[:, None]
        return spans


class FrontCoder:
    """Serialises sorted runs with front coding (prefix compression) and merges the encoded runs."""

    def __init__(self, anchoring: Anchoring) -> None:
        self._anchoring = anchoring
        self._behind_prefix = (
            np.arange(anchoring.width) >= np.arange(anchoring.width + 1)[:, None]
        )
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._decompressor = zstandard.ZstdDecompressor()

    def encode(self, run: Run) -> bytes:
        lcp = common_prefixes(run.keys)
        leads = run.keys[:, -2:]
        sections = [
            np.vstack([lcp.astype(np.uint8), leads.T]),
            run.keys[self._sent_bytes(lcp, leads)],
            _byte_planes(
                np.concatenate([run.doc_ids, run.variants, np.diff(run.bounds)])
            ),
            _byte_planes(run.positions),
        ]
        compressed = [
            self._compressor.compress(section.tobytes()) for section in sections
        ]
        return b"".join(
            [
                np.array([len(section) for section in compressed], _HEADER).tobytes(),
                *compressed,
            ]
        )

    def merge(self, encoded_runs: Iterable[bytes]) -> tuple[Run, np.ndarray]:
        """Return the merged run and its common prefix lengths. The merge reuses the encoded prefix lengths."""
        lengths, tails, doc_metadata, positions = zip(
            *map(self._sections, encoded_runs), strict=True
        )
        run_lengths = np.array([len(section) for section in lengths])
        lengths, tails = np.concatenate(lengths), np.concatenate(tails)
        doc_ids, variants, counts = np.hstack(doc_metadata)
        keys = self._restored(lengths[:, 0], lengths[:, 1:], tails)
        order, lcp = merge_order(keys, lengths[:, 0], run_lengths)
        return (
            Run(
                keys,
                doc_ids,
                variants,
                lengths_to_offsets(counts),
                np.concatenate(positions),
            ).take(order),
            lcp,
        )

    def _sections(self, encoded: bytes) -> tuple[np.ndarray, ...]:
        offsets = (
            lengths_to_offsets(np.frombuffer(encoded, _HEADER, 4))
            + 4 * _HEADER.itemsize
        )
        lengths, tails, doc_metadata, positions = (
            np.frombuffer(self._decompressor.decompress(encoded[start:end]), np.uint8)
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        )
        return (
            lengths.reshape(3, -1).T,
            tails,
            _numbers(doc_metadata).reshape(3, -1),
            _numbers(positions),
        )

    def _restored(
        self, lcp: np.ndarray, leads: np.ndarray, tails: np.ndarray
    ) -> np.ndarray:
        keys = np.zeros((len(lcp), self._anchoring.width), np.uint8)
        keys[self._sent_bytes(lcp, leads)] = tails
        keys[:, -2:] = leads
        rows = np.arange(len(keys))
        for column in count():
            rows = rows[lcp[rows] > column]
            if not len(rows):
                return keys
            # Forward-fill: each block of consecutive rows missing this byte copies it from the row above the block.
            is_block_start = changes(rows - np.arange(len(rows)))
            keys[rows, column] = keys[
                np.maximum.accumulate(rows * is_block_start) - 1, column
            ]

    def _sent_bytes(self, lcp: np.ndarray, leads: np.ndarray) -> np.ndarray:
        return self._anchoring.text_bytes(leads) & self._behind_prefix.take(lcp, axis=0)


def _byte_planes(values: np.ndarray) -> np.ndarray:
    """Transpose integers into byte planes (all first bytes, all second bytes, ...), which compress much better."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T


def _numbers(planes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()
