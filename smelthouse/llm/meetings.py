"""Pairwise comparison of candidate texts in small tiles, so that pairs are materialized only within a task.

A tile is the group of rows sharing a ``bucket`` and ``tile`` key. The ``guest`` flag splits it into two sides
that are compared with each other; if no row is flagged, all pairs in the tile are compared. Each row carries its
``node``, its known connected ``component``, its ``signature`` and ``bands``, and the LSH ``band`` of its bucket.
A pair is skipped if it is already connected, or if it also collides in an earlier band and is compared there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from smelthouse.llm.arrays import (
    as_matrix,
    lengths_to_offsets,
    changes,
    parent_indices,
    concat_ranges,
)
from smelthouse.llm.minhash import MinHash, Shingles
from smelthouse.llm.texts import SLICE_BYTES
from smelthouse.operators.skew import repartition_for_fanout

MEMBER_COLUMNS = ("bucket", "tile", "guest", "band", "node", "component")

_SLICE_ROWS = 1024
_SHINGLES_PER_ROUND = 2**18


def filter_candidate_members(members_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the member columns of rows whose signature is close enough to a paired row's to fetch their texts."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _tile_aligned_batches(batches):
            is_candidate = np.zeros(len(batch), bool)
            is_candidate[np.concatenate(_candidate_pairs(batch, minhash))] = True
            yield batch.select(MEMBER_COLUMNS).filter(is_candidate)

    return _partition_by_tile(members_df).mapInArrow(
        filter_batches, members_df.select(*MEMBER_COLUMNS).schema
    )


def verify_candidate_pairs(members_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidate pairs on their ``text`` and return edges (``high`` > ``low``) between components.

    The result has fewer edges than the input has rows.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _tile_aligned_batches(batches):
            edges = np.array(list(_spanning_edges(batch, minhash)), np.int64).reshape(
                -1, 2
            )
            yield pa.record_batch({"high": edges[:, 0], "low": edges[:, 1]})

    return _partition_by_tile(members_df).mapInArrow(
        verify_batches, "high bigint, low bigint"
    )


def _partition_by_tile(members_df: DataFrame) -> DataFrame:
    return repartition_for_fanout(members_df, "bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "guest"
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(changes(batch["bucket"].to_numpy(), batch["tile"].to_numpy()))


def _tile_aligned_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into small slices without splitting any tile."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = _tile_starts(rows)
        lengths = (
            pc.binary_length(rows["text"]).to_numpy()
            if "text" in rows.schema.names
            else np.zeros(len(rows), int)
        )
        boundaries = starts[
            changes(
                starts // _SLICE_ROWS,
                lengths_to_offsets(lengths)[starts] // SLICE_BYTES,
            )
        ]
        yield from (
            rows.slice(start, end - start) for start, end in pairwise(boundaries)
        )
        pending = [rows.slice(start) for start in boundaries[-1:]]
    yield from pending


def _candidate_pairs(
    batch: pa.RecordBatch, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    starts = _tile_starts(batch)
    is_right = batch["guest"].to_numpy(zero_copy_only=False)
    sizes = np.diff(starts, append=len(batch))
    ends = np.repeat(starts + sizes, sizes)
    n_right = np.repeat(np.add.reduceat(is_right, starts), sizes)
    pair_counts = np.where(
        n_right > 0, n_right * ~is_right, ends - np.arange(len(batch)) - 1
    )
    left = parent_indices(pair_counts)
    right = concat_ranges(ends - pair_counts, pair_counts)

    components = batch["component"].to_numpy()
    is_disconnected = components[left] != components[right]
    left = left[is_disconnected]
    right = right[is_disconnected]
    is_similar = (
        minhash.estimates(as_matrix(batch["signature"]), left, right)
        >= minhash.least_plausible
    )
    left, right = left[is_similar], right[is_similar]
    row_bands = batch["band"].to_numpy()
    for band, buckets in enumerate(as_matrix(batch["bands"]).T[: row_bands.max()]):
        is_new_pair = (buckets[left] != buckets[right]) | (row_bands[left] <= band)
        left = left[is_new_pair]
        right = right[is_new_pair]
    return left, right


def _spanning_edges(
    batch: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge components, verifying pairs in chunks and skipping those earlier chunks connected."""
    pairs = np.column_stack(_candidate_pairs(batch, minhash))
    shingle_sets = Shingles.of(batch["text"], minhash.shingle_words).sets()
    components = batch["component"].to_numpy().copy()
    chunk_starts = np.flatnonzero(
        changes(np.cumsum(shingle_sets.sizes[pairs[:, 0]]) // _SHINGLES_PER_ROUND)
    )
    for chunk in np.split(pairs, chunk_starts[1:]):
        chunk = chunk[components[chunk[:, 0]] != components[chunk[:, 1]]]
        for pair in chunk[minhash.confirms(shingle_sets, *chunk.T)]:
            low, high = sorted(components[pair])
            if low != high:
                components[components == high] = low
                yield high, low
