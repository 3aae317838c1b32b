"""Word shingling, b-bit MinHash signatures and LSH bands (Li and König, 2010).

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
width produces one shingle of all its words, and a text with no words produces none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from smelthouse.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    changes,
    parent_indices,
    concat_ranges,
    mix64,
)
from smelthouse.llm.texts import Words, string_hashes

SKETCH_SCHEMA = "n_shingles bigint, signature array<bigint>, bands array<bigint>"


@dataclass(frozen=True)
class Shingles:
    """The shingles of a batch of texts, including duplicates."""

    words: Words
    width: int

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        return cls(Words.of(pc.ascii_lower(texts)), width)

    @property
    def counts(self) -> np.ndarray:
        return np.maximum(self.words.counts - self.width + 1, self.words.counts > 0)

    def hashes(self) -> np.ndarray:
        word_hashes = np.append(string_hashes(self.words.vocabulary), np.uint64(0))
        hashes = np.uint64(0)
        for codes in self._columns():
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[codes]
        return mix64(hashes)

    def sets(self) -> ShingleSets:
        """Build the exact shingle sets. Shingle ids encode their words, so distinct shingles never collide."""
        base = len(self.words.vocabulary) + 1
        n_texts = len(self.words.counts)
        shingle_ids = np.zeros(self.counts.sum(), np.int64)
        limit = 1
        for codes in self._columns():
            if limit * base * n_texts >= 2**63:
                encoded = pa.array(shingle_ids).dictionary_encode()
                shingle_ids = encoded.indices.to_numpy().astype(np.int64)
                limit = len(encoded.dictionary)
            shingle_ids = shingle_ids * base + codes
            limit = limit * base
        members = np.sort(parent_indices(self.counts) * limit + shingle_ids)
        members = members[changes(members)]
        return ShingleSets(
            members, np.searchsorted(members, np.arange(n_texts + 1) * limit), limit
        )

    def _columns(self) -> Iterator[np.ndarray]:
        """Yield the word codes of all shingles, one position at a time. An extra code represents padding."""
        text_offsets = lengths_to_offsets(self.words.counts)
        pad_code = len(self.words.vocabulary)
        pad_positions = np.repeat(text_offsets[1:], self.width - 1)
        padded = np.insert(self.words.codes, pad_positions, pad_code)
        starts = concat_ranges(
            text_offsets[:-1] + (self.width - 1) * np.arange(len(text_offsets) - 1),
            self.counts,
        )
        return (padded[offset:][starts] for offset in range(self.width))


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored as sorted ``members``, each encoded as ``text_index * limit + shingle_id``."""

    members: np.ndarray
    bounds: np.ndarray
    limit: int

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = self.sizes[left]
        probe_keys = self.members[concat_ranges(self.bounds[left], sizes)] + np.repeat(
            (right - left) * self.limit, sizes
        )
        is_match = (
            self.members.take(np.searchsorted(self.members, probe_keys), mode="clip")
            == probe_keys
        )
        return np.diff(lengths_to_offsets(is_match)[lengths_to_offsets(sizes)])


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and sketching for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two texts to be near duplicates.
        n_hashes: Number of MinHash values per signature.
        bits: Number of low bits of each MinHash value stored in the signature.
        miss_rate: False negative bound for a pair exactly at the threshold. It applies separately to the
            probability of sharing no band and to that of an estimate too low to be verified. Both fall steeply
            as similarity increases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 256
    bits: int = 2
    miss_rate: float = 3e-6

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.n_hashes * self.bits % 64:
            raise ValueError(
                "the signature must fill whole 64-bit words with fields of 1, 2, 4 or 8 bits"
            )
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie above 0 and up to 1, and a shingle must have a word"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``miss_rate``."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.n_hashes // rows)
            for rows in range(1, self.n_hashes + 1)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_rate),
            default=1,
        )

    @property
    def least_plausible(self) -> float:
        """The estimate cutoff that a pair at the threshold falls below with probability at most ``miss_rate``."""
        n = self.n_hashes
        p_mismatch = (1 - self.threshold) * (1 - 2**-self.bits)
        tail_probs = accumulate(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n, -1, -1)
        )
        return self._corrected(n - sum(prob <= self.miss_rate for prob in tail_probs))

    def sketch(self, texts: pa.Array) -> list:
        """Compute the :data:`SKETCH_SCHEMA` columns for a batch of texts."""
        shingles = Shingles.of(texts, self.shingle_words)
        min_hashes = self._minima(shingles)
        fields = (min_hashes & np.uint64(2**self.bits - 1)).reshape(
            len(texts), -1, 64 // self.bits
        )
        signatures = (fields << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=2
        )
        rows = self.band_rows
        bands = (
            min_hashes[:, : self.n_hashes // rows * rows]
            .reshape(len(texts), -1, rows)
            .sum(axis=2)
        )
        return [
            shingles.sets().sizes,
            as_lists(signatures.view(np.int64)),
            as_lists(bands.view(np.int64)),
        ]

    def estimate(self, signature: Column, other: Column) -> Column:
        """Estimate Jaccard similarity from two packed signature columns."""
        counts = F.zip_with(
            signature,
            other,
            lambda a, b: F.bit_count(self._differing_fields(a.bitwiseXOR(b))),
        )
        return self._corrected(F.aggregate(counts, F.lit(0), lambda acc, x: acc + x))

    def estimates(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarity for pairs of rows in a signature matrix, using NumPy within a task."""
        n_mismatches = np.zeros(len(left), np.int32)
        for packed_words in signatures.T:
            diff_bits = packed_words[left] ^ packed_words[right]
            for shift in self._folds:
                diff_bits |= diff_bits >> shift
            n_mismatches += np.bitwise_count(
                (diff_bits & self._field_ends).view(np.uint64)
            )
        return self._corrected(n_mismatches)

    def confirms(
        self, sets: ShingleSets, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair's exact Jaccard similarity meets the threshold, using integer arithmetic."""
        n_shared = sets.intersections(left, right)
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            n_shared * threshold.denominator
            >= (sets.sizes[left] + sets.sizes[right] - n_shared) * threshold.numerator
        )

    def _minima(self, shingles: Shingles) -> np.ndarray:
        """Return a row of MinHash values per text, each rehashed with its index so low bits collide only by chance."""
        hashes = (shingles.hashes() >> 32).astype(np.uint32)
        has_shingles = shingles.counts > 0
        hash_indices = np.arange(self.n_hashes, dtype=np.uint64)
        starts = lengths_to_offsets(shingles.counts)[:-1][has_shingles]
        permuted = np.empty_like(hashes)
        min_hashes = np.zeros((self.n_hashes, len(has_shingles)), np.uint64)
        for row, multiplier in zip(
            min_hashes, mix64(hash_indices + 1).astype(np.uint32) | 1, strict=True
        ):
            row[has_shingles] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
        return np.ascontiguousarray(mix64(min_hashes.T | hash_indices << 32))

    def _corrected(
        self, n_mismatches: float | np.ndarray | Column
    ) -> float | np.ndarray | Column:
        """Convert a mismatch count to a similarity, correcting the upward bias from low-bit collisions (1 in 2^b)."""
        return 1 - n_mismatches / (self.n_hashes * (1 - 2**-self.bits))

    def _differing_fields(self, diff_bits: Column) -> Column:
        for shift in self._folds:
            diff_bits = diff_bits.bitwiseOR(F.shiftright(diff_bits, shift))
        return diff_bits.bitwiseAND(self._field_ends)

    @property
    def _folds(self) -> list[int]:
        """The shift amounts that OR-reduce each field into its lowest bit."""
        return [2**power for power in range(self.bits.bit_length() - 1)]

    @property
    def _field_ends(self) -> int:
        """A bitmask of the lowest bit of every field, as a signed 64-bit integer."""
        return (
            -1
            if self.bits == 1
            else sum(1 << offset for offset in range(0, 64, self.bits))
        )
