from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from smelthouse.llm import near_dedup, queries
from smelthouse.llm.arrays import as_matrix
from smelthouse.llm.minhash import MinHash, Shingles
from smelthouse.llm.near_dedup import drop_near_duplicates, label_near_duplicates
from tests.llm.corpora import (
    Row,
    documents,
    read_input_rows,
    make_edge_case_rows,
    collect_passthrough_rows,
    generate_text,
    replace_random_words,
)
from tests.support import to_multiset

TRIGRAM_MINHASH = MinHash(shingle_words=3, threshold=0.85)


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_dedup(rows: list[Row], minhash: MinHash) -> list[tuple]:
    sets = [shingle_set(text, minhash.shingle_words) for _, text in rows]
    threshold = Fraction(str(minhash.threshold))
    components = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (overlap := len(sets[a] & sets[b])) and overlap >= threshold * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            components = [
                components[a] if label == components[b] else label
                for label in components
            ]
    ids = [doc_id for doc_id, _ in rows]
    id_labels = [
        (doc_id, label)
        for doc_id, label in zip(ids, components, strict=True)
        if doc_id is not None
    ]
    min_ids = [
        min((doc_id for doc_id, label in id_labels if label == component), default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(ids, sets, min_ids, strict=True)
    ]


def make_near_duplicate_rows() -> list[Row]:
    """Build near-duplicate test rows.

    Includes a transitive chain, variants of an omitted base text with similarities near the threshold, one pair
    exactly at the threshold, one pair just below it, and edge-case rows.
    """
    chain = [generate_text(1, 200)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], seed, 3))
    variants = [
        replace_random_words(generate_text(2, 150), seed, 2 + seed % 3)
        for seed in range(70)
    ]
    boundary_texts = [
        " ".join(generate_text(seed, 102).split()[:n_words])
        for seed, n_words in ((3, 102), (3, 87), (4, 102), (4, 86))
    ]
    edge_case_duplicates = [
        "ONE",
        "one two",
        replace_random_words(generate_text(904, 60_000), 1, 99),
    ]
    texts = [
        *chain[::2],
        *chain[1::2],
        *variants,
        *boundary_texts,
        chain[0].upper(),
        *edge_case_duplicates,
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("width", [1, 3, 5, 9])
def test_shingle_sets_and_their_intersections_are_exact(width):
    texts = [text or "" for _, text in make_near_duplicate_rows()[-25:]]
    actual = Shingles.of(pa.array(texts), width).sets()
    expected = [shingle_set(text, width) for text in texts]
    left, right = np.triu_indices(len(texts))
    assert actual.intersections(left, right).tolist() == [
        len(expected[a] & expected[b]) for a, b in zip(left, right)
    ]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_b_bit_minhash_estimates_are_unbiased_and_match_in_sql_and_numpy(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    texts = []
    for pair in range(60):
        texts += [
            " ".join(f"w{pair}x{n}" for n in span)
            for span in (range(0, 150), range(50, 200))
        ]
    signatures = as_matrix(minhash.sketch(pa.array(texts))[1])
    left = np.arange(0, len(texts), 2)
    estimates = minhash.estimates(signatures, left, left + 1)
    assert signatures[0].nbytes == minhash.n_hashes * bits // 8
    assert estimates.mean() == pytest.approx(0.5, abs=0.02)
    assert minhash.estimates(signatures, left[1:], left[:-1]).mean() == pytest.approx(
        0, abs=0.025
    )
    estimate_col = minhash.estimate(*(F.lit(row.tolist()) for row in signatures[:2]))
    assert spark.range(1).select(estimate_col).first()[0] == pytest.approx(estimates[0])


def test_pairs_at_threshold_share_lsh_band_and_pass_prefilter():
    texts = [
        " ".join(f"w{pair}x{n}" for n in range(size))
        for pair in range(3_000)
        for size in (22, 19)
    ]
    _, signatures, bands = TRIGRAM_MINHASH.sketch(pa.array(texts))
    left = np.arange(0, len(texts), 2)
    bands = as_matrix(bands)
    assert (bands[left] == bands[left + 1]).any(axis=1).all()
    assert (bands[left] == bands[left + 1]).mean() == pytest.approx(
        0.85**TRIGRAM_MINHASH.band_rows, abs=0.01
    )
    assert (
        0.65
        < TRIGRAM_MINHASH.least_plausible
        <= TRIGRAM_MINHASH.estimates(as_matrix(signatures), left, left + 1).min()
    )


def test_components_match_brute_force_with_tiled_buckets(spark):
    with mock.patch.object(near_dedup, "TILE_TEXTS", 8):
        result_df = label_near_duplicates(
            documents(spark, make_near_duplicate_rows()), TRIGRAM_MINHASH
        )
    assert to_multiset(result_df) == to_multiset(
        brute_force_near_dedup(make_near_duplicate_rows(), TRIGRAM_MINHASH)
    )


def test_keeps_one_row_per_component_and_all_blank_rows(spark):
    rows = make_near_duplicate_rows()
    labels = brute_force_near_dedup(rows, MinHash())
    canonical_rows = {
        row
        for row, (_, n_shingles, _, is_canonical) in zip(rows, labels)
        if is_canonical and n_shingles
    }
    blank_rows = [
        row for row, (_, n_shingles, _, _) in zip(rows, labels) if not n_shingles
    ]
    assert to_multiset(
        collect_passthrough_rows(drop_near_duplicates(documents(spark, rows)))
    ) == to_multiset([*canonical_rows, *blank_rows])


def test_empty_input_returns_no_components(spark):
    assert label_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, medium_dir):
    assert to_multiset(queries.near_duplicates(spark, medium_dir)) == to_multiset(
        brute_force_near_dedup(read_input_rows(medium_dir), TRIGRAM_MINHASH)
    )
