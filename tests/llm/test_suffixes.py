from __future__ import annotations

import hashlib
import random
import re
from unittest import mock

import numpy as np
import pytest

from smelthouse.llm import queries
from smelthouse.llm.arrays import lengths_to_offsets
from smelthouse.llm.suffixes import loser_trees
from smelthouse.llm.suffixes.anchoring import Anchoring
from smelthouse.llm.suffixes.dedup import remove_repeated_passages
from smelthouse.llm.suffixes.loser_trees import as_strings, common_prefixes, merge_order
from smelthouse.llm.suffixes.runs import FrontCoder, Run
from tests.llm.corpora import (
    Row,
    documents,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset


def brute_force_substring_dedup(rows: list[Row], window: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def collect_dedup_results(result_df) -> list[tuple]:
    return [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    ]


def make_sorted_runs(seed: int, n_runs: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    runs = [
        rng.choice(np.uint8([0, 1, 255]), (rng.integers(1, 400), 7))
        for _ in range(n_runs)
    ]
    return [run[np.argsort(as_strings(run))] for run in runs]


@pytest.mark.parametrize("n_runs", [1, 2, 5, 33])
def test_loser_trees_merge_stably_and_report_common_prefixes(n_runs):
    runs = make_sorted_runs(n_runs, n_runs)
    keys = np.concatenate(runs)
    prefix_lengths = np.concatenate([common_prefixes(run) for run in runs])
    order, merged_prefix_lengths = merge_order(
        keys, prefix_lengths, np.array([len(run) for run in runs])
    )
    assert order.tolist() == sorted(
        range(len(keys)), key=lambda row: keys[row].tobytes()
    )
    assert merged_prefix_lengths.tolist() == common_prefixes(keys[order]).tolist()


def test_loser_trees_skip_known_common_prefixes():
    runs = make_sorted_runs(0, 9)
    keys = np.concatenate(runs)
    prefix_lengths = np.concatenate([common_prefixes(run) for run in runs])
    noise = np.random.default_rng(1).integers(0, 256, keys.shape, np.uint8)
    corrupted_keys = np.where(
        np.arange(keys.shape[1]) < prefix_lengths[:, None], noise, keys
    )
    with mock.patch.object(loser_trees, "STRINGS_PER_TREE", 10**9):
        order, _ = merge_order(
            corrupted_keys, prefix_lengths, np.array([len(run) for run in runs])
        )
    assert order.tolist() == sorted(
        range(len(keys)), key=lambda row: keys[row].tobytes()
    )


def test_front_coding_round_trips_and_compresses_run():
    anchoring = Anchoring(50, 20)
    data = np.frombuffer((generate_text(1, 3_000) * 2 + "\0" * 90).encode(), np.uint8)
    keys, anchors = anchoring.suffixes(data, np.array([0, len(data)]))
    run = Run(
        keys,
        anchors * 2**40 - 7,
        -anchors,
        lengths_to_offsets(np.ones_like(anchors)),
        anchors,
    )
    run = run.take(np.argsort(as_strings(keys), kind="stable"))
    encoded = FrontCoder(anchoring).encode(run)
    decoded, _ = FrontCoder(anchoring).merge([encoded])
    assert all(
        np.array_equal(value, vars(decoded)[name]) for name, value in vars(run).items()
    )
    assert len(keys) < len(data) / 12 and len(encoded) < keys.size / 2


@pytest.mark.parametrize(
    "settings",
    [{}, {"window": 12, "seed": 4, "run_size": 5_000, "fan_out": 4}],
    ids=["one exchange", "three exchanges and hot seeds"],
)
def test_dedup_removes_exactly_the_windows_seen_in_earlier_documents(spark, settings):
    rng = random.Random(3)
    window = settings.get("window", 50)
    shared_text = generate_text(5, 150)
    boundary_text = generate_text(6, 40, "klmnopq")

    def make_overlapping_text(seed: int) -> str:
        starts = [rng.randrange(len(shared_text)) for _ in range(3)]
        return generate_text(seed, 9, "ab").join(
            shared_text[start : start + rng.randint(5, 130)] for start in starts
        )

    rows = [
        (rng.randrange(-50, 300), make_overlapping_text(seed)) for seed in range(150)
    ] + make_edge_case_rows()
    rows += [
        (400, boundary_text),
        (401, f"<{boundary_text[: window - 1]}>"),
        (402, f"[{boundary_text[9 : 9 + window]}]"),
        (403, boundary_text[-window:]),
    ]
    rows += [
        (404, generate_text(7, 30) * 3),
        (9100, "x" * 70 + "\0" * 55),
        (9101, generate_text(904, 60_000)[50_000:200_000]),
    ]
    rows += [
        (9102, generate_text(902, 30)),
        (9102, generate_text(903, 40)),
        (9102, f"before {generate_text(901, 40)}"),
    ]
    result_df = remove_repeated_passages(documents(spark, rows), **settings)
    assert to_multiset(collect_dedup_results(result_df)) == to_multiset(
        brute_force_substring_dedup(rows, window)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "short"), (2, "short"), (3, None)]], ids=["no rows", "no windows"]
)
def test_dedup_is_noop_when_input_is_shorter_than_window(spark, rows):
    assert to_multiset(
        collect_dedup_results(remove_repeated_passages(documents(spark, rows)))
    ) == to_multiset(brute_force_substring_dedup(rows, 50))


def test_repeated_passages_report_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_substring_dedup(
            read_input_rows(small_dir), 50
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, small_dir)) == to_multiset(
        expected
    )
