"""Detect repeated windows in a sorted run. Spans are rows of (document id, variant, start, end)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

import numpy as np

from smelthouse.llm.arrays import changes
from smelthouse.llm.suffixes.anchoring import Anchoring
from smelthouse.llm.suffixes.loser_trees import as_strings, common_prefixes
from smelthouse.llm.suffixes.runs import Run


def deduplicate_run(
    run: Run, lcp: np.ndarray, anchoring: Anchoring
) -> tuple[Run, np.ndarray]:
    """Deduplicate a run by key, keeping the smallest document id, and return it with the spans of the duplicates.

    This is the sort's combiner: each run emits a passage once, no matter how many documents contain it.
    """
    is_new_key = lcp < anchoring.width
    is_duplicate = run.doc_ids > _group_minima(run.doc_ids, is_new_key)
    duplicates = run.take(np.flatnonzero(is_duplicate))
    originals = run.take(np.flatnonzero(~is_duplicate))
    group_starts = np.flatnonzero(
        changes(np.cumsum(is_new_key)[~is_duplicate], originals.variants)
    )
    deduplicated = replace(
        originals,
        keys=originals.keys.take(group_starts, axis=0),
        doc_ids=originals.doc_ids[group_starts],
        variants=originals.variants[group_starts],
        bounds=np.append(originals.bounds[group_starts], originals.bounds[-1]),
    )
    return deduplicated, duplicates.spans(
        duplicates.keys[:, -1], anchoring.window - duplicates.keys[:, -2]
    )


def repeated_windows(run: Run, lcp: np.ndarray, anchoring: Anchoring) -> np.ndarray:
    """Return the spans of all windows in a sorted run that also occur in a document with a smaller id.

    Two windows starting ``lead`` bytes before their anchors are equal if both the first ``window - lead`` bytes of
    their suffixes and the preceding ``lead`` bytes match. The run's longest common prefix (LCP) array answers the
    first check. The second uses the LCP array of the suffixes with a repeated seed, sorted by their preceding bytes.
    """
    candidate_rows = np.flatnonzero(_max_neighbour_lcp(lcp) >= anchoring.seed)
    run = run.take(candidate_rows)
    lcp = lcp[candidate_rows]
    backward_keys = np.hstack(
        [run.keys[:, : anchoring.seed], run.keys[:, anchoring.window : -2]]
    )
    backward_order = np.argsort(as_strings(backward_keys), kind="stable")
    backward_lcp = common_prefixes(backward_keys[backward_order]) - anchoring.seed
    backward_rank = np.argsort(backward_order)

    min_lead = np.maximum(run.keys[:, -2], anchoring.window - _max_neighbour_lcp(lcp))
    max_lead = np.minimum(
        run.keys[:, -1], _max_neighbour_lcp(backward_lcp)[backward_rank]
    )
    bytes_before, bytes_after = np.zeros((2, len(lcp)), np.int64)
    for lead in range(anchoring.reach + 1):
        rows = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        forward_groups = np.cumsum(lcp < anchoring.window - lead)
        backward_groups = np.cumsum(backward_lcp < lead)
        window_ids = (
            forward_groups[rows] * (len(lcp) + 1) + backward_groups[backward_rank[rows]]
        )
        order = np.argsort(window_ids, kind="stable")
        rows = rows[order]
        duplicates = rows[
            run.doc_ids[rows]
            > _group_minima(run.doc_ids[rows], changes(window_ids[order]))
        ]
        bytes_before[duplicates], bytes_after[duplicates] = lead, np.maximum(
            bytes_after[duplicates], anchoring.window - lead
        )
    matched_rows = np.flatnonzero(bytes_after)
    return run.take(matched_rows).spans(
        bytes_before[matched_rows], bytes_after[matched_rows]
    )


def merge_spans(span_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Merge overlapping and adjacent spans within each text, and return them sorted."""
    spans = np.concatenate(list(span_arrays))
    spans = spans[np.lexsort(spans.T[2::-1])]
    # Offset each text past the previous one so that a single running maximum works across all texts.
    text_offsets = np.cumsum(changes(spans[:, 0], spans[:, 1])) << 32
    running_max_end = np.maximum.accumulate(spans[:, 3] + text_offsets)
    is_new_span = spans[:, 2] + text_offsets > np.append(0, running_max_end[:-1])
    return np.column_stack(
        [
            spans[is_new_span, :3],
            (running_max_end - text_offsets)[np.roll(is_new_span, -1)],
        ]
    )


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    """Return each row's maximum LCP with any other row. In sorted order, only its neighbours need checking."""
    return np.maximum(lcp, np.roll(lcp, -1))


def _group_minima(values: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
