"""Tests for the licence and secret scans. All keys, passwords and misspelt notices are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from smelthouse.llm import queries
from smelthouse.llm.licenses import Notice, find_notices
from tests.llm.corpora import Row, documents, read_input_rows, make_edge_case_rows
from tests.support import to_multiset

LICENSE_LABELS = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def make_random_rows(fragments: list[str], n_rows: int) -> list[Row]:
    rng = random.Random(4)
    return [(20_000 + n, "".join(rng.choices(fragments, k=40))) for n in range(n_rows)]


def write_rows(spark, folder, rows: list[Row]) -> str:
    df = documents(spark, rows).selectExpr(
        "*", "if(doc_id % 2 = 0, 'even', NULL) AS source"
    )
    df.write.parquet((folder / "documents.parquet").path)
    return folder.path


def reference_license_scan(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = (
        (start, tuple(words[start : start + length]))
        for start in range(len(words))
        for length in (2, 3)
    )
    matches = {
        start: LICENSE_LABELS[phrase]
        for start, phrase in phrases
        if phrase in LICENSE_LABELS
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def reference_secret_scan(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_exact_notices_match_reference_scan(spark, folder, medium_dir):
    fragments = [
        "MIT ",
        "mit",
        "License ",
        "license",
        "licenses ",
        "Apache-",
        "General\nPublic ",
    ]
    fragments += ["s", "é", " ", ". ", "a "]
    rows = (
        read_input_rows(medium_dir)
        + make_edge_case_rows()
        + make_random_rows(fragments, 1_500)
    )
    results = queries.license_notices(spark, write_rows(spark, folder, rows)).collect()
    assert to_multiset(row[:6] for row in results) == to_multiset(
        reference_license_scan(*row) for row in rows
    )
    for row in results:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0.8) == bool(row.labels) and (
            row.score == 1 or not row.n_base
        )


def test_fuzzy_matches_within_edit_distance_report_original_offsets(spark):
    rng = random.Random(2)
    phrase = "general public license"
    rows = []
    for doc_id in range(400):
        chars = list(phrase.title())
        for index in rng.sample(
            [index for index, char in enumerate(chars) if char != " "], doc_id % 4
        ):
            chars[index] = rng.choice(
                ["ж", f"{chars[index]}ж", ""] if doc_id % 4 < 3 else ["ж"]
            )
        rows.append((doc_id, f"🙂 Über, alles:\n  {''.join(chars)}!  Ende"))
    for row in find_notices(
        documents(spark, rows), [Notice("gpl", phrase, 2)]
    ).collect():
        text, n_edits = rows[row.doc_id][1], row.doc_id % 4
        expected = [] if n_edits == 3 else [(3, text.index(":") + 4, text.index("!"))]
        assert [
            (notice.word, notice.start, notice.end) for notice in row.notices
        ] == expected
        assert all(bool(n_edits) <= notice.edits <= n_edits for notice in row.notices)


def test_short_license_names_require_exact_match(spark):
    expected_labels = {
        "the MIT licence": ["mit"],
        "it license": [],
        "permit license": [],
        "Al rigts reserved.": ["proprietary"],
    }
    results = (
        find_notices(documents(spark, enumerate(expected_labels)))
        .orderBy("doc_id")
        .collect()
    )
    assert [[notice.label for notice in row.notices] for row in results] == list(
        expected_labels.values()
    )
