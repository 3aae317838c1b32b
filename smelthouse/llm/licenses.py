"""Fuzzy matching of short licence notices.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle at least one seed is
unchanged, so a single exact search for all seeds finds every candidate. Fuzzy matching with the ``regex``
library then runs only on a small window around each seed.

Texts are normalized to space-separated words. A word is a run of ASCII letters, digits and non-ASCII
characters, with A-Z lowercased, so punctuation and line breaks inside a notice do not count as edits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from smelthouse.llm.texts import map_texts

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_TO_WORDS = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_FINDING_SCHEMA = "struct<label: string, phrase: string, word: bigint, start: bigint, end: bigint, edits: int, score: double>"


@dataclass(frozen=True)
class Notice:
    """A lowercase phrase to match and its maximum edit distance.

    The words in ``verbatim`` must match exactly. They are short names that a single edit would turn into
    another licence or an everyday word.
    """

    label: str
    phrase: str
    max_edits: int
    verbatim: str = ""

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Yield ``(offset, seed)`` for each seed in the phrase."""
        n_seeds = self.max_edits + 1
        for start, end in pairwise(
            len(self.phrase) * i // n_seeds for i in range(n_seeds + 1)
        ):
            yield start, self.phrase[start:end]


# Names and boilerplate phrases of common licences.
NOTICES = (
    Notice("mit", "mit license", 1, "mit"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1, "bsd"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("isc", "isc license", 1, "isc"),
    Notice("unlicense", "free and unencumbered software", 3),
    Notice("cc", "creative commons", 1),
    Notice("cc", "licensed under cc by", 2, "cc by"),
    Notice("cc-by-nc", "under cc by nc", 1, "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-sa", "under cc by sa", 1, "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("proprietary", "all rights reserved", 2),
)


def find_notices(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Find licence notices and return ``doc_id``, ``n_words`` and ``notices`` for every row, without a shuffle.

    Matches begin and end on word boundaries. Each has a ``label`` and ``phrase``, the zero-based index of its
    first ``word``, ``start`` and exclusive ``end`` code point offsets in the original text, the number of
    ``edits``, and a ``score`` of ``1 - edits / len(phrase)``. Among overlapping matches of the same phrase, the
    one with the fewest edits is kept, with ties going to the earliest.

    Duplicate rows and rows with a null id are retained. Null or empty texts have no words and no notices. Long
    texts are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    matcher = _NoticeMatcher(notices)

    def scan_texts(texts: pa.Array) -> list[list]:
        return [
            list(column)
            for column in zip(
                *map(matcher.scan, texts.cast(pa.large_binary()).to_pylist())
            )
        ]

    return map_texts(
        documents.select("doc_id", "text"),
        scan_texts,
        f"n_words bigint, notices array<{_FINDING_SCHEMA}>",
    )


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: int


class _NoticeMatcher:
    def __init__(self, notices: Sequence[Notice]) -> None:
        if not notices or any(
            len(notice.phrase) <= notice.max_edits for notice in notices
        ):
            raise ValueError(
                "there must be notices, each longer than its number of edits"
            )
        self._notices = notices
        self._patterns = [
            [
                regex.compile(
                    rf" (?! )((?:{regex.escape(notice.phrase)}){{e<={edits}}})(?<! ) "
                )
                for edits in edit_limits
            ]
            for notice in notices
            for edit_limits in [range(notice.max_edits + 1)]
        ]
        postings_by_seed = defaultdict(list)
        for notice_index, notice in enumerate(notices):
            for offset, seed in notice.seeds():
                postings_by_seed[seed].append((notice_index, offset + len(seed) - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in postings_by_seed.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_TO_WORDS).split()
        normalized = f" {b' '.join(words).decode()} "
        candidates = {
            (notice_index, end - offset)
            for end, postings in self._seeds.iter(normalized)
            for notice_index, offset in postings
        }
        matches = _deduplicate_matches(
            {
                match
                for candidate in candidates
                if (match := self._verified(normalized, *candidate))
            }
        )
        return len(words), (
            list(self._findings(text.decode(), normalized, matches)) if matches else []
        )

    def _verified(
        self, normalized: str, notice_index: int, start: int
    ) -> _Match | None:
        """Return the match with the fewest edits, if any, near ``start``, where an exact match would begin."""
        notice = self._notices[notice_index]
        offset = max(start - notice.max_edits - 1, 0)
        window = normalized[offset : start + len(notice.phrase) + notice.max_edits + 1]
        if not _has_words(window, notice.verbatim):
            return None
        for edits, pattern in enumerate(self._patterns[notice_index]):
            if (match := pattern.search(window)) and _has_words(
                match[0], notice.verbatim
            ):
                return _Match(
                    offset + match.start(1), offset + match.end(1), edits, notice_index
                )
        return None

    def _findings(
        self, text: str, normalized: str, matches: list[_Match]
    ) -> Iterator[tuple]:
        spans = [word.span() for word in _WORD.finditer(text)]
        first_word, prev_start = -1, 0
        for start, end, edits, notice_index in matches:
            first_word = first_word + normalized.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + normalized.count(" ", start, end)
            notice = self._notices[notice_index]
            score = 1 - edits / len(notice.phrase)
            yield notice.label, notice.phrase, first_word, spans[first_word][0], spans[
                last_word
            ][1], edits, score


def _has_words(text: str, words: str) -> bool:
    return not words or f" {words} " in text


def _deduplicate_matches(matches: set[_Match]) -> list[_Match]:
    """Deduplicate overlapping matches of the same notice, preferring fewer edits, and sort by position."""
    best_matches: list[_Match] = []
    for match in sorted(matches, key=lambda match: (match.notice, match)):
        if (
            not best_matches
            or best_matches[-1].notice != match.notice
            or best_matches[-1].end <= match.start
        ):
            best_matches.append(match)
        elif match.edits < best_matches[-1].edits:
            best_matches[-1] = match
    return sorted(best_matches)
