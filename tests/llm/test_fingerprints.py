from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from smelthouse.llm.fingerprints import (
    CHARACTERS,
    Syncmers,
    aligned_passages,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import explain_plan


def make_pairs_df(spark, *text_pairs: tuple[str | None, str | None]):
    rows = [(n, -n, *pair) for n, pair in enumerate(text_pairs)]
    anchor_cols = {
        "anchors": Syncmers().anchors(F.col("a")),
        "other_anchors": Syncmers().anchors(F.col("b")),
    }
    return spark.createDataFrame(
        rows, "doc_id int, other_id int, a string, b string"
    ).withColumns(anchor_cols)


@pytest.mark.parametrize(
    "scheme", [Syncmers(), Syncmers(4, 1), Syncmers(11, 3, CHARACTERS)]
)
def test_anchors_match_closed_syncmers(spark, scheme):
    texts = [
        generate_text(1, 300),
        generate_text(2, 200, "ab"),
        "same " * 30,
        "漢字かな交じり文を読む 🙂 " * 5,
    ]
    tokens = [re.findall(scheme.alphabet, text, re.ASCII) for text in texts]
    smers = [
        [tuple(doc[i : i + scheme.s]) for i in range(len(doc) - scheme.s + 1)]
        for doc in tokens
    ]
    columns = list("abc"[: scheme.s])
    hash_expr = {
        1: "xxhash64(a)",
        2: "xxhash64(a, b)",
        3: "xxhash64(xxhash64(a, b), c)",
    }[scheme.s]
    smers_df = spark.createDataFrame(
        list({smer for doc_smers in smers for smer in doc_smers}), columns
    )
    hash_by_smer = {
        row[:-1]: row[-1] for row in smers_df.selectExpr(*columns, hash_expr).collect()
    }

    hash_by_kmer = {}
    for row in fingerprint_documents(
        documents(spark, enumerate(texts)), scheme
    ).collect():
        smer_hashes, width = [
            hash_by_smer[smer] for smer in smers[row.doc_id]
        ], scheme.k - scheme.s + 1
        windows = [
            smer_hashes[i : i + width] for i in range(len(smer_hashes) - width + 1)
        ]
        assert row.anchors.positions == [
            i
            for i, window in enumerate(windows)
            if min(window) in (window[0], window[-1])
        ]
        for pos, kmer_hash in zip(*row.anchors, strict=True):
            assert (
                hash_by_kmer.setdefault(
                    tuple(tokens[row.doc_id][pos : pos + scheme.k]), kmer_hash
                )
                == kmer_hash
            )
    assert len(set(hash_by_kmer.values())) == len(hash_by_kmer)


def test_edge_case_fingerprints_depend_only_on_text(spark):
    result_df = fingerprint_documents(documents(spark, make_edge_case_rows()))
    fingerprints = [(row.doc_id, row.fingerprint) for row in result_df.collect()]
    assert len(fingerprints) == len(make_edge_case_rows())
    assert {doc_id for doc_id, value in fingerprints if value == ""} == {
        9001,
        9002,
        9003,
        None,
    }
    assert len({value for _, value in fingerprints}) == len(
        {tuple((text or "").split()) for _, text in make_edge_case_rows()}
    )
    assert not re.search("Python|Arrow|Pandas", explain_plan(result_df))
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_jaccard_similarity_reflects_text_overlap(spark):
    first, second, third = (generate_text(seed, 1_000) for seed in (1, 2, 3))
    half_overlap = (f"{first} {second}", f"{third} {first}")
    pairs_df = make_pairs_df(
        spark, (first, first), half_overlap, (first, second), (None, ""), ("a", "b")
    )
    scores = [
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(F.col("anchors"), F.col("other_anchors"))
        ).collect()
    ]
    assert scores == [1.0, pytest.approx(1 / 3, abs=0.03), 0.0, 1.0, 0.0]


def compute_similarities(spark, text_pairs: list[tuple[str, str]]) -> list[float]:
    pairs_df = make_pairs_df(spark, *text_pairs)
    return [
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(F.col("anchors"), F.col("other_anchors"))
        ).collect()
    ]


def test_short_or_unspaced_texts_remain_similar_when_last_third_changes(spark):
    unspaced = generate_text(1, 600).replace(" ", "+")
    texts = [generate_text(n, 60)[:n] for n in range(14, 250, 3)] + [
        unspaced[:n] for n in (14, 48, 49, 3_000)
    ]
    texts.append(f"{unspaced} {generate_text(2, 40)}")
    unrelated = generate_text(3, 900).upper()
    edited_pairs = [
        (text, text[: len(text) - len(text) // 3] + unrelated[: len(text) // 3])
        for text in texts
    ]
    scores = compute_similarities(
        spark, edited_pairs + [(text, unrelated[: len(text)]) for text in texts]
    )
    assert min(scores[: len(texts)]) > 0.1 and max(scores[len(texts) :]) == 0


def test_texts_of_varying_length_remain_similar_after_appending_a_word(spark):
    assert (
        min(
            compute_similarities(
                spark,
                [(generate_text(n, n), generate_text(n, n + 1)) for n in range(5, 40)],
            )
        )
        > 0.5
    )


def test_aligns_moved_passages_and_reports_shifts(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 60)
    pairs_df = make_pairs_df(
        spark,
        (f"{first} {second}", f"{second} {generate_text(3, 7)} {first}"),
        (first, second),
        (None, first),
    )
    passage_by_shift = {
        row.shift: row for row in aligned_passages(pairs_df.union(pairs_df)).collect()
    }
    assert set(passage_by_shift) == {67, -100}
    assert (
        passage_by_shift[67].first_anchor < 4
        and 90 < passage_by_shift[67].last_anchor <= 94
    )
    assert (
        100 <= passage_by_shift[-100].first_anchor < 104
        and passage_by_shift[-100].n_anchors > 12
    )
