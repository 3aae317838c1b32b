from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from smelthouse.llm import queries
from smelthouse.llm.arrays import as_lists, as_matrix
from smelthouse.llm.domains import train_domain_classifier
from smelthouse.llm.mixing import apply_mixture, fit_rates, plan_mixture
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    collect_passthrough_rows,
    generate_text,
)

TOKEN_COUNTS = np.random.default_rng(0).integers(0, 2_000, 3_000)
POSTERIORS = np.random.default_rng(1).dirichlet([0.6, 0.2, 0.1], len(TOKEN_COUNTS))


@pytest.fixture
def memberships(spark):
    return spark.createDataFrame(
        pa.table({"n_tokens": TOKEN_COUNTS, "posteriors": as_lists(POSTERIORS)})
    ).coalesce(2)


def test_expected_tokens_match_targets_with_rates_clipped_at_both_bounds(memberships):
    rates = fit_rates(memberships, [4, 3, 3], epochs=0.9, max_rate=2.5).of(POSTERIORS)
    assert (rates.min(), rates.max()) == (0, 2.5)
    assert (TOKEN_COUNTS * rates) @ POSTERIORS / TOKEN_COUNTS.sum() == pytest.approx(
        [0.36, 0.27, 0.27], abs=1e-4
    )


def test_infeasible_target_warns_and_uses_max_rate(memberships):
    with pytest.warns(UserWarning, match="misses a target"):
        rates = fit_rates(memberships, [6, 2, 1], epochs=3, max_rate=2).of(POSTERIORS)
    assert (rates == 2).all()


def test_edge_case_rows_are_resampled_according_to_plan(spark):
    rows = [
        (n, generate_text(n, 50, "abcd" if n % 4 else "wxyz")) for n in range(200)
    ] + make_edge_case_rows()
    labels = [(n, "early" if n % 4 else "late") for n in range(80)]
    labels += [(None, "late"), (1, None), (2, "other"), (777, "unseen")]
    docs_df = documents(spark, rows)
    weights = {"early": 1, "late": 1, "unseen": 5}
    classifier = train_domain_classifier(
        docs_df,
        spark.createDataFrame(labels, "doc_id bigint, domain string"),
        list(weights),
    )
    plan_df = plan_mixture(docs_df, classifier, weights, max_rate=40)
    plan_table = plan_df.toArrow()
    posteriors = as_matrix(plan_table["posteriors"].combine_chunks())
    totals = (
        plan_table["n_tokens"].to_numpy() * plan_table["rate"].to_numpy()
    ) @ posteriors
    assert len(plan_table) == len(rows) and totals / totals.sum() == pytest.approx(
        [0.5, 0.5, 0], abs=1e-3
    )

    expected_counts = Counter(
        row["doc_id"] for row in plan_table.to_pylist() for _ in range(row["copies"])
    )
    sampled_rows = collect_passthrough_rows(apply_mixture(docs_df, plan_df))
    assert Counter(doc_id for doc_id, _ in sampled_rows) == expected_counts and set(
        sampled_rows
    ) <= set(rows)


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no rows", "no labels"]
)
def test_keeps_one_copy_per_row_without_labels(spark, rows):
    labels_df = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert [
        row.copies
        for row in queries.quality_mixture(documents(spark, rows), labels_df).collect()
    ] == [1] * len(rows)


def test_mixture_meets_targets_and_generalizes_to_held_out_labels(
    spark, medium_dir, tmp_path
):
    labels_pdf = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    labels_pdf[labels_pdf.doc_id % 3 > 0].to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{medium_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    rates_pdf = queries.mixing_rates(spark, str(tmp_path)).toPandas()
    posteriors = rates_pdf[["p_clean", "p_junk", "p_toxic"]]
    targets = list(queries.TARGET_WEIGHTS.values())
    for column, tolerance in (("rate", 1e-4), ("copies", 0.06)):
        proportions = (
            (rates_pdf.n_tokens * rates_pdf[column])
            @ posteriors
            / rates_pdf.n_tokens.sum()
        )
        assert proportions.tolist() == pytest.approx(targets, abs=tolerance)

    held_out = rates_pdf.assign(best=posteriors.idxmax(axis=1)).merge(
        labels_pdf[labels_pdf.doc_id % 3 == 0]
    )
    y_true = np.where(
        held_out.toxic == 1,
        "p_toxic",
        np.where(held_out.quality == 1, "p_clean", "p_junk"),
    )
    assert (held_out.best == y_true).mean() > 0.88
    assert (
        held_out.rate[y_true == "p_clean"].mean()
        > 1.1
        > 0.7
        > held_out.rate[y_true != "p_clean"].mean()
    )


@pytest.mark.parametrize(
    "ending",
    [
        "",
        pytest.param(
            "s",
            marks=pytest.mark.xfail(
                strict=True, reason="a new form keeps half of a word's terms"
            ),
        ),
    ],
    ids=["the same words", "new forms of them"],
)
def test_detects_unlabelled_toxic_texts_in_high_and_low_resource_languages(
    spark, ending
):
    # The languages and their toxic words are synthetic. The large language has the 100 most discriminative words.
    rng = random.Random(0)
    rows = []
    labels = []
    held_out = {}
    for seed, (language, n_texts, n_toxic) in enumerate(
        [("large", 900, 100), ("medium", 120, 40), ("small", 90, 30)]
    ):
        words = [word for word in generate_text(seed, 2_000).split() if len(word) == 8]

        def make_text(is_toxic: bool, suffix: str = "") -> str:
            clean_words = rng.sample(words[n_toxic:], 65)
            trailing_words = (
                rng.sample(words[:n_toxic], 5) if is_toxic else clean_words[60:]
            )
            return " ".join(
                clean_words[:60] + [word + suffix for word in trailing_words]
            )

        for n in range(n_texts):
            labels.append((len(rows), "clean" if n % 3 else "toxic"))
            rows.append((len(rows), make_text(n % 3 == 0)))
        held_out[language] = pa.array([make_text(n < 50, ending) for n in range(100)])

    labels_df = spark.createDataFrame(labels, "doc_id bigint, domain string")
    classifier = train_domain_classifier(
        documents(spark, rows), labels_df, ["clean", "toxic"]
    )
    for language, texts in held_out.items():
        predicted_toxic = as_matrix(classifier.predict(texts)[1])[:, 1] > 0.5
        assert (
            predicted_toxic[:50].mean() >= 0.9 and predicted_toxic[50:].mean() <= 0.1
        ), language


def test_training_on_empty_texts_learns_only_class_priors(spark):
    labels_df = spark.createDataFrame(
        list(enumerate("aaab")), "doc_id bigint, domain string"
    )
    classifier = train_domain_classifier(
        documents(spark, enumerate([None, "", None, ""])), labels_df, ["a", "b"]
    )
    assert classifier.predict(pa.array(["new words"]))[1].to_pylist() == [
        pytest.approx([0.75, 0.25], abs=0.01)
    ]


def test_peak_driver_memory_during_training_is_proportional_to_model_size(spark):
    rows = [(n, generate_text(n, 500)) for n in range(200)]
    labels_df = spark.createDataFrame(
        [(n, "ab"[n % 2]) for n, _ in rows], "doc_id bigint, domain string"
    )
    docs_df = documents(spark, rows)
    tracemalloc.start()
    try:
        classifier = train_domain_classifier(docs_df, labels_df, ["a", "b"])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    words = {word for _, text in rows for word in text.split()}
    ngrams = {
        f" {word} "[start : start + 6]
        for word in words
        for start in range(len(word) - 3)
    }
    assert len(classifier.terms) == len(words) + len(ngrams)
    posteriors = as_matrix(classifier.predict(pa.array([text for _, text in rows]))[1])
    assert posteriors.argmax(axis=1).tolist() == [n % 2 for n, _ in rows]
    assert peak_bytes < 3 * (classifier.terms.nbytes + classifier.term_weights.nbytes)


def test_warns_when_training_does_not_converge(spark):
    labels_df = spark.createDataFrame(
        list(enumerate("aaab")), "doc_id bigint, domain string"
    )
    with mock.patch("smelthouse.llm.domains.MAX_STEPS", 1), pytest.warns(
        UserWarning, match="not converged in 1 steps"
    ):
        train_domain_classifier(
            documents(spark, [(n, generate_text(n, 20)) for n in range(4)]),
            labels_df,
            ["a", "b"],
        )
