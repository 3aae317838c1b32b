from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from smelthouse.llm import queries
from smelthouse.llm.languages import identify_languages, keep_identified
from smelthouse.llm.lexicon import UNSEEN_FACTOR, learn_lexicon
from smelthouse.session import changed_settings
from smelthouse.storage.scratch import pin
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    collect_passthrough_rows,
    generate_text,
)
from tests.support import to_multiset, explain_plan

# Two synthetic languages with overlapping alphabets.
TRAINING_SAMPLES = [
    ("north", generate_text(1, 900, "abcdeno")),
    ("south", generate_text(2, 700, "cdenotw")),
    (None, "zzz"),
    ("north", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return learn_lexicon(
        spark.createDataFrame(TRAINING_SAMPLES, "lang string, text string"),
        longest_gram=3,
    )


def features(word: str, level: int) -> list[str]:
    ngrams = [f" {word} "[i : i + level] for i in range(len(word) + 3 - level)]
    return [ngram for ngram in ngrams if ngram != " "] if level else [word]


def reference_score(text: str) -> tuple[str, float]:
    log_probs = defaultdict(dict)
    for lang, training_text in TRAINING_SAMPLES[:2]:
        for level in range(4):
            counts = Counter(
                feature
                for word in training_text.split()
                for feature in features(word, level)
            )
            log_probs[level] |= {
                (lang, feature): math.log(n / counts.total())
                for feature, n in counts.items()
            }
    words = regex.findall(r"\pL+", text.lower())
    languages = ("north", "south")
    scores = []
    for word in words:
        for level in (0, 3, 2, 1):
            if in_vocab := [
                feature
                for feature in features(word, level)
                if any((lang, feature) in log_probs[level] for lang in languages)
            ]:
                floor = min(log_probs[level].values()) - math.log(UNSEEN_FACTOR)
                scores.append(
                    [
                        np.mean(
                            [
                                log_probs[level].get((lang, feature), floor)
                                for feature in in_vocab
                            ]
                        )
                        for lang in languages
                    ]
                )
                break
    likelihoods = np.exp(np.sum(scores, axis=0) / math.sqrt(len(scores)))
    return languages[likelihoods.argmax()], likelihoods.max() / likelihoods.sum() * len(
        scores
    ) / len(words)


def assert_matches_reference_scores(spark, lexicon) -> list:
    in_vocab = [
        generate_text(1, 3, "abcdeno"),
        generate_text(2, 1, "cdenotw"),
        generate_text(1, 2, "abcdeno") + f" {generate_text(2, 1, 'cdenotw')}" * 3,
    ]
    texts = [
        *in_vocab,
        generate_text(7, 4, "cdeno").upper(),
        "xtx, qqq",
        "xabx",
        "xxa1twox",
        "dededede",
        generate_text(8, 40, "cdenotw"),
    ]
    predictions = sorted(
        identify_languages(documents(spark, enumerate(texts)), lexicon).collect()
    )
    for text, (_, language, score) in zip(texts, predictions, strict=True):
        assert (language, score) == pytest.approx(reference_score(text), abs=1e-5)
    return predictions


def test_scores_known_words_directly_and_backs_off_to_shorter_ngrams(spark, model):
    assert_matches_reference_scores(spark, model)


def test_scores_edge_case_rows_and_filters_out_unidentified(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "12 + 3 = ́"),
        (2, "только чужие буквы"),
        (3, generate_text(9, 30, "cdenotw")),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    prediction_by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [prediction_by_id[doc_id] for doc_id in (9001, 9002, 9003, 1)] == [
        ("und", 0)
    ] * 4
    assert prediction_by_id[2] == ("north", 0) and prediction_by_id[3] == (
        "south",
        pytest.approx(1, abs=0.01),
    )

    identified = collect_passthrough_rows(
        keep_identified(documents(spark, rows), model)
    )
    assert to_multiset((doc_id,) for doc_id, _ in identified) == to_multiset(
        (row.doc_id,) for row in predictions if row.score >= 0.5
    )


def test_empty_lexicon_identifies_no_languages(spark):
    empty_lexicon = learn_lexicon(spark.createDataFrame([], "lang string, text string"))
    assert identify_languages(
        documents(spark, [(1, "words")]), empty_lexicon
    ).collect() == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), empty_lexicon).collect() == []
    assert collect_passthrough_rows(
        keep_identified(
            documents(spark, [(1, "words"), (2, "12"), (3, None)]), empty_lexicon
        )
    ) == [(1, "words")]


@pytest.mark.parametrize("cache_size", [0, 400])
def test_lexicon_cache_is_bounded_and_does_not_affect_scores(spark, cache_size):
    training_df = spark.createDataFrame(TRAINING_SAMPLES, "lang string, text string")
    lexicon = learn_lexicon(training_df, longest_gram=3, cache_size=cache_size)
    assert lexicon.words.table.count() == len(
        {word for _, text in TRAINING_SAMPLES[:2] for word in text.split()}
    )
    assert all(
        cache_size / 4 <= vocab.common.logs.size <= cache_size
        for vocab in (lexicon.words, lexicon.grams)
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert assert_matches_reference_scores(spark, lexicon)[-1].lang_pred == "south"


def test_training_reaggregates_only_ngrams_and_counts_duplicate_samples(spark):
    levels = set()

    def pin_and_record_levels(df):
        pinned_df = pin(df)
        if {"lang", "level"} <= set(pinned_df.columns):
            levels.update(row.level for row in pinned_df.collect())
        return pinned_df

    samples = [
        ("north", "ab"),
        ("north", "ab"),
        ("north", "ba"),
        ("north", None),
        ("south", ""),
        (None, "zz"),
    ]
    with mock.patch("smelthouse.llm.lexicon.pin", pin_and_record_levels):
        lexicon = learn_lexicon(
            spark.createDataFrame(samples, "lang string, text string"), longest_gram=2
        )
    log_scores = sorted(
        score for row in lexicon.words.table.collect() for score in row.logs
    )
    assert log_scores == pytest.approx(
        [math.log(UNSEEN_FACTOR), math.log(2 * UNSEEN_FACTOR)]
    )
    assert levels == {1, 2}


def test_rare_word_strings_are_shuffled_once(spark, model):
    pin_patch = mock.patch("smelthouse.llm.languages.pin", wraps=pin)
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), pin_patch as pin_spy:
        identify_languages(
            documents(spark, [(1, "xabx xabx"), (1, "xabx"), (None, None)]), model
        )
        (oov_plan,) = (
            explain_plan(call.args[0])
            for call in pin_spy.call_args_list
            if "word" in call.args[0].columns
        )
    # The second shuffle is for the lexicon's join keys.
    assert oov_plan.count("hashpartitioning") == 2


def test_rare_words_can_outweigh_common_words(spark):
    samples = [
        ("north", "aa " * 20 + "ab ba"),
        ("south", "aa " * 5 + "oo " * 15 + "aab baa"),
    ]
    lexicon = learn_lexicon(
        spark.createDataFrame(samples, "lang string, text string"), cache_size=4
    )
    rows = list(
        enumerate(
            [
                "aa aa",
                "aa aa aab",
                "aa aab baa aab baa",
                "ab ba",
                "oo " * 50 + "ab",
                "aa жж жж",
            ]
        )
    )
    predictions = sorted(identify_languages(documents(spark, rows), lexicon).collect())
    assert [row.lang_pred for row in predictions] == [
        "north",
        "north",
        "south",
        "north",
        "south",
        "north",
    ]
    identified = sorted(
        collect_passthrough_rows(
            keep_identified(documents(spark, rows), lexicon, min_score=0.8)
        )
    )
    assert (
        [doc_id for doc_id, _ in identified]
        == [row.doc_id for row in predictions if row.score >= 0.8]
        == [0, 2, 3, 4]
    )


def test_empty_input_returns_no_rows(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    assert collect_passthrough_rows(keep_identified(documents(spark, []), model)) == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs_pdf = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .to_pandas()
        .set_index("doc_id", drop=False)
    )
    held_out = docs_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    docs_pdf.assign(lang=docs_pdf.lang.mask(held_out, "leak")).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    result_pdf = (
        queries.predicted_languages(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .loc[docs_pdf.index]
    )
    assert (result_pdf.held_out == held_out).all() and "leak" not in set(
        result_pdf.lang_pred
    )
    assert (result_pdf.lang_pred == docs_pdf.lang)[held_out].mean() > 0.98
