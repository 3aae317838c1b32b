"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word in the lexicon is scored by its log frequency, however rare it is. An out-of-vocabulary (OOV) word is
scored by the mean log frequency of its known n-grams, using the longest n-gram length that has a match. Each text
is assigned the language with the highest total word score.

Common words are scored map-side from a cache. Only rare words are shuffled for a lookup in the full lexicon, and
the n-gram backoff runs once per distinct OOV word in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.llm.arrays import softmax
from smelthouse.llm.lexicon import (
    TALLY_SCHEMA,
    WORD_LEVEL,
    CommonFeatures,
    Lexicon,
    hash_features,
    learn_lexicon,
    tokenize_words,
)
from smelthouse.llm.staging import shuffle_cleanup
from smelthouse.llm.texts import map_texts, slice_batches, text_or_empty
from smelthouse.operators.joins import Lookup, inner_join_lookup
from smelthouse.storage.scratch import pin, release_materialized

UNDETERMINED = "und"


def identify_languages(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Predict each row's language from its text and return ``doc_id``, ``lang_pred`` and ``score``.

    The score is the language's probability times the fraction of words that can be scored. Null texts, texts
    without letters, and all texts when the lexicon has no languages get ``und`` and score 0. Ties go to the
    language with more training words; this includes texts in an unknown script, which score 0.

    Duplicate rows and rows with a null id are retained. Long texts are not truncated, other columns are ignored,
    and empty input gives an empty result.
    """
    if not lexicon.languages:
        return documents.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    return _predict_languages(documents.select("doc_id", "text"), lexicon)


def keep_identified(
    documents: DataFrame, lexicon: Lexicon, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``, preserving all columns.

    Texts that pass regardless of their rare words skip the shuffle; only the remaining texts are fully scored.
    A lexicon with no languages cannot rule any out, so in that case only texts without letters are dropped.
    """
    if not lexicon.languages:
        return documents.filter(F.col("text").rlike(r"\pL"))
    cache = lexicon.words.common
    max_log_frequency = lexicon.ceiling

    def filter_by_lower_bound(passing: bool) -> DataFrame:
        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                texts = batch["text"].fill_null("")
                passes = _has_letter(texts) & (
                    _score_lower_bounds(texts, cache, max_log_frequency) >= min_score
                )
                yield batch.filter(passes == passing)

        return documents.mapInArrow(filter_batches, documents.schema)

    # Materialize here so that no task chains two Python UDFs and needs memory for two Python workers.
    uncertain_df = pin(
        filter_by_lower_bound(passing=False).select(F.struct("*").alias("document"))
    )
    scored_df = _predict_languages(
        uncertain_df.select("document", "document.text"), lexicon
    )
    release_materialized(uncertain_df)
    accepted_df = scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return filter_by_lower_bound(passing=True).union(accepted_df.select("document.*"))


def keep_cross_validated(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Apply :func:`keep_identified` with lexicons learned from the same table by two-fold cross-validation.

    Rows are split into folds by text hash, and each fold is scored with the other fold's lexicon. This keeps a
    row and its exact duplicates out of its own training data. A language needs labelled texts in both folds.
    """
    fold = F.pmod(F.xxhash64(text_or_empty()), F.lit(2))
    first_fold_df, second_fold_df = (
        keep_identified(
            documents.filter(fold == fold_id),
            learn_lexicon(documents.filter(fold != fold_id)),
            min_score,
        )
        for fold_id in range(2)
    )
    return first_fold_df.union(second_fold_df)


def _predict_languages(texts_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the ``text`` column with ``lang_pred`` and ``score``."""
    cache = lexicon.words.common

    def tally_words(texts: pa.Array) -> list:
        words = tokenize_words(texts)
        hashes, _ = hash_features(words.vocabulary, WORD_LEVEL)
        (n_known, sums, rare), rare_codes = cache.tally(
            hashes, words.codes, words.text_numbers, len(texts)
        )
        spellings = pa.ListArray.from_arrays(
            rare.offsets, words.vocabulary.take(rare_codes)
        )
        return [n_known, sums, rare, spellings, words.counts, _has_letter(texts)]

    with shuffle_cleanup(texts_df.sparkSession):
        schema = f"{TALLY_SCHEMA}, spellings array<string>, n_words bigint, has_letter boolean"
        tallies_df = _numbered(map_texts(texts_df, tally_words, schema))
        rare_words_df = tallies_df.select(
            F.inline(F.arrays_zip("rare.feature", "spellings"))
        ).toDF("feature", "text")
        # Deduplicate on the join key so that both steps share one shuffle.
        oov_words_df = rare_words_df.dropDuplicates(["feature"]).join(
            lexicon.words.table, "feature", "left_anti"
        )
        backoff_df = _backoff_to_ngrams(oov_words_df, lexicon)
        scored_df = _add_rare_feature_scores(
            tallies_df,
            lexicon.words.table.unionByName(backoff_df),
            len(lexicon.languages),
        )
        predictions_df = pin(
            _select_best_language(scored_df, lexicon.languages).select(
                *texts_df.drop("text").columns, "lang_pred", "score"
            )
        )
    release_materialized(tallies_df, backoff_df)
    return predictions_df


def _backoff_to_ngrams(oov_words_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``feature`` and ``logs`` for each OOV word with a known n-gram, given its ``feature`` and ``text``."""
    cache = lexicon.grams.common
    levels = range(lexicon.longest_gram, 0, -1)

    def tally_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in slice_batches(batches):
            for level in levels:
                ngrams, word_indices = hash_features(words["text"], level)
                (n_known, sums, rare), _ = cache.tally(
                    ngrams, np.arange(len(ngrams)), word_indices, len(words)
                )
                keys = {"word": words["feature"], "level": np.full(len(words), level)}
                yield pa.record_batch(
                    {**keys, "n_known": n_known, "sums": sums, "rare": rare}
                )
                # Stop backing off once a word has a cached n-gram, since its shorter n-grams will not be used.
                words = words.filter(n_known == 0)

    tallies_df = _numbered(
        oov_words_df.mapInArrow(
            tally_ngrams, f"word bigint, level bigint, {TALLY_SCHEMA}"
        )
    )
    has_rare = F.size("rare") > 0
    enriched_df = _add_rare_feature_scores(
        tallies_df.filter(has_rare), lexicon.grams.table, len(lexicon.languages)
    )
    level_scores_df = (
        tallies_df.filter(~has_rare)
        .union(enriched_df.select(*tallies_df.columns))
        .filter(F.col("n_known") > 0)
    )
    means = F.transform("sums", lambda total: (total / F.col("n_known")).cast("float"))
    backoff_df = pin(
        level_scores_df.groupBy(F.col("word").alias("feature")).agg(
            F.max_by(means, "level").alias("logs")
        )
    )
    release_materialized(tallies_df)
    return backoff_df


def _numbered(tallies_df: DataFrame) -> DataFrame:
    return pin(tallies_df.withColumn("row", F.monotonically_increasing_id()))


def _add_rare_feature_scores(
    tallies_df: DataFrame, lookup_df: DataFrame, n_languages: int
) -> DataFrame:
    """Look up each row's rare features and add their counts to ``n_known`` and log frequencies to ``sums``."""
    matched_df = inner_join_lookup(
        tallies_df.select("row", F.inline("rare")), Lookup.by("feature", lookup_df)
    )
    sums = F.array(
        *[
            F.sum(F.col("n") * F.col("logs")[i].cast("double"))
            for i in range(n_languages)
        ]
    )
    rare_scores_df = matched_df.groupBy("row").agg(
        F.sum("n").alias("n_more"), sums.alias("more")
    )
    return tallies_df.join(rare_scores_df, "row", "left").withColumns(
        {
            "n_known": F.col("n_known") + F.coalesce("n_more", F.lit(0)),
            "sums": F.coalesce(
                F.zip_with("sums", "more", lambda common, rare: common + rare), "sums"
            ),
        }
    )


def _select_best_language(
    tallies_df: DataFrame, languages: tuple[str, ...]
) -> DataFrame:
    best = F.col("best")
    has_letter = F.col("has_letter")
    # Words in a text are not independent, so the evidence scales only with the square root of the word count.
    temperature = F.sqrt(F.greatest("n_known", F.lit(1)))
    normalizer = F.aggregate(
        "sums", F.lit(0.0), lambda acc, x: acc + F.exp((x - best) / temperature)
    )
    coverage = F.col("n_known") / F.greatest("n_words", F.lit(1))
    language = F.lit(list(languages))[F.array_position("sums", best) - 1]
    return tallies_df.withColumn("best", F.array_max("sums")).withColumns(
        {
            "lang_pred": F.when(has_letter, language).otherwise(UNDETERMINED),
            "score": F.when(has_letter, coverage / normalizer).otherwise(0.0),
        }
    )


def _score_lower_bounds(
    texts: pa.Array, cache: CommonFeatures, max_log_frequency: float
) -> np.ndarray:
    """Return a lower bound on each text's score.

    Assumes the worst case: each rare word adds no coverage but gives all competing languages the maximum score.
    """
    words = tokenize_words(texts)
    hashes, _ = hash_features(words.vocabulary, WORD_LEVEL)
    n_known, sums, _ = cache.sums(hashes, words.codes, words.text_numbers, len(texts))
    n_words = words.counts.clip(1)
    is_best = np.eye(sums.shape[1], dtype=bool)[sums.argmax(axis=1)]
    worst_case = (
        sums + ~is_best * ((words.counts - n_known) * max_log_frequency)[:, None]
    )
    probabilities = softmax(worst_case / np.sqrt(n_words)[:, None])[is_best]
    return np.where(
        worst_case[is_best] == worst_case.max(axis=1),
        probabilities * n_known / n_words,
        0.0,
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
