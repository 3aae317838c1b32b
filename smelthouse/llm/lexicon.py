"""Per-language log frequencies of all words and character n-grams in a corpus.

Words are lowercased runs of letters and marks, padded with a space at each end for n-gram extraction. Words and
n-grams are both called features and are identified by a 64-bit hash. All features are stored in a distributed
table. A bounded cache of the most frequent ones is also sent to the tasks, which avoids a shuffle for those
lookups without affecting scores.

Log frequencies are relative to that of an unseen feature, so they are 0 for unseen features and never negative.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.llm.arrays import as_lists, lengths_to_offsets, parent_indices, mix64
from smelthouse.llm.staging import shuffle_cleanup
from smelthouse.llm.texts import Words, slice_batches, string_hashes, text_or_empty
from smelthouse.operators.skew import repartition_for_fanout
from smelthouse.storage.scratch import pin, release_materialized

# Smoothing: a feature unseen in a language is treated as this many times rarer than the rarest at its level.
UNSEEN_FACTOR = 10
# Level 0 is whole words; level n is character n-grams.
WORD_LEVEL = 0
TALLY_SCHEMA = (
    "n_known bigint, sums array<double>, rare array<struct<feature: bigint, n: bigint>>"
)

_COUNT_SLICE_BYTES = 8 * 1024**2
_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class CommonFeatures:
    """Task-side in-memory cache of the most frequent features, with one row of ``logs`` per language."""

    features: pd.Index
    logs: np.ndarray

    def sums(
        self,
        features: np.ndarray,
        codes: np.ndarray,
        row_indices: np.ndarray,
        n_rows: int,
    ) -> tuple[np.ndarray, ...]:
        """Sum cached log frequencies per row. Each occurrence is given by an index into ``features`` and a row index.

        Returns the cache hit count per row, the summed log frequencies per row, and a mask of cached occurrences.
        """
        cache_indices = self.features.get_indexer(features)[codes]
        is_cached = cache_indices >= 0
        cache_indices, row_indices = cache_indices[is_cached], row_indices[is_cached]
        sums = np.column_stack(
            [
                np.bincount(row_indices, lang_logs[cache_indices], n_rows)
                for lang_logs in self.logs
            ]
        )
        return (
            np.bincount(row_indices, minlength=n_rows),
            sums.astype(np.float64),
            is_cached,
        )

    def tally(
        self,
        features: np.ndarray,
        codes: np.ndarray,
        row_indices: np.ndarray,
        n_rows: int,
    ) -> tuple[list, np.ndarray]:
        """Return the :data:`TALLY_SCHEMA` columns and the codes of the cache misses, which ``rare`` counts."""
        n_known, sums, is_cached = self.sums(features, codes, row_indices, n_rows)
        packed_keys, counts = np.unique(
            row_indices[~is_cached] << 32 | codes[~is_cached], return_counts=True
        )
        rare_codes = packed_keys & 0xFFFFFFFF
        entries = pa.StructArray.from_arrays(
            [features[rare_codes], counts], ["feature", "n"]
        )
        rare = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(packed_keys >> 32, minlength=n_rows)),
            entries,
        )
        return [n_known, as_lists(sums), rare], rare_codes


@dataclass(frozen=True)
class Frequencies:
    """A ``table`` of every ``feature`` with its per-language ``logs``, plus the cached subset in ``common``."""

    table: DataFrame
    common: CommonFeatures


@dataclass(frozen=True)
class Lexicon:
    """Learned frequencies, with languages in descending order of word count. No log frequency exceeds ``ceiling``."""

    languages: tuple[str, ...]
    words: Frequencies
    grams: Frequencies
    longest_gram: int
    ceiling: float


def learn_lexicon(
    documents: DataFrame, longest_gram: int = 4, cache_size: int = 1_000_000
) -> Lexicon:
    """Build a lexicon from the word and n-gram counts of all rows with a non-null ``lang``, including duplicates.

    The word and n-gram caches sent to tasks each hold at most ``cache_size`` log frequencies. Null texts are
    ignored and long texts are not truncated. If there are no labelled words, the lexicon has no languages.
    """
    with shuffle_cleanup(documents.sparkSession):
        vocabulary_df, ngram_counts_df = _feature_counts(documents, longest_gram)
        counts_df = ngram_counts_df.drop("feature").unionByName(
            vocabulary_df.drop("text").withColumn("level", F.lit(WORD_LEVEL))
        )
        stats_df = counts_df.groupBy("lang", "level").agg(
            F.sum("n").alias("total"), F.min("n").alias("least")
        )
        totals, floors = _totals_and_floors(
            stats_df.toArrow().to_pandas(), range(longest_gram + 1)
        )

        def log_frequency(language: str) -> Column:
            n = F.sum(F.when(F.col("lang") == language, F.col("n")))
            level = F.col("level")
            total = F.lit(totals.loc[language].tolist())[level]
            floor = F.lit(floors.tolist())[level]
            return F.coalesce(F.log(n / total) - floor, F.lit(0.0))

        log_frequencies = (
            F.array(*map(log_frequency, totals.index))
            .cast("array<float>")
            .alias("logs")
        )
        frequency_bin = F.floor(F.log2(F.sum("n")) * _BINS_PER_DOUBLING).alias("grade")
        # A word has at most one row per language, so shuffle before aggregation adds a column for every language.
        word_counts_df = repartition_for_fanout(
            _count_vocabulary_features(vocabulary_df, [WORD_LEVEL]), "feature"
        )
        tables = [
            pin(df.groupBy("level", "feature").agg(log_frequencies, frequency_bin))
            for df in (word_counts_df, ngram_counts_df)
        ]
    release_materialized(vocabulary_df, ngram_counts_df)
    words, ngrams = (
        _build_frequencies(table, len(totals), cache_size) for table in tables
    )
    return Lexicon(
        tuple(totals.index), words, ngrams, longest_gram, float(-floors.min())
    )


def tokenize_words(texts: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\s]+", " ")
    )


def hash_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all features at ``level`` and the index of each feature's source word."""
    if level == WORD_LEVEL:
        return string_hashes(words).view(np.int64), np.arange(len(words))
    lengths = pc.utf8_length(words).to_numpy() + 2
    padded = "".join(
        [" ", "  ".join(words.to_numpy(zero_copy_only=False)), " " * level]
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    word_indices = parent_indices(lengths)
    starts = np.flatnonzero(
        np.arange(len(word_indices)) + level
        <= lengths_to_offsets(lengths)[1:][word_indices]
    )
    if level == 1:
        starts = starts[code_points[starts] != ord(" ")]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(level):
        hashes = mix64(hashes + code_points[starts + offset])
    return hashes.view(np.int64), word_indices[starts]


def _feature_counts(
    documents: DataFrame, longest_gram: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize word counts by ``lang`` and ``text``, and n-gram counts by ``lang``, ``level`` and ``feature``.

    N-grams are extracted from the distinct words rather than the texts. Only n-grams need a second aggregation.
    """
    labelled_df = documents.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), text_or_empty()
    )
    vocabulary_df = pin(
        _sum_counts(
            labelled_df.mapInArrow(_word_counts, "lang string, text string, n bigint")
        )
    )
    return vocabulary_df, pin(
        _sum_counts(
            _count_vocabulary_features(vocabulary_df, range(1, longest_gram + 1))
        )
    )


def _count_vocabulary_features(
    vocabulary_df: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Convert word counts to ``lang``, ``level``, ``feature`` and ``n``, aggregated only within each batch slice."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _split_by_language(slice_batches(batches)):
            for level in levels:
                hashes, word_indices = hash_features(words["text"], level)
                codes, unique_hashes = pd.factorize(hashes)
                counts = np.bincount(codes, words["n"].to_numpy()[word_indices]).astype(
                    np.int64
                )
                columns = {
                    "level": np.full(len(counts), level, np.int32),
                    "feature": unique_hashes,
                    "n": counts,
                }
                yield pa.record_batch({"lang": pa.repeat(lang, len(counts)), **columns})

    return vocabulary_df.mapInArrow(
        count_features, "lang string, level int, feature bigint, n bigint"
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, batch in _split_by_language(slice_batches(batches, _COUNT_SLICE_BYTES)):
        words = tokenize_words(batch["text"])
        counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        counts_batch = pa.record_batch(
            {
                "lang": pa.repeat(lang, len(counts)),
                "text": words.vocabulary,
                "n": counts,
            }
        )
        yield counts_batch.filter(counts > 0)


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*counts_df.drop("n").columns).agg(F.sum("n").alias("n"))


def _totals_and_floors(
    stats: pd.DataFrame, levels: range
) -> tuple[pd.DataFrame, pd.Series]:
    """Return total feature counts by language and level, and the log frequency of an unseen feature per level."""
    totals = (
        stats.pivot(index="lang", columns="level", values="total")
        .reindex(columns=levels)
        .fillna(1)
        .astype(float)
    )
    min_frequency = (
        (stats["least"] / stats["total"])
        .groupby(stats["level"])
        .min()
        .reindex(levels)
        .fillna(1)
    )
    return totals.sort_values(WORD_LEVEL, ascending=False, kind="stable"), np.log(
        min_frequency / UNSEEN_FACTOR
    )


def _build_frequencies(
    features_df: DataFrame, n_languages: int, cache_size: int
) -> Frequencies:
    """Collect the highest frequency bins that fit entirely in the cache. There are at most a few hundred bins."""
    histogram = (
        features_df.groupBy("grade")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values("grade", ascending=False)
    )
    cached_bins = histogram["grade"][
        histogram["count"].cumsum() * n_languages <= cache_size
    ]
    common = (
        features_df.where(F.col("grade").isin(cached_bins.tolist()))
        .select("feature", "logs")
        .toArrow()
    )
    log_frequencies = (
        pc.list_flatten(common["logs"]).to_numpy().reshape(len(common), n_languages)
    )
    cache = CommonFeatures(
        pd.Index(common["feature"].to_numpy()), np.ascontiguousarray(log_frequencies.T)
    )
    return Frequencies(features_df.select("feature", "logs"), cache)
